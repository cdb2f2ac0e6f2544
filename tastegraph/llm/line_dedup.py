"""Deduplicate blocks of lines across documents using pairwise alignment.

Candidate pairs are found by line hashes. A line that is too short to match on its own is hashed with the fewest
following lines, and separately the fewest preceding lines, that reach the minimum length, so every common block
contains such a *run*. Each document with a shared run is paired only with the earliest document containing it, so a
group of duplicates avoids an all-pairs comparison. Each pair is aligned by patience diff, and the aligned blocks are
removed from the later document.

Documents are split into pages, and only pages with a shared run are paired, so a very large document that many others
quote adds little cost to each. Pages overlap by the length of a run, so page size does not affect results. Rare and
frequent runs are aligned the same way. Only frequent runs can join an unbounded number of documents to one page, so
those pages are spread over several tasks to mitigate skew.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.alignment import find_common_blocks
from tastegraph.llm.batches import (
    Batches,
    to_list_array,
    map_batches,
    rolling_hashes,
    to_struct_array,
    text_slices,
)
from tastegraph.llm.documents import WORD_PATTERN, doc_id, doc_key, row_struct
from tastegraph.plans.scratch import materialize_and_clean_up, materialize
from tastegraph.plans.skew import lookup, lookup_by

# Non-blank lines per page, excluding overlap. A run belongs to the page where it starts.
PAGE_LINES = 512
_PAGE_SCHEMA = (
    "page struct<doc: struct<id: long, digest: long>, number: long>, offset long, hashes array<long>, "
    "sizes array<int>, runs array<struct<run: long, start: int, stop: int>>"
)


@dataclass(frozen=True)
class LineDedup:
    """Removes duplicate blocks of at least ``min_block_chars``, regardless of how many documents contain them.

    Lines are split on ``\\n`` and compared by 64-bit hash. A line of at least ``min_block_chars`` that appears in an
    earlier document is always removed. Shorter and blank lines are removed only as part of a block, and repeats within
    the earliest document are kept. Documents are ordered by id, nulls last, with a hash of the text breaking ties.
    Rows with the same id and text count as one document and get the same result. A null text stays null.
    A single task holds each text in memory, however long, but its pages are aligned across the cluster.

    A run in more than ``max_rare_holders`` documents is frequent. This affects only partitioning, never results.
    """

    min_block_chars: int = 20
    max_rare_holders: int = 100

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each document's cleaned ``text``, original ``n_lines``, ``n_removed`` and 0-based ``removed_lines``."""
        return self._cleaned(docs.select(doc_id(), "text")).select(
            "row.doc_id",
            "text",
            F.coalesce(F.array_size(F.split("row.text", "\n")), F.lit(0))
            .cast("long")
            .alias("n_lines"),
            F.size("removed").cast("long").alias("n_removed"),
            F.col("removed").alias("removed_lines"),
        )

    def deduplicate(self, docs: DataFrame, min_words: int = 1) -> DataFrame:
        """Remove duplicate blocks from ``docs``, dropping modified documents left with fewer than ``min_words``."""
        has_min_words = F.col("text").rlike(
            rf"\A(?:\s*+{WORD_PATTERN}+){{{min_words}}}"
        )
        cleaned = self._cleaned(docs).filter((F.size("removed") == 0) | has_min_words)
        return cleaned.select(
            F.col("row").withField("text", F.col("text")).alias("row")
        ).select("row.*")

    def _cleaned(self, docs: DataFrame) -> DataFrame:
        """Return each ``row`` with its ``removed`` line numbers and cleaned ``text``. Only this join shuffles text."""
        pages = map_batches(docs.select(doc_key(), "text"), self._paged, _PAGE_SCHEMA)
        removals = materialize_and_clean_up(
            docs.sparkSession, "removals", lambda: self._removals(pages)
        )
        joined = lookup_by(
            docs.select(doc_key(), row_struct()), removals, ["doc"], "left"
        )
        cleaned_text = F.array_join(
            F.filter(
                F.split("row.text", "\n"), lambda _, i: F.isnull(F.get("goes", i))
            ),
            "\n",
        )
        text = F.when(F.isnull("goes"), F.col("row.text")).otherwise(cleaned_text)
        return joined.select(
            "row",
            text.alias("text"),
            F.coalesce(F.array_compact("goes"), F.array()).alias("removed"),
        )

    def _removals(self, pages: DataFrame) -> DataFrame:
        """Return the line numbers to remove (``goes``) for each ``doc`` that shares a run with an earlier one."""
        pages = materialize(pages.dropDuplicates(["page"]), "pages")
        pairs = materialize(self._pairs(pages), "pairs")
        partner_pages = pages.selectExpr("page AS partner", "hashes AS theirs")
        pairs = lookup_by(
            pairs, partner_pages, ["partner"], skewed_like=pairs.filter("is_frequent")
        )
        min_chars = self.min_block_chars

        def align(*columns):
            blocks = [
                find_common_blocks(*(value.as_py() for value in row), min_chars)
                for row in zip(*columns)
            ]
            return pa.array(blocks, pa.list_(pa.list_(pa.int32())))

        blocks = F.explode(
            F.arrow_udf(align, "array<array<int>>")(
                "hashes", "sizes", "theirs", "shared"
            )
        )
        aligned = pairs.join(pages, "page").select(
            "page.doc", "offset", blocks.alias("block")
        )
        doc_line_range = F.transform(
            "block", lambda line: (line + F.col("offset")).cast("int")
        )
        blocks_by_doc = aligned.groupBy("doc").agg(
            F.collect_set(doc_line_range).alias("blocks")
        )
        return blocks_by_doc.select(
            "doc", F.arrow_udf(_line_numbers, "array<int>")("blocks").alias("goes")
        )

    def _pairs(self, pages: DataFrame) -> DataFrame:
        """Pair each ``page`` with the ``partner`` pages where its runs first occur, listing the ``shared`` positions."""
        runs = pages.select("page", F.inline("runs"))
        doc_runs = runs.groupBy("run", "page.doc").agg(
            F.min(F.struct("page", "start")).alias("first")
        )
        run_stats = doc_runs.groupBy("run").agg(
            F.min("first").alias("first"), F.count("*").alias("n_holders")
        )
        shared_runs = lookup(
            runs, materialize(run_stats.filter("n_holders > 1"), "shared"), "run"
        )
        return (
            shared_runs.filter("page.doc <> first.page.doc")
            .groupBy("page", F.col("first.page").alias("partner"))
            .agg(
                F.collect_list(F.array("start", "stop", "first.start")).alias("shared"),
                (F.max("n_holders") > self.max_rare_holders).alias("is_frequent"),
            )
        )

    def _paged(self, batches: Batches) -> Batches:
        for batch in batches:
            for rows, texts in text_slices(batch["text"]):
                yield _build_pages(batch["doc"][rows], texts, self.min_block_chars)


def _line_numbers(column):
    """Expand each set of blocks into an array whose element ``i`` is ``i`` if a block covers that line, else null."""
    results = []
    for blocks in column.to_pylist():
        results.append(line_numbers := [])
        for start, stop in sorted(blocks):
            line_numbers += [None] * (start - len(line_numbers))
            line_numbers += range(len(line_numbers), stop)
    return pa.array(results, pa.list_(pa.int32()))


def _build_pages(keys: pa.Array, texts: pa.Array, min_chars: int) -> pa.RecordBatch:
    """Split texts into pages of the lines their runs cover, starting at ``offset``. Texts without runs are skipped."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    n_lines = lines_by_text.value_lengths().to_numpy()
    text_of_line = np.arange(len(texts)).repeat(n_lines)
    text_starts = np.cumsum(n_lines) - n_lines
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lines.cast(pa.binary()).to_pylist()), np.uint64
    )
    sizes = (
        pc.if_else(pc.ascii_is_space(lines), 0, pc.utf8_length(lines))
        .to_numpy()
        .astype(np.int32)
    )
    starts, stops = _shortest_runs(sizes, text_of_line, min_chars)

    text_of_run = text_of_line[starts]
    n_nonblank_before = np.append(0, np.cumsum(sizes > 0))
    page_numbers = (
        n_nonblank_before[starts] - n_nonblank_before[text_starts[text_of_run]]
    ) // PAGE_LINES
    first_runs = np.flatnonzero(np.diff(text_of_run << 32 | page_numbers, prepend=-1))
    n_runs = np.diff(first_runs, append=len(starts))
    lengths = np.maximum.reduceat(stops, first_runs) - starts[first_runs]
    line_idx = np.repeat(
        starts[first_runs] - np.cumsum(lengths) + lengths, lengths
    ) + np.arange(lengths.sum())
    start, stop = (
        (bounds - starts[first_runs].repeat(n_runs)).astype(np.int32)
        for bounds in (starts, stops)
    )
    runs = to_struct_array(
        run=rolling_hashes(hashes, starts, stops).view(np.int64), start=start, stop=stop
    )
    return pa.record_batch(
        {
            "page": to_struct_array(
                doc=keys.take(text_of_run[first_runs]), number=page_numbers[first_runs]
            ),
            "offset": starts[first_runs] - text_starts[text_of_run[first_runs]],
            "hashes": to_list_array(hashes.view(np.int64)[line_idx], lengths),
            "sizes": to_list_array(sizes[line_idx], lengths),
            "runs": to_list_array(runs, n_runs),
        }
    )


def _shortest_runs(
    sizes: np.ndarray, text_of_line: np.ndarray, min_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted starts and stops of the shortest runs of at least ``min_chars`` starting or ending at each line."""
    line_idx = np.arange(len(sizes))
    char_offsets = np.append(0, np.cumsum(sizes, dtype=np.int64))
    starts = np.append(
        line_idx,
        char_offsets.searchsorted(char_offsets[1:] - max(1, min_chars), "right") - 1,
    )
    stops = np.append(
        char_offsets.searchsorted(char_offsets[:-1] + max(1, min_chars)), line_idx + 1
    )
    text_of_line = np.append(text_of_line, -1)
    in_one_text = text_of_line[starts] == text_of_line[stops - 1]
    return np.divmod(np.unique(starts[in_one_text] << 32 | stops[in_one_text]), 1 << 32)

"""Exact substring deduplication: remove word sequences that occur earlier in the corpus (after Lee et al., 2022).

Most word windows are unique, and grouping all of them would shuffle many times the corpus size. The first pass
therefore only counts window hashes in a count-min sketch, at about three bytes per window. The sketch never
underestimates, so a window with a count of one is unique. The second pass extracts the remaining candidate windows as
passages, and only these are grouped exactly. Passages are first deduplicated by text, so a group of copies costs the
same as one, and the windows of the distinct passages are grouped by the SHA-256 of their words.

Both aggregations only need the earliest position, which Spark combines map-side. Every candidate window other than a
first occurrence is a duplicate, so windows are never a join key, and even a passage that appears in a third of all
texts does not become a hot key.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.batches import (
    Batches,
    limit_arrow_batch_size,
    to_list_array,
    map_batches,
    to_struct_array,
    text_slices,
)
from tastegraph.llm.count_min import PACK_SCHEMA, CountMin
from tastegraph.llm.documents import doc_id, doc_key, text_or_empty, row_struct
from tastegraph.llm.word_spans import WordSpans
from tastegraph.plans.ranking import with_running_total
from tastegraph.plans.scratch import materialize_and_clean_up, materialize
from tastegraph.plans.skew import estimated_bytes, lookup_by

# Bytes of text per partial sketch, and per sub-batch (sized so that its working arrays fit in the CPU cache).
SLICE_BYTES, WORKING_BYTES = 8 << 20, 1 << 17
# Maximum windows per passage, so that a very long duplicate is split across tasks.
PASSAGE_WINDOWS = 4_096
# Bytes of stored passages per window-grouping task. The windows take about 30 times as much space.
DIGEST_BYTES = 1 << 20

_DOC_FIELD = "doc struct<id: long, digest: long>"
_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_CLEANED_SCHEMA = f"n_words long, n_removed long, removed_spans {_SPANS_TYPE}, kept_words string, text string"


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every sequence of ``window`` words that also occurs earlier, based on the original input texts.

    Words are split on ASCII whitespace and compared without normalization. An occurrence is earlier if it has a smaller
    id, or starts earlier in the same text. Null ids sort last, and ties on id are broken by a hash of the text. Rows
    with the same id and text count as one document and get the same result. Null and empty texts have no words, and
    texts shorter than a window are unchanged. Even a very long text is loaded in full by one task, but its windows are
    grouped across the cluster.

    The sketch has ``depth`` rows, each with ``counters_per_byte`` counters per byte of text. A smaller sketch sends
    more false positives to the exact pass, but never changes the result.
    """

    window: int = 20
    depth: int = 2
    counters_per_byte: float = 4.0

    def __post_init__(self) -> None:
        if min(self.window, self.depth, self.counters_per_byte) <= 0:
            raise ValueError(
                f"The window and the size of the sketch must be positive, unlike in {self}"
            )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_removed`` and ``removed_spans`` (zero-based word offsets) for each row.

        ``kept_words`` joins the remaining words with single spaces, while ``text`` preserves their original whitespace.
        """
        return self._cleaned(docs.select(doc_id(), "text")).select(
            "row.doc_id", "cleaned.*"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate spans from ``docs``, dropping documents that lose all their words. Null texts stay null."""
        rows = self._cleaned(docs).filter(
            "cleaned.n_removed = 0 OR cleaned.n_removed < cleaned.n_words"
        )
        text = F.when(F.col("row.text").isNotNull(), F.col("cleaned.text"))
        return rows.select(F.col("row").withField("text", text).alias("row")).select(
            "row.*"
        )

    def suspects(self, docs: DataFrame) -> DataFrame:
        """Return ``doc``, ``start``, ``n_windows`` and ``words`` for each run of windows with sketch counts above 1."""
        texts = docs.select(doc_key(), text_or_empty().alias("text"))
        # Materialize the slices so that both passes read the same ones, even after an executor failure.
        texts = materialize(
            map_batches(
                texts, _with_slices, f"{_DOC_FIELD}, text string, size int, node long"
            ),
            "slices",
        )
        n_bytes, n_slices = texts.agg(F.sum("size"), F.count_distinct("node")).first()
        sketch = CountMin(
            max(1, round((n_bytes or 0) * self.counters_per_byte)), self.depth, n_slices
        )

        def build_sketches(batches: Batches) -> Batches:
            for node, slice_batches in _group_by_slice(batches):
                hashes = [
                    words.window_hashes(self.window)
                    for _, words in _iter_word_spans(slice_batches)
                ]
                yield from sketch.fill(node, hashes).to_batches()

        def extract_passages(rows, merged):
            may_repeat = sketch.prefilter(merged)
            return pa.concat_tables(
                _merge_candidate_windows(
                    keys,
                    words,
                    may_repeat(words.window_hashes(self.window)),
                    self.window,
                )
                for keys, words in _iter_word_spans(rows.to_batches())
            )

        merged = materialize_and_clean_up(
            docs.sparkSession,
            "sketch",
            lambda: sketch.merge(map_batches(texts, build_sketches, PACK_SCHEMA)),
        )
        cogrouped = texts.groupBy("node").cogroup(merged.groupBy("node"))
        return cogrouped.applyInArrow(
            extract_passages, f"{_DOC_FIELD}, start int, n_windows int, words string"
        )

    def _cleaned(self, docs: DataFrame) -> DataFrame:
        spark = docs.sparkSession
        limit_arrow_batch_size(spark)
        spans = materialize_and_clean_up(
            spark,
            "spans",
            lambda: self._spans(
                materialize_and_clean_up(spark, "suspects", lambda: self.suspects(docs))
            ),
        )
        rows = lookup_by(docs.select(doc_key(), row_struct()), spans, ["doc"], "left")
        return rows.select(
            "row",
            F.arrow_udf(_remove_spans, _CLEANED_SCHEMA)("row.text", "spans").alias(
                "cleaned"
            ),
        )

    def _spans(self, passages: DataFrame) -> DataFrame:
        """Return each ``doc`` that contains duplicates, with the word ``spans`` they cover. Spans may overlap."""
        earliest = passages.groupBy("words").agg(
            F.min(F.struct("doc", "start")).alias("place")
        )
        earliest = materialize_and_clean_up(
            passages.sparkSession, "passages", lambda: self._numbered(earliest)
        )
        repartitioned = earliest.select("number", "words").repartition(
            1 + estimated_bytes(earliest) // DIGEST_BYTES, "number"
        )
        windows = map_batches(repartitioned, self._digests, "digest binary, at long")
        first_seen = windows.groupBy("digest").agg(F.min("at").alias("at"))
        first_seen = first_seen.groupBy(
            F.expr(f"at div {PASSAGE_WINDOWS}").alias("number")
        ).agg(
            F.sort_array(
                F.collect_list((F.col("at") % PASSAGE_WINDOWS).cast("int"))
            ).alias("firsts")
        )
        first_seen = first_seen.join(earliest.select("number", "place.*"), "number")

        def build_gap_span(left, right):
            start = F.col("start")
            span = F.struct(
                (start + left + 1).alias("start"),
                (start + right - 1 + self.window).alias("stop"),
            )
            return F.when(right > left + 1, span)

        first_offsets = F.coalesce("firsts", F.array())
        duplicates = F.zip_with(
            F.array_prepend(first_offsets, -1),
            F.array_append(first_offsets, F.col("n_windows")),
            build_gap_span,
        )
        joined = (
            passages.select("doc", "start", "n_windows")
            .distinct()
            .join(first_seen, ["doc", "start"], "left")
        )
        spans = joined.select(
            "doc", F.explode(F.array_compact(duplicates)).alias("span")
        )
        return spans.groupBy("doc").agg(F.collect_list("span").alias("spans"))

    def _digests(self, batches: Batches) -> Batches:
        """Yield the ``digest`` and global sort key ``at`` of each window in the passages."""
        for batch in batches:
            for rows, passages in text_slices(batch["words"], WORKING_BYTES):
                words = WordSpans(passages)
                starts, data = words.windows(self.window), words.data.tobytes()
                bounds = zip(
                    words.starts[starts].tolist(),
                    words.stops[starts + self.window - 1].tolist(),
                    strict=True,
                )
                digests = pa.array(
                    [
                        hashlib.sha256(data[start:stop]).digest()
                        for start, stop in bounds
                    ],
                    pa.binary(),
                )
                sort_keys = batch["number"][rows].to_numpy()[
                    words.owners[starts]
                ] * PASSAGE_WINDOWS + words.places(starts)
                yield pa.record_batch({"digest": digests, "at": sort_keys})

    @staticmethod
    def _numbered(passages: DataFrame) -> DataFrame:
        return with_running_total(
            materialize(passages, "distinct"), ["place"], F.lit(1), "number"
        )


def _with_slices(batches: Batches) -> Batches:
    """Add each text's ``size`` in bytes and its slice id, ``node``."""
    partition_id = TaskContext.get().partitionId()
    offset = 0
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).cast(pa.int32())
        # Add a fixed per-row overhead so that large numbers of empty texts don't all end up in one slice.
        ends = offset + np.cumsum(sizes.to_numpy() + 32, dtype=np.int64)
        offset = ends.max(initial=offset)
        yield batch.append_column("size", sizes).append_column(
            "node", partition_id << 32 | ends // SLICE_BYTES
        )


def _group_by_slice(batches: Batches) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by ``node``."""

    def iter_runs() -> Batches:
        for batch in batches:
            boundaries = [
                *np.flatnonzero(np.diff(batch["node"].to_numpy(), prepend=-1)).tolist(),
                len(batch),
            ]
            yield from (
                batch[start:stop] for start, stop in itertools.pairwise(boundaries)
            )

    return itertools.groupby(iter_runs(), key=lambda run: run["node"][0].as_py())


def _iter_word_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, WordSpans]]:
    """Yield the document keys and word spans of each sub-batch of texts."""
    for batch in batches:
        for rows, texts in text_slices(batch["text"], WORKING_BYTES):
            yield batch["doc"][rows], WordSpans(texts)


def _merge_candidate_windows(
    keys: pa.Array, words: WordSpans, candidates: np.ndarray, length: int
) -> pa.Table:
    """Merge consecutive candidate windows into passages."""
    starts = words.windows(length)[candidates]
    text_indices = words.owners[starts]
    word_offsets = words.places(starts)
    run_starts = np.flatnonzero(
        (np.diff(starts, prepend=-2) > 1) | (word_offsets % PASSAGE_WINDOWS == 0)
    )
    n_windows = np.diff(run_starts, append=len(starts))
    n_words = n_windows + length - 1
    word_indices = np.repeat(
        starts[run_starts] - np.cumsum(n_words) + n_words, n_words
    ) + np.arange(n_words.sum())
    return pa.table(
        {
            "doc": keys.take(text_indices[run_starts]),
            "start": word_offsets[run_starts].astype(np.int32),
            "n_windows": n_windows.astype(np.int32),
            "words": pc.binary_join(
                to_list_array(words.take(word_indices), n_words), " "
            ),
        }
    )


def _remove_spans(texts, spans):
    return pa.concat_arrays(
        [
            _remove_spans_from_slice(chunk, spans[rows])
            for rows, chunk in text_slices(texts, WORKING_BYTES)
        ]
    )


def _remove_spans_from_slice(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = WordSpans(texts)
    flat_spans = spans.flatten()
    offsets = np.repeat(words.before, spans.value_lengths().fill_null(0).to_numpy())
    start_counts, stop_counts = (
        np.bincount(
            offsets + flat_spans.field(bound).to_numpy(),
            minlength=len(words.owners) + 1,
        )
        for bound in ("start", "stop")
    )
    is_removed = np.cumsum(start_counts - stop_counts)[:-1] > 0
    n_removed = np.bincount(words.owners[is_removed], minlength=len(texts))

    removed = np.flatnonzero(is_removed)
    run_starts = np.flatnonzero(
        np.diff(removed + words.owners[removed], prepend=-2) > 1
    )
    text_indices = words.owners[removed[run_starts]]
    starts = words.places(removed[run_starts]).astype(np.int32)
    merged = to_struct_array(
        start=starts,
        stop=starts + np.diff(run_starts, append=len(removed)).astype(np.int32),
    )
    return to_struct_array(
        n_words=words.counts,
        n_removed=n_removed,
        removed_spans=to_list_array(
            merged, np.bincount(text_indices, minlength=len(texts))
        ),
        kept_words=pc.binary_join(
            to_list_array(
                words.take(np.flatnonzero(~is_removed)), words.counts - n_removed
            ),
            " ",
        ),
        text=words.without(removed),
    )

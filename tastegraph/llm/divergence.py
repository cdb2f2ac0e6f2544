"""Audit term distribution divergence between sources in the same language.

A group is a (language, source) pair. Each term has a smoothed probability ``p`` per group, scaled by 10^9 to an
integer. The chi-square divergence of two groups is the sum of ``floor((p - q)^2 / q)`` over the vocabulary. Within a
group, a term's probability depends only on its count (its *level*), so the sum only needs the contingency table of
the two groups: the number of terms for each pair of levels. That table is much smaller than the vocabulary, and each
cell is evaluated once.

One matrix product yields the contingency tables of all pairs: ``X.T @ X``, where ``X`` one-hot encodes the terms by
group and level. Spark partitions ``X`` into blocks of terms and panels of groups, each task multiplies two panels of
one block, and the partial results are summed across blocks. All arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegraph.llm.batches import (
    OUTPUT_ROWS,
    Batches,
    WordBatch,
    factorize_values,
    map_batches,
    text_slices,
    factorize_rows,
)
from tastegraph.llm.documents import text_or_empty
from tastegraph.plans.ranking import top_per_group
from tastegraph.plans.scratch import materialize_and_clean_up, materialize
from tastegraph.plans.skew import lookup_by

GROUP = ["lang", "source"]
SHARE_UNITS = 1_000_000_000
# Each task receives about BLOCK_TERMS terms, with their counts for two panels of PANEL_GROUPS groups.
BLOCK_TERMS, PANEL_GROUPS = 16_384, 32
# Maximum one-hot columns and terms per matrix operand. Sums stay below 2^24, so they are exact in float32.
PRODUCT_COLUMNS, PRODUCT_TERMS = 512, 4_096
SLICE_BYTES = 8 << 20
RANKING_SHARES = 8

# A term is a sequence of a-z and non-ASCII characters. All other bytes map to a space.
_TERM_BYTES = bytes(
    byte if byte > 127 or chr(byte).islower() else ord(" ") for byte in range(256)
)
_INTEGER_TYPES = ("LONG", "DECIMAL(19)")
_CELL_KEYS = ["number", "other_number", "level", "other_level"]


@dataclass(frozen=True)
class SourceAudit:
    """Per-group statistics (``groups``) and vocabulary term ``counts`` for a corpus.

    A null text, language or source is treated as an empty string, and rows are not deduplicated. Groups with no
    terms are still compared. Each text is processed in full by the task that reads it, regardless of length. Other
    columns are ignored, and empty input produces empty results.
    """

    groups: DataFrame
    counts: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, min_documents: int = 3) -> SourceAudit:
        """Count the ASCII-lowercased terms that occur in at least ``min_documents`` documents of their language."""
        docs = docs.select(
            *(text_or_empty(name).alias(name) for name in (*GROUP, "text"))
        )
        counts = materialize_and_clean_up(
            docs.sparkSession,
            "term-counts",
            lambda: _count_vocabulary_terms(docs, min_documents),
        )
        return cls(materialize(_summarize_groups(docs, counts), "groups"), counts)

    def joint_tables(self) -> DataFrame:
        """Return contingency tables: ``n_terms`` per ``lang``, group pair, ``level`` and ``other_level``.

        Each pair appears once, with the lower group number first. Terms absent from both groups are omitted; their
        count is the vocabulary size minus the table total.
        """
        panel = F.expr(f"int(number div {PANEL_GROUPS})")
        other_panel = F.col("partner")
        entries = self._with_groups().select(
            "lang",
            "n_groups",
            F.pmod(F.xxhash64("term"), F.ceil(F.col("n_terms") / BLOCK_TERMS)).alias(
                "block"
            ),
            F.explode(
                F.sequence(F.lit(0), F.expr(f"int((n_groups - 1) div {PANEL_GROUPS})"))
            ).alias("partner"),
            "term",
            "number",
            "n",
        )
        tiles = entries.withColumns(
            {
                "first": F.least(panel, other_panel),
                "second": F.greatest(panel, other_panel),
            }
        )
        cells = tiles.groupBy("lang", "block", "first", "second").applyInArrow(
            _multiply_panels,
            "lang string, number long, other_number long, level long, other_level long, n_terms long",
        )
        return cells.groupBy("lang", *_CELL_KEYS).agg(F.sum("n_terms").alias("n_terms"))

    def pairs(self) -> DataFrame:
        """Return the divergence ``value`` and descending ``rank`` per group and ``other`` source in its language."""
        left_groups = self.groups.select(
            *GROUP, "number", "n_groups", "n_terms", "mass"
        )
        right_groups = self.groups.selectExpr(
            "lang", "number AS other_number", "source AS other", "mass AS other_mass"
        )
        # Each pair starts from a baseline where all term counts are zero, so each cell only adds its delta.
        baseline_pairs = left_groups.select(
            "lang",
            "number",
            F.expr("explode(sequence(0, n_groups - 1))").alias("other_number"),
        )
        symmetric_keys = F.stack(
            F.lit(2), *_CELL_KEYS, "other_number", "number", "other_level", "level"
        ).alias(*_CELL_KEYS)
        cells = materialize(self.joint_tables(), "joint-tables").select(
            "lang", symmetric_keys, F.col("n_terms").alias("n")
        )
        cells = cells.unionByName(
            baseline_pairs.filter("number <> other_number"), allowMissingColumns=True
        )
        cells = lookup_by(cells, left_groups, ["lang", "number"])
        cells = lookup_by(cells, right_groups, ["lang", "other_number"])

        baseline = _chi_square_term(
            _scaled_share("0", "mass"), _scaled_share("0", "other_mass")
        )
        delta = (
            _chi_square_term(
                _scaled_share("level", "mass"),
                _scaled_share("other_level", "other_mass"),
            )
            - baseline
        )
        contribution = F.coalesce(
            F.col("n").cast("decimal(19)") * delta,
            F.col("n_terms").cast("decimal(19)") * baseline,
        )
        divergences = cells.groupBy(*GROUP, "other").agg(
            F.sum(contribution).cast("long").alias("value")
        )
        return divergences.withColumn(
            "rank",
            F.rank().over(Window.partitionBy(GROUP).orderBy(F.desc("value"), "other")),
        )

    def overused_terms(self, n: int = 200) -> DataFrame:
        """Return each group's ``n`` most overrepresented terms relative to its language, with ``value`` and ``rank``."""
        group_prob = _scaled_share("n", "mass")
        lang_prob = _scaled_share("lang_n", "lang_mass")
        overused = self._with_groups().filter(group_prob > lang_prob)
        ranked = overused.select(
            *GROUP, "term", _chi_square_term(group_prob, lang_prob).alias("value")
        )
        # Every task emits n candidates for a large group, so rank on a salted key first to limit skew.
        for n_salts in (RANKING_SHARES, 1):
            salted_key = F.struct(*GROUP, F.pmod(F.xxhash64("term"), F.lit(n_salts)))
            ranked = top_per_group(
                ranked.withColumn("share", salted_key),
                "share",
                [F.desc("value"), F.asc("term")],
                n,
            )
        return ranked.drop("share")

    def report(self, n_terms: int = 200) -> DataFrame:
        """Union both rankings, labelled by ``part`` ("pair" or "term"). Ties are broken by ``item`` in UTF-8 order."""
        pairs = self.pairs().selectExpr(
            *GROUP, "'pair' AS part", "other AS item", "value", "rank"
        )
        return pairs.union(
            self.overused_terms(n_terms).selectExpr(
                *GROUP, "'term'", "term", "value", "rank"
            )
        )

    def _with_groups(self) -> DataFrame:
        return lookup_by(self.counts, self.groups, GROUP)


def _scaled_share(count_expr: str, total_expr: str) -> Column:
    """Return the scaled, smoothed probability. Decimals are slow, so use them only where a long would overflow."""
    long_expr, decimal_expr = (
        f"1 + CAST({count_expr} + 1 AS {sql_type}) * {SHARE_UNITS} div greatest({total_expr}, 1)"
        for sql_type in _INTEGER_TYPES
    )
    return F.expr(
        f"if({count_expr} < {2**63 // SHARE_UNITS}, {long_expr}, {decimal_expr})"
    )


def _chi_square_term(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _count_vocabulary_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Count each vocabulary ``term`` per group (``n``) and per language (``lang_n``)."""
    partial_counts = map_batches(
        docs,
        _count_terms,
        "lang string, source string, term string, n long, n_docs long",
    )
    # Counts are pre-aggregated per slice. Partitioning by language and term lets both aggregations share a shuffle.
    counts = (
        partial_counts.repartition("lang", "term")
        .groupBy(*GROUP, "term")
        .agg(F.sum("n").alias("n"), F.sum("n_docs"))
    )
    term_window = Window.partitionBy("term", "lang")
    counts = counts.withColumns(
        {
            "lang_n": F.sum("n").over(term_window),
            "n_docs": F.sum("sum(n_docs)").over(term_window),
        }
    )
    return counts.filter(F.col("n_docs") >= min_documents).select(
        *GROUP, "term", "n", "lang_n"
    )


def _summarize_groups(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each group's index within its language (``number``) and add-one smoothed total count (``mass``)."""
    totals = counts.select(*GROUP, "n").unionByName(
        docs.select(*GROUP, F.lit(0).alias("n"))
    )
    totals = totals.groupBy(GROUP).agg(F.sum("n").alias("n"))
    vocab_sizes = counts.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"))
    # One partition per language is safe: the pairwise output becomes a bottleneck long before the groups do.
    lang_window = Window.partitionBy("lang")
    return (
        totals.join(vocab_sizes, "lang", "left")
        .fillna(0, "n_terms")
        .select(
            *GROUP,
            (F.row_number().over(lang_window.orderBy("source")) - 1)
            .cast("long")
            .alias("number"),
            F.count("*").over(lang_window).alias("n_groups"),
            "n_terms",
            (F.col("n") + F.col("n_terms")).alias("mass"),
            (F.sum("n").over(lang_window) + F.col("n_terms")).alias("lang_mass"),
        )
    )


def _count_terms(batches: Batches) -> Batches:
    """Yield term frequency and document frequency per group and term for each text slice."""
    for batch in batches:
        group_ids = factorize_rows(*(factorize_values(batch[name]) for name in GROUP))
        batch, group_ids = batch.take(np.argsort(group_ids, kind="stable")), np.sort(
            group_ids
        )
        for row_slice, texts in text_slices(batch["text"], SLICE_BYTES):
            terms = WordBatch.of(_letters_only(texts))
            encoded = terms.values.dictionary_encode()
            # Keys are sorted by (term, row), and therefore also by (term, group).
            keys, occurrences = np.unique_counts(
                encoded.indices.to_numpy().astype(np.int64) << 32 | terms.owners
            )
            term_ids, row_indices = keys >> 32, row_slice.start + (keys & 0xFFFFFFFF)
            starts = np.flatnonzero(
                np.diff(term_ids << 32 | group_ids[row_indices], prepend=-1)
            )
            term_counts = {
                **{name: batch[name].take(row_indices[starts]) for name in GROUP},
                "term": encoded.dictionary.take(term_ids[starts]),
                "n": np.add.reduceat(occurrences, starts),
                "n_docs": np.diff(starts, append=len(keys)),
            }
            yield from pa.table(term_counts).to_batches(OUTPUT_ROWS)


def _letters_only(texts: pa.Array) -> pa.Array:
    lowered = pc.ascii_lower(texts)
    _, offsets, data = lowered.buffers()
    cleaned = pa.py_buffer(bytes(data).translate(_TERM_BYTES))
    return pa.Array.from_buffers(
        pa.string(), len(lowered), [None, offsets, cleaned], offset=lowered.offset
    )


def _multiply_panels(tile: pa.Table) -> pa.Table:
    """Compute partial contingency tables between the groups of two panels for one block of terms."""
    left_panel, right_panel, n_groups = (
        tile[name][0].as_py() for name in ("first", "second", "n_groups")
    )
    term_ids = factorize_values(tile["term"].combine_chunks())
    group_ids = tile["number"].to_numpy()
    counts = tile["n"].to_numpy()

    def build_level_matrix(panel: int) -> np.ndarray:
        levels = np.zeros(
            (term_ids.max() + 1, min(PANEL_GROUPS, n_groups - panel * PANEL_GROUPS)),
            np.int64,
        )
        in_panel = group_ids // PANEL_GROUPS == panel
        levels[term_ids[in_panel], group_ids[in_panel] % PANEL_GROUPS] = counts[
            in_panel
        ]
        return levels

    # Rare terms have few distinct levels, so sorting by frequency keeps most one-hot matrices tall and skinny.
    order = np.argsort(np.bincount(term_ids, counts))
    left_levels = build_level_matrix(left_panel)[order]
    cells = np.vstack(
        list(
            _one_hot_products(
                left_levels,
                (
                    None
                    if left_panel == right_panel
                    else build_level_matrix(right_panel)[order]
                ),
            )
        )
    )
    cells[:, :2] += [left_panel * PANEL_GROUPS, right_panel * PANEL_GROUPS]
    cells = cells[cells[:, 2] + cells[:, 3] > 0]
    aggregated = (
        pa.table(list(cells.T), [*_CELL_KEYS, "n"])
        .group_by(_CELL_KEYS, use_threads=False)
        .aggregate([("n", "sum")])
    )
    columns = [
        pa.repeat(tile["lang"][0], len(aggregated)),
        *aggregated.select([*_CELL_KEYS, "n_sum"]).columns,
    ]
    return pa.table(columns, ["lang", *_CELL_KEYS, "n_terms"])


def _one_hot_products(
    left_levels: np.ndarray, right_levels: np.ndarray | None
) -> Iterator[np.ndarray]:
    """Yield the non-zero one-hot product cells per chunk of terms: two groups, their levels and a count.

    If ``right_levels`` is None, multiply the panel by itself and yield only the cells above the diagonal.
    """
    start, chunk_size = 0, PRODUCT_TERMS
    while start < len(left_levels):
        chunk = slice(start, start + chunk_size)
        left_columns, left_labels = left_encoding = _indicator_columns(
            left_levels[chunk]
        )
        right_columns, right_labels = (
            left_encoding
            if right_levels is None
            else _indicator_columns(right_levels[chunk])
        )
        if (
            chunk_size > 1
            and max(len(left_labels), len(right_labels)) > PRODUCT_COLUMNS
        ):
            chunk_size = max(1, len(left_columns) // 2)
            continue
        joint_counts = _one_hot(left_columns).T @ _one_hot(right_columns)
        left_idx, right_idx = (
            (joint_counts > 0)
            & (right_levels is not None or left_labels[:, :1] < right_labels[:, 0])
        ).nonzero()
        cells = np.column_stack(
            [
                left_labels[left_idx],
                right_labels[right_idx],
                joint_counts[left_idx, right_idx].astype(np.int64),
            ]
        )
        yield cells[:, [0, 2, 1, 3, 4]]
        start += chunk_size


def _indicator_columns(levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the one-hot column index of each (term, group) and the (group, level) label of each column."""
    n_groups = levels.shape[1]
    keys, columns = np.unique_inverse(levels * n_groups + np.arange(n_groups))
    return columns, np.column_stack([keys % n_groups, keys // n_groups])


def _one_hot(columns: np.ndarray) -> np.ndarray:
    indicators = np.zeros((len(columns), columns.max() + 1), np.float32)
    np.put_along_axis(indicators, columns, 1, axis=1)
    return indicators

"""Compute the scored cells of a sparse matrix product: either all of them or the top n per row."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.numeric import to_billionths
from tastegraph.plans.parallel import run_concurrently
from tastegraph.plans.ranking import top_per_group
from tastegraph.plans.scratch import materialize
from tastegraph.plans.skew import HotKeys, lookup, reusable_lookup
from tastegraph.plans.sparse import kernel
from tastegraph.plans.sparse.hub import Hub, find_hub_vias
from tastegraph.plans.sparse.hub_cells import MAX_HUBS, top_cells_with_hubs
from tastegraph.plans.sparse.kernel import Correlation, Scorer
from tastegraph.plans.sparse.tiles import (
    Tiling,
    count_vias,
    gather_tiles,
    split_into_waves,
    plan_tiles,
)
from tastegraph.plans.sparse.vectors import to_entries

_LISTS_SCHEMA = "id long, cols array<long>, scores array<double>"
# Merge in two stages when a row can have more partial lists than this.
MERGE_FAN_IN = 1_024


def all_cells(rows: DataFrame, cols: DataFrame, scorer: Scorer) -> DataFrame:
    """Return every non-excluded cell as ``row_id``, ``col_id``, ``score`` and the scorer's sums."""
    row_vias, col_vias = _count_operand_vias(rows, cols)
    tiling = plan_tiles(rows, cols, row_vias, col_vias)
    multiply = functools.partial(kernel.all_cells, scorer=scorer)
    cells = _apply_per_tile(
        tiling,
        gather_tiles(tiling, rows, cols, row_vias, col_vias),
        multiply,
        _cells_schema(scorer),
    )
    if tiling.oversized is None:
        return cells
    return cells.unionByName(
        _compute_cells_by_join(tiling, rows, cols, row_vias, col_vias, scorer)
    )


def best_cells(
    rows: DataFrame, cols: DataFrame, scorer: Scorer, n: int, fill: Sequence[int] = ()
) -> DataFrame:
    """Compute the exact top ``n`` cells per row by score in billionths, breaking ties by the lower column id.

    Returns ``id``, ``cols`` and ``scores``, best first, for every row, even if its list is empty. Where
    ``filled`` is true, ``fill`` columns for which the row has no cell were included as candidates with score 0.
    It is false for rows that were too large for a tile or whose entries were split across tiles.
    """
    if n < 1:
        raise ValueError(f"A list needs room for at least one entry, not {n}")
    row_vias, col_vias = _count_operand_vias(rows, cols)
    hubs = find_hub_vias(row_vias, col_vias, n, MAX_HUBS)
    if len(hubs) > 1 and isinstance(scorer, Correlation):

        def multiply(
            rows_df: DataFrame, cols_df: DataFrame, hub_scorer: Scorer
        ) -> DataFrame:
            return _tiled_lists(
                rows_df,
                cols_df,
                *_count_operand_vias(rows_df, cols_df),
                hub_scorer,
                n,
                fill,
            )

        return top_cells_with_hubs(rows, cols, hubs, scorer, n, multiply)

    def compute_top_lists(rows_df: DataFrame, hub: Hub | None) -> DataFrame:
        return _tiled_lists(rows_df, cols, row_vias, col_vias, scorer, n, fill, hub)

    hub = Hub.find(cols, row_vias, col_vias, scorer, n)
    if hub is None:
        return compute_top_lists(rows, None)
    lists = materialize(compute_top_lists(rows, hub), "lists-past-hub")
    unresolved = materialize(hub.rows_in_doubt(rows, lists, n), "rows-in-doubt")
    if unresolved.isEmpty():
        return lists
    recomputed = compute_top_lists(
        reusable_lookup(rows, unresolved, "id", "left_semi"), None
    )
    return lists.join(unresolved, "id", "left_anti").unionByName(recomputed)


def _tiled_lists(
    rows: DataFrame,
    cols: DataFrame,
    row_vias: HotKeys,
    col_vias: HotKeys,
    scorer: Scorer,
    n: int,
    fill: Sequence[int],
    hub: Hub | None = None,
) -> DataFrame:
    operands = *(hub.shorten(rows, cols) if hub else (rows, cols)), row_vias, col_vias
    tiling = plan_tiles(*operands)
    tile_fill = np.array(() if tiling.by_columns else fill, np.int64)
    n_stripes = max(tiling.n_stripes, tiling.n_turns)
    multiply = functools.partial(
        kernel.best_cells, scorer=scorer, n=n, fill=tile_fill, n_stripes=n_stripes
    )
    waves = split_into_waves(tiling, *operands)

    def run_wave(wave: Tiling) -> DataFrame:
        wave_lists = _apply_per_tile(
            wave, gather_tiles(wave, *operands), multiply, _LISTS_SCHEMA
        )
        if len(waves) == 1:
            return wave_lists
        max_parts = wave.n_blocks if wave.by_columns else n_stripes
        return materialize(
            (
                _merge_partial_lists(wave_lists, n, max_parts)
                if max_parts > 1
                else wave_lists
            ),
            "wave",
        )

    lists = functools.reduce(DataFrame.unionByName, map(run_wave, waves))
    unfilled = rows.select("id").distinct() if tiling.by_columns else tiling.oversized
    parts = (
        None
        if unfilled is None
        else unfilled.withColumns({"cols": F.array(), "scores": F.array()})
    )
    if tiling.oversized is not None:
        cells = _compute_cells_by_join(tiling, rows, cols, row_vias, col_vias, scorer)
        parts = parts.unionByName(_as_partial_lists(cells, n))
    if tiling.by_columns:
        return _merge_partial_lists(
            lists.unionByName(parts), n, tiling.n_blocks
        ).withColumn("filled", F.lit(False))
    if n_stripes > 1:
        lists = _merge_partial_lists(lists, n, n_stripes)
    lists = lists.withColumn("filled", F.lit(True))
    return (
        lists
        if parts is None
        else lists.unionByName(
            _merge_partial_lists(parts, n, n).withColumn("filled", F.lit(False))
        )
    )


def _count_operand_vias(rows: DataFrame, cols: DataFrame) -> list[HotKeys]:
    return (
        2 * [count_vias(cols)]
        if rows is cols
        else run_concurrently(rows.sparkSession, count_vias, [rows, cols])
    )


def _apply_per_tile(
    tiling: Tiling,
    records: DataFrame,
    multiply: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    n_passes = tiling.n_turns
    split_into_passes = kernel.in_turns

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = (
            split_into_passes(batches, n_passes)
            if n_passes > 1
            else [pa.Table.from_batches(batches)]
        )
        return itertools.chain.from_iterable(map(multiply, tiles))

    return records.groupBy("tile").applyInArrow(process_tile, schema)


def _merge_partial_lists(partial_lists: DataFrame, n: int, max_parts: int) -> DataFrame:
    """Merge up to about ``max_parts`` partial lists per row into a single top-``n`` list."""
    entries = F.flatten(F.collect_list(F.arrays_zip("scores", "cols")))
    ranked = F.sort_array(
        F.transform(
            entries, lambda entry: F.struct(-entry.scores, entry.cols, entry.scores)
        )
    )
    top_n = (
        F.slice(ranked, 1, n)
        .cast("array<struct<order: double, cols: long, scores: double>>")
        .alias("best")
    )
    if max_parts > MERGE_FAN_IN:
        salt = F.pmod(F.xxhash64("cols"), F.lit(MERGE_FAN_IN))
        partial_lists = (
            partial_lists.groupBy("id", salt)
            .agg(top_n)
            .select("id", "best.cols", "best.scores")
        )
    return (
        partial_lists.groupBy("id").agg(top_n).select("id", "best.cols", "best.scores")
    )


def _compute_cells_by_join(
    tiling: Tiling,
    rows: DataFrame,
    cols: DataFrame,
    row_vias: HotKeys,
    col_vias: HotKeys,
    scorer: Scorer,
) -> DataFrame:
    """Compute cells for vectors too large for a tile, with a join and aggregation that spread each across all tasks."""

    def to_side_entries(vectors: DataFrame, side: str) -> DataFrame:
        entries = to_entries(vectors).withColumn("value", F.col("value").cast("double"))
        return entries.withColumnsRenamed(
            {name: f"{side}_{name}" for name in entries.columns if name != "via"}
        )

    if tiling.by_columns:
        pairs = row_vias.join(
            to_side_entries(rows, "row"),
            to_side_entries(lookup(cols, tiling.oversized, "id"), "col"),
        )
    else:
        pairs = col_vias.join(
            to_side_entries(cols, "col"),
            to_side_entries(lookup(rows, tiling.oversized, "id"), "row"),
        )
    group_keys = [
        name for name in pairs.columns if name not in ("via", "row_value", "col_value")
    ]
    sums = [
        F.sum(kernel.TERMS[name](F.col("row_value"), F.col("col_value"))).alias(name)
        for name in scorer.sums
    ]
    score_batches = functools.partial(kernel.score_cells, scorer=scorer)
    return (
        pairs.groupBy(*group_keys)
        .agg(*sums)
        .mapInArrow(score_batches, _cells_schema(scorer))
    )


def _as_partial_lists(cells: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` cells of each row as single-element partial lists."""
    score = to_billionths(F.col("score")).alias("score")
    cells = cells.filter(~F.isnan("score")).select(
        F.col("row_id").alias("id"), "col_id", score
    )
    top_cells = top_per_group(cells, "id", [F.desc("score"), F.asc("col_id")], n)
    return top_cells.select(
        "id", F.array("col_id").alias("cols"), F.array("score").alias("scores")
    )


def _cells_schema(scorer: Scorer) -> str:
    return ", ".join(
        [
            "row_id long, col_id long, score double",
            *(f"{name} double" for name in scorer.sums),
        ]
    )

"""Top-N maximum inner product search over dense vectors."""

from __future__ import annotations

import dataclasses
import functools
import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastegraph.plans.dense import kernel
from tastegraph.plans.scratch import (
    materialize_and_clean_up,
    materialize,
    scratch_folder,
    ensure_materialized,
    write_and_read,
)
from tastegraph.plans.skew import lookup
from tastegraph.sources.filesystem import HadoopPath
from tastegraph.sources.keyed import KeyedRows, RangePartitionedTable, open_keyed

# Approximate minimum number of vectors per cell. For large tables, cell size grows as the square root of the row count.
MIN_CELL_SIZE = 1_000
# Limits the data collected and sent to every task to 2^15 bounding boxes, with 32 sampled vectors for each.
MAX_DEPTH = 15
SAMPLES_PER_CELL = 32
# A cell with more queries than this is salted into several shards, each with its own replica of the cell.
QUERIES_PER_SHARE = 20_000
# Budget of factors and top-N entries per query group, e.g. 200,000 queries with five factors and top-10 lists.
VALUES_PER_QUERY_GROUP = 3_000_000
# The seen pairs for each query group and cell are bucketed into this many records.
SEEN_RECORDS = 8
BOXES_FILE = "_boxes.json"

_MEMBERS_SCHEMA = "id long, factors array<double>, cell int"
_LIST_SCHEMA = "candidate_ids array<long>, scores array<double>"
_RESULT_SCHEMA = "id long, candidate_id long, score double, rank int"


class VectorIndex:
    """An index of candidates (``id``, ``factors``) stored by cell in ``folder``, with a bounding box per cell.

    An empty index has no candidate table or bounding boxes.
    """

    def __init__(
        self,
        folder: str,
        members: KeyedRows | None = None,
        boxes: kernel.BoundingBoxes | None = None,
    ) -> None:
        self.folder = folder
        self._members = members
        self._boxes = boxes

    @classmethod
    def build(cls, candidates: DataFrame, unit_length: bool = False) -> VectorIndex:
        """Partition materialized candidates into k-d tree cells and write them to a scratch table.

        Set ``unit_length`` only if all candidates and queries are unit vectors; it enables tighter bounds.
        """
        n_candidates = candidates.count()
        folder = scratch_folder(candidates.sparkSession, "cells")
        if not n_candidates:
            return cls(folder)
        depth = tree_depth(n_candidates)
        tree = kernel.KDTree.grow(
            _sample_candidates(candidates, n_candidates, SAMPLES_PER_CELL << depth),
            depth,
            unit_length,
        )
        placed = candidates.select("id", "factors").mapInArrow(
            tree.place, f"{_MEMBERS_SCHEMA}, point array<double>"
        )
        placed = write_and_read(placed, folder)
        return cls(
            folder,
            KeyedRows(placed.drop("point"), "cell"),
            _compute_bounding_boxes(placed, tree, unit_length),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> VectorIndex:
        """Load a saved index without running a Spark job. Searches read only the files of the probed cells."""
        boxes = json.loads(HadoopPath(spark, f"{folder}/{BOXES_FILE}").read_text())
        if boxes is None:
            return cls(folder)
        arrays = {
            name: np.array(boxes[name]) for name in ("basis", "low", "mean", "high")
        }
        boxes = kernel.BoundingBoxes(
            unit_length=boxes["unit_length"],
            cells=np.array(boxes["cells"], np.int32),
            **arrays,
        )
        return cls(folder, open_keyed(spark, folder, _MEMBERS_SCHEMA, "cell"), boxes)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the candidates, sorted by cell, and the bounding boxes to a new folder."""
        if self._boxes:
            RangePartitionedTable.write(self._members.rows, folder, "cell")
        boxes = json.dumps(
            self._boxes and dataclasses.asdict(self._boxes), default=np.ndarray.tolist
        )
        HadoopPath(spark, f"{folder}/{BOXES_FILE}").publish(boxes)

    def search(
        self,
        queries: DataFrame,
        n: int,
        reach: float = 1.0,
        seen: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``id``, ``candidate_id``, ``score`` and ``rank`` for each query's top ``n`` candidates.

        With ``reach`` 1 the result is exact up to tie-breaking. Lower values shrink each cell's upper bound
        toward its mean, so fewer cells are searched. The (``id``, ``candidate_id``) pairs in ``seen`` are
        excluded. Intermediate data is deleted, leaving only the result on disk.
        """
        if n < 1:
            raise ValueError(f"A list needs room for at least one entry, not {n}")
        if not self._boxes:
            return queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)
        return materialize_and_clean_up(
            queries.sparkSession,
            "top-lists",
            lambda: self._ranked(queries, n, reach, seen),
        )

    def _ranked(
        self, queries: DataFrame, n: int, reach: float, seen: DataFrame | None
    ) -> DataFrame:
        if seen is not None:
            seen_with_cells = lookup(
                seen,
                self._members.rows.selectExpr("id AS candidate_id", "cell"),
                "candidate_id",
            )
            seen = materialize(seen_with_cells, "seen")
        queries = ensure_materialized(queries.select("id", "factors"), "queries")
        n_queries = queries.count()
        probes = queries.mapInArrow(
            functools.partial(kernel.first_probes, boxes=self._boxes), _MEMBERS_SCHEMA
        )
        top_lists = self._probe(
            probes, n, seen, may_crowd=n_queries > QUERIES_PER_SHARE
        )
        if len(self._boxes.cells) > 1 and n_queries:
            size = _choose_query_group_size(
                queries.sparkSession, n_queries, n + len(self._boxes.basis)
            )
            top_lists = self._widen(
                _assign_query_groups(materialize(top_lists, "first-cells"), size),
                n,
                reach,
                seen,
            )
        entries = top_lists.select(
            "id",
            F.posexplode(F.arrays_zip("candidate_ids", "scores")).alias(
                "place", "entry"
            ),
        )
        return entries.select("id", "entry.*", F.col("place") + 1).toDF(
            "id", "candidate_id", "score", "rank"
        )

    def _widen(
        self, top_lists: DataFrame, n: int, reach: float, seen: DataFrame | None
    ) -> DataFrame:
        """Refine the initial top-N lists with the remaining cells, most requested first to maximize pruning."""
        boxes = self._boxes
        further_cells = kernel.further_cells
        search_further = kernel.search_further

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return further_cells(batches, boxes, reach)

        def refine_top_lists(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return search_further(batches, boxes, n, reach)

        top_lists = top_lists.withColumn(
            "to_beat", F.coalesce(F.get("scores", n - 1), F.lit(-math.inf))
        )
        n_groups = top_lists.agg(F.max("team")).first()[0] + 1
        query_groups = (
            top_lists.select("team", "factors", "cell", "to_beat")
            .repartitionById(n_groups, "team")
            .groupBy("team")
        )
        routes = materialize(
            query_groups.applyInArrow(route_queries, "team int, cell int, demand long"),
            "routes",
        )

        is_saved = isinstance(self._members, RangePartitionedTable)
        members = (
            self._members.rows_around(routes.select("cell"))
            if is_saved
            else self._members.rows
        )
        cells = members.groupBy("cell").agg(
            F.sort_array(F.collect_list(F.struct("id", "factors"))).alias("members")
        )
        cells = cells.selectExpr(
            "cell", "members.id AS candidate_ids", "flatten(members.factors) AS factors"
        )
        dfs = [top_lists, cells.join(routes.hint("shuffle_hash"), "cell")]
        if seen is not None:
            seen = lookup(seen, top_lists.select("id", "team"), "id").join(
                routes, ["team", "cell"]
            )
            bucket = F.pmod(F.xxhash64("id"), F.lit(SEEN_RECORDS)).alias("record")
            pairs = F.collect_list(F.struct("id", "candidate_id")).alias("pairs")
            columns = [
                "record AS id",
                "pairs.id AS seen_by",
                "pairs.candidate_id AS candidate_ids",
            ]
            dfs.append(
                seen.groupBy(*routes.columns, bucket)
                .agg(pairs)
                .selectExpr(*routes.columns, *columns)
            )
        dfs = map(_fill_null_arrays, dfs)
        records = functools.reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )
        order = ["team", F.desc_nulls_first("demand"), "cell", F.asc_nulls_last("id")]
        query_groups = (
            records.repartitionById(n_groups, "team")
            .sortWithinPartitions(*order)
            .groupBy("team")
        )
        return query_groups.applyInArrow(refine_top_lists, f"id long, {_LIST_SCHEMA}")

    def _probe(
        self, probes: DataFrame, n: int, seen: DataFrame | None, may_crowd: bool
    ) -> DataFrame:
        is_saved = isinstance(self._members, RangePartitionedTable)
        group_keys = ["cell"]
        if may_crowd or is_saved or seen is not None:
            probes = materialize(probes, "probes")
        probe_keys = probes.select("id", "cell")
        members = (
            self._members.rows_around(probe_keys.select("cell"))
            if is_saved
            else self._members.rows
        )
        if seen is not None:
            seen = seen.join(probe_keys, probe_keys.columns, "left_semi").groupBy(
                probe_keys.columns
            )
            probes = probes.join(
                seen.agg(F.collect_list("candidate_id").alias("seen")),
                probe_keys.columns,
                "left",
            )
        if may_crowd:
            # Safe to broadcast: one row per cell, so at most 2^MAX_DEPTH rows.
            n_shards = F.ceil(F.count("*") / QUERIES_PER_SHARE).alias("n_shares")
            shard_counts = F.broadcast(probe_keys.groupBy("cell").agg(n_shards))
            probes = probes.join(shard_counts, "cell").withColumn(
                "share", F.pmod(F.xxhash64("id"), "n_shares")
            )
            members = members.join(shard_counts, "cell").withColumn(
                "share", F.expr("explode(sequence(0, n_shares - 1))")
            )
            probes, members, group_keys = (
                probes.drop("n_shares"),
                members.drop("n_shares"),
                ["cell", "share"],
            )
        return (
            probes.groupBy(group_keys)
            .cogroup(members.groupBy(group_keys))
            .applyInArrow(
                lambda probes, members: kernel.search_cell(probes, members, n),
                f"{_MEMBERS_SCHEMA}, {_LIST_SCHEMA}",
            )
        )


def tree_depth(n_vectors: int) -> int:
    """Return the k-d tree depth for ``n_vectors`` vectors."""
    n_cells = n_vectors / max(MIN_CELL_SIZE, math.sqrt(n_vectors))
    return min(MAX_DEPTH, max(0, math.floor(math.log2(n_cells))))


def _choose_query_group_size(
    spark: SparkSession, n_queries: int, numbers_per_query: int
) -> int:
    """Choose the largest group size that fits in memory and keeps cores busy, since cells are replicated per group."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_queries / QUERIES_PER_SHARE)
    )
    n_groups = parallelism * math.ceil(
        n_queries * numbers_per_query / VALUES_PER_QUERY_GROUP / parallelism
    )
    return math.ceil(n_queries / n_groups)


def _assign_query_groups(queries: DataFrame, size: int) -> DataFrame:
    """Split the queries, ordered by ``cell``, into groups of about ``size`` and add the group id as ``team``."""
    # The unpartitioned window and the broadcast see one row per cell, so at most 2^MAX_DEPTH rows.
    offset = F.sum("count").over(Window.orderBy("cell")) - F.col("count")
    cell_offsets = materialize(
        queries.groupBy("cell").count().withColumn("before", offset), "cell-places"
    )
    group_id = F.floor(
        (F.col("before") + F.pmod(F.xxhash64("id"), "count")) / size
    ).cast("int")
    return queries.join(F.broadcast(cell_offsets), "cell").select(
        *queries.columns, group_id.alias("team")
    )


def _fill_null_arrays(records: DataFrame) -> DataFrame:
    """Add missing array columns as empty arrays. Long runs of null arrays are very slow to convert to Arrow."""
    missing_columns = (
        name
        for name in ("factors", "candidate_ids", "scores", "seen_by")
        if name not in records.columns
    )
    return records.withColumns(dict.fromkeys(missing_columns, F.array()))


def _sample_candidates(candidates: DataFrame, n_candidates: int, size: int) -> pa.Table:
    """Sample about ``size`` candidates by id hash, so that the cells don't depend on input partitioning."""
    sampled_df = candidates.filter(F.pmod(F.xxhash64("id"), F.lit(n_candidates)) < size)
    sample = sampled_df.select("id", "factors").toArrow()
    return (
        sample.sort_by("id")
        if sample.num_rows
        else candidates.select("id", "factors").limit(size).toArrow()
    )


def _compute_bounding_boxes(
    placed: DataFrame, tree: kernel.KDTree, unit_length: bool
) -> kernel.BoundingBoxes:
    axes = range(len(tree.basis))
    agg_exprs = (
        F.array(*(agg_func(F.col("point")[axis]) for axis in axes))
        for agg_func in (F.min, F.avg, F.max)
    )
    cells, *cell_stats = zip(
        *sorted(placed.groupBy("cell").agg(*agg_exprs).collect()), strict=True
    )
    return kernel.BoundingBoxes(
        tree.basis, unit_length, np.array(cells, np.int32), *map(np.array, cell_stats)
    )

"""Exact k-means over embeddings, using integer arithmetic so results don't depend on the Spark cluster or partitioning.

Vectors are quantised and packed into blocks within their input partitions, and are never shuffled. Each block holds a
heap of distance bounds per cluster (see :mod:`tastegraph.llm.gap_heaps`), so a cluster of any size is distributed
across all blocks. Each iteration scans only the vectors whose bound has expired, and emits deltas to the cluster sums
for those that were reassigned. Only the aggregated deltas are collected to the driver. Blocks are materialised after
each iteration, replacing those of the previous one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegraph.llm.batches import Batches, map_batches
from tastegraph.llm.gap_heaps import (
    Centroids,
    GapHeaps,
    cluster_totals,
    squared_distances,
)
from tastegraph.plans.ranking import collect_top
from tastegraph.plans.scratch import materialize_and_clean_up

# Parquet is read a few thousand rows at a time, which must fit in task memory even when every row is a block.
BLOCK_VECTORS = 2_048
_LONG_LIMIT = 2**63
_CHANGES_TYPE = pa.list_(
    pa.struct({"place": pa.int32(), "change": pa.decimal128(38, 0)})
)
_BLOCK_SCHEMA = (
    "ids array<long>, vectors binary, heap_sizes array<int>, heap_keys array<double>, heap_rows array<int>, "
    "changes array<struct<place: int, change: decimal(38, 0)>>"
)


@dataclass(frozen=True)
class Clustering:
    """K-means result: final ``centroids``, and ``members`` with ``vec_id``, ``cluster`` and squared ``distance``.

    ``n_scanned`` holds the number of vectors compared against all centroids in each assignment step.
    """

    members: DataFrame
    centroids: np.ndarray
    n_scanned: tuple[int, ...]

    def clusters(self) -> DataFrame:
        """Return ``size``, ``centroid`` and ``cluster_inertia`` per non-empty ``cluster``, plus total ``inertia``."""
        ids = np.arange(len(self.centroids), dtype=np.int32)
        centroids = pa.table(
            {
                "cluster": ids,
                "centroid": pa.array(self.centroids.tolist(), pa.list_(pa.int64())),
            }
        )
        distance = F.coalesce(
            F.col("distance").cast("decimal(20)"), F.expr(f"{_LONG_LIMIT}BD")
        )
        totals = self.members.groupBy("cluster").agg(
            F.count("*").alias("size"), F.sum(distance).alias("total")
        )
        # The unpartitioned window and the broadcast table both have only one row per cluster.
        return totals.join(
            F.broadcast(self.members.sparkSession.createDataFrame(centroids)), "cluster"
        ).select(
            "cluster",
            "size",
            "centroid",
            F.col("total").try_cast("long").alias("cluster_inertia"),
            F.sum("total").over(Window.partitionBy()).try_cast("long").alias("inertia"),
        )


@dataclass(frozen=True)
class HeapKMeans:
    """Lloyd's algorithm on vectors quantised to ``floor(scale * x)``: ``rounds`` iterations, then a final assignment.

    The initial centroids are the ``n_clusters`` vectors with the lowest SHA-256 of ``<seed>:<vec_id>``, or all vectors
    if there are fewer. Each vector is assigned to its nearest centroid, with ties broken by the lowest cluster id. Each
    centroid is updated to the floor of its cluster's mean, or left unchanged if the cluster is empty.

    Embeddings are dropped unless they have exactly ``dimensions`` finite components whose quantised values fit in 64
    bits. Distances and sums of distances that overflow 64 bits are null. Rows are not deduplicated; during seeding,
    equal ids are ordered by vector and null ids sort last. Other columns are ignored, and empty input gives no clusters.
    """

    n_clusters: int = 40
    rounds: int = 5
    dimensions: int = 64
    scale: float = 256
    seed: int = 2

    def __post_init__(self) -> None:
        if min(self.n_clusters, self.rounds + 1, self.dimensions, self.scale) <= 0:
            raise ValueError(
                f"Clusters, dimensions and scale must be positive, and rounds not negative, in {self}"
            )

    def fit(self, embeddings: DataFrame) -> Clustering:
        """Cluster a DataFrame with ``vec_id`` and ``embedding`` columns."""
        spark = embeddings.sparkSession
        vectors = self._usable(embeddings)
        digest = F.sha2(
            F.concat(F.lit(f"{self.seed}:"), F.col("vec_id").cast("string")), 256
        )
        seeds = collect_top(
            vectors, [digest.asc_nulls_last(), F.asc("embedding")], self.n_clusters
        )
        points = self._quantised(np.array([embedding for _, embedding in seeds]))
        if not seeds:
            return Clustering(
                spark.createDataFrame([], "vec_id long, cluster int, distance long"),
                points,
                (),
            )

        state = _DriverState(
            Centroids(points, np.zeros(len(points))),
            np.zeros((len(points), self.dimensions + 1), object),
            [],
        )

        def run_rounds(n_rounds: int) -> DataFrame:
            def assign_blocks() -> DataFrame:
                return (
                    state.reassign(run_rounds(n_rounds - 1))
                    if n_rounds
                    else self._packed(vectors, state.centroids)
                )

            blocks = materialize_and_clean_up(spark, "blocks", assign_blocks)
            state.take_in(blocks)
            return blocks

        members = materialize_and_clean_up(
            spark, "members", lambda: state.members(run_rounds(self.rounds))
        )
        return Clustering(members, state.centroids.points, tuple(state.n_scanned))

    def _usable(self, embeddings: DataFrame) -> DataFrame:
        df = embeddings.select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
        )

        def fits_in_int64(component: Column) -> Column:
            return F.abs(component) * self.scale < float(_LONG_LIMIT)

        return df.filter(
            (F.size("embedding") == self.dimensions)
            & F.forall("embedding", fits_in_int64)
        )

    def _quantised(self, components: np.ndarray) -> np.ndarray:
        return (
            np.floor(components * self.scale)
            .astype(np.int64)
            .reshape(-1, self.dimensions)
        )

    def _packed(self, vectors: DataFrame, centroids: Centroids) -> DataFrame:
        """Pack vectors into blocks and run the initial assignment, which scans every vector."""

        def pack(batches: Batches) -> Batches:
            for batch in batches:
                for start in range(0, len(batch), BLOCK_VECTORS):
                    chunk = batch.slice(start, BLOCK_VECTORS)
                    points = _downcast_integers(
                        self._quantised(chunk["embedding"].flatten().to_numpy())
                    )
                    block = _Block(
                        chunk["vec_id"],
                        points,
                        GapHeaps([[] for _ in centroids.points]),
                    )
                    yield block.assigned(centroids, np.arange(len(chunk)), None)

        return map_batches(vectors, pack, _BLOCK_SCHEMA)


@dataclass
class _DriverState:
    """Driver-side state between iterations: the centroids, and each cluster's component sums and size."""

    centroids: Centroids
    totals: np.ndarray
    n_scanned: list[int]

    def take_in(self, blocks: DataFrame) -> None:
        """Aggregate the deltas from the latest assignment step and apply them to the cluster totals."""
        deltas = dict(
            blocks.select(F.inline("changes"))
            .groupBy("place")
            .agg(F.sum("change"))
            .collect()
        )
        self.n_scanned.append(int(deltas.pop(self.totals.size, 0)))
        for index, delta in deltas.items():
            self.totals.flat[index] += int(delta)

    def reassign(self, blocks: DataFrame) -> DataFrame:
        """Update the centroids to the cluster means and return the blocks with their vectors reassigned."""
        sums = self.totals[:, :-1]
        sizes = self.totals[:, -1:]
        means = np.where(
            sizes > 0, sums // np.maximum(sizes, 1), self.centroids.points
        ).astype(np.int64)
        self.centroids = centroids = self.centroids.moved_to(means)

        def assign(batches: Batches) -> Batches:
            for block in _Block.each_of(batches, means.shape[1]):
                yield block.assigned(
                    centroids, *block.heaps.pop_expired(centroids.drift)
                )

        return map_batches(blocks.drop("changes"), assign, _BLOCK_SCHEMA)

    def members(self, blocks: DataFrame) -> DataFrame:
        """Unpack blocks into one row per vector, computing the distance only to its assigned centroid."""
        points = self.centroids.points

        def unpack(batches: Batches) -> Batches:
            for block in _Block.each_of(batches, points.shape[1]):
                sizes, _, rows = block.heaps.to_arrays()
                clusters = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
                sq_distances = squared_distances(block.vectors[rows], points[clusters])
                overflow_mask = sq_distances >= _LONG_LIMIT
                distances = pa.array(
                    np.where(overflow_mask, 0, sq_distances).astype(np.int64),
                    mask=overflow_mask,
                )
                yield pa.record_batch(
                    {
                        "vec_id": block.ids.take(rows),
                        "cluster": clusters,
                        "distance": distances,
                    }
                )

        return map_batches(
            blocks.drop("changes"), unpack, "vec_id long, cluster int, distance long"
        )


@dataclass(frozen=True)
class _Block:
    ids: pa.Array
    vectors: np.ndarray
    heaps: GapHeaps

    @classmethod
    def each_of(cls, batches: Batches, dimensions: int) -> Iterator[_Block]:
        for batch in batches:
            for ids, packed, *heaps in zip(*batch.columns, strict=True):
                data = packed.as_buffer()
                vectors = np.frombuffer(
                    data, f"i{len(data) // len(ids) // dimensions}"
                ).reshape(-1, dimensions)
                yield cls(
                    ids.values,
                    vectors,
                    GapHeaps.from_arrays(*(array.values.to_numpy() for array in heaps)),
                )

    def assigned(
        self, centroids: Centroids, rows: np.ndarray, prev_clusters: np.ndarray | None
    ) -> pa.RecordBatch:
        """Assign ``rows``, popped from the heaps of any ``prev_clusters``, and return the block with its deltas.

        A delta's ``place`` is its index in the flattened cluster totals. The index past the end holds the scan count.
        """
        nearest, keys = centroids.scan(self.vectors[rows])
        self.heaps.push(rows, nearest, keys)
        reassigned = slice(None) if prev_clusters is None else nearest != prev_clusters
        deltas = cluster_totals(
            self.vectors[rows[reassigned]], nearest[reassigned], len(centroids.points)
        )
        if prev_clusters is not None:
            deltas -= cluster_totals(
                self.vectors[rows[reassigned]],
                prev_clusters[reassigned],
                len(centroids.points),
            )
        deltas = [
            (index, delta)
            for index, delta in enumerate([*deltas.flat, len(rows)])
            if delta
        ]
        ids, *heaps = (
            pa.ListArray.from_arrays([0, len(arr)], arr)
            for arr in (self.ids, *self.heaps.to_arrays())
        )
        columns = [
            ids,
            pa.array([self.vectors.tobytes()]),
            *heaps,
            pa.array([deltas], _CHANGES_TYPE),
        ]
        return pa.record_batch(
            columns,
            ["ids", "vectors", "heap_sizes", "heap_keys", "heap_rows", "changes"],
        )


def _downcast_integers(vectors: np.ndarray) -> np.ndarray:
    """Downcast to the smallest signed integer dtype that can hold every value."""
    return vectors.astype(
        np.min_scalar_type(min(int(vectors.min()), -1 - int(vectors.max()), -1))
    )

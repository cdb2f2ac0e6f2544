"""K-d tree partitioning of vectors into cells, cell bounding boxes, and top-N search within a cell.

This module is pickled by value for the executors, so it imports nothing from the package.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scores within this tolerance count as ties, so duplicate vectors never have to be searched twice.
TIE_TOLERANCE = 1e-9
# Number of scores to hold in memory at once.
SCORES_PER_BLOCK = 250_000


@dataclass(frozen=True)
class KDTree:
    """A balanced k-d tree over coordinates in ``basis``. Node i has children 2i and 2i + 1."""

    basis: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def grow(cls, sample: pa.Table, depth: int, unit_length: bool) -> KDTree:
        """Build a tree of the given ``depth`` from a sample, splitting at the median of the highest-variance axis."""
        vectors = _to_factor_matrix(sample)
        eigenvalues, basis = np.linalg.eigh(vectors.T @ vectors / len(vectors))
        if not unit_length:
            # Scale up the directions that affect scores most, so the bounding boxes are tight along them.
            basis = basis * np.sqrt(
                np.maximum(eigenvalues, max(eigenvalues.max() * 1e-6, 1e-12))
            )
        tree = cls(basis, np.zeros(2**depth, np.intp), np.zeros(2**depth))
        points_by_node = {1: tree._nudged_points(sample)}
        for node in range(1, 2**depth):
            points = points_by_node.pop(node)
            if len(points):
                tree.axes[node] = points.var(axis=0).argmax()
                tree.cuts[node] = np.median(points[:, tree.axes[node]])
            is_above_split = points[:, tree.axes[node]] > tree.cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~is_above_split],
                points[is_above_split],
            )
        return tree

    def place(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each vector's ``cell``, and its coordinates in the basis as ``point``."""
        for batch in batches:
            points = self._nudged_points(batch)
            node = np.ones(batch.num_rows, np.int32)
            for _ in range(len(self.axes).bit_length() - 1):
                node = 2 * node + (
                    points[np.arange(len(points)), self.axes[node]] > self.cuts[node]
                )
            yield batch.append_column("cell", node).append_column(
                "point", _lists(_to_factor_matrix(batch) @ self.basis)
            )

    def _nudged_points(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return coordinates with a tiny id-based jitter, so duplicate vectors are also spread across cells."""
        jitter = (
            rows["id"].to_numpy().astype(np.uint64)
            * np.uint64(0x9E3779B97F4A7C15)
            / 2.0**64
        )
        return _to_factor_matrix(rows) @ self.basis + TIE_TOLERANCE * jitter[:, None]


@dataclass(frozen=True)
class BoundingBoxes:
    """The minimum, mean and maximum coordinates of each cell, in the tree's basis."""

    basis: np.ndarray
    unit_length: bool
    cells: np.ndarray
    low: np.ndarray
    mean: np.ndarray
    high: np.ndarray

    def promise(self, queries: np.ndarray, reach: float) -> np.ndarray:
        """Estimate a score per query and cell. ``reach`` interpolates from the mean (0) to the upper bound (1)."""
        points = queries @ np.linalg.inv(self.basis).T
        upper_bounds = (
            np.maximum(points, 0) @ self.high.T + np.minimum(points, 0) @ self.low.T
        )
        if self.unit_length:
            deltas = points[:, None] - np.clip(points[:, None], self.low, self.high)
            upper_bounds = np.minimum(
                upper_bounds, 1 - np.einsum("qcf,qcf->qc", deltas, deltas) / 2
            )
        return reach * upper_bounds + (1 - reach) * (points @ self.mean.T)

    def only(self, cell: int) -> BoundingBoxes:
        """Return the bounding box of a single cell."""
        index = self.cells.searchsorted([cell])
        return BoundingBoxes(
            self.basis,
            self.unit_length,
            self.cells[index],
            self.low[index],
            self.mean[index],
            self.high[index],
        )

    def branches(self) -> tuple[BoundingBoxes, list[BoundingBoxes]]:
        """Return the bounding boxes of the subtrees at half depth, and the cell boxes within each subtree."""
        nodes, starts = np.unique(
            self.cells >> int(self.cells[0]).bit_length() // 2, return_index=True
        )
        columns = (
            np.split(column, starts[1:])
            for column in (self.cells, self.low, self.mean, self.high)
        )
        cell_boxes = [
            BoundingBoxes(self.basis, self.unit_length, *part)
            for part in zip(*columns, strict=True)
        ]
        subtree_stats = np.array(
            [
                (box.low.min(axis=0), box.mean.mean(axis=0), box.high.max(axis=0))
                for box in cell_boxes
            ]
        )
        return (
            BoundingBoxes(
                self.basis, self.unit_length, nodes, *subtree_stats.swapaxes(0, 1)
            ),
            cell_boxes,
        )


def first_probes(
    batches: Iterable[pa.RecordBatch], boxes: BoundingBoxes
) -> Iterator[pa.RecordBatch]:
    """Assign each query an initial ``cell`` by picking the subtree, then the cell, with the highest estimated score."""
    (subtree_boxes, cell_boxes), reach = boxes.branches(), (
        0.9 if boxes.unit_length else 0.5
    )
    for block in _iter_blocks(batches, len(cell_boxes)):
        best_subtrees = subtree_boxes.promise(_to_factor_matrix(block), reach).argmax(
            axis=1
        )
        for subtree in np.unique(best_subtrees):
            queries = block.filter(best_subtrees == subtree)
            best_cell_indices = (
                cell_boxes[subtree]
                .promise(_to_factor_matrix(queries), reach)
                .argmax(axis=1)
            )
            yield queries.append_column(
                "cell", cell_boxes[subtree].cells[best_cell_indices]
            )


def further_cells(
    batches: Iterable[pa.RecordBatch], boxes: BoundingBoxes, reach: float
) -> Iterator[pa.RecordBatch]:
    """Yield each additional ``cell`` that one query group (``team``) needs to search.

    ``demand`` counts the queries for which the cell's estimated score exceeds their ``to_beat`` threshold.
    """
    (subtree_boxes, cell_boxes), query_counts = boxes.branches(), np.zeros(
        boxes.cells[-1] + 1, np.int64
    )
    for block in _iter_blocks(batches, len(cell_boxes)):
        queries = _to_factor_matrix(block)
        initial_cells = block["cell"].to_numpy()
        thresholds = block["to_beat"].to_numpy() + TIE_TOLERANCE
        can_improve = subtree_boxes.promise(queries, reach=1.0) > thresholds[:, None]
        for subtree in np.flatnonzero(can_improve.any(axis=0)):
            rows = np.flatnonzero(can_improve[:, subtree])
            cells = cell_boxes[subtree].cells
            exceeds_threshold = (
                cell_boxes[subtree].promise(queries[rows], reach)
                > thresholds[rows, None]
            )
            query_counts[cells] += (
                exceeds_threshold & (cells != initial_cells[rows, None])
            ).sum(axis=0)
    cells = np.flatnonzero(query_counts).astype(np.int32)
    yield pa.record_batch(
        {
            "team": pa.repeat(block["team"][0], len(cells)),
            "cell": cells,
            "demand": query_counts[cells],
        }
    )


def search_cell(probes: pa.Table, candidates: pa.Table, n: int) -> pa.Table:
    """Add the ``candidate_ids`` and ``scores`` of the cell's top ``n`` candidates to each probe, by descending score.

    If the probes have a ``seen`` column, the candidates listed in it are excluded for that probe.
    """
    candidates, top_candidates = candidates.sort_by("id"), _TopCandidates.empty(
        probes.num_rows, min(n, candidates.num_rows)
    )
    if top_candidates.ids.size:
        seen_pairs = (np.empty(0, np.intp), np.empty(0, np.int64))
        if "seen" in probes.column_names:
            seen_pairs = _pairs(np.arange(probes.num_rows), probes["seen"])
        top_candidates.search(
            np.arange(probes.num_rows),
            _to_factor_matrix(probes),
            candidates["id"].to_numpy(),
            _to_factor_matrix(candidates),
            *seen_pairs,
        )
    return pa.table(
        {
            **{name: probes[name] for name in ("id", "factors", "cell")},
            **top_candidates.columns(),
        }
    )


def search_further(
    batches: Iterable[pa.RecordBatch], boxes: BoundingBoxes, n: int, reach: float
) -> Iterator[pa.RecordBatch]:
    """Yield the final ``candidate_ids`` and ``scores`` for each ``id`` in one query group.

    The input must start with the queries, which have their initial results and a null ``demand``. Each cell follows as
    records listing the candidates ``seen_by`` some queries, then one record with a null ``id`` and all its candidates.
    """
    batches, query_records = iter(batches), []
    for batch in batches:
        query_records.append(batch[: batch["demand"].null_count])
        if len(remainder := batch[len(query_records[-1]) :]):
            break
    query_records = pa.Table.from_batches(query_records).sort_by("id")
    ids, initial_cells, thresholds = (
        query_records[name].to_numpy() for name in ("id", "cell", "to_beat")
    )
    queries = _to_factor_matrix(query_records)
    top_candidates = _TopCandidates.of(query_records)
    for cell_record, seen_records in _iter_cells(itertools.chain([remainder], batches)):
        box = boxes.only(cell_record["cell"][0].as_py())
        candidate_ids = cell_record["candidate_ids"].flatten().to_numpy()
        top_candidates.widen(min(n, top_candidates.ids.shape[1] + len(candidate_ids)))
        upper_bounds = box.promise(queries, reach=1.0)[:, 0]
        rows = np.flatnonzero(
            (upper_bounds >= top_candidates.scores[:, -1] - TIE_TOLERANCE)
            & (initial_cells != box.cells[0])
        )
        rows = rows[
            box.promise(queries[rows], reach)[:, 0] > thresholds[rows] + TIE_TOLERANCE
        ]
        candidates = (
            cell_record["factors"].flatten().to_numpy().reshape(len(candidate_ids), -1)
        )
        seen_by, seen_ids = (
            pc.list_flatten(seen_records[name]).to_numpy()
            for name in ("seen_by", "candidate_ids")
        )
        order = np.argsort(seen_by)
        top_candidates.search(
            rows,
            queries,
            candidate_ids,
            candidates,
            ids.searchsorted(seen_by[order]),
            seen_ids[order],
        )
    yield pa.record_batch({"id": ids, **top_candidates.columns()})


@dataclass
class _TopCandidates:
    """The running top N per query, ordered by descending score, then ascending id. Empty slots score ``-inf``."""

    ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def empty(cls, n_queries: int, width: int) -> _TopCandidates:
        return cls(
            np.zeros((n_queries, width), np.int64), np.full((n_queries, width), -np.inf)
        )

    @classmethod
    def of(cls, rows: pa.Table) -> _TopCandidates:
        lengths = pc.list_value_length(rows["scores"]).to_numpy()
        top_candidates = cls.empty(len(rows), lengths.max())
        is_filled = np.arange(lengths.max()) < lengths[:, None]
        top_candidates.ids[is_filled] = pc.list_flatten(
            rows["candidate_ids"]
        ).to_numpy()
        top_candidates.scores[is_filled] = pc.list_flatten(rows["scores"]).to_numpy()
        return top_candidates

    def widen(self, width: int) -> None:
        if padding := width - self.ids.shape[1]:
            self.ids = np.pad(self.ids, [(0, 0), (0, padding)])
            self.scores = np.pad(
                self.scores, [(0, 0), (0, padding)], constant_values=-np.inf
            )

    def search(
        self,
        rows: np.ndarray,
        queries: np.ndarray,
        ids: np.ndarray,
        candidates: np.ndarray,
        seen_rows: np.ndarray,
        seen_ids: np.ndarray,
    ) -> None:
        """Score one cell's candidates and merge the best into the results for the queries in ``rows``.

        ``rows``, ``ids`` and ``seen_rows`` must all be sorted in ascending order.
        """
        n = min(self.ids.shape[1], len(ids))
        chunk_size = max(1, SCORES_PER_BLOCK // len(ids))
        is_selected = np.isin(seen_rows, rows)
        seen_rows = rows.searchsorted(seen_rows[is_selected])
        seen_cols = ids.searchsorted(seen_ids[is_selected])
        for start in range(0, len(rows), chunk_size):
            chunk_rows = rows[start : start + chunk_size]
            seen_slice = slice(*seen_rows.searchsorted([start, start + chunk_size]))
            chunk_scores = queries[chunk_rows] @ candidates.T
            chunk_scores[seen_rows[seen_slice] - start, seen_cols[seen_slice]] = -np.inf
            improvable_indices = np.flatnonzero(
                chunk_scores.max(axis=1) > self.scores[chunk_rows, -1] - TIE_TOLERANCE
            )
            if improvable_indices.size:
                chunk_rows = chunk_rows[improvable_indices]
                top_indices = np.argpartition(
                    chunk_scores[improvable_indices], -n, axis=1
                )[:, -n:]
                # Recompute with a fixed summation order so a pair scores the same whichever vector is the query.
                recomputed_scores = (
                    queries[chunk_rows, None] * candidates[top_indices]
                ).sum(axis=2)
                self._merge(
                    chunk_rows,
                    ids[top_indices],
                    np.where(
                        chunk_scores[improvable_indices[:, None], top_indices]
                        > -np.inf,
                        recomputed_scores,
                        -np.inf,
                    ),
                )

    def columns(self) -> dict[str, pa.ListArray]:
        is_filled = self.scores > -np.inf
        return {
            "candidate_ids": _lists(self.ids, is_filled),
            "scores": _lists(self.scores, is_filled),
        }

    def _merge(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        ids = np.hstack([self.ids[rows], ids])
        scores = np.hstack([self.scores[rows], scores])
        top_indices = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[rows], self.scores[rows] = np.take_along_axis(
            ids, top_indices, 1
        ), np.take_along_axis(scores, top_indices, 1)


def _iter_cells(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Table]]:
    """Yield each cell record (null ``id``) with the ``seen_by`` records since the previous cell record."""
    seen_batches = []
    for batch in batches:
        start = 0
        for end in np.flatnonzero(
            batch["id"].is_null().to_numpy(zero_copy_only=False)
        ).tolist():
            yield batch[end : end + 1], pa.Table.from_batches(
                [*seen_batches, batch[start:end]]
            )
            seen_batches, start = [], end + 1
        seen_batches.append(batch[start:])


def _pairs(keys: np.ndarray, lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return (
        keys.repeat(pc.list_value_length(lists).fill_null(0).to_numpy()),
        pc.list_flatten(lists).to_numpy(),
    )


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], n_cells: int
) -> Iterator[pa.RecordBatch]:
    chunk_size = max(1, SCORES_PER_BLOCK // n_cells)
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield batch.slice(start, chunk_size)


def _to_factor_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["factors"]).to_numpy().reshape(rows.num_rows, -1)


def _lists(matrix: np.ndarray, is_valid: np.ndarray | None = None) -> pa.ListArray:
    is_valid = np.ones(matrix.shape, bool) if is_valid is None else is_valid
    return pa.ListArray.from_arrays(
        np.append(0, is_valid.sum(axis=1).cumsum()).astype(np.int32), matrix[is_valid]
    )

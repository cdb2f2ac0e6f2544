"""Partition columns into k-d tree cells by their hub values, and select the cells each row must probe.

Each row and column has a ``point``. If they share only hubs, their score is the dot product of those points. This
module is pickled by value for the executors, so it imports nothing from the package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BILLION = 1e9
# Number of upper bounds held in memory at once.
BOUNDS_PER_BLOCK = 250_000
# Tolerance for floating-point error between an upper bound and a score, which are computed differently.
_MARGIN = 1e-14
_LEAF, _BY_ID = -2, -1
_NODE_DTYPE = np.dtype(
    [("axis", "i4"), ("cut", "f8"), ("last_id", "i8"), ("low_child", "i4")]
)


@dataclass(frozen=True)
class KDTree:
    """A k-d tree whose leaves are the cells. Identical points are split by id, matching the tie-break order."""

    nodes: np.ndarray

    @classmethod
    def grow(cls, sample: pa.Table, leaf_size: int) -> KDTree:
        """Split a sample at the mean of its highest-variance axis until no leaf exceeds ``leaf_size`` points."""
        points = matrix_of(sample["point"])
        ids = sample["id"].to_numpy()
        nodes, members = [], [np.arange(len(ids))]
        while len(nodes) < len(members):
            indices = members[len(nodes)]
            if len(indices) <= leaf_size:
                nodes.append((_LEAF, 0.0, 0, 0))
                continue
            axis = points[indices].var(axis=0).argmax()
            split_value = points[indices, axis].mean()
            last_id = np.sort(ids[indices])[(len(indices) - 1) // 2]
            is_high = points[indices, axis] > split_value
            if is_high.all() or not is_high.any():
                axis, is_high = _BY_ID, ids[indices] > last_id
            nodes.append((axis, split_value, last_id, len(members)))
            members += [indices[~is_high], indices[is_high]]
        return cls(np.array(nodes, _NODE_DTYPE))

    def place(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append a ``cell`` column with the leaf that contains each point."""
        for batch in batches:
            points = matrix_of(batch["point"])
            ids = batch["id"].to_numpy()
            cells = np.zeros(len(batch), np.int64)
            while len(active := np.flatnonzero(self.nodes["axis"][cells] != _LEAF)):
                nodes = self.nodes[cells[active]]
                above_split = points[active, nodes["axis"]] > nodes["cut"]
                is_high = np.where(
                    nodes["axis"] == _BY_ID, ids[active] > nodes["last_id"], above_split
                )
                cells[active] = nodes["low_child"] + is_high
            yield batch.append_column("cell", cells)


@dataclass(frozen=True)
class BoundingBoxes:
    """Bounding box and statistics of each cell, sorted by ``first_id``. The first ``n_hubs`` axes are the hubs."""

    n_hubs: int
    cell: np.ndarray
    size: np.ndarray
    first_id: np.ndarray
    longest: np.ndarray
    low: np.ndarray
    mean: np.ndarray
    high: np.ndarray

    def first_probes(
        self, batches: Iterable[pa.RecordBatch], n_members: int
    ) -> Iterator[pa.RecordBatch]:
        """Select each row's most promising ``cells`` until they hold at least ``n_members`` columns in total."""
        # Break ties in favour of cells with lower member ids.
        tie_breaker = np.linspace(0, 1 / BILLION, len(self.cell))
        for rows, points, upper_bounds in self._ceilings(batches):
            order = np.argsort(
                tie_breaker - upper_bounds - points @ self.mean.T, axis=1
            )[:, :n_members]
            selected = np.zeros(upper_bounds.shape, bool)
            sizes = self.size[order]
            np.put_along_axis(
                selected, order, sizes.cumsum(axis=1) - sizes < n_members, axis=1
            )
            yield self._probes(rows, selected)

    def final_probes(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Select all cells that can reach a row's ``last_score``, for rows whose initial ``cells`` missed any.

        The score is in billionths. A cell that can only tie it must also contain an id of at most ``last_id``.
        """
        for rows, _, upper_bounds in self._ceilings(batches):
            last_score, last_id = (
                rows[name].to_numpy()[:, None] for name in ("last_score", "last_id")
            )
            rounded = np.trunc(upper_bounds * BILLION + np.copysign(0.5, upper_bounds))
            is_candidate = (rounded > last_score) | (
                (rounded == last_score) & (self.first_id <= last_id)
            )
            is_candidate &= upper_bounds > -np.inf
            missed = is_candidate.copy()
            probed = pc.index_in(
                rows["cells"].flatten(), pa.array(self.cell)
            ).to_numpy()
            missed[
                np.arange(len(rows)).repeat(rows["cells"].value_lengths().to_numpy()),
                probed,
            ] = False
            yield self._probes(rows, is_candidate & missed.any(axis=1, keepdims=True))

    def _ceilings(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Bound the score per row and cell by the tighter of the box and norm bounds, or -inf if no hub is shared."""
        step = 1 + BOUNDS_PER_BLOCK // len(self.cell)
        hub_axes = slice(self.n_hubs)
        has_hub = ((self.low != 0) | (self.high != 0))[:, hub_axes].astype(np.float32)
        for rows in (
            batch.slice(start, step)
            for batch in batches
            for start in range(0, len(batch), step)
        ):
            points = matrix_of(rows["point"])
            norm_bounds = np.linalg.norm(points, axis=1)[:, None] * self.longest
            box_bounds = (
                np.maximum(points, 0) @ self.high.T + np.minimum(points, 0) @ self.low.T
            )
            upper_bounds = np.minimum(box_bounds, norm_bounds) + _MARGIN * np.maximum(
                1, norm_bounds
            )
            yield rows, points, np.where(
                (points[:, hub_axes] != 0) @ has_hub.T > 0, upper_bounds, -np.inf
            )

    def _probes(self, rows: pa.RecordBatch, selected: np.ndarray) -> pa.RecordBatch:
        offsets = np.append(0, selected.sum(axis=1).cumsum()).astype(np.int32)
        cells = pa.ListArray.from_arrays(offsets, self.cell[selected.nonzero()[1]])
        return pa.record_batch({"id": rows["id"], "cells": cells}).filter(
            selected.any(axis=1)
        )


def matrix_of(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a NumPy matrix with one row per list."""
    return pc.list_flatten(points).to_numpy().reshape(len(points), -1)

"""K-means assignment for one block of integer vectors, using heap-ordered bounds (Hamerly and Drake, 2015).

Scanning a vector gives an upper bound (distance to the nearest centroid) and a lower bound (distance to the second
nearest). Its assignment can't change until centroid drift closes the gap between them. Each cluster accumulates the
drift that can narrow these gaps and stores its members in a min-heap, keyed by gap plus cumulative drift at scan time.
Keys need no update when centroids move: only vectors whose key is at most the current drift are popped and rescanned.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np

# Relative tolerance used to loosen each bound, well above its floating-point rounding error.
GAP_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Centroids:
    """Integer centroid coordinates (``points``) and the cumulative ``drift`` of each cluster."""

    points: np.ndarray
    drift: np.ndarray

    def moved_to(self, points: np.ndarray) -> Centroids:
        """Return centroids at ``points`` with updated drift.

        A gap shrinks by at most the shift of its own centroid plus the largest shift of any other centroid.
        """
        shifts = np.array(
            [
                math.sqrt(sq_distance)
                for sq_distance in squared_distances(points, self.points).tolist()
            ]
        )
        second_max_shift, max_shift = np.sort(np.append(shifts, 0))[-2:]
        max_other_shifts = np.where(
            np.arange(len(shifts)) == shifts.argmax(), second_max_shift, max_shift
        )
        return Centroids(points, self.drift + shifts + max_other_shifts)

    def scan(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's exact nearest centroid and heap key. Ties go to the lowest centroid index."""
        samples, centroids = _to_exact_dtype(vectors, self.points)
        sq_distances = (
            (samples * samples).sum(axis=1)[:, None]
            - 2 * (samples @ centroids.T)
            + (centroids * centroids).sum(axis=1)
        )
        nearest = sq_distances.argmin(axis=1)
        rows = np.arange(len(vectors))
        distances = np.sqrt(sq_distances.astype(float))
        upper_bounds = distances[rows, nearest]
        distances[rows, nearest] = math.inf
        return (
            nearest,
            (1 - GAP_TOLERANCE) * (distances.min(axis=1) + self.drift[nearest])
            - (1 + GAP_TOLERANCE) * upper_bounds,
        )


@dataclass
class GapHeaps:
    """One min-heap per cluster, holding a (key, row index) entry for each of its members in the block."""

    heaps: list[list[tuple[float, int]]]

    @classmethod
    def from_arrays(
        cls, sizes: np.ndarray, keys: np.ndarray, rows: np.ndarray
    ) -> GapHeaps:
        """Rebuild the heaps from the output of :meth:`to_arrays`."""
        entries = list(zip(keys.tolist(), rows.tolist(), strict=True))
        ends = np.cumsum(sizes)
        return cls(
            [entries[start:end] for start, end in zip(ends - sizes, ends, strict=True)]
        )

    def to_arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the heap sizes and the concatenated keys and row indices, preserving heap order."""
        entries = np.fromiter(
            (entry for heap in self.heaps for entry in heap),
            [("key", "f8"), ("row", "i4")],
        )
        return (
            np.array([len(heap) for heap in self.heaps], np.int32),
            entries["key"].copy(),
            entries["row"].copy(),
        )

    def pop_expired(self, drift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pop entries whose key is at most their cluster's drift, and return their row indices and clusters."""
        rows, clusters = [], []
        for cluster, (heap, threshold) in enumerate(
            zip(self.heaps, drift.tolist(), strict=True)
        ):
            while heap and heap[0][0] <= threshold:
                rows.append(heapq.heappop(heap)[1])
                clusters.append(cluster)
        return np.array(rows, np.intp), np.array(clusters, np.intp)

    def push(self, rows: np.ndarray, clusters: np.ndarray, keys: np.ndarray) -> None:
        """Push scanned vectors onto the heaps of their assigned clusters."""
        for row, cluster, key in zip(
            rows.tolist(), clusters.tolist(), keys.tolist(), strict=True
        ):
            heapq.heappush(self.heaps[cluster], (key, row))


def squared_distances(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the exact squared Euclidean distance from each vector to its corresponding point in ``centers``."""
    vectors, centers = _to_exact_dtype(vectors, centers)
    return ((vectors - centers) ** 2).sum(axis=1)


def cluster_totals(
    vectors: np.ndarray, clusters: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Return each cluster's component-wise sums followed by its vector count, as Python integers."""
    (augmented,) = _to_exact_dtype(
        np.column_stack([vectors, np.ones(len(vectors), vectors.dtype)])
    )
    totals = np.zeros((n_clusters, augmented.shape[1]), object)
    for cluster in np.unique(clusters):
        totals[cluster] = [
            int(total) for total in augmented[clusters == cluster].sum(axis=0)
        ]
    return totals


def _to_exact_dtype(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast integer matrices to float if all sums of products stay below 2^53, otherwise to Python integers."""
    max_abs = max(
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in matrices
    )
    fits_float64 = (
        max(4 * max_abs * matrices[0].shape[1], len(matrices[0])) * max_abs < 2**53
    )
    return [matrix.astype(float if fits_float64 else object) for matrix in matrices]

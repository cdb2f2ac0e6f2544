"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) that scales with its input and is never collected.

The sketch only needs to detect possible duplicate hashes, so its counters saturate at two. Each input slice builds its
own full-width sketch. That sketch is mostly zeros, so it is stored sparsely as sorted counter indices, each repeated
once per count. Sketches are merged by summing them, one counter range per task, and each slice gets back those of its
counters that are saturated in the sum. Its estimates for its own hashes then match those of the full sketch.

With more than ``FAN_IN`` slices the merge is a tree aggregation: groups of slices are summed first, and the partial
sums are split into finer ranges. Each task therefore receives about as many counters as one slice has, in packs
(compressed runs of counter indices) that stay large at any input size.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.plans.scratch import materialize

FAN_IN = 1_024
# A pack holds the counters of one sketch, identified by ``node``, within one ``range`` of counter indices.
PACK_SCHEMA = "node long, range long, size long, counters binary"


@dataclass(frozen=True)
class CountMin:
    """Dimensions of a sketch over ``n_slices`` input slices: ``depth`` rows of ``width`` counters."""

    width: int
    depth: int
    n_slices: int

    def fill(self, node: int, hashes: Sequence[np.ndarray]) -> pa.Table:
        """Build a sketch from arrays of 64-bit hashes and return its packs. May be called several times per slice."""
        counters = np.empty(sum(map(len, hashes)), np.int64)
        span = self._spans()[0]

        def build_row_packs(row: int) -> Iterator[tuple[int, int, np.ndarray]]:
            return _split_by_range(
                node,
                _concat_and_sort_into(
                    counters, (self._counters(chunk, row) for chunk in hashes)
                ),
                span,
            )

        return _encode_packs(
            itertools.chain.from_iterable(map(build_row_packs, range(self.depth)))
        )

    def merge(self, packs: DataFrame) -> DataFrame:
        """Sum all sketches and return, as packs, each node's counters with a merged count of at least two."""
        return _find_saturated_counters(
            packs, self.n_slices, self._spans(), self._fan()
        )

    def prefilter(self, merged: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
        """Build a function from a slice's :meth:`merge` output that returns the indices of its possible duplicates."""
        saturated = _unpack_sorted(merged)

        def find_duplicate_candidates(hashes: np.ndarray) -> np.ndarray:
            indices = np.arange(len(hashes))
            for row in range(self.depth):
                indices = indices[
                    _isin_sorted(self._counters(hashes[indices], row), saturated)
                ]
            return indices

        return find_duplicate_candidates

    def _counters(self, hashes: np.ndarray, row: int) -> np.ndarray:
        # SplitMix64 finaliser, with a different seed for each row.
        mixed = hashes + np.uint64(0x9E3779B97F4A7C15 * (row + 1) % 2**64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed ^= mixed >> shift
            mixed *= factor
        mixed ^= mixed >> 31
        return (mixed % self.width).view(np.int64) + row * self.width

    def _n_levels(self) -> int:
        return max(1, math.ceil(math.log(max(1, self.n_slices), FAN_IN)))

    def _fan(self) -> int:
        return math.ceil(max(1, self.n_slices) ** (1 / self._n_levels()))

    def _spans(self) -> list[int]:
        """Return the number of counters per range at each level of the merge tree."""
        min_span = -(-self.width * self.depth // self._fan() ** self._n_levels())
        return [
            min_span * self._fan() ** level
            for level in reversed(range(self._n_levels()))
        ]


def _find_saturated_counters(
    packs: DataFrame, n_nodes: int, spans: list[int], fan_in: int
) -> DataFrame:
    if len(spans) == 1:
        return packs.groupBy("range").applyInArrow(
            lambda group: _answers(group, _find_duplicates(_unpack_sorted(group))),
            PACK_SCHEMA,
        )

    def merge_group(group):
        return _encode_packs(
            _split_by_range(group["parent"][0].as_py(), _unpack_sorted(group), spans[1])
        )

    n_parents = math.ceil(n_nodes / fan_in)
    packs = materialize(
        packs.withColumn("parent", F.pmod(F.xxhash64("node"), F.lit(n_parents))),
        "sketches",
    )
    parent_packs = _find_saturated_counters(
        packs.groupBy("parent", "range").applyInArrow(merge_group, PACK_SCHEMA),
        n_parents,
        spans[1:],
        fan_in,
    )
    parent_packs = materialize(
        parent_packs.selectExpr(
            "node AS parent", f"range div {fan_in} AS range", "size", "counters"
        ),
        "sums",
    )
    cogrouped = packs.groupBy("parent", "range").cogroup(
        parent_packs.groupBy("parent", "range")
    )
    return cogrouped.applyInArrow(
        lambda group, saturated: _answers(group, _unpack_sorted(saturated)), PACK_SCHEMA
    )


def _concat_and_sort_into(
    counters: np.ndarray, chunks: Iterable[np.ndarray]
) -> np.ndarray:
    """Copy ``chunks`` into ``counters`` and sort in place, since large allocations cost more than the computation."""
    start = 0
    for chunk in chunks:
        counters[start : start + len(chunk)] = chunk
        start += len(chunk)
    counters.sort()
    return counters


def _unpack_sorted(packs: pa.Table) -> np.ndarray:
    return _concat_and_sort_into(
        np.empty(packs["size"].to_numpy().sum(), np.int64), _unpacked(packs)
    )


def _find_duplicates(counters: np.ndarray) -> np.ndarray:
    return counters[1:][counters[1:] == counters[:-1]]


def _isin_sorted(counters: np.ndarray, saturated: np.ndarray) -> np.ndarray:
    return (
        saturated.take(saturated.searchsorted(counters), mode="clip") == counters
        if len(saturated)
        else counters < 0
    )


def _answers(packs: pa.Table, saturated: np.ndarray) -> pa.Table:
    """Filter each pack to the counters present in ``saturated``."""
    filtered = (
        counters[_isin_sorted(counters, saturated)] for counters in _unpacked(packs)
    )
    return _encode_packs(
        zip(
            packs["node"].to_pylist(), packs["range"].to_pylist(), filtered, strict=True
        )
    )


def _split_by_range(
    node: int, counters: np.ndarray, span: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Partition sorted counter indices by range, keeping at most two occurrences of each."""
    while len(counters):
        range_id = counters[0] // span
        in_range, counters = np.split(
            counters, [counters.searchsorted((range_id + 1) * span)]
        )
        yield node, range_id, np.append(
            in_range[:2], in_range[2:][in_range[2:] != in_range[:-2]]
        )


def _encode_packs(packs: Iterable[tuple[int, int, np.ndarray]]) -> pa.Table:
    """Delta-encode, byte-shuffle and compress the counter indices of each non-empty pack."""
    codec, rows = pa.Codec("zstd"), []
    for node, range_id, counters in packs:
        if len(counters):
            deltas = np.diff(counters, prepend=0).view(np.uint8).reshape(-1, 8).T.copy()
            rows.append(
                (node, range_id, len(counters), codec.compress(deltas, asbytes=True))
            )
    fields = {
        "node": pa.int64(),
        "range": pa.int64(),
        "size": pa.int64(),
        "counters": pa.binary(),
    }
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(fields)))


def _unpacked(packs: pa.Table) -> Iterator[np.ndarray]:
    codec = pa.Codec("zstd")
    for size, pack in zip(packs["size"].to_pylist(), packs["counters"], strict=True):
        deltas = np.frombuffer(
            codec.decompress(pack.as_buffer(), 8 * size, asbytes=True), np.uint8
        )
        yield deltas.reshape(8, size).T.copy().view(np.int64).cumsum()

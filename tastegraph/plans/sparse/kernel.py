"""Per-tile kernel of the sparse product: aggregate each row's cells, score them, and filter the results.

This module is pickled by value for the executors, so it imports nothing from the package.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scores are ranked, and similarities stored, in fixed point as whole billionths. Sums of such weights are exact, so
# weights that cancel give exactly 0 and equal scores tie, regardless of summation order.
BILLION = 1e9
EXCLUDED_SCORE = -np.inf
# Approximate limits on the number of products and of possible cells in one batch of rows.
BATCH_PRODUCTS, BATCH_CELLS = 1 << 16, 1 << 20
# Sentinel "turn" (pass number) for records that a task retains across all passes. They arrive first.
ALL_PASSES = -1

# Contribution of one shared via (join key) to each of a cell's sums, given the row and column values.
TERMS = {
    "dot": lambda row, col: row * col,
    "row_sum": lambda row, col: row,
    "col_sum": lambda row, col: col,
    "row_squares": lambda row, col: row * row,
    "n_common": lambda row, col: row * 0 + 1,
}

# Cells in columnar form: "row_id", "col_id", the scorer's sums, and statistics as "row_<name>" and "col_<name>".
Cells = dict[str, np.ndarray]
# The cell count of each row, followed by the cells' column ids and scores in row-major order.
TopLists = tuple[np.ndarray, np.ndarray, np.ndarray]
Ids = TypeVar("Ids")


@dataclass(frozen=True)
class Correlation:
    """Pearson correlation of vectors of dimension ``size``, or cosine similarity if ``size`` is None.

    Vectors need a ``spread`` statistic. For cosine, it is the sum of squares. For Pearson, vectors also need
    a ``total``, and the spread is ``size`` times the sum of squares minus the squared total. Cells on the
    diagonal or scoring below ``minimum`` are excluded; ``upper_only`` also excludes those below the diagonal.
    """

    size: int | None = None
    minimum: float = -np.inf
    upper_only: bool = False
    sums: tuple[str, ...] = ("dot",)

    def __call__(self, cells: Cells) -> np.ndarray:
        covariance = cells["dot"]
        if self.size is not None:
            covariance = (
                self.size * covariance - cells["row_total"] * cells["col_total"]
            )
        scores = covariance / np.sqrt(cells["row_spread"] * cells["col_spread"])
        is_excluded_pair = np.less_equal if self.upper_only else np.equal
        scores[
            is_excluded_pair(cells["col_id"], cells["row_id"]) | (scores < self.minimum)
        ] = EXCLUDED_SCORE
        return scores


@dataclass(frozen=True)
class CorrelationWithHubs(Correlation):
    """Correlation of vectors whose values at ``n_hubs`` hub vias are stored as statistics ``hub_0``, ``hub_1``, etc.

    Zero entries only generate candidate pairs. A pair that shares no other entry and no hub is excluded.
    """

    sums: tuple[str, ...] = ("dot", "row_squares")
    n_hubs: int = 0

    def __call__(self, cells: Cells) -> np.ndarray:
        dot = cells["dot"].copy()
        has_overlap = cells["row_squares"] > 0
        for hub in range(self.n_hubs):
            product = cells[f"row_hub_{hub}"] * cells[f"col_hub_{hub}"]
            dot += product
            has_overlap |= product != 0
        return np.where(
            has_overlap,
            Correlation.__call__(self, {**cells, "dot": dot}),
            EXCLUDED_SCORE,
        )


@dataclass(frozen=True)
class WeightedMean:
    """Mean of one side's values, weighted by the side named in ``weights``: "row" or "col".

    The score is 0 if the weights sum to 0. A NaN weight propagates to the score, excluding the cell from top-n lists.
    """

    weights: str

    @property
    def sums(self) -> tuple[str, ...]:
        """Names of the sums needed to compute the score."""
        return ("dot", f"{self.weights}_sum")

    def __call__(self, cells: Cells) -> np.ndarray:
        weight_sum = cells[f"{self.weights}_sum"]
        scores = cells["dot"] / weight_sum
        scores[weight_sum == 0] = 0.0
        return scores


Scorer = Correlation | WeightedMean


def stripe_of(ids: Ids, n_stripes: int) -> Ids:
    """Hash-partition column ids into stripes. Accepts NumPy arrays or Spark columns."""
    # The prime avoids skew when ids share a factor with the stripe count. Spark's remainders can be negative.
    return (ids % 1021 + 1021) % 1021 % n_stripes


def compute_run_starts(loads: pa.Table, capacity: int) -> pa.Table:
    """Greedily pack consecutive blocks into runs within ``capacity``, and map each ``block`` to its run's ``start``.

    Each row of ``loads`` holds a block's ``own`` entry count for a group of vias, the length of their ``lists`` in each
    pass, and the ``previous`` block that needs them. A run containing that block does not count those lists again.
    """
    blocks, prev_blocks, entry_counts = (
        loads[name].to_numpy() for name in ("block", "previous", "own")
    )
    list_lengths = _flatten_lists(loads["lists"]).reshape(len(loads), -1)
    starts = {}
    for block in np.unique(blocks):
        start = starts.get(block - 1, block)
        in_run = (start <= blocks) & (blocks <= block)
        max_pass_load = list_lengths[in_run & (prev_blocks < start)].sum(axis=0).max()
        starts[block] = (
            start if entry_counts[in_run].sum() + max_pass_load <= capacity else block
        )
    return pa.table({"block": list(starts), "start": list(starts.values())})


def in_turns(batches: Iterable[pa.RecordBatch], n_turns: int) -> Iterator[pa.Table]:
    """Yield one tile per pass, holding the shared records and those of that pass. Input must be sorted by ``turn``.

    The tile id is the pass number, which is also the stripe of its via lists. Lists from earlier passes are released.
    """
    shared_batches = []
    pass_batches = []
    current_pass = 0

    def flush_tile(pass_id: int) -> pa.Table:
        records = pa.Table.from_batches(shared_batches + pass_batches).drop_columns(
            ["tile", "turn"]
        )
        pass_batches.clear()
        return records.append_column("tile", [np.full(len(records), pass_id)])

    for batch in batches:
        pass_ids, starts, sizes = np.unique(
            batch["turn"].to_numpy(), return_index=True, return_counts=True
        )
        for pass_id, start, size in zip(pass_ids, starts, sizes, strict=True):
            yield from map(flush_tile, range(current_pass, pass_id))
            current_pass = max(current_pass, pass_id)
            (shared_batches if pass_id == ALL_PASSES else pass_batches).append(
                batch.slice(start, size)
            )
    yield from map(flush_tile, range(current_pass, n_turns))


def best_cells(
    tile: pa.Table, scorer: Scorer, n: int, fill: np.ndarray, n_stripes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one record per row of a tile, with its top ``n`` columns and their scores in billionths.

    A row with fewer than ``n`` positive scores also considers the ``fill`` columns in the tile's stripe,
    which score 0 unless the row already has a cell for them.
    """
    fill = np.sort(
        fill[stripe_of(fill, n_stripes) == tile["tile"][0].as_py() % n_stripes]
    )
    for ids, sizes, cells in _multiply(tile, scorer, fill.size):
        sizes, cols, scores = _select_top_n(
            *_pad_lists(sizes, cells["col_id"], cells["score"], fill, n), n
        )
        offsets = np.append(0, sizes.cumsum()).astype(np.int32)
        # Adding zero turns -0.0 into 0.0.
        lists = (
            pa.ListArray.from_arrays(offsets, values) for values in (cols, scores + 0.0)
        )
        yield pa.record_batch([ids, *lists], names=["id", "cols", "scores"])


def all_cells(tile: pa.Table, scorer: Scorer) -> Iterator[pa.RecordBatch]:
    """Yield one record per non-excluded cell, with its score and sums."""
    for _, _, cells in _multiply(tile, scorer):
        yield pa.record_batch(_filter_cells(cells, scorer))


def score_cells(
    batches: Iterable[pa.RecordBatch], scorer: Scorer
) -> Iterator[pa.RecordBatch]:
    """Score and filter cells that Spark has already aggregated. The output matches :func:`all_cells`."""
    for batch in batches:
        cells = {name: batch[name].to_numpy() for name in batch.schema.names}
        yield pa.record_batch(_filter_cells(_score_cells(cells, scorer), scorer))


@dataclass(frozen=True)
class _TileSide:
    """One side of a tile. Vector ids are dictionary-encoded; ``labels`` holds the id and statistics for each code."""

    labels: dict[str, np.ndarray]
    codes: np.ndarray
    vias: np.ndarray
    values: np.ndarray

    @classmethod
    def unpack(cls, tile: pa.Table, side: str) -> _TileSide:
        """Flatten one side's entries, sorted by vector for rows and by via for columns."""
        records = _get_side_records(tile, side)
        sizes = _list_lengths(records["value"])

        def expand_to_entries(flat: np.ndarray, name: str) -> np.ndarray:
            """Repeat each record-level value once per entry of its record."""
            lengths = _list_lengths(records[name])
            return (
                flat
                if (lengths == sizes).all()
                else flat.repeat(np.where(lengths == 1, sizes, 1).repeat(lengths))
            )

        encoded_ids = (
            pc.list_flatten(records["id"]).dictionary_encode().combine_chunks()
        )
        codes = encoded_ids.indices.to_numpy()
        labels = {f"{side}_id": encoded_ids.dictionary.to_numpy()}
        for name in records.drop_columns(
            ["id", "via", "value", "tile", "is_row"]
        ).column_names:
            labels[f"{side}_{name}"] = np.empty(len(encoded_ids.dictionary))
            labels[f"{side}_{name}"][codes] = _flatten_lists(records[name])
        codes = expand_to_entries(codes, "id")
        vias = expand_to_entries(_flatten_lists(records["via"]), "via")
        sort_keys = codes if side == "row" else vias
        order = (
            np.argsort(sort_keys)
            if (sort_keys[1:] < sort_keys[:-1]).any()
            else slice(None)
        )
        return cls(
            labels, codes[order], vias[order], _flatten_lists(records["value"])[order]
        )


def _get_side_records(tile: pa.Table, side: str) -> pa.Table:
    """Return the records of one side, as a zero-copy slice if they are contiguous."""
    indices = np.flatnonzero(tile["is_row"].to_numpy() == (side == "row"))
    is_contiguous = indices.size and indices[-1] - indices[0] < indices.size
    return tile.slice(indices[0], indices.size) if is_contiguous else tile.take(indices)


def _multiply(
    tile: pa.Table, scorer: Scorer, n_fill_cols: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray, Cells]]:
    """Compute Gustavson's row-wise product, yielding row ids, per-row cell counts and scored cells for each batch."""
    rows = _TileSide.unpack(tile, "row")
    cols = _TileSide.unpack(tile, "col")
    list_starts, list_lengths = _find_runs(cols.vias, rows.vias)
    n_rows = rows.labels["row_id"].size
    n_cols = cols.labels["col_id"].size
    entry_offsets = rows.codes.searchsorted(
        np.arange(n_rows + 1, dtype=rows.codes.dtype)
    )
    product_offsets = np.append(0, list_lengths.cumsum())[entry_offsets]
    max_batch_rows = 1 + BATCH_CELLS // (1 + n_cols + n_fill_cols)
    batch_ids = (
        product_offsets[:-1] // BATCH_PRODUCTS + np.arange(n_rows) // max_batch_rows
    )
    slot_to_group = np.empty(max_batch_rows * n_cols, np.intp)

    for start, end in itertools.pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), n_rows]
    ):
        # Gather the column entries that match the rows' vias. Each match yields one product.
        entry_slice = slice(entry_offsets[start], entry_offsets[end])
        lengths = list_lengths[entry_slice]
        gather_indices = (list_starts[entry_slice] - lengths.cumsum() + lengths).repeat(
            lengths
        )
        positions = np.arange(gather_indices.size)
        gather_indices += positions
        codes = cols.codes.take(gather_indices).astype(np.intp)
        row_values = rows.values[entry_slice].astype(np.float64).repeat(lengths)
        col_values = cols.values.take(gather_indices).astype(np.float64, copy=False)

        # Products of the same cell write their positions to one slot, and the value that remains is their group id.
        # This groups them without sorting and does no work for columns that share no via with a row.
        slots = ((rows.codes[entry_slice].astype(np.intp) - start) * n_cols).repeat(
            lengths
        )
        slots += codes
        slot_to_group[slots] = positions
        group_ids = slot_to_group.take(slots)
        (unique_groups,) = (group_ids == positions).nonzero()
        matched_codes = codes.take(unique_groups)
        sizes = np.diff(
            unique_groups.searchsorted(
                product_offsets[start : end + 1] - product_offsets[start]
            )
        )

        cells = {
            name: labels[start:end].repeat(sizes)
            for name, labels in rows.labels.items()
        }
        cells |= {
            name: labels.take(matched_codes) for name, labels in cols.labels.items()
        }
        for name in scorer.sums:
            group_sums = np.bincount(group_ids, TERMS[name](row_values, col_values))
            cells[name] = group_sums.take(unique_groups).astype(np.float64, copy=False)
        if "row_carries_hub" in cells:
            _add_hub_terms(cells, scorer)
        yield rows.labels["row_id"][start:end], sizes, _score_cells(cells, scorer)


def _find_runs(
    sorted_vias: np.ndarray, query_vias: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and run length of each query via in ``sorted_vias``."""
    is_start = np.ones(sorted_vias.size + 1, bool)
    is_start[1:-1] = sorted_vias[1:] != sorted_vias[:-1]
    starts = np.flatnonzero(is_start).astype(np.int32)
    run_indices = (
        pc.index_in(query_vias, pa.array(sorted_vias[starts[:-1]]))
        .fill_null(starts.size - 1)
        .to_numpy()
    )
    return starts[run_indices], np.diff(starts, append=starts[-1])[run_indices]


def _add_hub_terms(cells: Cells, scorer: Scorer) -> None:
    """Add the hub's contribution to the sums, in place, for columns that were pruned from its via list."""
    both_have_hub = np.logical_and(cells["row_carries_hub"], cells["col_carries_hub"])
    for name in scorer.sums:
        cells[name] += np.where(
            both_have_hub,
            TERMS[name](cells["row_hub_value"], cells["col_hub_value"]),
            0.0,
        )


def _score_cells(cells: Cells, scorer: Scorer) -> Cells:
    with np.errstate(all="ignore"):
        return {**cells, "score": scorer(cells)}


def _filter_cells(cells: Cells, scorer: Scorer) -> Cells:
    (included,) = (cells["score"] != EXCLUDED_SCORE).nonzero()
    return {
        name: cells[name].take(included)
        for name in ("row_id", "col_id", "score", *scorer.sums)
    }


def _pad_lists(
    sizes: np.ndarray, cols: np.ndarray, scores: np.ndarray, fill: np.ndarray, n: int
) -> TopLists:
    """Pad rows that have fewer than ``n`` positive scores with their first ``n`` missing ``fill`` columns, scored 0."""
    offsets = np.append(0, sizes.cumsum())
    is_short = np.diff(np.flatnonzero(scores >= 1 / BILLION).searchsorted(offsets)) < n
    if not (fill.size and is_short.any()):
        return sizes, cols, scores
    existing_cols = cols[is_short.repeat(sizes)]
    existing_rows = np.arange(is_short.sum()).repeat(sizes[is_short])
    fill_indices = fill[:-1].searchsorted(existing_cols)
    is_missing = np.ones((is_short.sum(), fill.size), bool)
    in_fill = fill[fill_indices] == existing_cols
    is_missing[existing_rows[in_fill], fill_indices[in_fill]] = False
    pad_rows, fill_indices = (is_missing & (is_missing.cumsum(axis=1) <= n)).nonzero()
    pad_rows = np.flatnonzero(is_short)[pad_rows]
    sizes = sizes + np.bincount(pad_rows, minlength=sizes.size)
    return (
        sizes,
        np.insert(cols, offsets[pad_rows], fill[fill_indices]),
        np.insert(scores, offsets[pad_rows], 0.0),
    )


def _select_top_n(
    sizes: np.ndarray, cols: np.ndarray, scores: np.ndarray, n: int
) -> TopLists:
    """Select each row's top ``n`` non-excluded columns and their scores in billionths.

    Results are sorted by descending score, with ties broken by the lower column id.
    """
    cutoffs = np.full(sizes.size, EXCLUDED_SCORE)
    if sizes.max() > n:
        # Negate so that NaN sorts after every valid score. A score just below the n-th may round to the same value.
        padded = np.full((sizes.size, sizes.max()), -EXCLUDED_SCORE)
        padded[np.arange(sizes.max()) < sizes[:, None]] = -scores
        padded.partition(n - 1)
        nth_scores = -padded[:, n - 1]
        np.subtract(
            nth_scores,
            (2 + abs(nth_scores)) / BILLION,
            out=cutoffs,
            where=np.isfinite(nth_scores),
        )
    (candidates,) = (scores > cutoffs.repeat(sizes)).nonzero()
    offsets = candidates.searchsorted(np.append(0, sizes.cumsum()))
    sizes = np.diff(offsets)
    cols = cols.take(candidates)
    scores = scores.take(candidates)
    scores = np.trunc(scores * BILLION + np.copysign(0.5, scores))
    order = np.lexsort(
        (
            cols,
            -scores,
            np.arange(sizes.size, dtype=np.min_scalar_type(sizes.size)).repeat(sizes),
        )
    )
    top_indices = order[np.arange(candidates.size) - offsets[:-1].repeat(sizes) < n]
    return np.minimum(sizes, n), cols.take(top_indices), scores.take(top_indices)


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _list_lengths(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()

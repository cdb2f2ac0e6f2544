"""Per-block ALS operations: pack ratings, solve factor vectors, and route them to the other side's blocks.

An id's *sums* are its sufficient statistics: the upper triangle of the outer product of (neighbor factors, rating) with
itself, summed over the id's ratings, followed by the rating count. This module is pickled by value for the executors,
so it imports nothing from the package.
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

# Arrays stored per block. "row" indexes the block's ids; "partner" indexes their neighbors, sorted by block and id.
ARRAY_DTYPES = {
    "ids": np.dtype("i8"),
    "ratings": np.dtype([("row", "i4"), ("partner", "i4"), ("value", "f8")]),
    "routes": np.dtype([("block", "i4"), ("row", "i4")]),
    "of_busy_partners": np.dtype(
        [("block", "i4"), ("row", "i4"), ("id", "i8"), ("value", "f8")]
    ),
}
# An entry without a rating is routing-only: it identifies a block that needs the id's vector.
ENTRY_DTYPE = np.dtype(
    [
        ("id", "i8"),
        ("via_block", "i4"),
        ("is_summed", "?"),
        ("via", "i8"),
        ("value", "f8"),
        ("is_rated", "?"),
    ]
)
ASSIGNMENT_DTYPE = np.dtype([("id", "i8"), ("block", "i4")])
LABEL_DTYPE = np.dtype("u4")
# Per-id state carried between the half-steps of an incremental refresh.
STATE_COLUMNS = ["id", "n_ratings", "factors", "is_woken", "has_moved", "is_changed"]
# Approximate number of entries a task buffers before sending them to their blocks.
ENTRIES_PER_DISPATCH = 500_000


@dataclass(frozen=True)
class NormalEquations:
    """The regularized least-squares problem for factor vectors of length ``size``."""

    size: int
    penalty: float

    @property
    def n_sums(self) -> int:
        """Number of sufficient statistics per id."""
        return (self.size + 1) * (self.size + 2) // 2 + 1

    def sums(
        self,
        group_indices: np.ndarray,
        n_groups: int,
        factors: np.ndarray,
        values: np.ndarray,
    ) -> np.ndarray:
        """Aggregate ratings, sorted by group, into one row of sums per group. ``factors`` has one row per factor."""
        terms = [*factors, np.ascontiguousarray(values)]
        starts = np.flatnonzero(np.diff(group_indices, prepend=-1))
        products = (
            terms[i] * terms[j]
            for i, j in zip(*np.triu_indices(self.size + 1), strict=True)
        )
        aggregates = [
            *(np.add.reduceat(product, starts) for product in products),
            np.diff(starts, append=len(group_indices)),
        ]
        sums = np.zeros((n_groups, self.n_sums))
        sums[group_indices[starts]] = np.transpose(aggregates)
        return sums

    def solve(
        self, sums: np.ndarray, current_factors: np.ndarray | None = None
    ) -> dict[str, np.ndarray]:
        """Return the optimal ``factors`` with their ``n_ratings``, ``squared_error`` and ``objective``.

        If ``current_factors`` is given, also return ``gain``, the reduction in the objective relative to them.
        """
        size, (upper_rows, upper_cols) = self.size, np.triu_indices(self.size + 1)
        moments = np.empty((len(sums), size + 1, size + 1))
        moments[:, upper_rows, upper_cols] = moments[:, upper_cols, upper_rows] = sums[
            :, :-1
        ]
        gram = moments[:, :size, :size]
        rhs = moments[:, :size, size]
        rating_squares = moments[:, size, size]
        ridge = self.penalty * sums[:, -1]
        regularized_gram = gram + ridge[:, None, None] * np.eye(size)
        factors = np.linalg.solve(regularized_gram, rhs[:, :, None])[:, :, 0]
        min_loss = rating_squares - (factors * rhs).sum(axis=1)
        solved = {
            "n_ratings": sums[:, -1].astype(np.int64),
            "factors": factors,
            "squared_error": np.maximum(
                0, min_loss - ridge * (factors * factors).sum(axis=1)
            ),
            "objective": min_loss + self.penalty * np.trace(gram, axis1=1, axis2=2),
        }
        if current_factors is not None:
            solved["gain"] = np.einsum(
                "ni,nij,nj->n",
                factors - current_factors,
                regularized_gram,
                factors - current_factors,
            )
        return solved

    def solved_rows(
        self,
        ids: np.ndarray,
        sums: np.ndarray,
        current_factors: np.ndarray | None = None,
    ) -> pa.RecordBatch:
        """Return the result of :meth:`solve` as a record batch with one row per id."""
        solved = self.solve(sums, current_factors)
        offsets = np.arange(len(ids) + 1, dtype=np.int32) * self.size
        factors = pa.ListArray.from_arrays(offsets, solved["factors"].ravel())
        return pa.record_batch({"id": ids, **solved, "factors": factors})


def dispatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode entry rows as messages addressed to their blocks."""
    batches = iter(batches)
    for first_batch in batches:
        next_batches = itertools.islice(
            batches, ENTRIES_PER_DISPATCH // max(1, len(first_batch))
        )
        table = pa.Table.from_batches([first_batch, *next_batches])
        required_fields = (
            table[name].to_numpy() for name in ("id", "via_block", "is_summed")
        )
        rating_fields = (
            table[name].fill_null(0).to_numpy() for name in ("via", "rating")
        )
        entries = _build_records(
            ENTRY_DTYPE,
            *required_fields,
            *rating_fields,
            table["rating"].is_valid().to_numpy(),
        )
        yield from _dispatch_entries(table["block"].to_numpy(), entries).to_batches()


def pack_block(messages: pa.Table) -> pa.Table:
    """Pack the entries sent to a block into a single row of serialized arrays."""
    entries = _decode_messages(messages, ENTRY_DTYPE)
    entries = entries[np.lexsort((entries["via"], entries["id"]))]
    ids, blocks, is_summed, neighbor_ids, values, is_rated = (
        np.ascontiguousarray(entries[name]) for name in ENTRY_DTYPE.names
    )
    ids, rows = np.unique_inverse(ids)
    routes = _distinct(blocks[~is_summed].astype(np.int64) << 32 | rows[~is_summed])
    _, neighbor_indices = np.unique_inverse(neighbor_ids[is_rated])
    _, neighbor_indices = np.unique_inverse(
        blocks[is_rated].astype(np.int64) << 32 | neighbor_indices
    )
    summed_indices = np.flatnonzero(is_summed)[
        np.lexsort((neighbor_ids[is_summed], blocks[is_summed]))
    ]
    arrays = {
        "ids": ids,
        "ratings": _build_records(
            ARRAY_DTYPES["ratings"], rows[is_rated], neighbor_indices, values[is_rated]
        ),
        "routes": _build_records(
            ARRAY_DTYPES["routes"], routes >> 32, routes & 0xFFFFFFFF
        ),
        "of_busy_partners": _build_records(
            ARRAY_DTYPES["of_busy_partners"],
            *(a[summed_indices] for a in (blocks, rows, neighbor_ids, values)),
        ),
    }
    return pa.table(
        {
            "own_block": messages["block"][:1],
            **{name: [_to_byte_planes(a)] for name, a in arrays.items()},
        }
    )


def send(packed: pa.Table, vectors: pa.Table, equations: NormalEquations) -> pa.Table:
    """Build a block's outgoing messages from the given factor ``vectors``."""
    block = _unpacked(packed)
    factors = pc.list_flatten(
        vectors["factors"].take(pc.index_in(block["ids"], vectors["id"]))
    ).to_numpy()
    return _build_factor_messages(
        block, factors.reshape(len(block["ids"]), equations.size), equations
    )


def relay(packed: pa.Table, messages: pa.Table, equations: NormalEquations) -> pa.Table:
    """Solve a block's vectors from its incoming messages and return its outgoing messages."""
    block = _unpacked(packed)
    return _build_factor_messages(
        block,
        equations.solve(_sum_received_messages(block, messages, equations))["factors"],
        equations,
    )


def finish(
    packed: pa.Table, messages: pa.Table, equations: NormalEquations
) -> pa.Table:
    """Solve a block's vectors from its incoming messages and return one row per id."""
    block = _unpacked(packed)
    solved = pa.table(
        equations.solved_rows(
            block["ids"], _sum_received_messages(block, messages, equations)
        )
    )
    return solved.append_column("block", [block["number"].repeat(len(solved))])


def offer(packed: pa.Table, states: pa.Table, equations: NormalEquations) -> pa.Table:
    """Build messages like :func:`send`, but allow missing vectors and include each id's ``has_moved`` flag."""
    block = _unpacked(packed)
    block_states = _get_block_states(block, states, equations.size)
    updates = _route_to_blocks(
        block,
        _build_records(
            _factor_update_dtype(equations.size),
            block_states["factors"],
            block_states["is_known"],
            block_states["has_moved"],
        ),
    )
    hot_key_ratings = block["of_busy_partners"][
        block_states["is_known"][block["of_busy_partners"]["row"]]
    ]
    if not len(hot_key_ratings):
        return updates
    return pa.concat_tables(
        [
            updates,
            _build_partial_sum_messages(
                block,
                hot_key_ratings,
                block_states["factors"],
                equations,
                block_states["has_moved"],
            ),
        ]
    )


def revise(
    packed: pa.Table, arrived: pa.Table, equations: NormalEquations, tolerance: float
) -> pa.Table:
    """Compute the next state of a block's ids from their current state rows and their neighbors' updates.

    Only active ids are solved: those flagged ``is_woken`` or with an updated neighbor. A vector is updated if it was
    missing or if the gain exceeds ``tolerance`` times its objective.
    """
    block = _unpacked(packed)
    updates = _decode_messages(arrived, _factor_update_dtype(equations.size))
    ids = block["ids"]
    ratings = block["ratings"]
    block_states = _get_block_states(block, arrived, equations.size)
    totals = np.zeros((len(ids), equations.n_sums + 1))
    partial_sums = _decode_messages(arrived, _message_dtype(equations.n_sums + 1), True)
    np.add.at(totals, ids.searchsorted(partial_sums["id"]), partial_sums["numbers"])
    is_active = block_states["is_woken"] | (totals[:, -1] > 0)
    is_active[ratings["row"][updates["has_moved"][ratings["partner"]]]] = True

    ratings = ratings[
        is_active[ratings["row"]] & updates["is_known"][ratings["partner"]]
    ]
    neighbor_factors = np.ascontiguousarray(updates["factors"].T).take(
        ratings["partner"], axis=1
    )
    sums = totals[:, :-1] + equations.sums(
        ratings["row"], len(ids), neighbor_factors, ratings["value"]
    )
    is_solved = is_active & (sums[:, -1] > 0)
    solved = equations.solve(sums[is_solved], block_states["factors"][is_solved])

    n_ratings = block_states["n_ratings"].copy()
    gain = np.zeros(len(ids))
    objective = np.zeros(len(ids))
    n_ratings[is_solved], gain[is_solved], objective[is_solved] = map(
        solved.get, ("n_ratings", "gain", "objective")
    )
    should_update = is_solved & (
        ~block_states["is_known"] | (gain > tolerance * objective)
    )
    block_states["factors"][should_update], is_known = (
        solved["factors"][should_update[is_solved]],
        block_states["is_known"] | should_update,
    )
    offsets = np.append(0, is_known.cumsum() * equations.size).astype(np.int32)
    return pa.table(
        {
            "block": block["number"].repeat(len(ids)),
            "id": ids,
            "n_ratings": n_ratings,
            "factors": pa.ListArray.from_arrays(
                offsets,
                block_states["factors"][is_known].ravel(),
                mask=pa.array(~is_known),
            ),
            "is_woken": np.zeros(len(ids), bool),
            "has_moved": should_update,
            "is_changed": block_states["is_changed"]
            | should_update
            | (n_ratings != block_states["n_ratings"]),
            "gain": gain,
            "objective": objective,
        }
    )


def send_initial_labels(packed: pa.Table) -> pa.Table:
    """Start label propagation by sending each id's hash to its neighbors."""
    block = _unpacked(packed)
    return _route_to_blocks(block, _initial_labels(block))


def vote(packed: pa.Table, messages: pa.Table) -> pa.Table:
    """Assign each id the most frequent label among its neighbors and send them the new label."""
    block = _unpacked(packed)
    return _route_to_blocks(block, _majority_labels(block, messages))


def count_votes(packed: pa.Table, messages: pa.Table) -> pa.Table:
    """Return each id's current ``block``, final community label (``niche``) and contribution to block ``load``."""
    block = _unpacked(packed)
    ids = block["ids"]
    communities = _majority_labels(block, messages).astype(np.int64)
    loads = 1 + np.bincount(block["ratings"]["row"], minlength=len(ids))
    return pa.table(
        {
            "block": block["number"].repeat(len(ids)),
            "id": ids,
            "niche": communities,
            "load": loads,
        }
    )


def announce(packed: pa.Table, places: pa.Table) -> pa.Table:
    """Send each id's ``new_block`` to its neighbors.

    The block also sends the assignments to itself, flagged ``is_summed``, for use in :func:`move`.
    """
    block = _unpacked(packed)
    places = _build_records(
        ASSIGNMENT_DTYPE, block["ids"], places.sort_by("id")["new_block"].to_numpy()
    )
    return pa.concat_tables(
        [
            _route_to_blocks(block, places),
            _encode_messages(block["number"].repeat(len(places)), places, True),
        ]
    )


def move(packed: pa.Table, messages: pa.Table) -> pa.Table:
    """Send a block's entries to their newly assigned blocks, and send updated routes to its hot-key neighbors."""
    block = _unpacked(packed)
    ratings = block["ratings"]
    hot_key_ratings = block["of_busy_partners"]
    assignments = _decode_messages(messages, ASSIGNMENT_DTYPE, True)[ratings["row"]]
    neighbor_assignments = _decode_messages(messages, ASSIGNMENT_DTYPE)[
        ratings["partner"]
    ]
    is_summed = np.isin(ratings["row"], hot_key_ratings["row"]) & np.isin(
        neighbor_assignments["id"], hot_key_ratings["id"]
    )
    entries = _build_records(
        ENTRY_DTYPE,
        assignments["id"],
        neighbor_assignments["block"],
        is_summed,
        neighbor_assignments["id"],
        ratings["value"],
        True,
    )
    required_routes = np.column_stack(
        [
            neighbor_assignments["block"][is_summed],
            neighbor_assignments["id"][is_summed],
            assignments["block"][is_summed],
        ]
    )
    hot_key_blocks, hot_keys, target_blocks = np.unique(required_routes, axis=0).T
    routes = _build_records(ENTRY_DTYPE, hot_keys, target_blocks, False, 0, 0.0, False)
    return _dispatch_entries(
        np.append(assignments["block"], hot_key_blocks).astype(np.int32),
        np.append(entries, routes),
    )


def _initial_labels(block: dict[str, np.ndarray]) -> np.ndarray:
    return (
        block["ids"].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    ).astype(LABEL_DTYPE)


def _majority_labels(block: dict[str, np.ndarray], messages: pa.Table) -> np.ndarray:
    """Return each id's most frequent neighbor label, or its initial label if it received none.

    Ties are broken by the highest label, which lets a whole community converge on one label.
    """
    ratings = block["ratings"]
    labels = _initial_labels(block)
    row_label_keys = (
        ratings["row"].astype(np.int64) << 32
        | _decode_messages(messages, LABEL_DTYPE)[ratings["partner"]]
    )
    row_label_keys, counts = np.unique(row_label_keys, return_counts=True)
    starts = np.flatnonzero(np.diff(row_label_keys >> 32, prepend=-1))
    labels[row_label_keys[starts] >> 32] = (
        np.maximum.reduceat(counts << 32 | row_label_keys & 0xFFFFFFFF, starts)
        & 0xFFFFFFFF
    )
    return labels


def _sum_received_messages(
    block: dict[str, np.ndarray], messages: pa.Table, equations: NormalEquations
) -> np.ndarray:
    partial_sums = _decode_messages(messages, _message_dtype(equations.n_sums), True)
    ratings = block["ratings"]
    factors = np.ascontiguousarray(
        _decode_messages(messages, np.dtype("f8")).reshape(-1, equations.size).T
    )
    sums = equations.sums(
        ratings["row"],
        len(block["ids"]),
        factors.take(ratings["partner"], axis=1),
        ratings["value"],
    )
    np.add.at(
        sums, block["ids"].searchsorted(partial_sums["id"]), partial_sums["numbers"]
    )
    return sums


def _build_factor_messages(
    block: dict[str, np.ndarray], factors: np.ndarray, equations: NormalEquations
) -> pa.Table:
    factor_messages = _route_to_blocks(block, factors)
    hot_key_ratings = block["of_busy_partners"]
    if not len(hot_key_ratings):
        return factor_messages
    return pa.concat_tables(
        [
            factor_messages,
            _build_partial_sum_messages(block, hot_key_ratings, factors, equations),
        ]
    )


def _build_partial_sum_messages(
    block: dict[str, np.ndarray],
    ratings: np.ndarray,
    factors: np.ndarray,
    equations: NormalEquations,
    *flags: np.ndarray,
) -> pa.Table:
    """Pre-aggregate ``ratings`` per hot-key neighbor. For each flag, append the count of ratings from flagged ids."""
    is_group_start = np.append(True, ratings["id"][1:] != ratings["id"][:-1])
    group_indices = is_group_start.cumsum() - 1
    local_factors = factors.T.take(ratings["row"], axis=1)
    counts = (np.bincount(group_indices, flag[ratings["row"]]) for flag in flags)
    sums = np.column_stack(
        [
            equations.sums(
                group_indices, is_group_start.sum(), local_factors, ratings["value"]
            ),
            *counts,
        ]
    )
    sums = _build_records(
        _message_dtype(sums.shape[1]), ratings["id"][is_group_start], sums
    )
    return _encode_messages(
        ratings["block"][is_group_start], sums, True, block["number"]
    )


def _get_block_states(
    block: dict[str, np.ndarray], states: pa.Table, n_factors: int
) -> dict[str, np.ndarray]:
    """Return the state of each id in the block. Missing vectors are zero-filled, with ``is_known`` set to False."""
    states = states.select(STATE_COLUMNS).take(pc.index_in(block["ids"], states["id"]))
    factors = np.zeros((len(states), n_factors))
    is_known = states["factors"].is_valid().to_numpy()
    factors[is_known] = (
        pc.list_flatten(states["factors"]).to_numpy().reshape(-1, n_factors)
    )
    scalar_columns = {
        name: states[name].to_numpy() for name in STATE_COLUMNS if name != "factors"
    }
    return {**scalar_columns, "factors": factors, "is_known": is_known}


def _route_to_blocks(block: dict[str, np.ndarray], values: np.ndarray) -> pa.Table:
    """Send each id's value to the blocks that need it. Ids are omitted because receivers match values by position."""
    return _encode_messages(
        block["routes"]["block"], values[block["routes"]["row"]], False, block["number"]
    )


def _dispatch_entries(blocks: np.ndarray, entries: np.ndarray) -> pa.Table:
    order = np.argsort(blocks, kind="stable")
    return _encode_messages(blocks[order], entries[order], False)


def _encode_messages(
    blocks: np.ndarray,
    records: np.ndarray,
    is_summed: bool,
    sender: np.ndarray | int = 0,
) -> pa.Table:
    """Encode one message per run of equal ``blocks``: the uncompressed byte length, then the compressed records."""
    starts = np.flatnonzero(np.diff(blocks, prepend=-1))
    codec = pa.Codec("zstd")
    runs = (
        _to_byte_planes(records[start:end])
        for start, end in itertools.pairwise([*starts, len(blocks)])
    )
    payloads = pa.array(
        [len(run).to_bytes(8) + codec.compress(run, asbytes=True) for run in runs],
        pa.binary(),
    )
    headers = {
        "sender": np.full(len(starts), sender, np.int32),
        "is_summed": np.full(len(starts), is_summed),
    }
    return pa.table({"block": blocks[starts], **headers, "records": payloads})


def _decode_messages(
    messages: pa.Table, dtype: np.dtype, is_summed: bool = False
) -> np.ndarray:
    """Decode the records of the messages matching ``is_summed``, ordered by sender."""
    matching = messages.filter(pc.equal(messages["is_summed"], is_summed)).sort_by(
        "sender"
    )
    codec = pa.Codec("zstd")
    runs = (
        codec.decompress(payload[8:], int.from_bytes(payload[:8]))
        for payload in matching["records"].to_pylist()
    )
    return np.concatenate(
        [np.empty(0, dtype), *(_from_byte_planes(run, dtype) for run in runs)]
    )


def _to_byte_planes(records: np.ndarray) -> bytes:
    """Byte-shuffle records (all first bytes, then all second bytes, and so on) for much better compression."""
    return (
        records.ravel().view(np.uint8).reshape(-1, records.itemsize).T.copy().tobytes()
    )


def _from_byte_planes(planes: bytes, dtype: np.dtype) -> np.ndarray:
    return (
        np.frombuffer(planes, np.uint8)
        .reshape(dtype.itemsize, -1)
        .T.copy()
        .ravel()
        .view(dtype)
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _message_dtype(width: int) -> np.dtype:
    return np.dtype([("id", "i8"), ("numbers", "f8", (width,))])


def _factor_update_dtype(n_factors: int) -> np.dtype:
    return np.dtype(
        [("factors", "f8", (n_factors,)), ("is_known", "?"), ("has_moved", "?")]
    )


def _build_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def _unpacked(packed: pa.Table) -> dict[str, np.ndarray]:
    arrays = {
        name: _from_byte_planes(b"".join(packed[name].to_pylist()), dtype)
        for name, dtype in ARRAY_DTYPES.items()
    }
    return {"number": packed["own_block"].to_numpy(), **arrays}

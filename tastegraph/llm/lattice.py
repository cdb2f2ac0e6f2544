"""Vectorized Viterbi decoding over the subword lattices of a batch of words.

A word's lattice has an edge for each piece that occurs in its bytes. All words advance together, one byte per step
of the max-plus recurrence, so the number of Python iterations equals the byte length of the longest word.

Under a BPE model an edge's weight depends on the previous piece. Every prefix has exactly one path of weight 0,
which is its own encoding, so each position only needs to store the last piece of that path.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastegraph.llm.batches import slice_by_size, to_list_array

# The lattice edges for a batch of words use about 150 times as much memory as the words themselves.
RUN_BYTES = 1 << 17
SLOT_BITS, REMEMBERED_BITS = 19, 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_bpe_merges(
    text: str, scores: Mapping[str, float]
) -> Iterator[tuple[list[str], float]]:
    """Yield the pieces and next merge score at each BPE stage. Merges go by highest score, leftmost first on ties."""
    pieces = list(text)
    while True:
        merge_scores = [
            scores.get(left + right, -math.inf)
            for left, right in itertools.pairwise(pieces)
        ]
        best_score = max(merge_scores, default=-math.inf)
        yield pieces, best_score
        if best_score == -math.inf:
            return
        idx = merge_scores.index(best_score)
        pieces = [*pieces[:idx], pieces[idx] + pieces[idx + 1], *pieces[idx + 2 :]]


class VectorizedHashTable:
    """A hash table with non-negative integer keys that looks up an array of keys at once."""

    def __init__(self, entries: Mapping[int, float], missing: float) -> None:
        hashes = _hash_keys(np.fromiter(entries, np.int64, len(entries)))
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.values = np.array([*entries.values(), missing])[np.append(order, -1)]
        self.first = self.hashes.searchsorted(
            np.arange(1 << SLOT_BITS, dtype=np.uint64) << 64 - SLOT_BITS
        ).astype("i4")

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        hashes = _hash_keys(keys)
        positions = self.first[(hashes >> 64 - SLOT_BITS).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self.hashes[positions] < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self.hashes[positions[pending]] < hashes[pending]]
        return self.values[np.where(self.hashes[positions] == hashes, positions, -1)]


class MergeOrder:
    """Determines which pieces can be adjacent in a BPE encoding, using each piece's own merge history."""

    def __init__(
        self, scores: Mapping[str, float], ids: Mapping[str, int], n_ids: int
    ) -> None:
        self.width = n_ids + 1
        self.first_stage = np.zeros(n_ids + 1, np.int64)
        # Stage 0 is reserved for fallback bytes and the start-of-word sentinel, which never merge.
        stages = [(n_ids, n_ids, -math.inf)]
        merge_scores = {}
        self.unreachable = set()
        for piece, piece_id in ids.items():
            history = list(iter_bpe_merges(piece, scores))
            if len(history) < len(piece):
                self.unreachable.add(piece)
                continue
            self.first_stage[piece_id] = len(stages)
            stages += [
                (ids[parts[0]], ids[parts[-1]], score) for parts, score in history
            ]
            if len(piece) > 1:
                left, right = history[-2][0]
                merge_scores[ids[left] * self.width + ids[right]] = scores[piece]
        self.heads, self.tails, self.next_score = map(np.array, zip(*stages))
        self.joined = VectorizedHashTable(merge_scores, -math.inf)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of ids re-encodes to the same pair. Results for recent pairs are cached."""
        pair_keys = left * self.width + right
        slots = (_hash_keys(pair_keys) >> 64 - REMEMBERED_BITS).view(np.int64)
        cached = self._remembered[slots]
        if len(misses := np.flatnonzero(cached >> 1 != pair_keys)):
            self._remembered[slots[misses]] = cached[misses] = pair_keys[
                misses
            ] << 1 | self._replayed(left[misses], right[misses])
        return cached & 1 == 1

    def _replayed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in order, returning False where a merge across their boundary takes priority."""
        is_separate = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        left = self.first_stage[left]
        right = self.first_stage[right]
        while len(pair_idx):
            left_score = self.next_score[left]
            right_score = self.next_score[right]
            cross_score = self.joined[self.tails[left] * self.width + self.heads[right]]
            is_merged = (cross_score > left_score) & (cross_score >= right_score)
            left_first = left_score >= right_score
            is_separate[pair_idx[is_merged]] = False
            pending = np.flatnonzero(
                ~is_merged & (np.maximum(left_score, right_score) > -math.inf)
            )
            pair_idx = pair_idx[pending]
            left = (left + left_first)[pending]
            right = (right + ~left_first)[pending]
        return is_separate

    @functools.cached_property
    def _remembered(self) -> np.ndarray:
        return np.full(1 << REMEMBERED_BITS, -1)


class Lattice:
    """A subword encoder built from piece ``scores`` and ``ids``. Each character of a piece must itself be a piece.

    Unknown characters fall back to their ``byte_ids`` on every path, so byte scores don't affect the result.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        ids: Mapping[str, int],
        byte_ids: list[int],
        is_bpe: bool,
    ) -> None:
        self.byte_ids = np.array(byte_ids)
        self.n_ids = max(*ids.values(), *byte_ids) + 1
        self.order = MergeOrder(scores, ids, self.n_ids) if is_bpe else None
        reachable = {
            piece.encode(): n
            for piece, n in ids.items()
            if not (is_bpe and piece in self.order.unreachable)
        }
        self.scores, self.sizes = np.zeros(self.n_ids), np.ones(self.n_ids, np.int64)
        self.scores[list(ids.values())] = [scores[piece] for piece in ids]
        self.sizes[list(reachable.values())] = list(map(len, reachable))

        # For each piece, list the pieces that are suffixes of it, shortest first.
        suffix_ids = [[piece_id] for piece_id in range(self.n_ids)]
        for piece, piece_id in reachable.items():
            suffix_ids[piece_id] = [
                reachable[piece[-n:]]
                for n in range(1, len(piece) + 1)
                if piece[-n:] in reachable
            ]
        self.endings = pa.array(suffix_ids, pa.list_(pa.int64()))

        # Build a trie whose first 256 nodes are the single bytes.
        prefixes = (piece[:n] for piece in reachable for n in range(2, len(piece) + 1))
        nodes = {
            key: n
            for n, key in enumerate(
                dict.fromkeys([*(bytes([byte]) for byte in range(256)), *prefixes])
            )
        }
        self.children = VectorizedHashTable(
            {nodes[key[:-1]] << 8 | key[-1]: n for key, n in nodes.items() if n >= 256},
            -1,
        )
        self.piece_at = np.array([reachable.get(key, -1) for key in nodes])
        self.is_spanned = np.zeros(1 << 16, bool)
        self.is_spanned[[key[-2] << 8 | key[-1] for key in nodes if len(key) > 1]] = (
            True
        )
        self.is_spanned.reshape(256, 256)[:, 0x80:0xC0] = True

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the piece ids on the best path for each text.

        Every path passes through any character boundary that no piece spans. Texts are split into words at those
        boundaries, and each distinct word is encoded once.
        """
        data, offsets = _get_string_buffers(pa.array(texts, pa.string()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.is_spanned[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        ).dictionary_encode()
        sizes = pc.binary_length(words.dictionary).to_numpy()
        by_size = np.argsort(sizes, kind="stable")
        batches = (
            words.dictionary.take(by_size[rows])
            for rows in slice_by_size(sizes[by_size], RUN_BYTES)
        )
        ids = (
            pa.concat_arrays([self._best_paths(batch) for batch in batches])
            .take(np.argsort(by_size))
            .take(words.indices)
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(boundaries.searchsorted(offsets)), ids.values
        )

    def _best_paths(self, words: pa.Array) -> pa.ListArray:
        data, offsets = _get_string_buffers(words)
        last_pieces = self._last_pieces(data, offsets)
        on_path = np.zeros(len(data), bool)
        ends = offsets[1:] - 1
        starts = offsets[:-1]
        while len(ends):
            on_path[ends] = True
            ends = ends - self.sizes[last_pieces[ends]]
            ends, starts = ends[ends >= starts], starts[ends >= starts]
        ends = np.flatnonzero(on_path)
        return to_list_array(
            last_pieces[ends].astype(np.int32), np.diff(ends.searchsorted(offsets))
        )

    def _last_pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the last piece of the best path ending at each byte of each word, preferring longer pieces on ties."""
        depths = np.arange(len(data)) - offsets[:-1].repeat(np.diff(offsets))
        by_depth = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        edges = self.endings.take(self._longest_pieces(data, depths)[by_depth])
        pieces = edges.values.to_numpy()
        ends = by_depth.repeat(edges.value_lengths().to_numpy())
        # The extra slot at index -1 is the start-of-word sentinel.
        sizes = self.sizes[pieces]
        prev_ends = np.where(sizes > depths[ends], -1, ends - sizes)
        best_scores = np.append(np.full(len(data), -math.inf), 0)
        last_pieces = np.full(len(data) + 1, self.n_ids)
        step_offsets = edges.offsets.to_numpy()[
            np.append(0, np.bincount(depths).cumsum())
        ]
        for step in itertools.starmap(slice, itertools.pairwise(step_offsets.tolist())):
            piece = pieces[step]
            end = ends[step]
            prev_end = prev_ends[step]
            if self.order:
                best_edges = np.flatnonzero(
                    self.order.stay_apart(last_pieces[prev_end], piece)
                )
            else:
                path_scores = best_scores[prev_end] + self.scores[piece]
                np.maximum.at(best_scores, end, path_scores)
                best_edges = np.flatnonzero(path_scores == best_scores[end])
            last_pieces[end[best_edges]] = piece[best_edges]
        return last_pieces

    def _longest_pieces(self, data: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return the id of the longest piece ending at each byte, falling back to the byte's own id."""
        longest = self.byte_ids[data]
        has_next = np.append(depths[1:] > 0, False)
        ends = np.arange(len(data))
        nodes = data.astype(np.int64)
        while len(ends):
            matches = np.flatnonzero(self.piece_at[nodes] >= 0)
            longest[ends[matches]] = self.piece_at[nodes[matches]]
            nodes = self.children[nodes << 8 | data.take(ends + 1, mode="clip")]
            active = np.flatnonzero(has_next[ends] & (nodes >= 0))
            ends, nodes = ends[active] + 1, nodes[active]
        return longest


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    """Apply a collision-free multiplicative hash to 64-bit keys."""
    return keys.view(np.uint64) * _HASH_MULTIPLIER


def _get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets, including the final end offset, of a newly built (unsliced) string array."""
    offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
    return np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1]), offsets

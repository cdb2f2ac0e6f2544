"""Represent the words in a batch of texts as byte offsets, to avoid copying each word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tastegraph.llm.batches import rolling_hashes


class WordSpans:
    """Words split on ASCII whitespace, stored as ``starts`` and ``stops`` offsets into a shared ``data`` buffer.

    ``owners`` holds each word's text index, ``counts`` each text's word count, and ``before`` the number of words in
    all preceding texts.
    """

    def __init__(self, texts: pa.Array) -> None:
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
        self.data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        self._offsets = offsets - offsets[0]
        in_word = (self.data != 32) & (self.data - np.uint8(9) >= 5)
        follows_word = np.append(False, in_word)
        precedes_word = np.append(in_word, False)
        follows_word[self._offsets] = precedes_word[self._offsets] = False
        self.starts = np.flatnonzero(in_word > follows_word[:-1]).astype(np.int32)
        self.stops = np.flatnonzero(in_word > precedes_word[1:]).astype(np.int32) + 1
        bounds = self.starts.searchsorted(self._offsets)
        self.before = bounds[:-1]
        self.counts = np.diff(bounds)
        self.owners = np.arange(len(texts), dtype=np.int32).repeat(self.counts)

    def places(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the position of each given word within its own text."""
        return word_indices - self.before[self.owners[word_indices]]

    def take(self, word_indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        offsets = np.append(
            np.column_stack([self.starts, self.stops]), np.int32(len(self.data))
        )
        return _strings_from_buffers(offsets, self.data).take(2 * word_indices)

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of each sliding window of ``length`` words that lies within one text."""
        return np.flatnonzero(
            self.owners[: max(0, len(self.owners) - length + 1)]
            == self.owners[length - 1 :]
        )

    def window_hashes(self, length: int) -> np.ndarray:
        """Return a fast hash of each of :meth:`windows`, using only each word's size and first and last eight bytes."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        sizes = (self.stops - self.starts).astype(np.uint64)
        byte_masks = np.uint64(2**64 - 1) >> 64 - 8 * np.minimum(sizes, 8)
        hashes = sizes << 56
        for start in (self.starts, np.maximum(self.starts, self.stops - 8)):
            hashes += uint64_view[start] & byte_masks
            hashes *= 0xBF58476D1CE4E5B9
            hashes ^= hashes >> 32
        window_starts = self.windows(length)
        return rolling_hashes(hashes, window_starts, window_starts + length)

    def without(self, word_indices: np.ndarray) -> pa.Array:
        """Return the texts with the given words and their trailing whitespace removed. Indices must be sorted."""
        starts = self.starts[word_indices]
        stops = np.append(self.starts[1:], len(self.data))[word_indices]
        stops = np.minimum(stops, self._offsets[self.owners[word_indices] + 1])
        run_lengths = np.diff(
            np.column_stack([starts, stops]).ravel(), prepend=0, append=len(self.data)
        )
        n_removed = np.append(0, np.cumsum(stops - starts))[
            starts.searchsorted(self._offsets)
        ]
        return _strings_from_buffers(
            self._offsets - n_removed,
            self.data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)],
        )


def _strings_from_buffers(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)

"""SentencePiece tokenization as a weighted lattice, with max-plus transfer matrices for chunked decoding.

Each path through the lattice is a segmentation. For a unigram model, its weight is the sum of its piece scores. For
a BPE model, a segmentation is canonical if and only if every pair of adjacent pieces encodes to itself (Berglund and
van der Merwe, 2023), so those transitions have weight 0 and all others -inf. In both cases the best path is the
encoding.

The state at a chunk boundary is the piece that covers the first character after the boundary. A chunk's transfer
matrix holds the best path weight from each entry state to each exit state.
"""

from __future__ import annotations

import functools
import itertools
import math
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from tastegraph.llm.batches import BoundedCache, to_list_array
from tastegraph.llm.lattice import Lattice, iter_bpe_merges

SPACE = "▁"
Span = tuple[int, int]
# Reachable piece -> entry state -> (best path weight, backpointer to the previous piece).
Trellis = dict[Span, dict[Span, tuple[float, Span | None]]]


class PieceModel:
    """A tokenizer for a serialized unigram or BPE model. The SentencePiece library is used only for normalization.

    The model must have byte fallback, no pieces that cross word boundaries, and a single-character piece for every
    character that appears in any piece.
    """

    def __init__(self, serialized: bytes) -> None:
        model = model_format.ModelProto.FromString(serialized)
        types = model_format.ModelProto.SentencePiece
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        self.scores = {
            piece.piece: piece.score
            for piece in model.pieces
            if piece.type == types.NORMAL
        }
        if (
            trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
            or not trainer.byte_fallback
            or any(
                piece.type in (types.USER_DEFINED, types.UNUSED)
                for piece in model.pieces
            )
            or not normalizer.escape_whitespaces
            or any(SPACE in piece.lstrip(SPACE) for piece in self.scores)
            or not self.scores.keys() >= set("".join(self.scores))
        ):
            raise ValueError(
                "Expected a unigram or BPE model with byte fallback whose pieces are parts of words"
            )
        self.is_bpe = trainer.model_type == trainer.BPE
        self.adds_space = normalizer.add_dummy_prefix
        self.longest, self.fallback_score = (
            max(map(len, self.scores)),
            min(self.scores.values()) - 10,
        )
        decoders = {
            types.NORMAL: lambda piece: piece.replace(SPACE, " ").encode(),
            types.BYTE: lambda piece: bytes.fromhex(piece[3:5]),
            types.UNKNOWN: lambda _: trainer.unk_surface.encode(),
            types.CONTROL: lambda _: b"",
        }
        self.surfaces = pa.array(
            [decoders[piece.type](piece.piece) for piece in model.pieces]
        )
        self.serialized = serialized
        self.ids = {
            piece.piece: piece_id for piece_id, piece in enumerate(model.pieces)
        }
        # Use a plain space, which takes one lattice step, instead of the space marker, which takes three.
        by_text = {piece.replace(SPACE, " "): piece for piece in self.scores}
        scores, ids = (
            {text: table[piece] for text, piece in by_text.items()}
            for table in (self.scores, self.ids)
        )
        self.lattice = Lattice(
            scores,
            ids,
            [self.ids[f"<0x{byte:02X}>"] for byte in range(256)],
            self.is_bpe,
        )

    def normalize(self, text: str) -> str:
        """Apply the model's normalization to produce the lattice input."""
        return self._normalizer.normalize(text)

    def encode(self, normalized_texts: list[str]) -> pa.ListArray:
        """Encode runs of whole words as token ids. Their best paths are independent of any boundary state."""
        return self.lattice.encode(
            [text.replace(SPACE, " ") for text in normalized_texts]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping null ids and replacing invalid UTF-8 with U+FFFD."""
        surfaces = self.surfaces.take(ids.flatten()).fill_null(b"")
        joined = pc.binary_join(
            to_list_array(surfaces, ids.value_lengths().fill_null(0).to_numpy()), b""
        )
        texts = (
            text.removeprefix(b" " * self.adds_space) for text in joined.to_pylist()
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def step(self, piece: str, next_piece: str) -> float:
        """Return the transition weight from ``piece`` to ``next_piece``, which is empty at the end of a word."""
        return (
            self._joins[piece, next_piece]
            if self.is_bpe
            else self.scores.get(piece, self.fallback_score)
        )

    def ids_of(self, piece: str) -> list[int]:
        """Return the id of a piece, or the byte fallback ids of an out-of-vocabulary character."""
        return (
            [self.ids[piece]]
            if piece in self.scores
            else self.lattice.byte_ids[list(piece.encode())].tolist()
        )

    @functools.cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized)

    @functools.cached_property
    def _joins(self) -> BoundedCache:
        def score_pair(pair: tuple[str, str]) -> float:
            *_, (merged, _) = iter_bpe_merges("".join(pair), self.scores)
            return 0.0 if merged == list(filter(None, pair)) else -math.inf

        return BoundedCache(score_pair)


class Chunk:
    """The text ``window[start:stop]``, where ``window`` includes one maximum piece length of context on each side.

    Only words split by the chunk boundaries depend on the boundary states. The whole words between them add a
    constant to every transfer matrix entry, which can't change the best path, so they are skipped until the backtrace.
    """

    def __init__(self, model: PieceModel, window: str, start: int, stop: int) -> None:
        first_boundary = re.compile(f"[^{SPACE}]{SPACE}").search(window, start, stop)
        self.cut = first_boundary.start() + 1 if first_boundary else stop
        tail_start = (
            len(window[: window.rindex(SPACE, 0, stop)].rstrip(SPACE))
            if first_boundary
            else stop
        )
        self.model, self.whole_words, self.text = (
            model,
            window[self.cut : tail_start],
            window[: self.cut] + window[tail_start:],
        )
        self.stop = stop - len(self.whole_words)
        self.entries, self.exits = self._states(start), self._states(self.stop)

    def matrix(self) -> list[list[float]]:
        """Return the transfer matrix of best path weights from each entry state to each exit state."""
        trellis = self._trellis(self.entries)
        return [
            [trellis.get(dst, {}).get(src, [-math.inf])[0] for dst in self.exits]
            for src in self.entries
        ]

    def backtrace(
        self, entry_index: int, exit_index: int
    ) -> tuple[list[int], list[int]]:
        """Return the token ids before and after the whole words, along the best path between two states.

        The exit state's piece is emitted by the next chunk.
        """
        entry = self.entries[entry_index]
        trellis = self._trellis([entry])
        span = self.exits[exit_index]
        prefix = []
        suffix = []
        while span := trellis[span][entry][1]:
            (prefix if span[0] < self.cut else suffix).extend(
                reversed(self.model.ids_of(self.text[slice(*span)]))
            )
        return prefix[::-1], suffix[::-1]

    def _states(self, position: int) -> list[Span]:
        if position == len(self.text):
            return self._pieces_from(position)
        starts = range(max(0, position - self.model.longest + 1), position + 1)
        return [
            span
            for start in starts
            for span in self._pieces_from(start)
            if span[1] > position
        ]

    def _pieces_from(self, start: int) -> list[Span]:
        """Return the piece spans at ``start``. Any single character is a piece; the end of the text is an empty one."""
        ends = range(start + 2, min(len(self.text), start + self.model.longest) + 1)
        multi_char_spans = [
            (start, end) for end in ends if self.text[start:end] in self.model.scores
        ]
        return [(start, min(start + 1, len(self.text))), *multi_char_spans]

    def _trellis(self, entries: list[Span]) -> Trellis:
        trellis: Trellis = {span: {span: (0.0, None)} for span in entries}
        for position in range(min(end for _, end in entries), self.stop + 1):
            starts = range(position - self.model.longest, position)
            incoming = [
                (start, position) for start in starts if (start, position) in trellis
            ]
            for left, right in itertools.product(
                incoming, self._pieces_from(position) if incoming else ()
            ):
                step_weight = self.model.step(
                    self.text[slice(*left)], self.text[slice(*right)]
                )
                if step_weight > -math.inf:
                    best_paths = trellis.setdefault(right, {})
                    for entry, (weight, _) in trellis[left].items():
                        if (
                            entry not in best_paths
                            or weight + step_weight > best_paths[entry][0]
                        ):
                            best_paths[entry] = (weight + step_weight, left)
        return trellis


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the best path's state at every boundary of consecutive chunks, including both ends.

    The max-plus product is associative, so adjacent matrices are multiplied pairwise until one remains. As the
    recursion unwinds, the outer states of each product determine its inner state.
    """
    if len(matrices) == 1:
        return [
            int(state)
            for state in np.unravel_index(matrices[0].argmax(), matrices[0].shape)
        ]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer = boundary_states(
        [(a[:, :, None] + b).max(axis=1) for a, b in pairs] + matrices[2 * len(pairs) :]
    )
    inner = [
        int((a[src] + b[:, dst]).argmax())
        for (a, b), src, dst in zip(pairs, outer, outer[1:])
    ]
    return [*itertools.chain.from_iterable(zip(outer, inner)), *outer[len(inner) :]]

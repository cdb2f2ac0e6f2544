"""The broadcast part of the suffix tree model, stored as one set of flat arrays per depth.

Texts are concatenated into a single symbol stream, where each text's end marker is also the initial context of the
next. A frequent n-gram's id is its index within its level, and its key packs its context id with its last symbol.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tastegraph.llm.batches import WordBatch

END, ABSENT = 0, -1


class Tokens(NamedTuple):
    """Encoded texts: ``symbols`` with a leading ``END``, token counts per text, and the out-of-vocabulary words."""

    symbols: np.ndarray
    lengths: np.ndarray
    rare_words: pa.Array


@dataclass(frozen=True)
class Vocabulary:
    """The in-vocabulary words, with symbol ids starting at 1, and the count of each symbol."""

    words: pa.Array
    counts: np.ndarray

    def encode(self, texts: pa.Array) -> Tokens:
        """Encode texts as a single symbol stream."""
        words = WordBatch.of(texts, lower=True)
        # Build the hash table from the slice's distinct words, which are far fewer than the vocabulary's.
        distinct = words.values.dictionary_encode()
        indices = np.full(len(distinct.dictionary) + 1, ABSENT, np.int32)
        indices[_find_indices(self.words, distinct.dictionary)] = np.arange(
            len(self.words)
        )
        indices = indices[distinct.indices.to_numpy()]
        symbols = np.full(1 + len(indices) + len(texts), END, np.int32)
        symbols[1 + np.arange(len(indices)) + words.owners] = np.where(
            indices < 0, ABSENT, indices + 1
        )
        return Tokens(symbols, words.counts + 1, words.values.filter(indices < 0))


class ContextLevel(NamedTuple):
    """The contexts of one length and their next symbols.

    Per n-gram: its key and the ``probability`` of its last symbol.
    Per context: whether it is ``retained``, and the ``backoff`` factor that scales its suffix's probability for
    unlisted symbols.
    """

    keys: np.ndarray
    probability: np.ndarray
    retained: np.ndarray
    backoff: np.ndarray


@dataclass(frozen=True)
class SuffixTree:
    """A suffix tree language model with backoff. A symbol's root probability is ``(count + 0.5) / root_mass``."""

    counts: np.ndarray
    root_mass: float
    levels: tuple[ContextLevel, ...] = ()

    def counts_of(self, symbols: np.ndarray) -> np.ndarray:
        """Return the training count of each symbol, or 0 if it is absent."""
        return np.where(symbols < 0, 0, self.counts[symbols])

    def grown(
        self,
        ngrams: np.ndarray,
        probability: np.ndarray,
        contexts: np.ndarray,
        backoff: np.ndarray,
    ) -> SuffixTree:
        """Return the tree extended by one level, given that level's n-grams and retained contexts as symbol rows."""
        n_contexts = len(self.levels[-1].keys if self.levels else self.counts)
        if not n_contexts:
            return self
        retained = np.zeros(n_contexts, bool)
        factors = np.ones(n_contexts)
        context_ids = self._numbers(contexts)
        retained[context_ids], factors[context_ids] = True, backoff
        keys = self._keys(self._numbers(ngrams[:, :-1]), ngrams[:, -1])
        return replace(
            self,
            levels=(*self.levels, ContextLevel(keys, probability, retained, factors)),
        )

    def probabilities(
        self, stream: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the root probability, conditional probability and match length of each symbol after the first.

        The conditional probability uses the longest retained suffix as context. The match length is the length of
        the longest n-gram in the tree that ends with the symbol.
        """
        root_probs = self._at_root(stream[1:])
        conditional_probs = root_probs.copy()
        steps = list(self._walk(stream))
        for level, (contexts, _), (_, ngrams) in zip(self.levels, steps, steps[1:]):
            retained_indices = np.flatnonzero(
                (contexts >= 0) & level.retained[contexts]
            )
            matched_indices = retained_indices[ngrams[retained_indices] >= 0]
            conditional_probs[retained_indices] *= level.backoff[
                contexts[retained_indices]
            ]
            conditional_probs[matched_indices] = level.probability[
                ngrams[matched_indices]
            ]
        return root_probs, conditional_probs, sum(ngrams >= 0 for _, ngrams in steps)

    def _walk(self, stream: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n from 1, yield the ids of the n-grams ending just before and at each symbol after the first."""
        contexts, symbols = stream[:-1], stream[1:]
        yield contexts, symbols
        for level in self.levels:
            ngrams = np.full(len(symbols), ABSENT, np.int32)
            candidates = np.flatnonzero((contexts >= 0) & (symbols >= 0))
            ngrams[candidates] = _find_indices(
                self._keys(contexts[candidates], symbols[candidates]), level.keys
            )
            # The stream ends with END, so the context that wraps around is ABSENT, as at the start of every other text.
            contexts = np.roll(np.where(symbols == END, ABSENT, ngrams), 1)
            yield contexts, ngrams

    def _numbers(self, ngrams: np.ndarray) -> np.ndarray:
        ids = ngrams[:, 0]
        for level, symbols in zip(self.levels, ngrams.T[1:]):
            ids = _find_indices(self._keys(ids, symbols), level.keys)
        return ids

    def _at_root(self, symbols: np.ndarray) -> np.ndarray:
        return (self.counts_of(symbols) + 0.5) / self.root_mass

    def _keys(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return contexts.astype(np.int64) * len(self.counts) + symbols


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash out-of-vocabulary words to ids. The hashes are negative, so they never collide with a symbol id."""
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_pylist()),
        np.uint64,
        len(words),
    )
    return (digests | np.uint64(1 << 63)).view(np.int64)


def _find_indices(
    values: pa.Array | np.ndarray, value_set: pa.Array | np.ndarray
) -> np.ndarray:
    return (
        pc.index_in(pa.array(values), value_set=pa.array(value_set))
        .fill_null(ABSENT)
        .to_numpy()
    )

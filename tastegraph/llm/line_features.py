"""Vectorized per-text counts and per-line features for a batch of texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastegraph.llm.batches import WordBatch, factorize_values, factorize_rows

WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"
SENTENCE_END = r"""[.?!…。？！]["')\]»”]*$"""
# Pattern for legal and site notices, applied only to lines of up to NOTICE_WORDS words.
NOTICE = r"all rights reserved|licensed under|released under the|©|uses? cookies|privacy policy|terms of (use|service)"
NOTICE_WORDS = 20
# Line features and their weights before training. Positive weights favor classifying a line as content.
PRIOR_WEIGHTS = {
    "bias": 0.0,
    "log_words": 0.7,
    "share_of_text": 0.0,
    "at_edge_of_text": 0.0,
    "ends_sentence": 1.0,
    "is_notice": -6.0,
    "symbols_per_word": -16.0,
    "exclamations_per_word": -6.0,
    "upper_case_share": -4.0,
    "digit_share": -3.0,
    "stutter_share": -10.0,
    "repeat_share": -1.0,
}


class LineBatch:
    """A batch of texts split into lines on ``\\n`` and tokenized into words."""

    def __init__(self, texts: pa.Array) -> None:
        lines_by_text = pc.split_pattern(texts, "\n")
        self.lines = lines_by_text.flatten()
        self.n_lines = lines_by_text.value_lengths().to_numpy()
        self.text_of_line = np.repeat(np.arange(len(texts)), self.n_lines)
        self.words = WordBatch.of(self.lines)
        self.has_words = self.words.counts > 0
        self.word_codes = factorize_values(self.words.values)
        self.word_chars = self._per_line(pc.utf8_length(self.words.values).to_numpy())
        self.n_symbols = self._count(SYMBOLS)
        self.n_repeat_words = self._per_line(self._in_repeated_window())

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line integer values by text."""
        return np.bincount(self.text_of_line, values).astype(np.int64)

    def text_counts(self) -> dict[str, np.ndarray]:
        """Count each text's words, code points in words, symbols, duplicate lines and words in repeated n-grams."""
        _, first_occurrences = np.unique(
            factorize_rows(self.text_of_line, factorize_values(self.lines)),
            return_index=True,
        )
        is_duplicate = self.has_words.copy()
        is_duplicate[first_occurrences] = False
        return {
            "n_words": self.per_text(self.words.counts),
            "word_chars": self.per_text(self.word_chars),
            "n_symbols": self.per_text(self.n_symbols),
            "n_dup_lines": self.per_text(is_duplicate),
            "n_repeat_words": self.per_text(self.n_repeat_words),
        }

    def features(self) -> np.ndarray:
        """Return a feature matrix with one row per non-blank line and columns in ``PRIOR_WEIGHTS`` order."""
        n_words = np.maximum(1, self.words.counts)
        n_chars = np.maximum(1, self.word_chars)
        last_words = self.words.values.take(
            pa.array(np.cumsum(self.words.counts) - 1, mask=~self.has_words)
        )
        short_lines = pc.if_else(n_words <= NOTICE_WORDS, self.lines, "")
        position_from_end = np.cumsum(self.n_lines)[self.text_of_line] - np.arange(
            len(n_words)
        )
        columns = {
            "bias": np.ones(len(n_words)),
            "log_words": np.log(np.minimum(n_words, 100)),
            "share_of_text": np.sqrt(
                n_chars
                / np.maximum(1, self.per_text(self.word_chars))[self.text_of_line]
            ),
            "at_edge_of_text": (position_from_end == 1)
            != (position_from_end == self.n_lines[self.text_of_line]),
            "ends_sentence": pc.match_substring_regex(
                last_words, SENTENCE_END
            ).fill_null(False),
            "is_notice": pc.match_substring_regex(
                short_lines, NOTICE, ignore_case=True
            ),
            "symbols_per_word": np.minimum(1, self.n_symbols / n_words),
            "exclamations_per_word": np.minimum(1, self._count("!") / n_words),
            "upper_case_share": self._count(string.ascii_uppercase) / n_chars,
            "digit_share": self._count(string.digits) / n_chars,
            "stutter_share": self._per_line(np.diff(self.word_codes, prepend=-1) == 0)
            / n_words,
            "repeat_share": self.n_repeat_words / n_words,
        }
        return np.column_stack(
            [np.asarray(columns[name], float) for name in PRIOR_WEIGHTS]
        )[self.has_words]

    def _per_line(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.words.owners, values, len(self.lines))

    def _count(self, characters: str) -> np.ndarray:
        """Count occurrences of the given ASCII characters in each line."""
        line_ends = np.cumsum(pc.binary_length(self.lines).to_numpy())
        byte_mask = np.zeros(256, bool)
        byte_mask[list(characters.encode())] = True
        positions = np.flatnonzero(
            byte_mask.take(
                np.frombuffer(self.lines.buffers()[2], np.uint8, line_ends[-1])
            )
        )
        return np.diff(np.searchsorted(positions, line_ends), prepend=0)

    def _in_repeated_window(self) -> np.ndarray:
        text_of_word = self.text_of_line[self.words.owners]
        is_covered = np.zeros(len(text_of_word), bool)
        n_windows = len(text_of_word) - WINDOW_WORDS + 1
        if n_windows > 0:
            shifts = [slice(i, i + n_windows) for i in range(WINDOW_WORDS)]
            window_codes = factorize_rows(
                text_of_word[shifts[0]], *(self.word_codes[shift] for shift in shifts)
            )
            in_one_text = text_of_word[shifts[0]] == text_of_word[shifts[-1]]
            is_repeated = in_one_text & (
                np.bincount(window_codes, in_one_text)[window_codes] > 1
            )
            for shift in shifts:
                is_covered[shift] |= is_repeated
        return is_covered

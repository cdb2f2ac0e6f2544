"""Deobfuscation of words such as ``1d10t``, ``i d i o t`` and ``idiiiiot`` using a noisy-channel model.

Each character of a suspect token may represent itself or a lookalike letter, or may be deleted if it is a repeat or a
separator. Viterbi decoding finds the path through this lattice that minimises the channel cost plus the cost under a
character language model. The model's n-grams are counted in Spark over the whole corpus, without pruning. The most
frequent are broadcast. If any remain, each text is joined to the rare n-grams that its lattices may look up.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
from collections import ChainMap
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from os.path import commonprefix

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.batches import BoundedCache, map_texts, broadcast_model, text_slices
from tastegraph.llm.documents import word_counts
from tastegraph.plans.scratch import materialize_and_clean_up, materialize
from tastegraph.plans.skew import lookup_by

NGRAM_ORDER = 5
BOUNDARY = " "
# Maps digits, symbols and Cyrillic homoglyphs to the Latin letters they can replace.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
    "а": "a",
    "е": "e",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "і": "i",
}
# Characters inserted between letters: whitespace, symbols, the soft hyphen and zero-width characters.
SEPARATORS = " \t._-*/~\u00ad\u200b\u200c\u200d\u2060\ufeff"
PUNCTUATION = "!\"'(),.:;?"
# Channel costs in nats. Keeping a symbol also has a cost, unless it is leading or trailing punctuation.
LOOKALIKE_COST = 4.0
SIGN_COST = 5.0
SEPARATOR_COST = 2.0
DOUBLE_COST = 9.0
REPEAT_COST = 1.0
UNSEEN_LETTER = 1e-3
MAX_SHARED_GRAMS = 400_000
# Interval, in characters of a token, at which the decoder flushes the common prefix of all paths.
TRAIL_LENGTH = 256

_START = BOUNDARY * (NGRAM_ORDER - 1)
_CLOSING = [[(BOUNDARY, 0.0)]]
_UNSEEN = (0, 0, 0)
_SPACED_OUT = rf"\S(?:[ \t]{{1,2}}+\S){{2,}}[{PUNCTUATION}]*(?!\S)"
_PLAIN_START = rf"(?:([^\s{re.escape(''.join(LOOKALIKES) + SEPARATORS)}])(?!\1))*+"
# A token is suspect if the suffix starting at its first doubled character, lookalike or separator isn't all punctuation.
_SUSPECT_TOKEN = re.compile(
    rf"(?<!\S)(?:{_SPACED_OUT}|{_PLAIN_START}[{PUNCTUATION}]*+\S+)"
)
_ADDRESS_OR_HASH = re.compile(r"@[\w-]++\.\w\w|://|^[0-9a-f]{24}")
_LETTER = re.compile(r"[^\W\d_]")


class Deobfuscator:
    """A character-level language model of words, using n-grams up to ``NGRAM_ORDER`` with Witten-Bell smoothing.

    ``grams`` maps each n-gram to its count, the total count of its continuations, and its number of distinct ones.
    """

    def __init__(self, grams: Mapping[str, tuple[int, int, int]]) -> None:
        self.grams = grams

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase and deobfuscate the texts, preserving numbers, email addresses, URLs and other symbols."""
        cache = self._restored
        return pa.array(
            [
                _SUSPECT_TOKEN.sub(lambda match: cache[match[0]], text.lower())
                for text in texts.to_pylist()
            ]
        )

    def lacking(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the n-grams that decoding may look up but that are missing from ``grams``."""
        token_sets = (
            set(match[0] for match in _SUSPECT_TOKEN.finditer(text.lower()))
            for text in texts.to_pylist()
        )
        grams = [
            sorted(set().union(*(self._lacking[token] for token in tokens)))
            for tokens in token_sets
        ]
        return pa.array(grams, pa.list_(pa.string()))

    def probability(self, gram: str) -> float:
        """Return the smoothed probability of the last character of ``gram`` given the preceding characters."""
        backoff_prob = self.probability(gram[1:]) if len(gram) > 1 else UNSEEN_LETTER
        (count, _, _), (_, total, n_distinct) = self.grams.get(
            gram, _UNSEEN
        ), self.grams.get(gram[:-1], _UNSEEN)
        return (
            (count + n_distinct * backoff_prob) / (total + n_distinct)
            if n_distinct
            else backoff_prob
        )

    def decode(self, token: str) -> str:
        """Return the lowest-cost decoding of a token. Each Viterbi state is the last letters of the current word."""
        transitions, flushed = self._steps, []
        paths = {_START: (0.0, "")}
        for position, candidates in enumerate(
            itertools.chain(lattice(token), _CLOSING), 1
        ):
            next_paths = {}
            for state, (path_cost, output) in paths.items():
                for character, channel_cost in candidates:
                    next_state, cost = (
                        transitions[state + character] if character else (state, 0.0)
                    )
                    cost += path_cost + channel_cost
                    if next_state not in next_paths or cost < next_paths[next_state][0]:
                        next_paths[next_state] = (cost, output + character)
            paths = next_paths
            if position % TRAIL_LENGTH == 0:
                flushed.append(commonprefix([output for _, output in paths.values()]))
                paths = {
                    state: (cost, output[len(flushed[-1]) :])
                    for state, (cost, output) in paths.items()
                }
        return "".join([*flushed, paths[_START][1]])[:-1]

    @functools.cached_property
    def _lacking(self) -> BoundedCache:
        def find_missing_grams(token: str) -> frozenset[str]:
            states, grams = {_START}, set()
            for candidates in itertools.chain(
                lattice(_extract_obfuscated_part(token)), _CLOSING
            ):
                next_grams = {
                    state + (c if c.isalpha() else BOUNDARY)
                    for state in states
                    for c, _ in candidates
                    if c
                }
                grams |= next_grams
                deletion_states = (
                    states
                    if any(not character for character, _ in candidates)
                    else set()
                )
                states = deletion_states | {
                    _START if gram.endswith(BOUNDARY) else gram[1:]
                    for gram in next_grams
                }
            lookup_keys = {
                gram[start:stop]
                for gram in grams
                for start in range(NGRAM_ORDER)
                for stop in (-1, None)
            }
            return frozenset(key for key in lookup_keys if key not in self.grams)

        return BoundedCache(find_missing_grams)

    @functools.cached_property
    def _steps(self) -> BoundedCache:
        """Cached transitions from a state plus one character to the next state and cost. Non-letters end the word."""

        def compute_transition(gram: str) -> tuple[str, float]:
            if gram[-1].isalpha():
                return gram[1:], -math.log(self.probability(gram))
            return _START, (
                0.0
                if gram[:-1] == _START
                else -math.log(self.probability(gram[:-1] + BOUNDARY))
            )

        return BoundedCache(compute_transition)

    @functools.cached_property
    def _restored(self) -> BoundedCache:
        decode_cache = BoundedCache(self.decode)

        def restore_token(token: str) -> str:
            obfuscated = _extract_obfuscated_part(token)
            return (
                token.replace(obfuscated, decode_cache[obfuscated], 1)
                if obfuscated
                else token
            )

        return BoundedCache(restore_token)


@dataclass(frozen=True)
class CharacterModel:
    """A broadcast :class:`Deobfuscator` of the most frequent n-grams (``shared``) and a table of any ``rare`` ones."""

    shared: Broadcast
    rare: DataFrame | None

    @classmethod
    def train(cls, docs: DataFrame) -> CharacterModel:
        """Train the model by counting character n-grams in the alphabetic words of all documents."""
        grams = materialize_and_clean_up(
            docs.sparkSession, "grams", lambda: _count_ngrams(docs)
        )
        weight = F.greatest("n", "total")
        histogram = (
            grams.groupBy(weight.alias("weight"))
            .count()
            .orderBy(F.desc("weight"))
            .limit(MAX_SHARED_GRAMS + 1)
        )
        weights, counts = histogram.toArrow().to_pydict().values()
        rare_weights = (
            value
            for value, cum_count in zip(weights, itertools.accumulate(counts))
            if cum_count > MAX_SHARED_GRAMS
        )
        is_rare = weight <= (max_rare_weight := next(rare_weights, 0))
        keys, *stats = grams.filter(~is_rare).toArrow().to_pydict().values()
        model_bc = broadcast_model(
            docs.sparkSession, Deobfuscator(dict(zip(keys, zip(*stats))))
        )
        return cls(model_bc, grams.filter(is_rare) if max_rare_weight else None)

    def over_restored(
        self, df: DataFrame, kernel: Callable[[pa.Array], pa.Array], returns: str
    ) -> DataFrame:
        """Apply ``kernel`` to the deobfuscated texts, replacing the ``text`` column with a ``result`` column."""
        model_bc = self.shared
        if self.rare is None:
            result = map_texts(
                lambda texts: kernel(model_bc.value.restore(texts)), returns, "text"
            )
            return df.withColumn("result", result).drop("text")

        def apply_with_rare_grams(texts, rare_grams):
            keys, *stats = (
                column.to_pylist() for column in rare_grams.flatten().flatten()
            )
            merged_model = Deobfuscator(
                ChainMap(model_bc.value.grams, dict(zip(keys, zip(*stats))))
            )
            return pa.concat_arrays(
                [kernel(merged_model.restore(chunk)) for _, chunk in text_slices(texts)]
            )

        missing_grams = map_texts(
            lambda texts: model_bc.value.lacking(texts), "array<string>", "text"
        )
        df = materialize(
            df.withColumns(
                {"grams": missing_grams, "row": F.monotonically_increasing_id()}
            ),
            "texts",
        )
        rare_grams = lookup_by(
            df.select("row", F.explode("grams").alias("gram")), self.rare, ["gram"]
        )
        rare_grams = rare_grams.groupBy("row").agg(
            F.collect_list(F.struct(*self.rare.columns)).alias("found")
        )
        result = F.arrow_udf(apply_with_rare_grams, returns)("text", "found")
        return (
            df.join(rare_grams, "row", "left")
            .withColumn("result", result)
            .drop("text", "grams", "row", "found")
        )


def _count_ngrams(docs: DataFrame) -> DataFrame:
    """Return each ``gram`` with its count ``n`` and its ``total`` and distinct (``kinds``) continuation counts."""
    normalized = F.regexp_extract(
        F.lower("word"), rf"^[{PUNCTUATION}]*+(\p{{L}}++)[{PUNCTUATION}]*+$", 1
    )
    words = (
        word_counts(docs)
        .groupBy(normalized.alias("word"))
        .agg(F.sum("n").alias("n"))
        .filter("word <> ''")
    )
    windows = F.regexp_extract_all(
        F.concat(F.lit(_START), "word", F.lit(BOUNDARY)),
        F.lit(f"\\G(?=(.{{{NGRAM_ORDER}}}))."),
    )
    max_order_grams = (
        words.select(F.explode(windows).alias("gram"), "n")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
    )
    suffixes = F.explode(
        F.array(
            *(F.right("gram", F.lit(length)) for length in range(1, NGRAM_ORDER + 1))
        )
    )
    grams = (
        max_order_grams.select(suffixes.alias("gram"), "n")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
    )
    stacked = grams.selectExpr(
        "stack(2, gram, n, 0L, 0L, left(gram, length(gram) - 1), 0L, n, 1L)"
    )
    stacked = stacked.toDF("gram", "n", "total", "kinds")
    return stacked.groupBy("gram").agg(
        *(F.sum(name).alias(name) for name in stacked.columns[1:])
    )


def _extract_obfuscated_part(token: str) -> str:
    """Strip surrounding punctuation from a suspect token. Return an empty string for a number, email, URL or hash."""
    trailing_symbol = (
        token[-1] if token.endswith(3 * token[-1]) and not token[-1].isalnum() else ""
    )
    stripped = token.lstrip("\"'").rstrip(PUNCTUATION + trailing_symbol)
    return (
        stripped
        if _SUSPECT_TOKEN.match(stripped)
        and _LETTER.search(stripped)
        and not _ADDRESS_OR_HASH.search(stripped)
        else ""
    )


def lattice(token: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidate decodings of each character, with their channel costs."""
    for i, character in enumerate(token):
        is_zero_cost = (
            character.isalpha()
            or character.isspace()
            or (i == 0 and character in PUNCTUATION)
        )
        candidates = [
            (
                character,
                (
                    0.0
                    if is_zero_cost
                    else SEPARATOR_COST if character in SEPARATORS else SIGN_COST
                ),
            )
        ]
        in_long_run = character * 3 in token[max(0, i - 2) : i + 3]
        if character.isalnum() or not in_long_run:
            candidates += [
                (letter, LOOKALIKE_COST) for letter in LOOKALIKES.get(character, "")
            ]
            if character in SEPARATORS and 0 < i < len(token) - 1:
                candidates.append(("", SEPARATOR_COST + (character != " ")))
            elif i and character == token[i - 1]:
                candidates.append(("", REPEAT_COST if in_long_run else DOUBLE_COST))
        yield candidates

"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root is the smoothed unigram distribution of the full vocabulary, stored as a Spark table. Each pass adds one
level: Spark counts, over all training texts, every phrase (n-gram) whose prefix and suffix are both frequent. A context
is retained if its next-token distribution diverges enough from that of its suffix. Each token is then scored using
its longest retained context.

A phrase is frequent if it occurs at least ``min_count`` times, regardless of corpus size, so the levels are Spark
tables too. A token's log probability is its unigram log probability, plus the log backoff of each retained context
before it, plus a correction for each of those contexts with an explicit entry for the token. A text's score is thus a
sum of phrase weights. The most common phrases are looked up in a broadcast tree and the rest with a join; the split
doesn't change the sum. Within phrases, words outside the broadcast alphabet are compared by their 63-bit hashes.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.batches import (
    Batches,
    to_list_array,
    map_batches,
    map_texts,
    broadcast_model,
    to_struct_array,
)
from tastegraph.llm.documents import doc_id, word_counts
from tastegraph.llm.phrases import (
    SYMBOL_BYTES,
    BloomFilter,
    as_bytes,
    as_symbols,
    find_frequent_phrases,
    sum_phrase_weights,
)
from tastegraph.llm.suffix_tree import Vocabulary, SuffixTree, hash_words
from tastegraph.plans.scratch import materialize_and_clean_up, materialize
from tastegraph.plans.skew import lookup_by

# Longer words are handled by joins, which also bounds the alphabet's size in bytes.
MAX_SYMBOL_BYTES = 64
# Each slice repeats the lookup against the full alphabet.
SLICE_BYTES = 4 << 20
ENCODED_SCHEMA = "n_tokens long, n_known long, base_score double, rare array<string>, symbols binary, hashes array<long>"


@dataclass(frozen=True)
class TreeSettings:
    """Depth, pruning and smoothing settings for the suffix tree.

    A phrase needs ``min_count`` occurrences. A context of up to ``max_depth`` tokens is retained if its count times
    its Kullback-Leibler divergence from its suffix is at least ``min_gain`` nats per explicit next-token entry.
    ``discount`` is subtracted from each entry's count and redistributed to the other tokens.

    Phrases whose count is at least ``min_share`` of all tokens are broadcast, at most ``1 / min_share`` per level.
    ``min_share`` does not affect scores.
    """

    max_depth: int = 3
    min_count: int = 3
    min_share: float = 2e-6
    min_gain: float = 8.0
    discount: float = 0.75


@dataclass(frozen=True)
class SuffixTreeModel:
    """A variable-order language model backed by a probabilistic suffix tree.

    A text is tokenized into words, with A-Z lowercased, plus an end token. A null or empty text has only the end token.
    Texts are never truncated, so the task that reads a text holds all its tokens in memory.
    """

    vocabulary: DataFrame
    alphabet: Vocabulary
    tree: SuffixTree
    n_tokens: int
    weights: DataFrame
    max_depth: int
    corpus: DataFrame

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        settings: TreeSettings = TreeSettings(),
        held_out: Column | None = None,
    ) -> SuffixTreeModel:
        """Train on ``docs``, including duplicates, except rows matching the ``held_out`` predicate on ``doc_id``.

        With no training rows, every token maps to a single unknown token.
        """
        spark = docs.sparkSession
        is_training = F.lit(True) if held_out is None else ~held_out
        vocabulary = materialize_and_clean_up(
            spark, "vocabulary", lambda: word_counts(docs.filter(is_training))
        )
        n_end_tokens = docs.filter(is_training).count()
        n_words, n_distinct = vocabulary.agg(F.sum("n"), F.count("*")).first()
        n_tokens = (n_words or 0) + n_end_tokens
        alphabet = _build_alphabet(
            vocabulary, n_end_tokens, math.floor(1 / settings.min_share)
        )
        tree = SuffixTree(
            alphabet.counts, n_tokens + 0.5 * (n_distinct + bool(n_end_tokens) + 1)
        )
        corpus = _encode_documents(docs, alphabet, tree)

        def count_next_phrases(parent_level: DataFrame, depth: int) -> DataFrame:
            bloom_filter = BloomFilter.of(parent_level, parent_level.count())
            is_common = F.col("n") >= settings.min_share * n_tokens
            counts = find_frequent_phrases(
                corpus.filter(is_training),
                n_tokens,
                bloom_filter,
                depth + 1,
                settings.min_count,
            )
            counts = counts.select(
                "phrase", "n", (F.col("in_alphabet") & is_common).alias("in_tree")
            )
            return _with_inherited_probability(
                materialize_and_clean_up(spark, "phrases", lambda: counts),
                parent_level,
                depth,
            )

        level = materialize(
            _build_root_level(vocabulary, alphabet, tree, settings.min_count), "level"
        )
        weights = level.select("phrase", F.lit(0.0).alias("weight")).limit(0)
        for depth in range(1, settings.max_depth + 1):
            phrases = materialize_and_clean_up(
                spark, "listed", functools.partial(count_next_phrases, level, depth)
            )
            if phrases.isEmpty():
                break
            level, contexts = _build_next_level(phrases, level, depth, settings)
            tree = tree.grown(
                *_collect_tree_phrases(level, "probability", depth + 1),
                *_collect_tree_phrases(contexts, "backoff", depth),
            )
            for df in (level, contexts):
                weights = weights.union(
                    df.filter("NOT in_tree AND weight IS NOT NULL").select(
                        "phrase", "weight"
                    )
                )
        return cls(
            vocabulary, alphabet, tree, n_tokens, weights, settings.max_depth, corpus
        )

    def score(self, docs: DataFrame | None = None) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known``, and unigram and full-model log10 probabilities.

        ``base_score`` assigns a token probability ``(c + 0.5) / (N + 0.5 * (V + 1))``, where ``c`` is its count among
        ``N`` training tokens and ``V`` is the vocabulary size. ``score`` uses the contexts, including start of text.
        If ``docs`` is omitted, score all rows passed to :meth:`train`, including held-out rows, without rereading them.
        """
        encoded = (
            self.corpus
            if docs is None
            else _encode_documents(docs, self.alphabet, self.tree)
        )

        def compute_rare_word_corrections() -> DataFrame:
            """Correct for vocabulary words outside the alphabet, which were scored as unknown during encoding."""
            matched = lookup_by(
                encoded.select("row", F.explode("rare").alias("word")),
                self.vocabulary,
                ["word"],
            )
            correction = _exact_sum(F.log10(2 * F.col("n") + 1)).alias("lift")
            return matched.groupBy("row").agg(F.count("*").alias("n"), correction)

        corrections = materialize_and_clean_up(
            encoded.sparkSession, "known", compute_rare_word_corrections
        )
        n_tokens = encoded.agg(F.sum("n_tokens")).first()[0] or 0
        weight_sums = sum_phrase_weights(
            encoded, n_tokens, self.weights, self.tree, self.max_depth + 1
        )
        encoded = (
            encoded.join(corrections, "row", "left")
            .join(weight_sums, "row")
            .fillna(0, ["n", "lift"])
        )
        return encoded.selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + n AS n_known",
            "base_score + lift AS base_score",
            "base_score + lift + weight AS score",
        )


def _exact_sum(values: Column) -> Column:
    """Sum in fixed-point arithmetic so that the result doesn't depend on row order."""
    total = F.lit(0.0)
    for shift in (0, 30, 60):
        total += F.sum(F.floor(values)) / 2.0**shift
        values = (values - F.floor(values)) * 2**30
    return total


def _build_alphabet(
    vocabulary: DataFrame, n_end_tokens: int, max_words: int
) -> Vocabulary:
    """Select up to ``max_words`` of the most frequent words, including or excluding words with tied counts together."""
    words = vocabulary.filter(F.octet_length("word") <= MAX_SYMBOL_BYTES)
    histogram = (
        words.groupBy("n").count().orderBy(F.desc("n")).limit(max_words).toArrow()
    )
    top_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= max_words
    ]
    top_words = words.filter(
        F.col("n") >= int(top_counts[-1]) if len(top_counts) else F.lit(False)
    ).toArrow()
    top_words = top_words.sort_by([("n", "descending"), ("word", "ascending")])
    return Vocabulary(
        top_words["word"].combine_chunks().cast(pa.string()),
        np.append(n_end_tokens, top_words["n"].to_numpy()),
    )


def _encode_documents(
    docs: DataFrame, alphabet: Vocabulary, tree: SuffixTree
) -> DataFrame:
    """Materialize each text's packed symbols and unigram score so that later passes don't tokenize it again."""
    model_broadcast = broadcast_model(
        docs.sparkSession, (alphabet, replace(tree, levels=()))
    )
    encoded_col = map_texts(
        lambda texts: _encode_slice(texts, *model_broadcast.value),
        ENCODED_SCHEMA,
        "text",
        SLICE_BYTES,
    )
    encoded = docs.select(doc_id(), encoded_col.alias("parts")).select(
        "doc_id", "parts.*"
    )
    return materialize(
        encoded.withColumn("row", F.monotonically_increasing_id()), "symbols"
    )


def _build_root_level(
    vocabulary: DataFrame, alphabet: Vocabulary, tree: SuffixTree, min_count: int
) -> DataFrame:
    """Return each frequent token as a ``phrase``, with its count ``n``, ``probability`` and ``in_tree`` flag."""
    counts_broadcast = broadcast_model(vocabulary.sparkSession, alphabet.counts)

    def with_counts(batches: Batches) -> Batches:
        for symbols in (batch["id"].to_numpy() for batch in batches):
            yield pa.record_batch(
                {
                    "phrase": as_bytes(symbols[:, None]).cast(pa.binary()),
                    "n": counts_broadcast.value[symbols],
                }
            )

    alphabet_tokens = map_batches(
        vocabulary.sparkSession.range(len(alphabet.counts)),
        with_counts,
        "phrase binary, n long",
    )
    is_rare = (
        F.col("n") < int(alphabet.counts[-1]) if len(alphabet.words) else F.lit(True)
    )
    other_words = vocabulary.filter(
        (F.col("n") >= min_count)
        & (is_rare | (F.octet_length("word") > MAX_SYMBOL_BYTES))
    )
    word_hash = map_texts(
        lambda words: as_bytes(hash_words(words)[:, None]).cast(pa.binary()),
        "binary",
        "word",
    )
    tokens = alphabet_tokens.withColumn("in_tree", F.lit(True)).union(
        other_words.select(word_hash, "n", F.lit(False))
    )
    return tokens.filter(F.col("n") >= min_count).withColumn(
        "probability", (F.col("n") + 0.5) / tree.root_mass
    )


def _with_inherited_probability(
    counts: DataFrame, parent_level: DataFrame, depth: int
) -> DataFrame:
    """Add ``inherited``, the probability of each phrase's last token given a context one token shorter."""
    suffix = F.substring("phrase", 1 + SYMBOL_BYTES, depth * SYMBOL_BYTES)
    suffixes = parent_level.selectExpr("phrase AS suffix", "probability AS inherited")
    return lookup_by(counts.withColumn("suffix", suffix), suffixes, ["suffix"]).drop(
        "suffix"
    )


def _build_next_level(
    phrases: DataFrame, parent_level: DataFrame, depth: int, settings: TreeSettings
) -> tuple[DataFrame, DataFrame]:
    """Return ``phrases`` with their ``probability``, and the retained contexts with their ``backoff``.

    Both have a log10 ``weight``. It is null for a phrase whose context was pruned and so falls back to its suffix.
    """
    phrases = phrases.withColumn(
        "context", F.substring("phrase", 1, depth * SYMBOL_BYTES)
    )
    retained = materialize_and_clean_up(
        phrases.sparkSession,
        "contexts",
        lambda: _prune_contexts(phrases, parent_level, settings),
    )

    discounted_prob = (F.col("n") - settings.discount) / F.col("total")
    level = lookup_by(phrases, retained.drop("in_tree"), ["context"], "left").select(
        "phrase",
        "n",
        "in_tree",
        F.coalesce(discounted_prob, "inherited").alias("probability"),
        F.log10(discounted_prob / (F.col("backoff") * F.col("inherited"))).alias(
            "weight"
        ),
    )
    contexts = retained.selectExpr(
        "context AS phrase", "in_tree", "backoff", "log10(backoff) AS weight"
    )
    return (
        materialize_and_clean_up(phrases.sparkSession, "level", lambda: level),
        contexts,
    )


def _prune_contexts(
    phrases: DataFrame, parent_level: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Return each ``context`` that passes the divergence test, with its ``total`` count, ``in_tree`` and ``backoff``."""
    discounted_count = F.col("n") - settings.discount
    total = F.col("total")
    context_stats = phrases.groupBy("context").agg(
        F.count("*").alias("n_listed"),
        (F.sum("n") - settings.discount * F.count("*")).alias("taken"),
        _exact_sum(F.col("inherited")).alias("inherited"),
        _exact_sum(
            discounted_count * F.log(discounted_count / F.col("inherited"))
        ).alias("surprise"),
    )
    residual_count = total - F.col("taken")
    backoff = residual_count / total / (1 - F.col("inherited"))
    gain = (
        F.col("surprise")
        - F.col("taken") * F.log(total)
        + residual_count * F.log(backoff)
    )
    contexts = context_stats.join(
        parent_level.selectExpr("phrase AS context", "n AS total", "in_tree"), "context"
    )
    retained = contexts.filter(gain >= settings.min_gain * F.col("n_listed"))
    return retained.select("context", "total", "in_tree", backoff.alias("backoff"))


def _collect_tree_phrases(
    df: DataFrame, value_col: str, phrase_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the symbols and values of the phrases that belong in the broadcast tree."""
    tree_phrases = df.filter("in_tree").select("phrase", value_col).toArrow()
    return (
        as_symbols(tree_phrases["phrase"].combine_chunks(), phrase_length),
        tree_phrases[value_col].to_numpy(),
    )


def _encode_slice(texts: pa.Array, alphabet: Vocabulary, root: SuffixTree) -> pa.Array:
    tokens = alphabet.encode(texts)
    symbols = tokens.symbols[1:]
    starts = np.cumsum(tokens.lengths) - tokens.lengths
    counts = root.counts_of(symbols)
    n_rare = np.add.reduceat(symbols < 0, starts)
    return to_struct_array(
        n_tokens=tokens.lengths,
        n_known=np.add.reduceat(counts > 0, starts),
        base_score=np.add.reduceat(np.log10((counts + 0.5) / root.root_mass), starts),
        rare=to_list_array(tokens.rare_words, n_rare),
        symbols=pa.array([text.tobytes() for text in np.split(symbols, starts[1:])]),
        hashes=to_list_array(hash_words(tokens.rare_words), n_rare),
    )

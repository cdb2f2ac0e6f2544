"""Tests for the suffix tree language model against a recursive, dictionary-based reference."""

import functools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastegraph.llm import phrases
from tastegraph.llm.language_model import SuffixTreeModel, TreeSettings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_nulls_first,
    split_words,
)
from tests.samples import collect_sorted_rows

END_TOKEN = ""
SETTINGS = TreeSettings()


def make_patterned_text(seed):
    """Generate text that mixes noise with phrases where the word before "x y" determines the word after it."""
    rng = random.Random(seed)
    common_phrases = ["A x y b", "c x y d", "x z", "p", "q"]
    return " ".join(
        rng.choice([*common_phrases, f"rare{rng.randrange(400)}"]) for _ in range(12)
    )


TRAINING_DOCS = [(i, make_patterned_text(i)) for i in range(120)]
HELD_OUT_DOCS = [(i, make_patterned_text(i)) for i in range(200, 230)]


def fit_reference_model(texts, settings):
    next_token_counts = defaultdict(Counter)
    for tokens in ([END_TOKEN, *split_words(text), END_TOKEN] for text in texts):
        for i in range(1, len(tokens)):
            for depth in range(min(i, settings.max_depth) + 1):
                next_token_counts[tuple(tokens[i - depth : i])][tokens[i]] += 1
    unigram_counts = next_token_counts[()]
    smoothed_total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)

    @functools.cache
    def fit_context(context):
        total = next_token_counts[context].total()
        discounted_probs = {
            w: (n - settings.discount) / total
            for w, n in next_token_counts[context].items()
            if n >= settings.min_count
        }
        remaining_mass = 1 - sum(discounted_probs.values())
        backoff = remaining_mass / (
            1 - sum(get_probability(context[1:], w) for w in discounted_probs)
        )
        kl_divergence = sum(
            p * math.log(p / get_probability(context[1:], w))
            for w, p in discounted_probs.items()
        )
        kl_divergence += remaining_mass * math.log(backoff)
        return (
            (discounted_probs, backoff)
            if total * kl_divergence
            >= settings.min_gain * max(1, len(discounted_probs))
            else ({}, 1.0)
        )

    def get_probability(context, token):
        if not context:
            return (unigram_counts[token] + 0.5) / smoothed_total
        discounted_probs, backoff = fit_context(context)
        return discounted_probs.get(token) or backoff * get_probability(
            context[1:], token
        )

    def score_text(text):
        tokens = [END_TOKEN, *split_words(text), END_TOKEN]
        ngrams = [
            (tuple(tokens[max(0, i - settings.max_depth) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]
        unigram_log_prob = sum(
            math.log10(get_probability((), token)) for _, token in ngrams
        )
        tree_log_prob = sum(math.log10(get_probability(*ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum(token in unigram_counts for _, token in ngrams),
            unigram_log_prob,
            tree_log_prob,
        )

    return score_text


def assert_scores(actual, expected):
    assert actual == [
        (doc_id, *(pytest.approx(n, rel=1e-9) for n in metrics))
        for doc_id, *metrics in sort_nulls_first(expected)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return SuffixTreeModel.train(make_documents(spark, TRAINING_DOCS), SETTINGS)


def test_held_out_scores_match_reference_and_beat_unigram_baseline(spark, model):
    score_text = fit_reference_model([text for _, text in TRAINING_DOCS], SETTINGS)
    actual = collect_sorted_rows(model.score(make_documents(spark, HELD_OUT_DOCS)))
    assert_scores(
        actual, [(doc_id, *score_text(text)) for doc_id, text in HELD_OUT_DOCS]
    )
    assert sum(row[4] for row in actual) > 0.7 * sum(row[3] for row in actual)


def test_uninformative_contexts_are_pruned_and_probabilities_sum_to_one(model):
    retained_counts = [int(level.retained.sum()) for level in model.tree.levels]
    assert retained_counts[2] == 2 < len(model.tree.levels[2].retained)
    word_to_id = {word: i for i, word in enumerate(model.alphabet.words.to_pylist(), 1)}
    for context in ([], ["x"], ["a", "x", "y"], ["q", "x", "y"]):
        sequences = (
            np.array([0, *map(word_to_id.get, context), next_id, 0], np.int32)
            for next_id in range(-1, len(word_to_id) + 1)
        )
        assert sum(
            model.tree.probabilities(sequence)[1][-2] for sequence in sequences
        ) == pytest.approx(1)


def test_multistage_shuffle_bounds_task_size_and_preserves_scores_with_skewed_held_out_phrase(
    spark, monkeypatch
):
    original_unpack = phrases._unpacked

    def unpack_with_size_check(packs, length):
        assert sum(packs["size"].to_pylist()) < 2_500
        return original_unpack(packs, length)

    for name, value in {
        "SLICE_TOKENS": 100,
        "BUCKET_PHRASES": 500,
        "FAN_OUT": 8,
        "_unpacked": unpack_with_size_check,
    }.items():
        monkeypatch.setattr(phrases, name, value)
    training_rows = [*TRAINING_DOCS, (150, "seldom seen " * 9)]
    skewed_rows = [(i, "seldom seen " * 40) for i in range(200, 300)]
    settings = TreeSettings(max_depth=1, min_share=0.02)
    model = SuffixTreeModel.train(
        make_documents(spark, training_rows + skewed_rows),
        settings,
        held_out=F.col("doc_id") >= 200,
    )
    score_text = fit_reference_model([text for _, text in training_rows], settings)
    assert_scores(
        collect_sorted_rows(model.score()),
        [(doc_id, *score_text(text)) for doc_id, text in training_rows + skewed_rows],
    )


def test_sum_phrase_weights_emits_one_row_per_document_across_buckets(spark, set_conf):
    model = SuffixTreeModel.train(
        make_documents(spark, TRAINING_DOCS), TreeSettings(max_depth=2, min_share=0.2)
    )
    set_conf("spark.sql.adaptive.enabled", "false")
    weights_df = phrases.sum_phrase_weights(
        model.corpus, model.n_tokens, model.weights, model.tree, 3
    )
    assert len(weights_df.collect()) == len(TRAINING_DOCS)
    node = weights_df._jdf.queryExecution().executedPlan()
    row_counts = []
    # Walk the physical plan from the root down to the union of document phrases and model phrases.
    while node.nodeName() != "Union":
        if "Arrow" in node.nodeName():
            row_counts.append(node.metrics().apply("pythonNumRowsReceived").value())
        if node.children().size() != 1:
            break
        node = node.children().head()
    assert max(row_counts) == len(TRAINING_DOCS)


@pytest.mark.parametrize("n_buckets", [160, 310_000, 10**9])
def test_pack_count_and_encoded_size_are_bounded_for_any_bucket_count(n_buckets):
    bigrams = np.random.default_rng(0).zipf(1.3, (400_000, 2)) % 50_000
    (packs,) = phrases._encode_packs(
        bigrams, np.ones(len(bigrams), np.int64), 2, n_buckets
    )
    assert len(packs) <= phrases.FAN_OUT and packs.nbytes < 4 * len(bigrams)


def test_training_and_scoring_match_reference_on_edge_cases(odd_docs):
    score_text = fit_reference_model([text for _, text in EDGE_CASE_ROWS], SETTINGS)
    actual = collect_sorted_rows(
        SuffixTreeModel.train(odd_docs, SETTINGS).score(odd_docs)
    )
    assert_scores(
        actual, [(doc_id, *score_text(text)) for doc_id, text in EDGE_CASE_ROWS]
    )


@pytest.mark.usefixtures("as_if_large")
def test_words_outside_broadcast_vocabulary_keep_exact_counts(spark):
    rows = [*TRAINING_DOCS, (900, "long" * 30), (901, "long" * 30)]
    small_model = SuffixTreeModel.train(
        make_documents(spark, rows), TreeSettings(min_share=0.2)
    )
    assert len(small_model.alphabet.words) <= 5
    score_text = fit_reference_model([text for _, text in rows], SETTINGS)
    actual = collect_sorted_rows(
        small_model.score(make_documents(spark, rows + HELD_OUT_DOCS)).drop("score")
    )
    assert_scores(
        actual,
        [(doc_id, *score_text(text)[:3]) for doc_id, text in rows + HELD_OUT_DOCS],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("min_share", [0.02, 0.2])
def test_scores_match_reference_for_phrases_outside_broadcast_tree(spark, min_share):
    rows = [
        *TRAINING_DOCS,
        *((900 + i, f"seldom seen {'long' * 30} x y pair") for i in range(4)),
    ]
    small_model = SuffixTreeModel.train(
        make_documents(spark, rows), TreeSettings(min_share=min_share)
    )
    assert all(len(level.keys) <= 1 / min_share for level in small_model.tree.levels)
    score_text = fit_reference_model([text for _, text in rows], SETTINGS)
    rows += [*HELD_OUT_DOCS, (950, "seldom p seen x y pair"), (951, None)]
    assert_scores(
        collect_sorted_rows(small_model.score(make_documents(spark, rows))),
        [(doc_id, *score_text(text)) for doc_id, text in rows],
    )

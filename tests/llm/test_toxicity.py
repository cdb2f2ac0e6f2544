"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic."""

import itertools
import math
import re
import tracemalloc
from collections import Counter

import pytest

from tastegraph.llm import deobfuscation
from tastegraph.llm.deobfuscation import BOUNDARY, NGRAM_ORDER, CharacterModel, lattice
from tastegraph.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_nulls_first,
    make_prose,
)
from tests.samples import make_df, collect_sorted_rows

INSULTS = ["idiot", "loser", "stupid", "fool"]
LABELS_SCHEMA = "doc_id long, toxic int"
OBFUSCATION_CASES = {
    "1d10t!": "idiot!",
    "L 0 S E R": "loser",
    "s.t.u.p.i.d.": "stupid.",
    "$tuuuuupid": "stupid",
    "fooooool": "fool",
    "lоser": "loser",
    "st*pid": "stupid",
    "i  d  1  o  t": "idiot",
    "f\to\to\tl": "fool",
    "stu\u200bp\u00adid": "stupid",
}
LABELLED_DOCS = [
    (n, f"{make_prose(n, 30)} {INSULTS[n // 3 % 4] if n % 3 == 0 else ''}")
    for n in range(100, 700)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = 2 * [(n, int(n % 3 == 0)) for n, _ in LABELLED_DOCS] + [
        (None, 1),
        (3, None),
    ]
    return ToxicityModel.train(
        make_documents(spark, LABELLED_DOCS + EDGE_CASE_ROWS),
        make_df(spark, labels, LABELS_SCHEMA),
    )


def test_restores_and_detects_obfuscated_insults_in_unseen_texts(spark, model):
    rows = [
        (n, f"{make_prose(n, 30)} {obfuscated}\n{make_prose(-n, 9)}")
        for n, obfuscated in enumerate(OBFUSCATION_CASES, 1)
    ]
    for (doc_id, score, restored), expected_word in zip(
        collect_sorted_rows(model.score(make_documents(spark, rows))),
        OBFUSCATION_CASES.values(),
    ):
        assert (
            restored
            == f"{make_prose(doc_id, 30)} {expected_word}\n{make_prose(-doc_id, 9)}".lower()
        )
        assert score > 0.8


def test_clean_text_numbers_and_emails_are_only_lowercased_and_score_low(spark, model):
    texts = [
        make_prose(1_000, 2_000),
        "In 2024:  4.0, (101)\t$5",
        "ba1@example.com",
        "Kemi!!! ###",
    ]
    scored_rows = collect_sorted_rows(
        model.score(make_documents(spark, list(enumerate(texts))))
    )
    assert [restored for *_, restored in scored_rows] == [
        text.lower() for text in texts
    ]
    assert max(score for _, score, _ in scored_rows) < 0.1


def test_all_edge_case_rows_score_low(odd_docs, model):
    scored_rows = collect_sorted_rows(model.score(odd_docs))
    assert [row[:1] for row in scored_rows] == sort_nulls_first(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert all(0 <= score < 0.3 for _, score, _ in scored_rows)


@pytest.mark.parametrize("token", ["1d10t", "f 0 o l", "b44.n0", "l0sseer"])
def test_viterbi_finds_minimum_cost_path(model, token):
    char_model = model.characters.shared.value

    def score_path(path):
        text = "".join(character for character, _ in path)
        words = "".join(c if c.isalpha() else " " for c in text).split()
        padded = [BOUNDARY * (NGRAM_ORDER - 1) + word + BOUNDARY for word in words]
        ngrams = [
            word[i : i + NGRAM_ORDER]
            for word in padded
            for i in range(len(word) - NGRAM_ORDER + 1)
        ]
        return (
            sum(channel_cost for _, channel_cost in path)
            - sum(math.log(char_model.probability(ngram)) for ngram in ngrams),
            text,
        )

    assert (
        char_model.decode(token)
        == min(map(score_path, itertools.product(*lattice(token))))[1]
    )


def test_scores_match_python_reference(spark, model):
    def extract_features(word):
        return {word, *(f"{word[:n]}-" for n in range(4, 9) if n <= len(word))}

    def extract_words(text):
        return set(re.findall(r"[^\W\d_]+", text))

    training_rows = collect_sorted_rows(
        model.score(make_documents(spark, LABELLED_DOCS))
    )
    doc_freq = Counter(
        (feature, n % 3 == 0)
        for n, _, text in training_rows
        for feature in set().union(*map(extract_features, extract_words(text)))
    )

    def score_feature(feature):
        return math.log(
            (1 + doc_freq[feature, True] * 1.5) / (1 + doc_freq[feature, False] * 0.75)
        ) * (doc_freq[feature, True] > 1)

    rows = [
        (n, f"{make_prose(n, 3 * n)} {obfuscated * (n % 2)}")
        for n, obfuscated in enumerate(OBFUSCATION_CASES, 1)
    ]
    for _, score, text in collect_sorted_rows(model.score(make_documents(spark, rows))):
        word_scores = sorted(
            (
                max(0, *map(score_feature, extract_features(word)))
                for word in extract_words(text)
            ),
            reverse=True,
        )
        doc_features = [
            1,
            word_scores[0],
            sum(word_scores[1:5]) / 4,
            math.log1p(len(extract_words(text)) / 200),
        ]
        assert score == pytest.approx(
            1 / (1 + math.exp(-(model.weights @ doc_features)))
        )


@pytest.mark.usefixtures("as_if_large")
def test_exceeding_broadcast_limit_preserves_ngrams_and_results(
    spark, model, monkeypatch
):
    monkeypatch.setattr(deobfuscation, "MAX_SHARED_GRAMS", 10)
    split_model = CharacterModel.train(
        make_documents(spark, LABELLED_DOCS + EDGE_CASE_ROWS)
    )
    rare_ngrams = {ngram: tuple(stats) for ngram, *stats in split_model.rare.collect()}
    assert len(split_model.shared.value.grams) <= 10 and rare_ngrams["three"] == (
        1,
        0,
        0,
    )
    assert (
        split_model.shared.value.grams | rare_ngrams
        == model.characters.shared.value.grams
    )
    docs = make_documents(spark, [*enumerate(OBFUSCATION_CASES), *EDGE_CASE_ROWS[:-1]])
    assert collect_sorted_rows(
        ToxicityModel(split_model, model.cues, model.weights).score(docs)
    ) == collect_sorted_rows(model.score(docs))


def test_decodes_long_token_in_full_with_low_peak_memory(model):
    char_model = model.characters.shared.value
    tracemalloc.start()
    restored = char_model.decode("1d10t,l0ser," * 1_500)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert restored == "idiot,loser," * 1_500
    assert peak_bytes < 10 * len(restored)


def test_scores_are_zero_without_toxic_training_examples(spark, odd_docs):
    negatives_only_model = ToxicityModel.train(
        odd_docs, make_df(spark, [(1, 0), (3, 0)], LABELS_SCHEMA)
    )
    assert set(collect_sorted_rows(negatives_only_model.score(odd_docs), "score")) == {
        (0.0,)
    }

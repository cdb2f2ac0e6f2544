"""Tests for quality counts against plain Python and the CRF against enumeration. Low-quality text is synthetic."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from tastegraph.llm.crf import LinearChainCRF
from tastegraph.llm.quality import QualityRules
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_nulls_first,
    make_prose,
    with_clashing_columns,
    split_words,
)
from tests.samples import make_df, collect_sorted_rows


def reference_quality_counts(text):
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    n_repeated = len(
        {
            i + k
            for i, window in enumerate(windows)
            if counts[window] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_python_reference_and_filter_matches_report(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "a ", "b ", "\n", "é#", "\r"], k=rng.randrange(60)))
        for _ in range(200)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(random_texts, 100)]
    docs = with_clashing_columns(make_documents(spark, rows))
    report = QualityRules().report(docs)
    assert collect_sorted_rows(report, *report.columns[:7]) == sort_nulls_first(
        (doc_id, *reference_quality_counts(text)) for doc_id, text in rows
    )
    assert report.filter("kept AND base_failed").isEmpty()
    filtered_df = QualityRules().filter(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == collect_sorted_rows(
        report.filter("kept"), "doc_id"
    )


def test_labels_ambiguous_lines_from_neighbours_and_filters_by_content_ratio(spark):
    menus = [make_prose(seed, 12).replace(" ", " | ") for seed in range(4)]
    article = [make_prose(5), "Go on", make_prose(6), "", "All rights reserved."]
    low_quality_doc = [
        make_prose(7, 12),
        menus[0],
        menus[1],
        "Go on",
        menus[2],
        menus[3],
    ]
    report = QualityRules().report(
        make_documents(
            spark, [(1, "\n".join(article)), (2, "\n".join(low_quality_doc))]
        )
    )
    assert collect_sorted_rows(report, "doc_id", "kept", "content_lines") == [
        (1, True, [True, True, True, False, False]),
        (2, False, [True, False, False, False, False, False]),
    ]


def test_fit_learns_to_reject_low_quality_text_accepted_by_prior(spark):
    def make_text(doc_id):
        return (
            make_prose(doc_id, 30, 4).replace("a", "4")
            if doc_id % 4 == 0
            else make_prose(doc_id, 30, 4)
        )

    docs = make_documents(
        spark,
        [(doc_id, make_text(doc_id)) for doc_id in range(120)] + EDGE_CASE_ROWS[2:5],
    )
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)]
    labels = make_df(
        spark, [*label_rows, (None, 1), (99, None)], "doc_id long, quality int"
    )
    unlabelled_df = docs.filter("doc_id >= 80")
    assert QualityRules().filter(unlabelled_df).count() == 40
    filtered_df = QualityRules().fit(docs, labels).filter(unlabelled_df)
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in range(80, 120) if doc_id % 4
    ]


def test_fit_learns_boilerplate_found_only_in_headers_and_footers_of_high_quality_docs(
    spark,
):
    def make_text(doc_id, site):
        return "\n".join(
            [
                f"Issue 20{site} of 1987.",
                make_prose(doc_id, 30, 12),
                f"Call 555 01{site} today.",
            ]
        )

    docs = make_documents(
        spark, [(doc_id, make_text(doc_id, 10 + doc_id % 4)) for doc_id in range(40)]
    )
    rules = QualityRules().fit(
        docs,
        make_df(
            spark, [(doc_id, 1) for doc_id in range(40)], "doc_id long, quality int"
        ),
    )
    unseen_df = make_documents(spark, [(99, make_text(99, 77))])
    assert QualityRules().report(unseen_df).first().content_lines == 14 * [True]
    assert rules.report(unseen_df).first().content_lines == [False, *12 * [True], False]


def score_all_label_sequences(crf, features):
    return {
        labels: features @ crf.weights @ labels
        + sum(crf.transitions[pair] for pair in itertools.pairwise(labels))
        for labels in itertools.product((0, 1), repeat=len(features))
    }


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_gradient_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    parameters = rng.normal(size=7)
    features = rng.normal(size=(6, 3))
    labels = tuple(rng.integers(2, size=6))

    def make_crf(values):
        return LinearChainCRF(values[:3], values[3:].reshape(2, 2))

    def log_likelihood(values):
        scores = score_all_label_sequences(make_crf(values), features)
        return scores[labels] - np.logaddexp.reduce(list(scores.values()))

    scores = score_all_label_sequences(make_crf(parameters), features)
    assert tuple(make_crf(parameters).decode(features, np.array([0, 6]))) == max(
        scores, key=scores.get
    )
    numerical_gradient = [
        (log_likelihood(parameters + h) - log_likelihood(parameters - h)) / 2e-5
        for h in 1e-5 * np.eye(7)
    ]
    value, gradient = make_crf(parameters).likelihood(
        np.tile(features, (3, 1)), np.tile(labels, 3), np.full(3, 6)
    )
    assert value == pytest.approx(3 * log_likelihood(parameters))
    np.testing.assert_allclose(gradient / 3, numerical_gradient, atol=1e-6)

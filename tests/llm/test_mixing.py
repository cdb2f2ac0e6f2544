"""Tests for source mixing against hand-computed targets and a reference that sorts documents by hash."""

from collections import Counter

import pytest

from tastegraph.llm import mixing
from tastegraph.llm.mixing import Mix, assign_round_robin_weights
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_nulls_first,
    with_clashing_columns,
    split_words,
)
from tests.samples import make_df, collect_sorted_rows

WEIGHTS_SCHEMA = "source string, weight double"


def test_assigns_weights_in_code_point_order_and_redistributes_excess_from_capped_sources(
    spark,
):
    sizes = {"Z": 10, "a": 1000, "￿": 100, "😀": 0, None: 490}
    docs = make_documents(
        spark,
        [
            (doc_id, "w " * size, source)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
    )
    weights = assign_round_robin_weights(docs, (3, 1, 2))
    assert dict(weights.collect()) == {"Z": 3, "a": 1, "￿": 2, "😀": 3, None: 1}
    targets = (
        Mix.plan(docs, weights, [1.5], max_epochs=2).report().select("source", "target")
    )
    assert dict(targets.collect()) == pytest.approx(
        {"Z": 20, "a": 1200, "￿": 200, "😀": 0, None: 980}
    )


@pytest.mark.usefixtures("as_if_large")
def test_each_budget_selects_hash_ordered_prefix_closest_to_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BITS_PER_LEVEL", 4)
    rows = [
        (doc_id, "w " * (1 + doc_id % 17), "hot" if doc_id % 3 else "cold")
        for doc_id in range(400)
    ]
    docs = with_clashing_columns(
        make_documents(spark, [*rows, (400, "no weight", "other")])
    )
    mix = Mix.plan(
        docs,
        make_df(spark, [("hot", 1.0), ("cold", 2.0)], WEIGHTS_SCHEMA),
        [0.2, 0.9],
        max_epochs=3,
    )
    hash_by_doc = dict(mix.sized.select("doc_id", "draw").collect())
    report = sorted(mix.report().collect(), key=lambda row: hash_by_doc[row.doc_id])

    for group in {(row.budget, row.source) for row in report}:
        group_rows = [row for row in report if (row.budget, row.source) == group]
        repeated_rows = 3 * group_rows
        cutoff = min(
            range(len(repeated_rows) + 1),
            key=lambda n: abs(
                sum(row.size for row in repeated_rows[:n]) - repeated_rows[0].target
            ),
        )
        assert Counter(row.doc_id for row in repeated_rows[:cutoff]) == +Counter(
            {row.doc_id: row.copies for row in group_rows}
        )
    small_sample, large_sample = (
        Counter({row.doc_id: row.copies for row in report if row.budget == b})
        for b in (0.2, 0.9)
    )
    assert small_sample < large_sample
    mixed_df = mix.apply(docs, 0.9)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == large_sample


def test_duplicates_tied_at_threshold_are_included_or_excluded_together(spark):
    docs = make_documents(
        spark, [(doc_id, "five words in each text", "hot") for doc_id in range(10)] * 6
    )
    report = Mix.plan(
        docs, make_df(spark, [("hot", 1.0)], WEIGHTS_SCHEMA), [0.52], max_epochs=2
    ).report()
    sampled_word_counts = collect_sorted_rows(report, "doc_id", "taken")
    assert (
        len(set(sampled_word_counts)) == 10
        and sum(n_words for _, n_words in sampled_word_counts) == 150
    )


def test_reports_all_edge_case_rows_and_caps_budget_at_max_epochs(odd_docs):
    report = Mix.plan(
        odd_docs, assign_round_robin_weights(odd_docs, [1]), [5.0], max_epochs=2
    ).report()
    sizes = [(doc_id, len(split_words(text))) for doc_id, text in EDGE_CASE_ROWS]
    assert collect_sorted_rows(report, "doc_id", "size", "taken") == sort_nulls_first(
        (doc_id, size, 2 * size) for doc_id, size in sizes
    )

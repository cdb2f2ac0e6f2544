"""Tests for rating log deduplication, summary statistics and paged profiles."""

import math
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tastegraph import Kind
from tastegraph.operators.profiles import build_paged_profiles
from tastegraph.operators.ratings import deduplicate_ratings
from tastegraph.operators.statistics import summarize_log, estimate_by_month
from tests.samples import (
    BUSY_USER,
    HIT_ITEM,
    RATINGS_SCHEMA,
    make_df,
    make_edge_case_ratings,
    make_ratings_df,
    collect_sorted_rows,
    transpose_ratings,
)

TIMESTAMPED_RATINGS_SCHEMA = f"{RATINGS_SCHEMA}, rated_at timestamp_ntz"
MAY = datetime(2024, 5, 31, 23, 59)
JUNE = datetime(2024, 6, 1)
INVALID_ROWS = [
    (None, 1, 3.0),
    (1, None, 3.0),
    (8, 8, None),
    (1, 1, math.nan),
    (1, 1, math.inf),
    (8, 8, -math.inf),
]
RAW_RATING_ROWS = [
    (1, 1, 2.0),
    (1, 1, 2.0),
    (1, 1, 5.0),
    (1, 2, 0.0),
    (2, 1, -1.0),
    *INVALID_ROWS,
]


@pytest.mark.parametrize(("policy", "rating"), [("max", 5.0), ("mean", 3.0)])
def test_deduplicate_applies_requested_policy(spark, policy, rating):
    assert collect_sorted_rows(
        deduplicate_ratings(make_df(spark, RAW_RATING_ROWS, RATINGS_SCHEMA), policy)
    ) == [(1, 1, rating), (1, 2, 0.0), (2, 1, -1.0)]


def test_error_policy_raises_on_duplicates_and_unknown_policy_is_rejected(spark):
    with pytest.raises(
        SparkRuntimeException, match="User 1 rated item 1 more than once"
    ):
        deduplicate_ratings(
            make_df(spark, RAW_RATING_ROWS, RATINGS_SCHEMA), "error"
        ).count()
    assert (
        deduplicate_ratings(
            make_df(spark, RAW_RATING_ROWS[2:], RATINGS_SCHEMA), "error"
        ).count()
        == 3
    )
    with pytest.raises(ValueError, match="on_duplicate"):
        deduplicate_ratings(make_df(spark, RAW_RATING_ROWS, RATINGS_SCHEMA), "first")


def test_summary_counts_rows_valid_ratings_and_distinct_pairs(spark):
    assert collect_sorted_rows(
        summarize_log(make_df(spark, RAW_RATING_ROWS, RATINGS_SCHEMA))
    ) == [(11, 5, 3, 2, 2, 0.75)]
    assert collect_sorted_rows(
        summarize_log(make_df(spark, INVALID_ROWS, RATINGS_SCHEMA))
    ) == [(6, 0, 0, 0, 0, None)]


def test_monthly_estimates_are_independent_of_session_time_zone(spark, set_conf):
    set_conf("spark.sql.session.timeZone", "Pacific/Auckland")
    log_df = make_df(
        spark,
        [(1, 1, 3.0, MAY), (1, 1, 4.0, MAY), (1, 2, 3.0, JUNE), (2, 2, 3.0, None)],
        TIMESTAMPED_RATINGS_SCHEMA,
    )
    assert collect_sorted_rows(estimate_by_month(log_df)) == [
        ("2024-05", 2, 1, 1, 1),
        ("2024-06", 1, 1, 1, 1),
        ("all", 4, 2, 2, 3),
    ]
    assert collect_sorted_rows(estimate_by_month(log_df.limit(0))) == [
        ("all", 0, 0, 0, 0)
    ]


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize(
    ("kind", "busiest", "n_pages"),
    [(Kind.USER, BUSY_USER, 5), (Kind.ITEM, HIT_ITEM, 7)],
)
def test_paged_profiles_contain_each_rating_once_in_order_and_respect_page_size(
    spark, kind, busiest, n_pages
):
    ratings = make_edge_case_ratings()
    pages = sorted(
        build_paged_profiles(
            make_ratings_df(spark, ratings), kind, page_size=8
        ).collect()
    )
    entries = [
        ((page[kind.column], other_id), rating)
        for page in pages
        for other_id, rating in page.profile
    ]
    assert entries == sorted(
        (ratings if kind == Kind.USER else transpose_ratings(ratings)).items()
    )
    assert sum(page[kind.column] == busiest for page in pages) == n_pages
    assert max(page.n_ratings for page in pages) == 8

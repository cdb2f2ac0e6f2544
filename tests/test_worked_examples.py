"""Tests that run jobs on a twelve-rating matrix and compare against hand-computed results.

User 5 and item 50 are isolated from the rest, user 9 is unknown, and some rows have null ids.
"""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tastegraph.jobs import evaluation, neighborhood, profiling
from tastegraph.operators import splitting
from tastegraph.sources.versions import VersionedFolder
from tests.samples import TINY_RATINGS, TINY_HELD_OUT, collect_sorted_rows
from tests.service_tables import append_rows

INVALID_RATINGS = {(None, 10): 5.0, (1, None): 5.0, (7, 10): math.nan}
IN_VALIDATION, IN_TEST = 8_500, 9_999


def append_ratings(folder, ratings, table_name="ratings"):
    append_rows(
        folder,
        table_name,
        [
            (*pair, rating, None, datetime(2024, 1, 1))
            for pair, rating in ratings.items()
        ],
    )


def approx_rows(*rows):
    return [
        tuple(pytest.approx(x, abs=1e-5) if isinstance(x, float) else x for x in row)
        for row in rows
    ]


def mean(ratings_by_cosine):
    return sum(cosine * rating for cosine, rating in ratings_by_cosine.items()) / sum(
        ratings_by_cosine
    )


@pytest.fixture
def tiny(tmp_path):
    append_ratings(tmp_path, TINY_RATINGS | INVALID_RATINGS)
    append_ratings(tmp_path, {(1, 10): 2.0})
    score_requests = [
        (1, 1, 10),
        (1, 1, 10),
        (2, 5, 50),
        (3, 1, 40),
        (4, None, 10),
        (5, 9, 10),
    ]
    append_rows(tmp_path, "score_requests", [(*row, None) for row in score_requests])
    list_requests = [(1, "1", 1, None), (2, "1", 5, None), (3, "2", None, 50)]
    list_requests += [(4, "1", None, 10), (5, "1", 9, 10), (6, "3", 1, 10)]
    append_rows(
        tmp_path,
        "list_requests",
        [(*row, None) for row in list_requests + list_requests[:1]],
    )
    return str(tmp_path)


@pytest.fixture
def held_out(tiny, tmp_path, monkeypatch):
    """Append seven held-out ratings and provide a function that assigns only those to a given hash bucket."""
    append_ratings(tmp_path, TINY_HELD_OUT)
    is_held_out = (F.col("user_id") * 100 + F.col("item_id")).isin(
        [100 * user + item for user, item in TINY_HELD_OUT]
    )

    def assign_to_bucket(bucket):
        monkeypatch.setattr(
            splitting,
            "pair_bucket",
            lambda *_: F.when(is_held_out, bucket).otherwise(0),
        )
        return tiny

    return assign_to_bucket


def test_report_omits_isolated_user_even_for_rated_pair(spark, tiny):
    assert collect_sorted_rows(
        neighborhood.recommendation_report(spark, tiny, n=2)
    ) == approx_rows(
        ("items", 1, 1, 1, 30, 5.0, 4.0),
        ("items", 1, 2, 1, 20, mean({0.157568: 2, 0.436436: 5}), 3.0),
        ("predict", 1, 1, 1, 10, mean({0.872872: 4, 0.436436: 1}), 5.0),
        ("users", 3, 1, 1, 50, 0.0, None),
        ("users", 3, 2, 2, 50, 0.0, None),
    )


def test_unknown_users_get_popular_items_and_isolated_user_gets_zero_scores(
    spark, tiny
):
    assert collect_sorted_rows(
        neighborhood.cold_start_lists(spark, tiny, n=1)
    ) == approx_rows(
        (1, 1, 1, 20, "model", mean({0.500626: 5, 0.304017: 4})),
        (2, 1, 5, 10, "model", 0.0),
        (4, 1, None, 10, "popular", None),
        (5, 1, 9, 10, "popular", None),
    )


def test_retraining_is_idempotent(spark, tiny, tmp_path):
    append_ratings(tmp_path, {(5, 10): 1.0} | INVALID_RATINGS, "new_ratings")
    for _ in range(2):
        assert collect_sorted_rows(
            neighborhood.item_knn_retrain(spark, tiny, f"{tiny}/models")
        ) == [
            (10, 3, 4, 3, 30, 30),
            (20, 3, 3, 3, 40, 40),
            (30, 3, 3, 3, 10, 10),
            (40, 3, 3, 3, 20, 20),
            (50, 0, 1, 0, None, 10),
        ]
    assert len(VersionedFolder(spark, f"{tiny}/models").versions()) == 2


def test_saved_models_recommend_for_known_user_and_score_isolated_ids_zero(spark, tiny):
    top_ranked_df = (
        neighborhood.knn_load_recommend(spark, tiny).filter("rank = 1").drop("rank")
    )
    assert collect_sorted_rows(top_ranked_df) == approx_rows(
        ("item", 1, "items", 20, mean({0.500626: 5, 0.304017: 4})),
        ("item", 2, "items", 10, 0.0),
        ("user", 1, "items", 30, 5.0),
        ("user", 1, "similar", 2, 40 / math.sqrt(50 * 42)),
        ("user", 3, "users", 1, 0.0),
    )


def test_saved_model_lookup_returns_ratings_neighbors_and_reverse_neighbors(
    spark, tiny
):
    cosines = {
        2: 40 / math.sqrt(50 * 42),
        3: 6 / math.sqrt(50 * 29),
        4: 20 / math.sqrt(50 * 42),
    }
    assert collect_sorted_rows(
        neighborhood.saved_model_lookup(spark, tiny)
    ) == approx_rows(
        ("item", 50, "rating", 5, 3.0, None),
        *(
            ("user", 1, "neighbor", user, cosines[user], rank)
            for user, rank in [(2, 1), (3, 3), (4, 2)]
        ),
        *(
            ("user", 1, "neighbor_of", user, cosines[user], rank)
            for user, rank in [(2, 1), (3, 2), (4, 2)]
        ),
        *(
            ("user", 1, "rating", item, rating, None)
            for item, rating in [(10, 5.0), (20, 3.0), (30, 4.0)]
        ),
        ("user", 5, "rating", 50, 3.0, None),
    )


def test_point_in_time_scores_use_only_ratings_ingested_before_request(
    spark, tiny, tmp_path
):
    day1, day2, day3, day4 = (datetime(2025, 1, day) for day in range(1, 5))
    new_ratings = [
        (9, 30, 4.0, day2, day1),
        (9, 30, 1.0, day1, day2),
        (9, 30, 2.0, day3, day3),
    ]
    append_rows(
        tmp_path,
        "new_ratings",
        [*new_ratings, (9, 50, 0.0, None, day2), (9, 20, math.nan, None, day1)],
    )
    requests = [
        (9, 10, day1),
        (9, 10, day2),
        (9, 10, day3),
        (9, 10, day4),
        (9, 50, day4),
        (9, 30, day4),
    ]
    append_rows(
        tmp_path,
        "score_requests",
        [(request_id, *request) for request_id, request in enumerate(requests, 6)],
    )
    assert collect_sorted_rows(
        neighborhood.point_in_time_scores(spark, tiny).filter("request_id > 3")
    ) == approx_rows(
        (4, None, 10, 0, None, None),
        (5, 9, 10, 0, None, None),
        (6, 9, 10, 0, None, None),
        (7, 9, 10, 1, 1, 4.0),
        (8, 9, 10, 2, 1, 4.0),
        (9, 9, 10, 2, 1, 2.0),
        (10, 9, 50, 2, None, None),
        (11, 9, 30, 2, 0, 0.0),
    )


def test_exposure_includes_never_recommended_item(spark, tiny):
    recommended_once = [(10, 3, 1, 1), (20, 3, 1, 1), (30, 2, 1, 1), (40, 3, 1, 1)]
    assert collect_sorted_rows(
        evaluation.recommendation_exposure(spark, tiny, n=1)
    ) == [*recommended_once, (50, 1, 0, None)]


def test_degree_distribution_connected_components_and_paged_profiles(spark, tiny):
    assert collect_sorted_rows(profiling.degree_distribution(spark, tiny)) == [
        ("item", 1, 1, 1, 1, 0),
        ("item", 2, 4, 11, 3, 10),
        ("user", 1, 1, 1, 1, 0),
        ("user", 2, 4, 11, 3, 10),
    ]
    components = profiling.rating_graph_components(spark, tiny)
    assert collect_sorted_rows(
        components, "component_id", "n_users", "n_items"
    ) == 8 * [(1, 4, 4)] + 2 * [(5, 1, 1)]
    users = profiling.paged_user_profiles(spark, tiny, page_size=2).filter(
        "user_id = 1"
    )
    assert collect_sorted_rows(users, "page", "n_pages", "profile.item_id") == [
        (0, 2, [10, 20]),
        (1, 2, [30]),
    ]
    items = profiling.paged_item_profiles(spark, tiny, page_size=2).filter(
        "item_id = 10"
    )
    assert collect_sorted_rows(items, "page", "n_pages", "profile.rating") == [
        (0, 2, [5.0, 4.0]),
        (1, 2, [1.0]),
    ]


def test_bias_baseline_for_users_with_opposite_ratings(spark, tmp_path):
    append_ratings(
        tmp_path, {(1, 10): 5.0, (2, 10): 1.0, (5, 50): 3.0} | INVALID_RATINGS
    )
    items = [("item", 10, 2, 0.0), ("item", 50, 1, 0.0)]
    users = [("user", 1, 1, 2 / 1.1), ("user", 2, 1, -2 / 1.1), ("user", 5, 1, 0.0)]
    assert collect_sorted_rows(
        evaluation.bias_baseline(spark, str(tmp_path))
    ) == approx_rows(*items, *users)


def test_split_sizes_and_mean_predictors(spark, held_out):
    folder = held_out(IN_TEST)
    counts = [("test", 7, 6, 5, 1), ("train", 12, 5, 5, 0), ("validation", 0, 0, 0, 0)]
    assert collect_sorted_rows(evaluation.split_counts(spark, folder)) == counts

    def rmse(*predictions):
        return math.dist(predictions, TINY_HELD_OUT.values()) / math.sqrt(7)

    assert collect_sorted_rows(evaluation.baseline_rmse(spark, folder)) == approx_rows(
        ("global_mean", 7, 0, rmse(*7 * [3.5])),
        ("item_mean", 7, 0, rmse(10 / 3, 10 / 3, 10 / 3, 4.5, 10 / 3, 3, 10 / 3)),
        ("user_mean", 7, 1, rmse(4, 10 / 3, 3.5, 10 / 3, 3, 4, 3.5)),
    )


def test_ranking_metrics_count_isolated_relevant_item_as_miss_and_skip_unknown_user(
    spark, held_out
):
    metrics = evaluation.ranking_metrics(spark, held_out(IN_TEST), n=2, liked_from=3.0)
    assert collect_sorted_rows(metrics) == approx_rows(
        (3, (0.5 + 0.5 + 0) / 3, 2 / 3, 2 / 3)
    )


def test_rmse_is_null_for_activity_buckets_of_unknown_and_isolated_users(
    spark, held_out
):
    assert collect_sorted_rows(
        evaluation.rmse_by_user_activity(spark, held_out(IN_TEST))
    ) == approx_rows(
        (0, 1, 0, None, None), (1, 1, 0, None, None), (2, 5, 5, 1.748416, 1.748416)
    )


def test_prediction_coverage_and_k_selection_tie_break(spark, held_out):
    folder = held_out(IN_VALIDATION)
    expected_coverage = [
        (kind, k, 2, 1, 4, 11 / 5)
        for kind in ("item", "user")
        for k in range(200, 1001, 200)
    ]
    assert collect_sorted_rows(
        evaluation.prediction_coverage(spark, folder)
    ) == approx_rows(*expected_coverage)
    expected_selection = approx_rows(
        ("item", 200, 1.756099, None), ("user", 200, 1.477681, None)
    )
    assert (
        collect_sorted_rows(evaluation.select_k_and_test(spark, folder))
        == expected_selection
    )


def test_each_fold_is_scored_by_model_trained_on_other_fold(spark, held_out):
    # Only items 40 and 50 overlap in the seven held-out pairs, so four ratings get a prediction, all of them 0.
    sum_squared_errors = 1**2 + 5**2 + 4**2 + 3**2
    assert collect_sorted_rows(
        evaluation.knn_cross_validation(spark, held_out(1), n_folds=2)
    ) == approx_rows(
        (
            0,
            12,
            4,
            math.sqrt(sum_squared_errors / 12),
            math.sqrt(sum_squared_errors / 4),
        ),
        (1, 7, 5, 1.756099, 2.077844),
    )

"""Tests for neighborhood model scoring, recommendations and persistence."""

import pytest
from pyspark.sql import functions as F

from tastegraph import Kind, NeighborhoodModel
from tests import brute_force
from tests.samples import (
    TINY_RATINGS,
    TINY_HELD_OUT,
    make_df,
    make_edge_case_ratings,
    make_ratings_df,
    collect_sorted_rows,
)

PAIRS_SCHEMA = "user_id long, item_id long"
TINY_EXPECTED_SCORES = {
    Kind.ITEM: {
        (1, 40): 3.404659,
        (2, 20): 2.2,
        (3, 10): 2.0,
        (4, 30): 1.959087,
        (5, 10): 0.0,
    },
    Kind.USER: {
        (1, 40): 2.0,
        (2, 20): 3.358258,
        (3, 10): 1.619632,
        (4, 30): 4.0,
        (1, 50): 0.0,
    },
}


@pytest.fixture(scope="module")
def tiny_models(spark):
    return {
        kind: NeighborhoodModel.train(make_ratings_df(spark, TINY_RATINGS), kind, k=2)
        for kind in Kind
    }


@pytest.fixture(scope="module")
def odd_models(spark):
    return {
        kind: NeighborhoodModel.train(
            make_ratings_df(spark, make_edge_case_ratings()), kind, k=6
        )
        for kind in Kind
    }


def collect_scores_by_pair(scored_df):
    return {(row.user_id, row.item_id): row.score for row in scored_df.collect()}


@pytest.mark.parametrize("kind", Kind)
def test_transform_returns_expected_scores(spark, tiny_models, kind):
    scored_df = tiny_models[kind].transform(make_ratings_df(spark, TINY_HELD_OUT))
    assert collect_scores_by_pair(scored_df) == pytest.approx(
        TINY_EXPECTED_SCORES[kind], abs=1e-6
    )


@pytest.mark.parametrize(
    ("kind", "target", "target_id", "expected"),
    [
        (Kind.ITEM, Kind.USER, 1, {20: 5.0, 30: 4.520456, 10: 3.658171, 40: 3.404659}),
        (Kind.ITEM, Kind.ITEM, 10, {2: 5.0, 4: 5.0, 1: 3.658171, 3: 2.0, 5: 0.0}),
        (Kind.USER, Kind.USER, 1, {20: 5.0, 30: 5.0, 10: 3.0, 40: 2.0, 50: 0.0}),
        (Kind.USER, Kind.ITEM, 10, {4: 5.0, 2: 4.283485, 1: 3.0, 3: 1.619632}),
    ],
)
def test_recommend_returns_expected_rankings(
    spark, tiny_models, kind, target, target_id, expected
):
    targets_df = make_df(spark, [(target_id,), (999,)], f"{target.column} long")
    actual = {
        candidate_id: score
        for _, _, candidate_id, score in collect_sorted_rows(
            tiny_models[kind].recommend(target, 5, targets_df)
        )
    }
    assert list(actual) == list(expected)
    assert actual == pytest.approx(expected, abs=1e-6)


def test_score_pairs_reports_reason_for_missing_scores(spark, tiny_models):
    requests_df = make_df(
        spark,
        [(None, None), (1, None), (1, 50), (3, 10), (5, 10), (9, 50)],
        PAIRS_SCHEMA,
    )
    assert collect_sorted_rows(tiny_models[Kind.ITEM].score_pairs(requests_df)) == [
        (None, None, "no_profile", None, None),
        (1, None, "no_neighbors", None, None),
        (1, 50, "no_neighbors", None, None),
        (3, 10, "scored", 1, 2.0),
        (5, 10, "no_evidence", 0, 0.0),
        (9, 50, "no_profile", None, None),
    ]


@pytest.mark.parametrize("kind", Kind)
def test_predict_matches_batch_score_or_raises_key_error(tiny_models, kind):
    for pair in [(2, 20), (5, 10), (1, 50), (9, 10)]:
        if pair in TINY_EXPECTED_SCORES[kind]:
            assert tiny_models[kind].predict(*pair) == pytest.approx(
                TINY_EXPECTED_SCORES[kind][pair], abs=1e-6
            )
        else:
            with pytest.raises(KeyError):
                tiny_models[kind].predict(*pair)


def test_score_is_zero_when_weights_sum_to_zero(spark):
    neighbors_df = make_df(
        spark,
        [(1, [2, 3], [7, -7])],
        "id long, neighbor_ids array<long>, weights array<int>",
    )
    model = NeighborhoodModel(
        make_ratings_df(spark, {(8, 2): 5.0, (8, 3): 1.0}),
        neighbors_df,
        Kind.ITEM,
        2,
        "cosine",
    )
    request_df = make_df(spark, [(8, 1)], PAIRS_SCHEMA)
    assert collect_sorted_rows(model.score_pairs(request_df)) == [
        (8, 1, "scored", 2, 0.0)
    ]
    assert collect_sorted_rows(model.explain(request_df), "contribution") == [
        (0.0,),
        (0.0,),
    ]
    assert collect_sorted_rows(model.recommend_items(3)) == [(8, 1, 1, 0.0)]


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize("kind", Kind)
def test_transform_matches_brute_force_and_preserves_duplicates(
    spark, odd_models, kind
):
    users, items = map(set, zip(*make_edge_case_ratings(), strict=True))
    expected = brute_force.scores(make_edge_case_ratings(), kind, 6)
    duplicate_pairs = 500 * [next(iter(expected))]
    all_pairs = [(user, item) for user in users for item in items]
    scored_df = odd_models[kind].transform(
        make_df(spark, all_pairs + duplicate_pairs, PAIRS_SCHEMA)
    )
    assert collect_sorted_rows(scored_df) == sorted(
        (*pair, expected[pair]) for pair in [*expected, *duplicate_pairs]
    )


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize("target", Kind)
@pytest.mark.parametrize(
    ("kind", "exclude_seen"), [(Kind.ITEM, True), (Kind.USER, False)]
)
def test_recommendations_match_brute_force(odd_models, kind, target, exclude_seen):
    scores = brute_force.scores(make_edge_case_ratings(), kind, 6, exclude_seen)
    recommendations_df = odd_models[kind].recommend(
        target, 12, exclude_seen=exclude_seen
    )
    assert collect_sorted_rows(recommendations_df) == brute_force.top_lists(
        scores, target, 12
    )


@pytest.mark.usefixtures("either_scale")
def test_zeros_outrank_negative_scores(spark):
    ratings = {pair: -abs(rating) for pair, rating in make_edge_case_ratings().items()}
    recommendations_df = NeighborhoodModel.train(
        make_ratings_df(spark, ratings), Kind.ITEM, 6
    ).recommend_items(5)
    assert collect_sorted_rows(recommendations_df) == brute_force.top_lists(
        brute_force.scores(ratings, Kind.ITEM, 6), Kind.USER, 5
    )


def test_contributions_sum_to_score(spark, tiny_models):
    contributions_df = tiny_models[Kind.ITEM].explain(
        make_df(spark, list(TINY_HELD_OUT), PAIRS_SCHEMA)
    )
    totals_df = contributions_df.groupBy("user_id", "item_id").agg(
        F.sum("contribution").alias("score")
    )
    nonzero_scores = {
        pair: score for pair, score in TINY_EXPECTED_SCORES[Kind.ITEM].items() if score
    }
    assert collect_scores_by_pair(totals_df) == pytest.approx(nonzero_scores, abs=1e-6)


def test_similar_returns_stored_neighbors_in_either_sort_order(spark, tiny_models):
    user_df = make_df(spark, [(1,)], "user_id long")
    assert collect_sorted_rows(
        tiny_models[Kind.USER].similar(1, user_df), "neighbor_id"
    ) == [(2,)]
    assert collect_sorted_rows(
        tiny_models[Kind.USER].similar(1, user_df, least_similar_first=True),
        "neighbor_id",
    ) == [(4,)]


def test_load_rejects_partially_saved_model(spark, tmp_path):
    make_ratings_df(spark, TINY_RATINGS).write.parquet(str(tmp_path / "ratings"))
    with pytest.raises(FileNotFoundError, match="no completely saved model"):
        NeighborhoodModel.load(spark, str(tmp_path))

"""Tests for jobs with no exact result: approximations against error bounds, ALS jobs against trained vectors."""

import numpy as np
import pytest

from tastegraph import FactorModel, FactorSettings, Kind
from tastegraph.jobs import evaluation_sql, factorization, profiling
from tastegraph.jobs.sql_parts import (
    BOTH_DELIVERIES,
    SPLITS,
    VALID_RATING_FILTER,
    pairs,
    query,
)
from tastegraph.operators.factorization import train_factors
from tastegraph.plans.dense import search
from tests.comparison import data_dir, run_sql
from tests.factor_checks import (
    assert_best_lists,
    solve_user_vector,
    objective,
    collect_vectors,
)
from tests.samples import make_ratings_df, collect_sorted_rows


def collect_sql_rows(sql, input_dir):
    return [tuple(row.values()) for row in run_sql(sql, input_dir).to_pylist()]


@pytest.fixture(scope="module")
def vectors(spark, odd_dir):
    return collect_vectors(factorization.als_train(spark, odd_dir))


@pytest.fixture(scope="module")
def global_mean_rmse():
    errors = collect_sql_rows(evaluation_sql.MEAN_PREDICTOR_ERRORS, data_dir())
    return next(rmse for model, *_, rmse in errors if model == "global_mean")


def test_approximate_counts_are_within_five_percent(spark):
    input_dir = data_dir("sf0.1")
    exact = collect_sql_rows(
        f"""SELECT period, count(*), count(DISTINCT user_id), count(DISTINCT item_id),
            count(DISTINCT (user_id, item_id))
        FROM (SELECT *, unnest([strftime(rated_at, '%Y-%m'), 'all']) AS period FROM ratings WHERE {VALID_RATING_FILTER})
        WHERE period IS NOT NULL GROUP BY period ORDER BY period""",
        input_dir,
    )
    approximate = collect_sorted_rows(profiling.approx_dataset_stats(spark, input_dir))
    assert [row[:2] for row in approximate] == [row[:2] for row in exact]
    assert [row[2:] for row in approximate] == [
        pytest.approx(row[2:], rel=0.05, abs=3) for row in exact
    ]


def test_approximate_recommendations_have_high_recall(spark, monkeypatch):
    monkeypatch.setattr(search, "MIN_CELL_SIZE", 60)
    exact = collect_sorted_rows(
        factorization.als_recommend_items(spark, data_dir("sf0.01")),
        "user_id",
        "rank",
        "score",
    )
    cutoff_scores = {user: score for user, _, score in exact}
    approximate = collect_sorted_rows(
        factorization.approx_als_recommend_items(spark, data_dir("sf0.01"))
    )
    assert [row[:2] for row in approximate] == [row[:2] for row in exact]
    assert (
        np.mean(
            [score >= cutoff_scores[user] - 0.001 for user, _, _, score in approximate]
        )
        >= 0.95
    )


def test_approximate_recommendations_have_high_recall_with_512_cells(
    spark, monkeypatch
):
    monkeypatch.setattr(search, "tree_depth", lambda _: 9)
    model = FactorModel(
        factorization.als_train(spark, data_dir("sf0.1")), FactorSettings()
    )
    users = model.vectors(Kind.USER).where("id % 8 = 0").toDF("user_id", "factors")
    item_factors = np.array(
        [factors for _, factors in model.vectors(Kind.ITEM).collect()]
    )
    cutoff_scores = {
        user: np.sort(item_factors @ factors)[-10] for user, factors in users.collect()
    }
    approximate = collect_sorted_rows(
        model.recommend(Kind.USER, 10, users, approximate=True)
    )
    assert len(approximate) == 10 * len(cutoff_scores)
    assert (
        np.mean(
            [score >= cutoff_scores[user] - 1e-9 for user, _, _, score in approximate]
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    ("job", "kind"),
    [
        (factorization.als_recommend_items, Kind.USER),
        (factorization.als_recommend_users, Kind.ITEM),
    ],
)
def test_recommendations_match_trained_vectors_and_include_titles(
    spark, odd_dir, vectors, job, kind
):
    recommendations = job(spark, odd_dir)
    titles = dict(collect_sql_rows("FROM movies", odd_dir))
    assert_best_lists(recommendations, vectors, kind, 10)
    assert all(
        title == titles.get(item)
        for item, title in collect_sorted_rows(recommendations, "item_id", "title")
    )


def test_unseen_recommendations_match_trained_vectors(spark, odd_dir, vectors):
    seen = dict.fromkeys(
        collect_sql_rows(
            f"SELECT user_id, item_id FROM ratings WHERE {VALID_RATING_FILTER}", odd_dir
        )
    )
    assert_best_lists(
        factorization.als_recommend_unseen(spark, odd_dir), vectors, Kind.USER, 10, seen
    )


def test_loaded_model_scores_requests_with_known_ids(spark, odd_dir, vectors):
    user_factors = vectors[Kind.USER]
    item_factors = vectors[Kind.ITEM]
    requests = collect_sql_rows(
        "SELECT DISTINCT request_id, user_id, item_id FROM score_requests ORDER BY 1",
        odd_dir,
    )
    assert collect_sorted_rows(factorization.als_load_predict(spark, odd_dir)) == [
        (request_id, user, item, pytest.approx(user_factors[user] @ item_factors[item]))
        for request_id, user, item in requests
        if user in user_factors and item in item_factors
    ]


def test_grid_search_flags_lowest_validation_rmse(spark, global_mean_rmse):
    grid = (
        factorization.als_grid_search(spark, data_dir())
        .orderBy("n_factors", "penalty")
        .collect()
    )
    assert [(row.n_factors, row.penalty) for row in grid] == [
        (n, p) for n in (5, 10) for p in (0.01, 0.1, 1.0)
    ]
    assert grid[0].train_rmse < grid[1].train_rmse < grid[2].train_rmse
    (best,) = (row for row in grid if row.best)
    assert (
        best.validation_rmse
        == min(row.validation_rmse for row in grid)
        < global_mean_rmse
    )


def test_als_and_knn_models_are_compared_on_same_pairs(spark, global_mean_rmse):
    metrics = factorization.als_vs_knn(spark, data_dir()).first()
    predictions = np.array(
        collect_sorted_rows(
            factorization.als_holdout_predictions(spark, data_dir()), "actual", "score"
        )
    )
    for kind, _, n_scored, _, rmse_scored in collect_sql_rows(
        evaluation_sql.TEST_ERRORS, data_dir()
    ):
        assert metrics.n_pairs == n_scored == len(predictions)
        assert metrics[f"{kind}_rmse"] == pytest.approx(rmse_scored)
    assert metrics.als_rmse == pytest.approx(
        np.sqrt(np.mean(np.diff(predictions) ** 2)), abs=1e-4
    )
    assert metrics.als_rmse < global_mean_rmse


def test_saved_model_matches_batch_recommendations_and_similar_items(
    spark, odd_dir, vectors
):
    responses = factorization.als_load_recommend(spark, odd_dir)
    requests = collect_sql_rows(
        "SELECT DISTINCT request_id, choice, user_id, item_id FROM list_requests",
        odd_dir,
    )
    titles = dict(collect_sql_rows("FROM movies", odd_dir))
    similar = collect_sorted_rows(factorization.als_similar_items(spark, odd_dir))
    expected = []
    for request_id, choice, user, item in requests:
        kind, target_id = {"1": (Kind.USER, user), "2": (Kind.ITEM, item)}.get(
            choice, (Kind.USER, None)
        )
        if target_id in vectors[kind]:
            scores = sorted(
                (
                    vectors[kind][target_id] @ other
                    for other in vectors[kind.other].values()
                ),
                reverse=True,
            )
            expected += [
                (request_id, f"{kind.other}s", rank, score)
                for rank, score in enumerate(scores[:10], 1)
            ]
            expected += [
                (request_id, "similar", rank, cosine)
                for i, rank, _, cosine in similar
                if (kind, i) == (Kind.ITEM, item)
            ]
    actual = collect_sorted_rows(responses, "request_id", "section", "rank", "score")
    assert actual == [
        (*row[:3], pytest.approx(row[3], abs=1e-8)) for row in sorted(expected)
    ]
    item_by_request = {request_id: item for request_id, _, _, item in requests}
    for row in responses.collect():
        assert row.title == titles.get(
            item_by_request[row.request_id] if row.section == "users" else row.listed_id
        )


def test_fold_in_is_optimal_and_objective_decreases_each_iteration(
    spark, odd_dir, vectors
):
    new_ratings = collect_sql_rows(query(pairs("new_ratings"), "FROM pairs"), odd_dir)
    ratings = {
        (user, item): rating
        for user, item, rating in new_ratings
        if item in vectors[Kind.ITEM]
    }
    new_user_factors = dict(
        collect_sorted_rows(
            factorization.als_fold_in_users(spark, odd_dir), "user_id", "factors"
        )
    )
    assert (
        set(new_user_factors)
        == {user for user, _ in ratings} - set(vectors[Kind.USER])
        != set()
    )
    for user, factors in new_user_factors.items():
        np.testing.assert_allclose(
            factors, solve_user_vector(vectors[Kind.ITEM], ratings, user), atol=1e-6
        )
    iterations, objectives = zip(
        *collect_sorted_rows(
            factorization.als_convergence(spark, odd_dir), "iteration", "objective"
        )
    )
    assert iterations == tuple(range(1, 21))
    assert (np.diff(objectives) < 0).all()


def test_incremental_refresh_updates_few_vectors_and_approximates_full_retrain(spark):
    input_dir = data_dir("sf0.01")
    ratings = {
        row[:2]: row[2]
        for row in collect_sql_rows(
            query(pairs(BOTH_DELIVERIES), "FROM pairs"), input_dir
        )
    }
    model_vectors = collect_vectors(factorization.als_train(spark, input_dir))
    changes = factorization.als_refresh_changes(spark, input_dir).collect()
    for kind, entity_id, _, factors, change_type in changes:
        old_factors = model_vectors[kind].get(entity_id)
        assert change_type == (
            "added"
            if old_factors is None
            else "recounted" if list(old_factors) == factors else "moved"
        )
        model_vectors[kind][entity_id] = np.array(factors)
    assert (
        sum(row.change == "moved" for row in changes)
        < sum(map(len, model_vectors.values())) / 3
    )
    retrained_vectors = collect_vectors(
        train_factors(make_ratings_df(spark, ratings)).factors
    )
    assert objective(model_vectors, ratings) <= 1.02 * objective(
        retrained_vectors, ratings
    )


def test_ranking_metrics_exclude_seen_items_and_aggregate_per_user_hits(spark):
    split_rows = collect_sql_rows(query(pairs(), SPLITS, "FROM splits"), data_dir())
    train = {(user, item) for user, item, _, split in split_rows if split == "train"}
    liked = {
        (user, item)
        for user, item, rating, split in split_rows
        if split == "test" and rating >= 4
    }
    rows = factorization.als_ranking_metrics(spark, data_dir()).collect()
    assert {row.user_id for row in rows} == {user for user, _ in train} & {
        user for user, _ in liked
    }
    for user, n_liked, items, scores, n_hits, *_ in rows:
        recommended = {(user, item) for item in items}
        assert len(recommended - train) == 15 and scores == sorted(scores, reverse=True)
        assert (n_liked, n_hits) == (
            sum(rater == user for rater, _ in liked),
            len(recommended & liked),
        )
    mean_metrics = np.mean(
        [(row.n_hits / 15, row.n_hits / row.n_liked, row.n_hits > 0) for row in rows],
        axis=0,
    )
    assert all(row[5:] == pytest.approx((len(rows), *mean_metrics)) for row in rows)


def test_blend_matches_least_squares_fit_on_validation_split(spark):
    predictions = factorization.blend_models(spark, data_dir()).toPandas()
    design_matrix = predictions[["item_score", "user_score", "als_score"]].assign(
        blend_score=1.0
    )
    is_test = predictions.split == "test"
    weights = np.linalg.lstsq(design_matrix[~is_test], predictions.actual[~is_test])[0]
    np.testing.assert_allclose(predictions.score, design_matrix @ weights, atol=1e-8)
    test_rmses = (
        design_matrix.assign(blend_score=predictions.score)
        .sub(predictions.actual, axis=0)[is_test]
        .pow(2)
        .mean()
        ** 0.5
    )
    report = factorization.blend_report(spark, data_dir()).toPandas()
    assert list(report.model) == ["item", "user", "als", "blend"]
    np.testing.assert_allclose(
        report[["weight", "test_rmse"]].T, [weights, test_rmses], atol=1e-4
    )

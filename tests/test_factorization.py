"""Tests for factor model training and inference."""

import itertools
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tastegraph import FactorModel, FactorSettings, Kind, Solver
from tastegraph.operators import factorization
from tastegraph.operators.factorization import train_factors
from tastegraph.operators.least_squares import initial_factors
from tastegraph.operators.refresh import refresh_factors
from tastegraph.operators.stepwise import ResumableRun
from tastegraph.plans.alternating import blocks, kernel
from tastegraph.plans.scratch import materialize
from tastegraph.sources.versions import Version
from tests.factor_checks import (
    run_reference_als,
    assert_best_lists,
    solve_user_vector,
    errors,
    objective,
    collect_vectors,
)
from tests.samples import (
    BUSY_USER,
    make_low_rank_ratings,
    make_ratings_df,
    collect_sorted_rows,
)

RATINGS = make_low_rank_ratings() | {(900, 900): 0.0}
FAST_SETTINGS = FactorSettings(iterations=4)
MLLIB_SETTINGS = FactorSettings(solver=Solver.MLLIB, n_blocks=1)


@pytest.fixture(scope="module")
def ratings(spark):
    return make_ratings_df(spark, RATINGS)


@pytest.fixture(scope="module")
def trained(ratings):
    return train_factors(ratings)


@pytest.fixture
def model(trained):
    """Return a copy of the trained model without search indexes cached by other tests."""
    return FactorModel(trained.factors, trained.settings, trained.ratings)


@pytest.fixture(scope="module")
def vectors(trained):
    return collect_vectors(trained.factors)


def assert_users_are_optimal(vectors):
    assert set(vectors[Kind.USER]) == {user for user, _ in RATINGS}
    for user, vector in vectors[Kind.USER].items():
        np.testing.assert_allclose(
            vector, solve_user_vector(vectors[Kind.ITEM], RATINGS, user), atol=1e-4
        )


def test_user_vectors_are_optimal_given_item_vectors(vectors):
    assert_users_are_optimal(vectors)
    assert (
        np.sqrt((errors(vectors, RATINGS) ** 2).mean())
        < np.std(list(RATINGS.values())) / 2
    )


def test_training_writes_checkpoints_to_shared_directory(spark, ratings):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    train_factors(ratings, FactorSettings(iterations=8))
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 3


@pytest.mark.parametrize(
    ("n_blocks", "busy_share"), [(1, 0.1), (70, 0.1), (3, 28e-6), (3, 1e-9)]
)
def test_matches_reference_als_across_block_counts_and_hot_key_thresholds(
    ratings, monkeypatch, n_blocks, busy_share
):
    monkeypatch.setattr(blocks, "BUSY_SHARE", busy_share)
    settings = FactorSettings(iterations=1 if n_blocks > 3 else 3, n_blocks=n_blocks)
    initial_rows = (
        Kind.USER.ids_in(ratings).select("id", initial_factors(settings)).collect()
    )
    expected = run_reference_als(
        {user: np.array(factors) for user, factors in initial_rows},
        RATINGS,
        settings.iterations,
    )
    factors = train_factors(ratings, settings).factors
    np.testing.assert_allclose(
        errors(collect_vectors(factors), RATINGS), errors(expected, RATINGS), atol=1e-10
    )
    degrees = Counter(
        node for pair in RATINGS for node in zip(("user", "item"), pair, strict=True)
    )
    assert {(row.kind, row.id): row.n_ratings for row in factors.collect()} == degrees


def test_disconnected_rating_leaves_other_scores_unchanged_when_block_count_grows(
    spark, vectors, monkeypatch
):
    monkeypatch.setattr(
        blocks, "BLOCK_SUMS", 20_000 * FactorSettings().equations.n_sums
    )
    padding = {
        (10_000 + n % 997, 10_000 + n // 97): 1.0 + n % 5
        for n in range(40_000 - len(RATINGS))
    }
    padding_errors = []
    for extra in ({}, {(-5, -5): 4.0}):
        retrained_vectors = collect_vectors(
            train_factors(make_ratings_df(spark, RATINGS | padding | extra)).factors
        )
        np.testing.assert_allclose(
            errors(retrained_vectors, RATINGS), errors(vectors, RATINGS), atol=1e-9
        )
        padding_errors.append(errors(retrained_vectors, padding))
    assert len(RATINGS | padding) == 40_000
    np.testing.assert_allclose(*padding_errors, atol=1e-9)


def test_blocks_stay_balanced_under_skew_and_only_messages_are_shuffled(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_SUMS", 600 * FAST_SETTINGS.equations.n_sums)
    skewed_ratings = {
        (user, item): 3.0
        for item in range(1_000)
        for user in (-1, item // 4, 500 + item // 5)
    }
    ratings = make_ratings_df(spark, skewed_ratings)
    with blocks.rating_blocks(ratings, FAST_SETTINGS.equations) as rating_blocks:
        for packed_df in rating_blocks.packed.values():
            assert (
                max(len(row.ratings) for row in packed_df.collect())
                <= 800 * kernel.ARRAY_DTYPES["ratings"].itemsize
            )
        initial_df = materialize(
            Kind.USER.ids_in(ratings).withColumn(
                "factors", initial_factors(FAST_SETTINGS)
            ),
            "start",
        )
        monkeypatch.setattr(type(initial_df), "checkpoint", lambda df: df)
        plan = (
            rating_blocks.half_steps("user_id", initial_df, 3)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert (
        "ENSURE_REQUIREMENTS" not in plan and plan.count("FlatMapCoGroupsInArrow") == 4
    )


def test_mllib_warns_on_hot_key_without_changing_solver_or_model(
    spark, ratings, monkeypatch, caplog
):
    vectors = collect_vectors(train_factors(ratings, MLLIB_SETTINGS).factors)
    assert_users_are_optimal(vectors)
    assert list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*"))
    monkeypatch.setattr(factorization, "BLOCK_RATINGS", 40)
    retrained = train_factors(ratings, MLLIB_SETTINGS)
    assert retrained.settings == MLLIB_SETTINGS
    np.testing.assert_allclose(
        errors(collect_vectors(retrained.factors), RATINGS),
        errors(vectors, RATINGS),
        atol=1e-4,
    )
    assert (
        "solver='stepwise' spreads them" in caplog.text
        and "raise n_blocks" in caplog.text
    )
    assert (
        train_factors(
            ratings, FactorSettings(iterations=1, solver=Solver.MLLIB)
        ).settings.n_blocks
        == 10
    )


def test_mllib_id_overflow_raises_and_suggests_stepwise_solver(ratings, monkeypatch):
    monkeypatch.setattr(factorization, "_LARGEST_INT", 10)
    with pytest.raises(ValueError, match="solver='stepwise'"):
        train_factors(ratings, MLLIB_SETTINGS)


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize("kind", Kind)
def test_recommendations_are_top_n_by_dot_product(model, vectors, kind):
    assert_best_lists(model.recommend(kind, 4), vectors, kind, 4)


@pytest.mark.usefixtures("either_scale")
def test_unseen_recommendations_are_complete_when_user_rated_most_items(model, vectors):
    assert sum(user == BUSY_USER for user, _ in RATINGS) > 45
    assert_best_lists(
        model.recommend_items(1, exclude_seen=True), vectors, Kind.USER, 1, seen=RATINGS
    )
    assert_best_lists(
        model.recommend_items(6, exclude_seen=True), vectors, Kind.USER, 6, seen=RATINGS
    )


@pytest.mark.usefixtures("either_scale")
def test_similar_items_rank_by_cosine_and_exclude_zero_vectors(model, vectors):
    unit_vectors = {
        item: vector / np.linalg.norm(vector)
        for item, vector in vectors[Kind.ITEM].items()
        if vector.any()
    }
    expected = [
        (item, rank, other, pytest.approx(-neg_similarity))
        for item in sorted(unit_vectors)
        for rank, (neg_similarity, other) in enumerate(
            sorted(
                (-unit_vectors[item] @ unit_vectors[other], other)
                for other in unit_vectors
                if other != item
            )[:3],
            1,
        )
    ]
    assert 900 not in unit_vectors
    assert collect_sorted_rows(model.most_similar(Kind.ITEM, 3)) == expected


def test_fold_in_solves_for_new_users_on_known_items_only(spark, model, vectors):
    new_ratings = {
        (501, 1): 5.0,
        (501, 2): 1.0,
        (501, 777): 3.0,
        (502, 777): 4.0,
        (1, 1): 2.0,
    }
    (row,) = model.fold_in(make_ratings_df(spark, new_ratings)).collect()
    assert (row.id, row.n_ratings) == (501, 2)
    np.testing.assert_allclose(
        row.factors, solve_user_vector(vectors[Kind.ITEM], new_ratings, 501)
    )
    residuals = [
        vectors[Kind.ITEM][item] @ row.factors - new_ratings[501, item]
        for item in (1, 2)
    ]
    assert row.fit_rmse == pytest.approx(np.sqrt(np.mean(np.square(residuals))))


def test_resumed_run_matches_uninterrupted_run(spark, ratings, tmp_path, monkeypatch):
    baseline = ResumableRun(ratings, str(tmp_path / "straight"), FAST_SETTINGS).finish()
    _, counts, objectives, rmses = zip(
        *collect_sorted_rows(baseline.history()), strict=True
    )
    baseline_vectors = collect_vectors(baseline.model().factors)
    assert counts == (len(RATINGS),) * 4
    assert all(
        current < previous for previous, current in itertools.pairwise(objectives)
    )
    assert objectives[-1] == pytest.approx(objective(baseline_vectors, RATINGS))
    assert rmses[-1] == pytest.approx(
        np.sqrt((errors(baseline_vectors, RATINGS) ** 2).mean())
    )

    attempts, original_commit = [], Version.commit

    def commit_with_one_failure(version, **metadata):
        attempts.append(version.number)
        if attempts == [1, 2, 3]:
            raise InterruptedError
        original_commit(version, **metadata)

    monkeypatch.setattr(Version, "commit", commit_with_one_failure)
    with pytest.raises(InterruptedError):
        ResumableRun(ratings, str(tmp_path / "stopped"), FAST_SETTINGS).finish()
    resumed = ResumableRun(ratings, str(tmp_path / "stopped"), FAST_SETTINGS).finish()
    assert attempts == [1, 2, 3, 3, 4]
    np.testing.assert_allclose(
        collect_sorted_rows(resumed.history()), collect_sorted_rows(baseline.history())
    )
    np.testing.assert_allclose(
        errors(collect_vectors(resumed.model().factors), RATINGS),
        errors(baseline_vectors, RATINGS),
        atol=1e-9,
    )

    with pytest.raises(ValueError, match="other ratings or settings"):
        ResumableRun(
            make_ratings_df(spark, RATINGS | {(900, 900): 1.0}),
            str(tmp_path / "stopped"),
            FAST_SETTINGS,
        )


def test_refresh_converges_from_model_trained_on_minimal_data(spark, ratings, vectors):
    initial_model = train_factors(
        make_ratings_df(spark, {(1, 1): 0.0, (2, 2): 4.0}), FactorSettings()
    )
    assert objective(
        collect_vectors(refresh_factors(initial_model, ratings).factors), RATINGS
    ) <= 1.1 * objective(vectors, RATINGS)

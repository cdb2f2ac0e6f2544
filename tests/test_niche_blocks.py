"""Tests that partitioning ALS blocks by cluster shuffles fewer vectors and that jobs delete scratch copies of ratings."""

import random
from pathlib import Path

import numpy as np
import pytest

from tastegraph import FactorSettings
from tastegraph.jobs import factorization as jobs
from tastegraph.operators.factorization import train_factors
from tastegraph.operators.stepwise import ResumableRun
from tastegraph.plans.alternating import blocks
from tastegraph.plans.scratch import ensure_checkpoint_folder
from tests.factor_checks import errors, collect_vectors
from tests.samples import HIGHEST_ID, LOWEST_ID, make_ratings_df

FAST_SETTINGS = FactorSettings(iterations=2, n_blocks=6)


def make_clustered_ratings():
    """Build 30 clusters of 20 users and 10 items, plus a user who rated all those items and one popular item."""
    rng = random.Random(0)
    pairs = [
        (user, user % 30 + 30 * item)
        for user in range(600)
        for item in rng.sample(range(10), 8)
    ]
    pairs += [(LOWEST_ID, item) for item in [*range(300), HIGHEST_ID]] + [
        (user, HIGHEST_ID) for user in range(99)
    ]
    return {
        pair: rng.choice([-1.0, 0.0, 2.5, 4.1, 5.0]) for pair in [*pairs, (900, 900)]
    }


@pytest.fixture
def left_behind(spark, monkeypatch):
    """Shorten training and force partitioning by cluster. Return a function listing the test's remaining scratch tables."""
    monkeypatch.setattr(blocks, "MIN_NICHE_RATINGS", 1)
    monkeypatch.setattr(
        jobs,
        "train_factors",
        lambda ratings_df: train_factors(ratings_df, FactorSettings(iterations=1)),
    )
    checkpoint_dir = Path(ensure_checkpoint_folder(spark))
    existing_tables = set(checkpoint_dir.iterdir())
    return lambda: {
        table.name.rpartition("-")[0]
        for table in set(checkpoint_dir.iterdir()) - existing_tables
    }


@pytest.mark.parametrize("busy_share", [0.1, 50e-6, 1e-9])
def test_cluster_partitioning_shuffles_under_half_the_vectors_and_matches_hash_partitioning(
    spark, monkeypatch, busy_share
):
    ratings = make_clustered_ratings()
    original_half_steps = blocks.RatingBlocks.half_steps
    route_counts = []

    def spy_half_steps(self, *args):
        route_counts.append(self.n_routes)
        return original_half_steps(self, *args)

    monkeypatch.setattr(blocks.RatingBlocks, "half_steps", spy_half_steps)
    ratings_df = make_ratings_df(spark, ratings)
    hash_vectors = collect_vectors(train_factors(ratings_df, FAST_SETTINGS).factors)
    monkeypatch.setattr(blocks, "MIN_NICHE_RATINGS", 1)
    monkeypatch.setattr(blocks, "BUSY_SHARE", busy_share)
    cluster_vectors = collect_vectors(train_factors(ratings_df, FAST_SETTINGS).factors)
    np.testing.assert_allclose(
        errors(cluster_vectors, ratings), errors(hash_vectors, ratings), atol=1e-10
    )
    assert route_counts[-1] < route_counts[0] / 2


def test_saved_model_recommends_without_training_scratch_tables(
    spark, odd_dir, left_behind
):
    assert jobs.als_load_recommend(spark, odd_dir).count() > 0
    assert not left_behind() & {
        "ratings",
        "factors",
        "cells",
        "hashed-blocks",
        "blocks",
        "places",
    }


def test_ranking_metrics_job_retains_only_hits_table(spark, odd_dir, left_behind):
    assert jobs.als_ranking_metrics(spark, odd_dir).count() > 0
    assert left_behind() == {"hits"}


def test_recommend_unseen_job_retains_only_recommendations_table(
    spark, odd_dir, left_behind
):
    assert jobs.als_recommend_unseen(spark, odd_dir).count() > 0
    assert left_behind() == {"unseen-lists"}


def test_similar_items_job_cleans_up_scratch_ratings(spark, odd_dir, left_behind):
    assert jobs.als_similar_items(spark, odd_dir).count() > 0
    assert left_behind() == {"factors", "cells", "top-lists"}


def test_approximate_recommendations_job_cleans_up_scratch_ratings(
    spark, odd_dir, left_behind
):
    assert jobs.approx_als_recommend_items(spark, odd_dir).count() > 0
    assert left_behind() == {"factors", "cells", "top-lists"}


def test_save_deletes_scratch_indexes_after_writing(spark, tmp_path, left_behind):
    model = jobs.train_factors(make_ratings_df(spark, make_clustered_ratings()))
    model.save(str(tmp_path))
    assert "cells" not in left_behind()
    assert model.recommend_items(2).count() == 2 * 602


@pytest.mark.usefixtures("left_behind")
def test_resumed_run_looks_up_user_blocks_only_once(spark, monkeypatch, tmp_path):
    ratings = make_clustered_ratings()
    original_half_steps = blocks.RatingBlocks.half_steps
    has_block_column = []
    ratings_df = make_ratings_df(spark, ratings)
    settings = FactorSettings(iterations=3)
    expected_vectors = collect_vectors(train_factors(ratings_df, settings).factors)
    ResumableRun(ratings_df, str(tmp_path), FactorSettings(iterations=1)).finish()

    def spy_half_steps(self, side, vectors, n_steps):
        has_block_column.append("block" in vectors.columns)
        return original_half_steps(self, side, vectors, n_steps)

    monkeypatch.setattr(blocks.RatingBlocks, "half_steps", spy_half_steps)
    resumed_vectors = collect_vectors(
        ResumableRun(ratings_df, str(tmp_path), settings).finish().model().factors
    )
    np.testing.assert_allclose(
        errors(resumed_vectors, ratings), errors(expected_vectors, ratings), atol=1e-10
    )
    assert has_block_column == [False, True]


def test_fold_in_users_job_cleans_up_scratch_ratings(spark, odd_dir, left_behind):
    assert jobs.als_fold_in_users(spark, odd_dir).count() > 0
    assert left_behind() == {"factors"}

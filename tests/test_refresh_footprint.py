"""Tests for the disk footprint of a factor model refresh."""

from pathlib import Path

import numpy as np

from tastegraph import FactorSettings
from tastegraph.operators.factorization import train_factors
from tastegraph.operators.refresh import refresh_factors
from tastegraph.plans import skew
from tastegraph.plans.scratch import ensure_checkpoint_folder
from tests.factor_checks import errors, collect_vectors
from tests.samples import make_low_rank_ratings, make_ratings_df


def test_refresh_leaves_no_scratch_ratings_and_gives_same_result_without_broadcast_joins(
    spark, set_conf, monkeypatch
):
    initial_ratings = make_low_rank_ratings()
    new_ratings = {(900, item): 1.0 + item % 5 for item in range(40)}
    model = train_factors(
        make_ratings_df(spark, initial_ratings), FactorSettings(iterations=1)
    )
    ratings_df = make_ratings_df(spark, initial_ratings | new_ratings)
    batch_df = make_ratings_df(spark, new_ratings)
    checkpoint_dir = Path(ensure_checkpoint_folder(spark))
    existing_tables = set(checkpoint_dir.iterdir())
    broadcast_join_vectors = collect_vectors(
        refresh_factors(model, ratings_df, batch_df).factors
    )
    assert all(
        "rating" not in spark.read.parquet(str(table)).columns
        for table in set(checkpoint_dir.iterdir()) - existing_tables
    )

    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    shuffle_join_vectors = collect_vectors(
        refresh_factors(model, ratings_df, batch_df).factors
    )
    np.testing.assert_allclose(
        errors(shuffle_join_vectors, initial_ratings | new_ratings),
        errors(broadcast_join_vectors, initial_ratings | new_ratings),
        atol=1e-9,
    )

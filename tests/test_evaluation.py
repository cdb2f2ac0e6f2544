"""Tests for dataset splits and error metrics."""

import pytest
from tastegraph.operators.splitting import with_split

TINY_EXPECTED_ERRORS = {
    ("item", 1): (1.812654, 2.144761),
    ("item", 2): (1.673949, 1.980643),
    ("item", 3): (1.756099, 2.077844),
    ("user", 1): (1.414214, 1.673320),
    ("user", 2): (1.389362, 1.643916),
    ("user", 3): (1.477681, 1.748416),
}


def test_split_matches_weights_and_is_deterministic_by_ids_and_seed(spark):
    pairs = spark.range(20_000).selectExpr(
        "id DIV 100 AS user_id", "id % 100 - 50 AS item_id"
    )
    split_df = with_split(pairs, weights=(6, 3, 1))
    fractions = {
        name: count / 20_000
        for name, count in split_df.groupBy("split").count().collect()
    }
    assert fractions == pytest.approx(
        {"train": 0.6, "validation": 0.3, "test": 0.1}, abs=0.015
    )
    assert (
        with_split(pairs.filter("user_id < 9").repartition(3), weights=(6, 3, 1))
        .exceptAll(split_df)
        .isEmpty()
    )
    assert (
        not with_split(pairs, weights=(6, 3, 1), seed=1).exceptAll(split_df).isEmpty()
    )

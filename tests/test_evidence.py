"""Tests for input pruning and skew handling in the pair-scoring joins."""

import pytest
from pyspark.sql import functions as F

from tastegraph import Kind, NeighborhoodModel
from tastegraph.operators import evidence
from tests import brute_force
from tests.samples import (
    BUSY_USER,
    HIT_ITEM,
    make_df,
    make_edge_case_ratings,
    make_ratings_df,
    collect_sorted_rows,
)

REQUESTS_SCHEMA = "request_id long, user_id long, item_id long"
EXPECTED_SCORES = brute_force.scores(make_edge_case_ratings(), Kind.ITEM, 1)


@pytest.fixture(scope="module")
def model(spark):
    return NeighborhoodModel.train(
        make_ratings_df(spark, make_edge_case_ratings()), Kind.ITEM, 1
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("user", [BUSY_USER, 4], ids=["long profile", "short profile"])
def test_hot_key_requests_are_distributed_across_partitions(
    spark, model, set_conf, user
):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "16")
    pairs = [*EXPECTED_SCORES, *[(user, HIT_ITEM)] * (len(EXPECTED_SCORES) // 2)]
    requests = make_df(
        spark,
        [(request_id, *pair) for request_id, pair in enumerate(pairs)],
        REQUESTS_SCHEMA,
    )
    partition_sizes = [
        n
        for _, n in model.evidence(requests)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 5
    scores = collect_sorted_rows(model.score_pairs(requests), "request_id", "score")
    assert scores == [
        (request_id, pytest.approx(EXPECTED_SCORES[pair]))
        for request_id, pair in enumerate(pairs)
    ]


def test_only_requested_profiles_are_packed(spark, model, monkeypatch):
    captured_profiles = []
    pack_profiles = evidence._short_profiles
    monkeypatch.setattr(
        evidence,
        "_short_profiles",
        lambda *args: captured_profiles.append(pack_profiles(*args))
        or captured_profiles[-1],
    )
    model.score_pairs(make_df(spark, [(1, 4, HIT_ITEM), (2, None, 3)], REQUESTS_SCHEMA))
    assert collect_sorted_rows(captured_profiles[0], "user_id") == [(4,)]

"""Tests for exact similarity under every partitioning strategy of the sparse matrix product."""

import itertools

import numpy as np
import pytest
from pyspark.mllib.linalg.distributed import RowMatrix

from tastegraph import Kind, Metric
from tastegraph.operators.similarity import (
    sort_lists_by_neighbor_id,
    nearest_neighbors,
    explode_neighbors,
    pairwise_similarity,
)
from tests import brute_force
from tests.samples import (
    TINY_RATINGS,
    make_df,
    make_edge_case_ratings,
    make_ratings_df,
    collect_sorted_rows,
)

TINY_ITEM_PAIRS = list(itertools.combinations([10, 20, 30, 40], 2))


def compute_similarity_by_pair(spark, ratings, kind, metric=Metric.COSINE):
    pairs = pairwise_similarity(make_ratings_df(spark, ratings), kind, metric).collect()
    return {(pair.id_a, pair.id_b): pair.similarity for pair in pairs}


@pytest.mark.parametrize(
    ("metric", "expected"),
    [
        (Metric.COSINE, [0.500626, 0.963925, 0.190476, 0.304017, 0.750939, 0.120491]),
        (Metric.PEARSON, [0.0, 0.941858, -0.545455, -0.283981, 0.502519, -0.556553]),
    ],
)
def test_item_similarities_match_expected_values(spark, metric, expected):
    expected_by_pair = dict(zip(TINY_ITEM_PAIRS, expected, strict=True))
    assert compute_similarity_by_pair(
        spark, TINY_RATINGS, Kind.ITEM, metric
    ) == pytest.approx(expected_by_pair, abs=1e-6)


def test_cosine_matches_mllib(spark):
    matrix = np.random.default_rng(1).choice(
        [0.0, 0.0, 0.0, 0.0, 1.0, 3.5, 5.0], size=(12, 9)
    )
    entries = (
        RowMatrix(spark.sparkContext.parallelize(matrix, 1))
        .columnSimilarities()
        .entries.collect()
    )
    ratings = {pair: float(rating) for pair, rating in np.ndenumerate(matrix)}
    assert compute_similarity_by_pair(spark, ratings, Kind.ITEM) == pytest.approx(
        {(e.i, e.j): e.value for e in entries}
    )


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize(
    ("kind", "metric"), [(Kind.ITEM, Metric.PEARSON), (Kind.USER, Metric.COSINE)]
)
def test_all_pairs_match_brute_force(spark, kind, metric):
    symmetric_similarities = brute_force.similarities(
        make_edge_case_ratings(), kind, metric
    )
    expected = {
        (a, b): value for (a, b), value in symmetric_similarities.items() if a < b
    }
    assert compute_similarity_by_pair(
        spark, make_edge_case_ratings(), kind, metric
    ) == pytest.approx(expected)


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize(
    ("kind", "metric"), [(Kind.ITEM, Metric.COSINE), (Kind.USER, Metric.PEARSON)]
)
def test_neighbors_match_brute_force(spark, kind, metric):
    neighbors_df = nearest_neighbors(
        make_ratings_df(spark, make_edge_case_ratings()), kind, 7, metric
    )
    assert brute_force.entries_by_id(neighbors_df) == brute_force.neighbors(
        make_edge_case_ratings(), kind, 7, metric
    )


def test_overlap_ignores_zero_ratings_but_includes_zero_dot_products(spark):
    ratings = {
        (1, 1): 2.0,
        (1, 2): 3.0,
        (2, 1): 3.0,
        (2, 2): -2.0,
        (1, 3): 0.0,
        (3, 3): 5.0,
    }
    assert compute_similarity_by_pair(spark, ratings, Kind.ITEM) == {(1, 2): 0.0}


def test_pearson_is_null_for_constant_vector(spark):
    ratings = {(1, 1): 0.1, (2, 1): 0.1, (3, 1): 0.1, (1, 2): 4.0, (1, 3): 2.0}
    assert compute_similarity_by_pair(spark, ratings, Kind.ITEM, Metric.PEARSON) == {
        (1, 2): None,
        (1, 3): None,
        (2, 3): 1.0,
    }
    neighbors_df = nearest_neighbors(
        make_ratings_df(spark, ratings), Kind.ITEM, 5, Metric.PEARSON
    )
    assert collect_sorted_rows(explode_neighbors(neighbors_df)) == [
        (2, 1, 3, 1.0),
        (3, 1, 2, 1.0),
    ]


def test_targets_filter_output_ids_but_not_candidate_neighbors(spark):
    targets_df = make_df(spark, [(1,), (1,), (5,), (99,), (None,)], "user_id long")
    neighbors_df = nearest_neighbors(
        make_ratings_df(spark, TINY_RATINGS), Kind.USER, 2, targets=targets_df
    )
    assert collect_sorted_rows(neighbors_df, "id", "neighbor_ids") == [(1, [2, 4])]


def test_explodes_and_sorts_neighbor_lists(spark):
    schema = "id long, neighbor_ids array<long>, weights array<int>"
    neighbors_df = make_df(
        spark,
        [(1, [9, 2, 5], [500_000_000, -250_000_000, -250_000_000]), (2, [1], [1])],
        schema,
    )
    assert collect_sorted_rows(explode_neighbors(neighbors_df, 2)) == [
        (1, 1, 9, 0.5),
        (1, 2, 2, -0.25),
        (2, 1, 1, 1e-9),
    ]
    assert collect_sorted_rows(
        explode_neighbors(neighbors_df, 2, least_similar_first=True)
    )[:2] == [(1, 1, 2, -0.25), (1, 2, 5, -0.25)]
    assert collect_sorted_rows(sort_lists_by_neighbor_id(neighbors_df)) == [
        (1, 3, [(2, -0.25), (5, -0.25), (9, 0.5)]),
        (2, 1, [(1, 1e-9)]),
    ]

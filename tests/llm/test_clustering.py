"""Tests for heap-based k-means against a reference Lloyd's algorithm that uses Python integers."""

import hashlib
import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegraph.llm import clustering
from tastegraph.llm.clustering import HeapKMeans
from tastegraph.llm.gap_heaps import Centroids, GapHeaps
from tests.llm.corpus import sort_nulls_first, with_clashing_columns
from tests.samples import make_df, collect_sorted_rows


def table(spark, rows):
    return with_clashing_columns(
        make_df(spark, rows, "vec_id long, embedding array<double>")
    )


def nearest_centroid(vector, centroids):
    distance, cluster = min(
        (sum((a - b) ** 2 for a, b in zip(vector, c)), i)
        for i, c in enumerate(centroids)
    )
    return cluster, distance


def run_reference_lloyd(rows, k_means):
    vectors = [
        (vec_id, [math.floor(k_means.scale * x) for x in embedding])
        for vec_id, embedding in rows
        if len(embedding or ()) == k_means.dimensions
        and all(x is not None and math.isfinite(x) for x in embedding)
    ]
    digests = {
        i: (
            "z"
            if i is None
            else hashlib.sha256(f"{k_means.seed}:{i}".encode()).hexdigest()
        )
        for i, _ in vectors
    }
    centroids = [
        vector
        for _, vector in sorted((digests[i], v) for i, v in vectors)[
            : k_means.n_clusters
        ]
    ]
    for _ in range(k_means.rounds):
        clusters = [
            [v for _, v in vectors if nearest_centroid(v, centroids)[0] == i]
            for i in range(len(centroids))
        ]
        centroids = [
            [sum(coords) // len(coords) for coords in zip(*members)] or previous
            for members, previous in zip(clusters, centroids)
        ]
    return centroids, sort_nulls_first(
        (vec_id, *nearest_centroid(vector, centroids)) for vec_id, vector in vectors
    )


def assert_matches_lloyd(spark, rows, k_means):
    model = k_means.fit(table(spark, rows))
    assert (
        model.centroids.tolist(),
        collect_sorted_rows(model.members),
    ) == run_reference_lloyd(rows, k_means)
    return model


def test_small_blocks_match_lloyd_and_skip_rescanning_stable_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(clustering, "BLOCK_VECTORS", 50)
    rng = random.Random(0)
    centers = [[rng.uniform(-9, 9) for _ in range(4)] for _ in range(5)]
    rows = [
        (vec_id, [rng.gauss(x, 0.5) for x in rng.choice(centers)])
        for vec_id in range(600)
    ]
    model = assert_matches_lloyd(spark, rows, HeapKMeans(n_clusters=7, dimensions=4))
    assert model.n_scanned[0] == 600 and model.n_scanned[-1] < 200
    members = collect_sorted_rows(model.members, "cluster", "distance")
    inertia = sum(distance for _, distance in members)
    expected = {
        (c, sum(d for member_cluster, d in members if member_cluster == c), inertia)
        for c, _ in members
    }
    assert collect_sorted_rows(
        model.clusters(), "cluster", "cluster_inertia", "inertia"
    ) == sorted(expected)


def test_handles_ties_duplicates_and_invalid_embeddings(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, 7, vec_id]), [rng.randint(-1, 1) / 256 for _ in range(2)])
        for vec_id in range(90)
    ]
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 0.0],
        [0.0, -math.inf],
        [0.5] * 100_000,
    ]
    model = assert_matches_lloyd(
        spark,
        rows + list(enumerate(invalid)),
        HeapKMeans(n_clusters=12, rounds=2, dimensions=2),
    )
    assert model.members.count() == 90 and model.clusters().count() <= 9


def test_handles_fewer_vectors_than_clusters_and_single_cluster(spark):
    rows = [(1, [0.5]), (None, [-0.3]), (3, [0.499])]
    assert (
        len(
            assert_matches_lloyd(
                spark, rows, HeapKMeans(rounds=0, dimensions=1)
            ).centroids
        )
        == 3
    )
    assert assert_matches_lloyd(
        spark, rows, HeapKMeans(n_clusters=1, rounds=1, dimensions=1)
    ).n_scanned == (3, 0)


def test_large_components_are_exact_and_int64_overflow_returns_null(spark):
    rows = [
        (vec_id, [2.0**50 + vec_id**2, -(2.0**52) + vec_id]) for vec_id in range(30)
    ]
    assert_matches_lloyd(
        spark, rows, HeapKMeans(n_clusters=3, rounds=2, dimensions=2, scale=1)
    )
    overflow_rows = [(1, [-1e18]), (2, [1e18]), (3, [0.0]), (4, [1e30])]
    model = HeapKMeans(n_clusters=1, rounds=1, dimensions=1, scale=1).fit(
        table(spark, overflow_rows)
    )
    assert collect_sorted_rows(model.members) == [(1, 0, None), (2, 0, None), (3, 0, 0)]
    assert collect_sorted_rows(model.clusters()) == [(0, 3, [0], None, None)]


@settings(deadline=None, max_examples=200, database=None)
@given(st.integers(0, 2**32), st.integers(1, 6), st.sampled_from([2, 30, 2**40]))
def test_heaps_assign_vectors_to_nearest_centroid_as_centroids_move(
    seed, n_clusters, bound
):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-bound, bound, (40, 2))
    rows = np.arange(40)
    centroids = Centroids(
        rng.integers(-bound, bound, (n_clusters, 2)), np.zeros(n_clusters)
    )
    heaps = GapHeaps([[] for _ in range(n_clusters)])
    for _ in range(6):
        heaps.push(rows, *centroids.scan(vectors[rows]))
        heaps = GapHeaps.from_arrays(*heaps.to_arrays())
        assignments = sorted(
            (row, cluster)
            for cluster, heap in enumerate(heaps.heaps)
            for _, row in heap
        )
        assert assignments == [
            (row, nearest_centroid(v, centroids.points.tolist())[0])
            for row, v in enumerate(vectors.tolist())
        ]
        centroids = centroids.moved_to(
            centroids.points + rng.integers(-1, 2, (n_clusters, 2)) * (1 + bound // 20)
        )
        rows, _ = heaps.pop_expired(centroids.drift)

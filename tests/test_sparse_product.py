"""Tests for sparse product partitioning: per-task input and the hub (hot key) optimization."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tastegraph import Kind, Metric, NeighborhoodModel
from tastegraph.operators.similarity import nearest_neighbors
from tastegraph.plans import skew
from tastegraph.plans.sparse import hub, hub_cells, kernel, product, tiles
from tastegraph.plans.sparse.vectors import from_entries, to_links
from tests import brute_force
from tests.samples import (
    HIT_ITEM,
    make_df,
    make_edge_case_ratings,
    make_ratings_df,
    collect_sorted_rows,
    transpose_ratings,
)


@pytest.fixture
def doubts(monkeypatch):
    """Force the most frequent join key (via) to be a hub and record the unresolved row count for each run."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    monkeypatch.setattr(hub, "MIN_HUB_PRODUCTS", 1)
    monkeypatch.setattr(hub, "MIN_HUB_PRODUCTS_PER_ENTRY", 0)
    monkeypatch.setattr(hub, "SPARE_LEADERS", 2)
    counts = []
    original_rows_in_doubt = hub.Hub.rows_in_doubt

    def spy_rows_in_doubt(*args):
        unresolved_df = original_rows_in_doubt(*args)
        counts.append(unresolved_df.count())
        return unresolved_df

    monkeypatch.setattr(hub.Hub, "rows_in_doubt", spy_rows_in_doubt)
    return counts


@pytest.fixture
def shipments(monkeypatch):
    """Record each product's tiling and the join key (via) of every column entry shuffled to a tile."""
    shuffles = []

    def spy_gather_tiles(tiling, *operands):
        records = tiles.gather_tiles(tiling, *operands)
        columns = records.filter("NOT is_row").collect()
        shuffles.append(
            (
                tiling,
                [
                    via
                    for row in columns
                    for via in row.via * (len(row.value) // max(1, len(row.via)))
                ],
            )
        )
        return records

    monkeypatch.setattr(product, "gather_tiles", spy_gather_tiles)
    return shuffles


def make_hot_item_ratings(n_users=300):
    """Build ratings with many cosine ties: every user rates the hot item and most rate nothing else."""
    rng = random.Random(3)
    ratings = {(user, HIT_ITEM): float(rng.randint(1, 5)) for user in range(n_users)}
    other_pairs = [
        (rng.randrange(n_users), rng.randrange(100, 160)) for _ in range(200)
    ]
    return ratings | {pair: float(rng.randint(1, 5)) for pair in other_pairs}


@pytest.mark.usefixtures("as_if_large")
def test_tile_size_stays_bounded_with_hot_key(spark):
    ratings = make_hot_item_ratings() | {
        (user, 200 + user % 20): 1.0 for user in range(300)
    }
    vectors = from_entries(Kind.ITEM.orient(make_ratings_df(spark, ratings)), "rating")
    via_counts = tiles.count_vias(vectors)
    tiling = tiles.plan_tiles(vectors, vectors, via_counts, via_counts)
    assert collect_sorted_rows(tiling.oversized.select("id").distinct()) == [
        (HIT_ITEM,)
    ]
    records_by_tile = tiles.gather_tiles(
        tiling, vectors, vectors, via_counts, via_counts
    ).groupBy("tile")
    assert (
        max(n for _, n in records_by_tile.agg(F.sum(F.size("value"))).collect())
        <= tiles.TILE_ENTRIES
    )


@pytest.mark.usefixtures("as_if_large")
def test_long_via_list_is_chunked_when_replicated_to_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_ENTRIES", 1300)
    monkeypatch.setattr(tiles, "MAX_JOININGS", 0)
    skewed_ratings = make_hot_item_ratings() | {
        (1000 + user, 1000 + user // 2): 3.0 for user in range(900)
    }
    ratings_df = make_ratings_df(spark, skewed_ratings)
    vectors = from_entries(Kind.USER.orient(ratings_df), "rating")
    via_counts = tiles.count_vias(vectors)
    tiling = tiles.plan_tiles(vectors, vectors, via_counts, via_counts)
    assert tiling.n_blocks > 64
    max_record_size = (
        tiles.gather_tiles(tiling, vectors, vectors, via_counts, via_counts)
        .agg(F.max(F.size("value")))
        .first()[0]
    )
    assert max_record_size <= tiles.RECORD_ENTRIES
    neighbors = nearest_neighbors(ratings_df, Kind.USER, 3)
    assert brute_force.entries_by_id(neighbors) == brute_force.neighbors(
        skewed_ratings, Kind.USER, 3
    )


@pytest.mark.parametrize("exclude_seen", [False, True])
def test_striped_recommendations_match_brute_force(spark, monkeypatch, exclude_seen):
    ratings = make_edge_case_ratings()
    model = NeighborhoodModel.train(make_ratings_df(spark, ratings), Kind.USER, 45)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    monkeypatch.setattr(tiles, "TILE_ENTRIES", 700)
    neighbors = model.neighbor_lists.toDF("id", "vias", "values")
    profiles = from_entries(Kind.ITEM.orient(model.ratings), "rating")
    assert (
        tiles.plan_tiles(
            profiles, neighbors, tiles.count_vias(profiles), tiles.count_vias(neighbors)
        ).n_stripes
        == 4
    )

    scores = brute_force.scores(ratings, Kind.USER, 45, exclude_seen)
    assert collect_sorted_rows(
        model.recommend_users(6, exclude_seen=exclude_seen)
    ) == brute_force.top_lists(scores, Kind.ITEM, 6)


def test_hub_optimization_resolves_all_rows_with_ties(spark, doubts):
    neighbors = nearest_neighbors(
        make_ratings_df(spark, make_hot_item_ratings()), Kind.USER, 4
    )
    assert brute_force.entries_by_id(neighbors) == brute_force.neighbors(
        make_hot_item_ratings(), Kind.USER, 4
    )
    assert doubts == [0]


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize("metric", Metric)
def test_hub_optimized_neighbors_are_exact_with_negative_ratings(spark, doubts, metric):
    ratings = make_edge_case_ratings(n_users=120)
    neighbors = nearest_neighbors(make_ratings_df(spark, ratings), Kind.USER, 4, metric)
    assert brute_force.entries_by_id(neighbors) == brute_force.neighbors(
        ratings, Kind.USER, 4, metric
    )
    assert doubts[0] > 0


@pytest.fixture
def products(monkeypatch):
    """Record the number of multiplications in each tiled product."""
    counts = []
    original_tiled_lists = product._tiled_lists

    def spy_tiled_lists(rows, cols, *args):
        row_counts, col_counts = (
            Counter(to_links(side).toArrow()["via"].to_pylist())
            for side in (rows, cols)
        )
        counts.append(sum(n * col_counts[via] for via, n in row_counts.items()))
        return original_tiled_lists(rows, cols, *args)

    monkeypatch.setattr(product, "_tiled_lists", spy_tiled_lists)
    return counts


def test_five_hot_items_give_exact_neighbors_at_fraction_of_all_pairs_cost(
    spark, products
):
    rng = np.random.default_rng(0)
    n_users = 10_000
    k = 10
    item_density = np.append(np.full(5, 0.5), np.full(995, 0.003))
    matrix = rng.integers(1, 6, (n_users, 1_000), np.int8) * (
        rng.random((n_users, 1_000)) < item_density
    )
    ratings = {
        (user, item): float(matrix[user, item])
        for user, item in np.argwhere(matrix).tolist()
    }
    neighbors = brute_force.entries_by_id(
        nearest_neighbors(make_ratings_df(spark, ratings), Kind.USER, k)
    )
    assert sum(products) < 0.1 * (np.count_nonzero(matrix[:, :5], axis=0) ** 2).sum()

    by_item = np.ascontiguousarray(matrix.T)
    squared_norms = (matrix * matrix).sum(axis=1)
    for user, user_vector in enumerate(matrix):
        dots = user_vector[user_vector > 0].astype(float) @ by_item[user_vector > 0]
        dots[user] = 0
        (candidates,) = dots.nonzero()
        weights = np.floor(
            dots[candidates]
            / np.sqrt(squared_norms[user] * squared_norms[candidates])
            * 1e9
            + 0.5
        ).astype(int)
        top_keys = np.sort(candidates - weights * n_users)[:k].tolist()
        assert neighbors.get(user, []) == [
            (key % n_users, -(key // n_users)) for key in top_keys
        ]


@pytest.mark.usefixtures("doubts")
@pytest.mark.parametrize(
    ("metric", "large"),
    [(Metric.COSINE, False), (Metric.PEARSON, False), (Metric.COSINE, True)],
)
def test_multi_hub_neighbors_are_exact_with_ties_and_negative_ratings(
    spark, request, monkeypatch, products, metric, large
):
    if large:
        request.getfixturevalue("as_if_large")
    monkeypatch.setattr(hub_cells, "MIN_CELL_SIZE", 2)
    monkeypatch.setattr(hub_cells, "SAMPLES_PER_CELL", 2)
    monkeypatch.setattr(hub_cells, "CELLS_PER_SHELL", 16)
    rng = random.Random(4)
    hot_pairs = [
        (user, 500 + offset)
        for user in range(40, 200)
        for offset in range(3)
        if rng.random() < 0.4
    ]
    ratings = make_edge_case_ratings(n_users=100) | {
        pair: rng.choice([5.0, 5.0, 3.0, -2.0]) for pair in hot_pairs
    }
    targets = make_ratings_df(
        spark, {pair: 0.0 for pair in ratings if pair[0] % 3 or not large}
    )
    neighbors = nearest_neighbors(
        make_ratings_df(spark, ratings), Kind.USER, 4, metric, targets
    )
    expected = brute_force.neighbors(ratings, Kind.USER, 4, metric)
    assert brute_force.entries_by_id(neighbors) == {
        user: expected[user] for user in expected if user % 3 or not large
    }
    assert len(products) == 2 and not request.getfixturevalue("doubts")


@pytest.mark.parametrize("exclude_seen", [False, True])
@pytest.mark.parametrize("target", Kind)
def test_hub_optimized_recommendations_are_exact(spark, doubts, target, exclude_seen):
    ratings = transpose_ratings(
        make_edge_case_ratings(n_items=90)
    ) | make_hot_item_ratings(80)
    model = NeighborhoodModel.train(make_ratings_df(spark, ratings), Kind.ITEM, 30)
    scores = brute_force.scores(ratings, Kind.ITEM, 30, exclude_seen)
    assert collect_sorted_rows(
        model.recommend(target, 3, exclude_seen=exclude_seen)
    ) == brute_force.top_lists(scores, target, 3)
    assert len(doubts) == 1


@pytest.mark.usefixtures("as_if_large")
def test_blocks_sharing_via_lists_are_merged_up_to_tile_limit(spark, monkeypatch):
    clustered_ratings = {
        (user, 10 * (user // 20) + item): 1.0 + item
        for user in range(200)
        for item in range(4)
    }
    vectors = from_entries(
        Kind.USER.orient(make_ratings_df(spark, clustered_ratings)), "rating"
    )
    operands = vectors, vectors, *2 * [tiles.count_vias(vectors)]
    tiling = tiles.plan_by_load(*operands)
    loads = dict(
        tiles.gather_tiles(tiling, *operands)
        .groupBy("tile")
        .agg(F.sum(F.size("value")))
        .collect()
    )
    assert sorted(loads) == list(range(tiling.n_blocks))
    assert max(loads.values()) <= tiles.TILE_ENTRIES
    monkeypatch.setattr(tiles, "MAX_JOININGS", 0)
    assert tiles.plan_by_load(*operands).n_blocks >= 5 * tiling.n_blocks


def count_shuffled_profile_entries(*sides):
    """Count the row entries shuffled to all tiles, asserting that no task exceeds the entry limit in any pass."""
    operands = [*sides, *map(tiles.count_vias, sides)]
    records = tiles.gather_tiles(tiles.plan_by_load(*operands), *operands)
    pass_col = "turn" if "turn" in records.columns else F.lit(False)
    loads = (
        records.groupBy("tile", "is_row", pass_col)
        .agg(F.sum(F.size("value")))
        .collect()
    )
    column_loads = {tile: n for tile, is_row, _, n in loads if not is_row}
    assert (
        max(column_loads[tile] + n * is_row for tile, is_row, _, n in loads)
        <= tiles.TILE_ENTRIES
    )
    return sum(n for _, is_row, _, n in loads if is_row)


def test_colocating_neighbor_lists_by_cluster_reduces_profile_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    monkeypatch.setattr(tiles, "TILE_ENTRIES", 8_000)
    rng = random.Random(0)
    items = rng.sample(range(4_000), 4_000)
    clusters = [items[start : start + 50] for start in range(0, 4_000, 50)]
    hot_items = range(4_000, 4_008)
    neighbors = [
        (item, rng.sample(cluster, 25) + rng.sample(hot_items, 2), 27 * [1.0])
        for cluster in clusters
        for item in cluster
    ]
    ratings = {
        (rng.randrange(9_999), item): 3.0 for item in 3 * items + 300 * list(hot_items)
    }
    profiles = from_entries(Kind.USER.orient(make_ratings_df(spark, ratings)), "rating")
    operands = [
        profiles,
        make_df(spark, neighbors, "id long, vias array<long>, values array<double>"),
    ]

    clustered_entries = count_shuffled_profile_entries(*operands)
    monkeypatch.setattr(
        tiles,
        "niches_of",
        lambda vectors: vectors.select("id", F.lit(0).alias("niche")),
    )
    assert clustered_entries < count_shuffled_profile_entries(*operands) / 2


@pytest.fixture
def far_reaching(spark, monkeypatch):
    """Use small tiles and return ratings and neighbor lists with cross-cluster entries, as matrices and vectors."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    monkeypatch.setattr(tiles, "TILE_ENTRIES", 2_000)
    rng = np.random.default_rng(0)
    ratings = np.zeros((150, 400))
    weights = np.zeros((400, 400))
    ratings[rng.integers(0, 150, 2_300), rng.integers(0, 400, 2_300)] = rng.integers(
        1, 6, 2_300
    )
    neighbors = []
    for item in range(400):
        vias = list(
            dict.fromkeys(
                [*range(item % 20, 400, 20), *rng.integers(0, 400, 25).tolist()]
            )
        )
        weights[item, vias] = rng.integers(1, 9, len(vias))
        neighbors.append((item, vias, weights[item, vias].tolist()))
    ratings_by_pair = {
        (user, item): float(ratings[user, item])
        for user, item in np.argwhere(ratings).tolist()
    }
    profiles = from_entries(
        Kind.USER.orient(make_ratings_df(spark, ratings_by_pair)), "rating"
    )
    return (
        ratings,
        weights,
        profiles,
        make_df(spark, neighbors, "id long, vias array<long>, values array<double>"),
    )


def test_multiple_passes_reduce_profile_shuffle_by_a_third_at_same_memory_limit(
    far_reaching, monkeypatch
):
    multi_pass_entries = count_shuffled_profile_entries(*far_reaching[2:])
    monkeypatch.setattr(tiles, "TURNS", 1)
    assert (
        multi_pass_entries < count_shuffled_profile_entries(*far_reaching[2:]) * 2 / 3
    )


@pytest.mark.parametrize("weighted_side", ["col", "row"])
def test_multi_pass_results_match_dense_product(
    far_reaching, monkeypatch, shipments, weighted_side
):
    ratings, weights, *sides = far_reaching
    original_best_cells = kernel.best_cells
    max_entries = tiles.TILE_ENTRIES

    def spy_best_cells(tile, **kwargs):
        assert len(pc.list_flatten(tile["value"])) <= max_entries
        return original_best_cells(tile, **kwargs)

    monkeypatch.setattr(kernel, "best_cells", spy_best_cells)
    monkeypatch.setattr(product, "plan_tiles", tiles.plan_by_load)
    scores = np.floor(
        ratings @ weights.T / np.maximum(1, (ratings > 0) @ weights.T) * 1e9 + 0.5
    )
    if weighted_side == "row":
        scores, sides = scores.T, sides[::-1]
    results = product.best_cells(
        *sides, kernel.WeightedMean(weighted_side), 130, range(scores.shape[1])
    ).collect()
    assert shipments[0][0].n_turns == tiles.TURNS
    assert sorted(row.id for row in results) == list(range(len(scores)))
    for row in results:
        top_cols = [
            col
            for col in np.argsort(-scores[row.id], kind="stable")
            if row.filled or scores[row.id, col]
        ][:130]
        assert (row.cols, row.scores) == (top_cols, scores[row.id, top_cols].tolist())


@pytest.mark.parametrize("turns", [[], [0, 0, 1, 2, 3], [2, 2], [0, 3, 3, 3]])
@pytest.mark.parametrize("batch_rows", [1, 3, 99])
def test_each_pass_receives_only_shared_and_assigned_records(turns, batch_rows):
    turns = [kernel.ALL_PASSES, kernel.ALL_PASSES, *turns]
    records = pa.table(
        {"tile": [7] * len(turns), "turn": turns, "place": range(len(turns))}
    )
    actual = [
        tile.to_pydict() for tile in kernel.in_turns(records.to_batches(batch_rows), 4)
    ]
    indices_by_pass = [
        [0, 1, *(i for i, record_pass in enumerate(turns) if record_pass == pass_id)]
        for pass_id in range(4)
    ]
    assert actual == [
        {"place": indices, "tile": [pass_id] * len(indices)}
        for pass_id, indices in enumerate(indices_by_pass)
    ]


@pytest.mark.parametrize("exclude_seen", [False, True])
@pytest.mark.parametrize("past_a_hub", [False, True])
def test_neighbor_lists_are_shuffled_only_once_on_large_data(
    spark, request, monkeypatch, exclude_seen, past_a_hub
):
    ratings = make_edge_case_ratings(n_users=90)
    model = NeighborhoodModel.train(make_ratings_df(spark, ratings), Kind.USER, 60)
    shuffles = request.getfixturevalue("shipments")
    for fixture in ["as_if_large"] + ["doubts"] * past_a_hub:
        request.getfixturevalue(fixture)
    monkeypatch.setattr(tiles, "TILE_ENTRIES", 1000)
    monkeypatch.setattr(tiles, "MAX_STRIPES", 2)
    monkeypatch.setattr(product, "MERGE_FAN_IN", 4)

    scores = brute_force.scores(ratings, Kind.USER, 60, exclude_seen)
    assert collect_sorted_rows(
        model.recommend_users(6, exclude_seen=exclude_seen)
    ) == brute_force.top_lists(scores, Kind.ITEM, 6)
    tiling, vias = shuffles[0]
    assert tiling.by_columns and tiling.n_blocks > 4
    assert len(vias) <= sum(
        len(row.weights) + exclude_seen for row in model.neighbor_lists.collect()
    )


@pytest.mark.parametrize("target", Kind)
def test_single_target_shuffles_only_matching_entries_and_matches_full_run(
    spark, request, target
):
    ratings = make_edge_case_ratings()
    model = NeighborhoodModel.train(make_ratings_df(spark, ratings), Kind.ITEM, 3)
    shuffles = request.getfixturevalue("shipments")
    all_recommendations = brute_force.top_lists(
        brute_force.scores(ratings, Kind.ITEM, 3), target, 30
    )
    expected = [row for row in all_recommendations if row[0] == 4]
    assert any(score == 0 for *_, score in expected)
    assert (
        collect_sorted_rows(
            model.recommend(target, 30, targets=make_ratings_df(spark, {(4, 4): 0.0}))
        )
        == expected
    )
    rated_items = {item for user, item in ratings if user == 4}
    neighbor_row = model.neighbor_lists.filter("id = 4").first()
    assert set(shuffles[0][1]) <= (
        rated_items if target == Kind.USER else set(neighbor_row.neighbor_ids)
    )

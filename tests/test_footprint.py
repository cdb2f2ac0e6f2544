"""Tests for peak disk and memory usage of training, matrix products and joins."""

import contextlib
import random
import threading
import time
from pathlib import Path

import numpy as np
import pytest

from tastegraph import FactorSettings, Kind, NeighborhoodModel, Splits
from tastegraph.jobs import factorization as factor_jobs
from tastegraph.operators import evidence, factorization, top_lists
from tastegraph.operators.factorization import train_factors
from tastegraph.plans import parallel
from tastegraph.plans.alternating import blocks
from tastegraph.plans.scratch import ensure_checkpoint_folder, materialize
from tastegraph.plans.skew import HotKeys, estimated_bytes, lookup, lookup_by
from tastegraph.plans.sparse import ceilings, product, tiles
from tastegraph.plans.sparse.vectors import from_entries
from tastegraph.sources.keyed import RangePartitionedTable
from tests import brute_force
from tests.factor_checks import errors, collect_vectors
from tests.samples import (
    TINY_RATINGS,
    make_df,
    make_low_rank_ratings,
    make_edge_case_ratings,
    make_ratings_df,
    collect_sorted_rows,
)


@pytest.fixture
def new_shuffles(spark):
    """Return a function listing the test's on-disk shuffle IDs, waiting up to 5s for the count to drop to ``max_count``."""
    local_dirs = [
        Path(local_dir.getPath())
        for local_dir in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]

    def get_shuffle_ids():
        shuffle_ids = set()
        for file in (
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        ):
            with contextlib.suppress(FileNotFoundError):
                # Ignore tiny files: count() also shuffles, but only one value per task.
                if file.stat().st_size > 100:
                    shuffle_ids.add(file.name.split("_")[1])
        return shuffle_ids

    def get_new_shuffle_ids(max_count=0):
        deadline = time.monotonic() + 5
        while (
            len(new_ids := get_shuffle_ids() - existing_ids) > max_count
            and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        return new_ids

    existing_ids = get_shuffle_ids()
    return get_new_shuffle_ids


def test_materialize_cleans_up_shuffle_files(spark, new_shuffles):
    materialize(
        spark.range(10_000).selectExpr("id % 700 AS id").distinct(), "remainders"
    )
    assert not new_shuffles()


def test_short_lineage_bounds_disk_usage_without_changing_model(
    spark, monkeypatch, new_shuffles
):
    ratings = make_low_rank_ratings()
    settings = FactorSettings(iterations=5)
    ratings_df = make_ratings_df(spark, ratings)
    checkpoint_dir = Path(ensure_checkpoint_folder(spark))
    single_chain_vectors = collect_vectors(train_factors(ratings_df, settings).factors)
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    original_half_steps = blocks.RatingBlocks.half_steps
    chains = []

    def spy_half_steps(self, side, vectors, n_steps):
        chains.append((n_steps, original_half_steps(self, side, vectors, n_steps)))
        # The user and item sides each retain the shuffle that their cached blocks depend on.
        assert len(new_shuffles(2)) <= 2 and len(
            set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        ) == min(3, len(chains))
        return chains[-1][1]

    monkeypatch.setattr(blocks.RatingBlocks, "half_steps", spy_half_steps)
    monkeypatch.setattr(blocks, "CHAIN_BYTES", 1)
    multi_chain_vectors = collect_vectors(train_factors(ratings_df, settings).factors)
    assert [n_steps for n_steps, _ in chains] == [3, 3, 3, 1]
    assert (
        not new_shuffles()
        and len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 3
    )
    np.testing.assert_array_equal(
        errors(multi_chain_vectors, ratings), errors(single_chain_vectors, ratings)
    )


@pytest.mark.parametrize(
    ("target", "exclude_seen"), [(Kind.USER, True), (Kind.ITEM, False)]
)
def test_candidate_pruning_resolves_most_targets_and_stays_exact(
    spark, monkeypatch, target, exclude_seen
):
    rng = random.Random(1)
    ratings = {
        (user, rng.randrange(160)): rng.choice([2.0, 4.5, 5.0])
        for user in range(160)
        for _ in range(7)
    }
    ratings |= {(150, 155): -1.0, (151, 156): 10.0, (152, 157): 0.0, (900, 900): 3.0}
    model = NeighborhoodModel.train(make_ratings_df(spark, ratings), Kind.ITEM, 80)
    original_best_cells = top_lists.best_cells
    unresolved_counts = []

    def spy_best_cells(rows, *args):
        unresolved_counts.append(rows.select("id").distinct().count())
        return original_best_cells(rows, *args)

    monkeypatch.setattr(top_lists, "best_cells", spy_best_cells)
    monkeypatch.setattr(ceilings, "MIN_RECORDS", 0)
    scores = brute_force.scores(ratings, Kind.ITEM, 80, exclude_seen)
    assert collect_sorted_rows(
        model.recommend(target, 3, exclude_seen=exclude_seen)
    ) == brute_force.top_lists(scores, target, 3)
    assert (
        model.similar().filter("similarity < 0").count()
        and 0 < unresolved_counts[0] < 60
    )


@pytest.mark.usefixtures("as_if_large")
def test_processing_tiles_in_waves_preserves_neighbors_and_recommendations(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "WAVE_ENTRIES", 1)
    monkeypatch.setattr(tiles, "MAX_WAVES", 2)
    monkeypatch.setattr(tiles, "MAX_STRIPES", 2)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    small_ratings = make_edge_case_ratings(n_users=90)
    large_ratings = make_edge_case_ratings(n_users=250)
    waves = []
    model = NeighborhoodModel.train(
        make_ratings_df(spark, small_ratings), Kind.USER, 60
    )
    monkeypatch.setattr(
        product,
        "gather_tiles",
        lambda *args: waves.append(args[0]) or tiles.gather_tiles(*args),
    )
    neighbor_lists = NeighborhoodModel.train(
        make_ratings_df(spark, large_ratings), Kind.ITEM, 5
    ).neighbor_lists
    assert brute_force.entries_by_id(neighbor_lists) == brute_force.neighbors(
        large_ratings, Kind.ITEM, 5
    )
    scores = brute_force.scores(small_ratings, Kind.USER, 60)
    assert collect_sorted_rows(model.recommend_users(6)) == brute_force.top_lists(
        scores, Kind.ITEM, 6
    )
    assert [wave.by_columns for wave in waves[:4]] == [False, False, True, True]


def test_batched_scoring_matches_single_pass(spark, monkeypatch, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    ratings = make_edge_case_ratings()
    requests = make_df(
        spark,
        [*ratings, (None, 1), (1, None), (777, 1), (1, 777)],
        "user_id long, item_id long",
    )
    model = NeighborhoodModel.train(make_ratings_df(spark, ratings), Kind.ITEM, 10)
    expected = collect_sorted_rows(model.score_pairs(requests))
    original_gather = evidence.gather_evidence
    batch_sizes = []
    monkeypatch.setattr(
        evidence,
        "gather_evidence",
        lambda *args: batch_sizes.append(args[0].count()) or original_gather(*args),
    )
    monkeypatch.setattr(evidence, "SLICE_REQUESTS", len(ratings))
    assert collect_sorted_rows(model.score_pairs(requests)) == expected
    assert len(batch_sizes) == 2 and max(batch_sizes) < len(ratings) < sum(batch_sizes)


@pytest.mark.parametrize(("join", "on"), [(lookup, "id"), (lookup_by, ["id"])])
def test_table_near_broadcast_threshold_is_not_broadcast(spark, set_conf, join, on):
    left_df = spark.range(200_000)
    lookup_df = materialize(spark.range(0, 20_000, 2), "even")
    for headroom_factor, expect_broadcast in ((2, False), (8, True)):
        set_conf(
            "spark.sql.autoBroadcastJoinThreshold",
            str(headroom_factor * estimated_bytes(lookup_df)),
        )
        joined_df = join(left_df, lookup_df, on, "left_semi")
        assert len(joined_df.collect()) == 10_000
        assert (
            "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()
        ) == expect_broadcast


@pytest.fixture
def large_fit(spark, monkeypatch):
    """Treat all inputs as large and return a stub fit that fails if another fit's scratch table is on disk."""
    monkeypatch.setattr(parallel, "CONCURRENT_RATINGS", 1)

    def fit(ratings):
        materialized_df = materialize(ratings, "large-fit")
        assert len(list(Path(ensure_checkpoint_folder(spark)).glob("large-fit-*"))) == 1
        return materialized_df

    return fit


def test_grid_search_runs_large_fits_sequentially(spark, monkeypatch, large_fit):
    monkeypatch.setattr(
        factorization,
        "train_factors",
        lambda df, settings: train_factors(large_fit(df), settings),
    )
    grid = [FactorSettings(penalty=penalty, iterations=1) for penalty in (0.1, 100.0)]
    results_df = factorization.grid_search(
        Splits.of(make_ratings_df(spark, make_low_rank_ratings())), grid
    )
    assert collect_sorted_rows(results_df, "penalty", "best") == [
        (0.1, True),
        (100.0, False),
    ]


@pytest.fixture
def one_at_a_time(monkeypatch):
    """Treat all inputs as large and return a function that patches callables to fail if any run concurrently."""
    monkeypatch.setattr(parallel, "CONCURRENT_RATINGS", 1)
    lock = threading.Lock()

    def forbid_concurrent_calls(target, attr_name):
        original = getattr(target, attr_name)

        def wrapper(*args):
            assert lock.acquire(blocking=False)
            try:
                return original(*args)
            finally:
                lock.release()

        monkeypatch.setattr(target, attr_name, wrapper)

    return forbid_concurrent_calls


def test_comparison_trains_large_models_sequentially(
    spark, odd_dir, monkeypatch, one_at_a_time
):
    monkeypatch.setattr(
        factor_jobs,
        "train_factors",
        lambda df: train_factors(df, FactorSettings(iterations=1)),
    )
    one_at_a_time(factor_jobs, "train_factors")
    one_at_a_time(NeighborhoodModel, "train")
    assert factor_jobs.als_vs_knn(spark, odd_dir).first().n_pairs > 0


def test_large_model_tables_are_written_sequentially(spark, tmp_path, one_at_a_time):
    one_at_a_time(RangePartitionedTable, "write")
    model = NeighborhoodModel.train_into(
        str(tmp_path), make_ratings_df(spark, TINY_RATINGS), Kind.ITEM, 2
    )
    assert brute_force.entries_by_id(model.neighbor_lists) == brute_force.neighbors(
        TINY_RATINGS, Kind.ITEM, 2
    )


def test_large_input_is_not_sent_to_single_worker(spark):
    entries = spark.range(2_400_000).selectExpr(
        "id div 100 AS id", "id div 2 AS via", "1d AS rating"
    )
    vectors = from_entries(entries, "rating")
    hot_keys = HotKeys("via", 2_400_000, {}, {})
    tiling = tiles.plan_tiles(vectors.filter("id = 0"), vectors, hot_keys, hot_keys)
    # Partitioning rows without regard to load can send every column to one tile. Load-balanced blocks are materialized.
    assert any(
        "/blocks-" in file or "/joined-" in file for file in tiling.placed.inputFiles()
    )

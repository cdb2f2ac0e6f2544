"""Tests for the disk usage of tile planning and shuffling in large sparse products."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tastegraph import Kind
from tastegraph.operators.similarity import nearest_neighbors
from tastegraph.plans import skew
from tastegraph.plans.scratch import ensure_checkpoint_folder
from tastegraph.plans.skew import HotKeys
from tastegraph.plans.sparse import ceilings, product, tiles
from tastegraph.plans.sparse.kernel import WeightedMean
from tastegraph.plans.sparse.vectors import from_entries
from tests import brute_force
from tests.samples import make_ratings_df


def test_shuffle_per_wave_is_bounded_by_multiple_of_operand_size(spark):
    vectors = from_entries(
        spark.range(10).selectExpr("id", "id AS via", "1d AS rating"), "rating"
    )
    via_counts = HotKeys("via", 40_000_000, {}, {})
    tiling = tiles.Tiling(vectors.selectExpr("*", "0 AS block"), 800)
    sizes = [
        wave.n_blocks
        for wave in tiles.split_into_waves(
            tiling, vectors, vectors, via_counts, via_counts
        )
    ]
    assert (
        sum(sizes) == 800 and max(sizes) * tiles.TILE_ENTRIES <= 4 * via_counts.n_rows
    )


@pytest.fixture
def tile_sizes(spark, monkeypatch):
    """Provide a function that computes and verifies neighbors of clustered items and returns entry counts per tile."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    monkeypatch.setattr(tiles, "TILE_ENTRIES", 8_000)
    rng, sizes = random.Random(0), []
    ratings = {
        (user, user % 20 + 20 * rng.randrange(30)): 1.0 + user % 5
        for user in range(3_000)
        for _ in range(7)
    }

    def spy_gather_tiles(*operands):
        records = tiles.gather_tiles(*operands)
        sizes[:] = [
            n for _, n in records.groupBy("tile").agg(F.sum(F.size("value"))).collect()
        ]
        return records

    def measure_tile_sizes():
        neighbors = nearest_neighbors(make_ratings_df(spark, ratings), Kind.ITEM, 3)
        assert brute_force.entries_by_id(neighbors) == brute_force.neighbors(
            ratings, Kind.ITEM, 3
        )
        return list(sizes)

    monkeypatch.setattr(product, "gather_tiles", spy_gather_tiles)
    return measure_tile_sizes


def test_tile_size_stays_bounded_when_planned_from_sampled_vias(
    monkeypatch, tile_sizes
):
    original_beside = tiles._ListLengths.beside
    sample_fractions = []

    def spy_beside(self, links, *names):
        joined = original_beside(self, links, *names)
        sample_fractions.append(joined.count() / links.count())
        return joined

    monkeypatch.setattr(tiles._ListLengths, "beside", spy_beside)
    monkeypatch.setattr(tiles, "MIN_SAMPLED_ENTRIES", 1)
    assert max(tile_sizes()) < 1.5 * tiles.TILE_ENTRIES
    assert len(sample_fractions) == 2 and max(sample_fractions) < 0.1


def test_long_via_lists_are_fully_counted_regardless_of_sampling(spark):
    entries = spark.range(20 * 600).selectExpr(
        "id div 20 AS id", "id % 20 AS via", "1d AS rating"
    )
    vectors = from_entries(entries, "rating")
    loads = tiles._estimate_loads(
        vectors, tiles._ListLengths.of(vectors, 1, tiles.SAMPLING_STEP)
    )
    assert [row.load for row in loads.collect()] == 600 * [20 * 601]


def test_colocating_rating_vectors_by_cluster_reduces_shuffle(monkeypatch, tile_sizes):
    min_hash_entries = sum(tile_sizes())
    monkeypatch.setattr(tiles, "MIN_NICHE_LOAD", 0)
    monkeypatch.setattr(tiles, "NICHE_LOAD_PER_ENTRY", 0)
    sizes = tile_sizes()
    assert sum(sizes) < min_hash_entries / 2 and max(sizes) <= tiles.TILE_ENTRIES


def test_retains_only_latest_checkpoint_of_unresolved_rows(spark, monkeypatch):
    monkeypatch.setattr(ceilings, "MIN_RECORDS", 0)
    monkeypatch.setattr(ceilings, "MIN_SETTLED_SHARE", 0)
    vectors = from_entries(
        spark.range(64).selectExpr("id", "id AS via", "1d AS rating"), "rating"
    )
    checkpoint_dir = Path(ensure_checkpoint_folder(spark))
    existing_paths = set(checkpoint_dir.glob("open-rows-*"))
    finalized_dfs, unresolved_df = ceilings.finalize_lists_early(
        vectors, vectors, WeightedMean("col"), 1
    )
    assert [df.count() for df in [*finalized_dfs, unresolved_df]] == [4, 12, 48]
    assert len(set(checkpoint_dir.glob("open-rows-*")) - existing_paths) == 1

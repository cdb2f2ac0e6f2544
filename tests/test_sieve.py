"""Tests that recommending for a few targets filters out irrelevant neighbor entries before the shuffle."""

import math
import random

import pytest

from tastegraph import Kind, NeighborhoodModel
from tastegraph.operators import top_lists
from tastegraph.plans.sparse import ceilings, sieve
from tastegraph.plans.sparse.vectors import filter_to_shared_vias, to_entries
from tests import brute_force
from tests.samples import (
    HIGHEST_ID,
    LOWEST_ID,
    make_df,
    make_ratings_df,
    collect_sorted_rows,
)

VECTORS_SCHEMA = "id long, vias array<long>, values array<double>"
REQUESTED_IDS = [LOWEST_ID, -5, 63, 64, 700, HIGHEST_ID]


@pytest.fixture(autouse=True)
def sift_small_tables(monkeypatch):
    monkeypatch.setattr(sieve, "MIN_SIFTED_BYTES", 0)
    monkeypatch.setattr(sieve, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(sieve, "SIFTED_RECORDS", 3)


@pytest.fixture
def cols(spark):
    via_lists = [list(range(10 * i, 10 * i + 20)) for i in range(100)] + [
        REQUESTED_IDS,
        [],
    ]
    return make_df(
        spark,
        [
            (i, vias, [via % 7 + 0.5 for via in vias])
            for i, vias in enumerate(via_lists)
        ],
        VECTORS_SCHEMA,
    )


@pytest.mark.parametrize("most_bits", [sieve.MAX_BITS, 16])
def test_prefilter_drops_most_unmatched_entries_without_broadcast_joins(
    spark, cols, set_conf, monkeypatch, most_bits
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(sieve, "MAX_BITS", most_bits)
    filtered_df = filter_to_shared_vias(
        make_df(spark, [(1, REQUESTED_IDS, [math.nan] * 6)], VECTORS_SCHEMA), cols
    )
    filtered_entries = set(collect_sorted_rows(to_entries(filtered_df)))
    all_entries = set(collect_sorted_rows(to_entries(cols)))
    assert (
        {entry for entry in all_entries if entry[1] in REQUESTED_IDS}
        <= filtered_entries
        <= all_entries
    )
    assert len(filtered_entries) < len(all_entries) / 2


def test_prefilter_returns_empty_for_no_rows_and_is_skipped_when_most_entries_match(
    cols,
):
    assert sieve.prefilter_cols(cols.filter("id < 0"), cols).isEmpty()
    assert sieve.prefilter_and_materialize(cols, cols) is cols


@pytest.mark.parametrize("exclude_seen", [False, True])
def test_recommendations_are_exact_without_joining_or_shuffling_all_neighbor_lists(
    spark, monkeypatch, exclude_seen
):
    rng = random.Random(0)
    ratings = {
        (user, rng.randrange(160)): rng.choice([2.0, 4.5, 5.0])
        for user in range(160)
        for _ in range(7)
    }
    ratings |= {(150, 155): -1.0, (151, 156): 10.0, (152, 157): 0.0, (900, 900): 3.0}
    model = NeighborhoodModel.train(make_ratings_df(spark, ratings), Kind.ITEM, 80)
    original_best_cells = top_lists.best_cells
    original_lookup = ceilings.lookup
    entry_counts = []

    def spy_best_cells(rows, cols, *args):
        entry_counts.append(sieve.count_entries(cols))
        return original_best_cells(rows, cols, *args)

    def spy_lookup(vectors, *args):
        entry_counts.append(sieve.count_entries(vectors))
        return original_lookup(vectors, *args)

    monkeypatch.setattr(top_lists, "best_cells", spy_best_cells)
    monkeypatch.setattr(ceilings, "lookup", spy_lookup)
    monkeypatch.setattr(ceilings, "MIN_COLUMN_BYTES", 0)
    users = [*range(120, 160), 900]
    recommendations_df = model.recommend(
        Kind.USER,
        3,
        make_df(spark, [(user,) for user in users], "user_id long"),
        exclude_seen,
    )
    reference_rows = brute_force.top_lists(
        brute_force.scores(ratings, Kind.ITEM, 80, exclude_seen), Kind.USER, 3
    )
    assert collect_sorted_rows(recommendations_df) == [
        row for row in reference_rows if row[0] in users
    ]
    assert max(entry_counts) < model.similar().count() / 2

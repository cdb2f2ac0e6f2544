"""Tests that a large batch refreshes a factor model without fetching ratings on each half-step."""

import numpy as np
import pytest

from tastegraph import FactorSettings
from tastegraph.operators import refresh
from tastegraph.operators.factorization import train_factors
from tastegraph.plans.alternating import blocks
from tests.samples import (
    BUSY_USER,
    HIT_ITEM,
    make_low_rank_ratings,
    make_ratings_df,
    collect_sorted_rows,
)

INITIAL_RATINGS = (
    make_low_rank_ratings()
    | {(user, HIT_ITEM): 4.0 for user in range(60)}
    | {(800, 800): 1.5}
)
NEW_RATINGS = {(900, item): 1.0 + item % 5 for item in range(30)} | {
    (901, 901): 3.0,
    (BUSY_USER, 902): 0.5,
    (3, 902): 5.0,
}
# An identical rating from a second user changes only the item's rating count.
NEW_RATINGS |= {(906, 800): 1.5}
# These users have no vector in the model and do not appear in the new batch.
UNSEEN_RATINGS = {
    (903, 902): 1.0,
    (903, HIT_ITEM): 2.0,
    (904, 904): 3.0,
    (905, HIT_ITEM): 4.0,
}


@pytest.fixture(scope="module")
def changes(spark):
    """Return a function that refreshes the same base model on each call and collects the changed rows."""
    model = train_factors(
        make_ratings_df(spark, INITIAL_RATINGS), FactorSettings(iterations=2)
    )
    ratings_df = make_ratings_df(spark, INITIAL_RATINGS | NEW_RATINGS | UNSEEN_RATINGS)
    batch_df = make_ratings_df(spark, NEW_RATINGS)
    columns = "kind", "id", "n_ratings", "change", "factors"
    return lambda: collect_sorted_rows(
        refresh.factor_changes(model, ratings_df, batch_df), *columns
    )


@pytest.fixture(scope="module")
def expected(changes):
    return changes()


@pytest.mark.parametrize("with_busy_ids_and_niches", [False, True])
def test_large_refresh_matches_default_without_fetching_ratings_per_half_step(
    changes, expected, monkeypatch, with_busy_ids_and_niches
):
    if with_busy_ids_and_niches:
        monkeypatch.setattr(blocks, "BLOCK_SUMS", 6_600)
        monkeypatch.setattr(blocks, "MIN_NICHE_RATINGS", 0)
    original_fetch = refresh._LayeredFactors._ratings
    fetched_ids = []
    monkeypatch.setattr(
        refresh._LayeredFactors,
        "_ratings",
        lambda side, ids: fetched_ids.append(collect_sorted_rows(ids))
        or original_fetch(side, ids),
    )
    monkeypatch.setattr(refresh, "LARGE_DELIVERY", len(NEW_RATINGS))
    actual = changes()
    assert fetched_ids == [[(900,), (901,), (906,)]]
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert {change for *_, change, _ in actual} == {"added", "moved", "recounted"}
    np.testing.assert_allclose(
        [row[-1] for row in actual], [row[-1] for row in expected], atol=1e-9
    )

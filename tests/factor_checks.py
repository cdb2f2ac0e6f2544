"""Dense NumPy reference implementations and assertions for matrix factorization models."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tastegraph import Kind
from tests.brute_force import key_by_kind
from tests.samples import Ratings, transpose_ratings

Vectors = dict[Kind, dict[int, np.ndarray]]
PENALTY = 0.1


def collect_vectors(factors_df: DataFrame) -> Vectors:
    """Collect a model's factor vectors, keyed by kind and id."""
    rows = factors_df.collect()
    return {
        kind: {row.id: np.array(row.factors) for row in rows if row.kind == kind}
        for kind in Kind
    }


def errors(vectors: Vectors, ratings: Ratings) -> np.ndarray:
    """Return the prediction error (score minus rating) for each rating."""
    return np.array(
        [
            vectors[Kind.USER][user] @ vectors[Kind.ITEM][item] - r
            for (user, item), r in ratings.items()
        ]
    )


def objective(vectors: Vectors, ratings: Ratings) -> float:
    """Compute the squared error plus the L2 penalty on each rating's user and item vectors."""
    user_factors = vectors[Kind.USER]
    item_factors = vectors[Kind.ITEM]
    squared_norm_sum = sum(
        user_factors[user] @ user_factors[user]
        + item_factors[item] @ item_factors[item]
        for user, item in ratings
    )
    return (errors(vectors, ratings) ** 2).sum() + PENALTY * squared_norm_sum


def solve_user_vector(
    item_factors: dict[int, np.ndarray], ratings: Ratings, user: int
) -> np.ndarray:
    """Solve the regularized normal equations for a user's factor vector."""
    user_ratings = {
        item: rating
        for (rater, item), rating in ratings.items()
        if rater == user and item in item_factors
    }
    design = np.array([item_factors[item] for item in user_ratings])
    ridge = PENALTY * len(user_ratings) * np.eye(design.shape[1])
    return np.linalg.solve(
        design.T @ design + ridge, design.T @ list(user_ratings.values())
    )


def run_reference_als(
    user_factors: dict[int, np.ndarray], ratings: Ratings, iterations: int
) -> Vectors:
    """Run alternating least squares, starting from the given user factors."""
    for _ in range(iterations):
        item_factors = {
            item: solve_user_vector(user_factors, transpose_ratings(ratings), item)
            for item in {item for _, item in ratings}
        }
        user_factors = {
            user: solve_user_vector(item_factors, ratings, user)
            for user in user_factors
        }
    return {Kind.USER: user_factors, Kind.ITEM: item_factors}


def assert_best_lists(
    top_n_df: DataFrame,
    vectors: Vectors,
    kind: Kind,
    n: int,
    seen: Ratings | None = None,
    targets: set[int] | None = None,
) -> None:
    """Assert that each target gets its top ``n`` candidates not in ``seen``, with correct scores, highest first."""
    excluded = key_by_kind(seen or {}, kind)
    recommendations = {
        target: [] for target in (vectors[kind] if targets is None else targets)
    }
    for target, rank, candidate, score in sorted(
        top_n_df.select(kind.column, "rank", kind.other.column, "score").collect()
    ):
        recommendations[target].append((candidate, score))
        assert rank == len(recommendations[target])
    for target, entries in recommendations.items():
        expected_scores = {
            candidate: vectors[kind][target] @ vector
            for candidate, vector in vectors[kind.other].items()
            if (target, candidate) not in excluded
        }
        assert dict(entries) == pytest.approx(
            {candidate: expected_scores[candidate] for candidate, _ in entries}
        )
        assert list(dict(entries).values()) == pytest.approx(
            sorted(expected_scores.values(), reverse=True)[:n]
        )

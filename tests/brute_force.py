"""Brute-force reference implementations of the neighbourhood models, using dense matrices."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame

from tests.samples import Ratings, transpose_ratings


def to_billionths(value: float) -> int:
    """Scale by 1e9 and round to an integer, with ties rounded away from zero."""
    return int(math.copysign(math.floor(abs(value) * 1e9 + 0.5), value))


def key_by_kind(ratings: Ratings, kind: str) -> Ratings:
    """Return the ratings keyed by (id of ``kind``, other id)."""
    return ratings if kind == "user" else transpose_ratings(ratings)


def similarities(
    ratings: Ratings, kind: str, metric: str = "cosine"
) -> dict[tuple[int, int], float | None]:
    """Compute the similarity of every ordered pair of ids with overlapping ratings."""
    matrix = key_by_kind(ratings, kind)
    col_ids = sorted({col_id for _, col_id in matrix})
    vectors = {
        row_id: np.array([matrix.get((row_id, col_id), 0.0) for col_id in col_ids])
        for row_id in {row_id for row_id, _ in matrix}
    }

    def compute_similarity(x: np.ndarray, y: np.ndarray) -> float | None:
        if metric == "cosine":
            return x @ y / math.sqrt((x @ x) * (y @ y))
        return np.corrcoef(x, y)[0, 1] if np.ptp(x) and np.ptp(y) else None

    return {
        (a, b): compute_similarity(x, y)
        for a, x in vectors.items()
        for b, y in vectors.items()
        if a != b and (x * y).any()
    }


def neighbors(
    ratings: Ratings, kind: str, k: int, metric: str = "cosine"
) -> dict[int, list[tuple[int, int]]]:
    """Return the top ``k`` (neighbour, weight) entries for each id, most similar first."""
    candidates: dict[int, list[tuple[int, int]]] = {}
    for (row_id, neighbor_id), similarity in similarities(
        ratings, kind, metric
    ).items():
        if similarity is not None and (
            metric == "cosine" or to_billionths(similarity) > 0
        ):
            candidates.setdefault(row_id, []).append(
                (neighbor_id, to_billionths(similarity))
            )
    return {
        row_id: sorted(entries, key=lambda entry: (-entry[1], entry[0]))[:k]
        for row_id, entries in candidates.items()
    }


def scores(ratings: Ratings, kind: str, k: int, exclude_seen: bool = False) -> Ratings:
    """Predict a rating for every (user, item) pair that the model can score."""
    matrix = key_by_kind(ratings, kind)
    predictions = {}
    for row_id, entries in neighbors(ratings, kind, k).items():
        for col_id in {col_id for _, col_id in matrix}:
            neighbor_ratings = [
                (matrix[neighbor_id, col_id], weight)
                for neighbor_id, weight in entries
                if (neighbor_id, col_id) in matrix
            ]
            total_weight = sum(weight for _, weight in neighbor_ratings)
            predictions[row_id, col_id] = (
                sum(rating * weight for rating, weight in neighbor_ratings)
                / total_weight
                if total_weight
                else 0.0
            )
    return key_by_kind(
        {
            pair: score
            for pair, score in predictions.items()
            if not (exclude_seen and pair in matrix)
        },
        kind,
    )


def top_lists(
    pair_scores: Ratings, target_kind: str, n: int
) -> list[tuple[int, int, int, float]]:
    """Return sorted top-``n`` (target, rank, candidate, score) rows. Scores have nine decimals; lower ids win ties."""
    candidates: dict[int, list[tuple[int, int]]] = {}
    for (target, candidate), score in key_by_kind(pair_scores, target_kind).items():
        candidates.setdefault(target, []).append((-to_billionths(score), candidate))
    return [
        (target, rank, candidate, -negated_score / 1e9)
        for target in sorted(candidates)
        for rank, (negated_score, candidate) in enumerate(
            sorted(candidates[target])[:n], 1
        )
    ]


def entries_by_id(neighbors_df: DataFrame) -> dict[int, list[tuple[int, int]]]:
    """Collect a DataFrame of neighbour lists into the format returned by :func:`neighbors`."""
    return {
        row.id: list(zip(row.neighbor_ids, row.weights, strict=True))
        for row in neighbors_df.collect()
    }

"""Exact item-item and user-user similarity.

All functions expect deduplicated ratings, as returned by :func:`tastegraph.operators.ratings.prepare_ratings`. Two
ids overlap if both have a non-zero rating for the same ``via`` (an id on the other side); only such pairs have a
similarity. Missing ratings count as 0, and norms and means are computed over full vectors, not just co-rated entries.

Neighbor lists have one row per ``id``, with parallel arrays ``neighbor_ids`` and ``weights``, most similar
first. A weight is the similarity in integer billionths. A list holds at most k entries, regardless of the data.
"""

from __future__ import annotations

import dataclasses
import math
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.numeric import BILLION
from tastegraph.operators.kinds import Kind
from tastegraph.plans.scratch import materialize
from tastegraph.plans.skew import reusable_lookup
from tastegraph.plans.sparse.kernel import Correlation
from tastegraph.plans.sparse.product import all_cells, best_cells
from tastegraph.plans.sparse.vectors import from_entries


class Metric(StrEnum):
    """Similarity metric for comparing two rating vectors."""

    COSINE = "cosine"
    PEARSON = "pearson"


def pairwise_similarity(
    ratings: DataFrame, kind: Kind, metric: Metric = Metric.COSINE
) -> DataFrame:
    """Return ``id_a``, ``id_b``, ``n_common`` and ``similarity`` for every overlapping pair, with ``id_a < id_b``.

    The Pearson correlation of a constant vector is null.
    """
    vectors, scorer = _vectors(ratings, kind, metric)
    cells = all_cells(
        vectors,
        vectors,
        dataclasses.replace(scorer, upper_only=True, sums=("dot", "n_common")),
    )
    return cells.select(
        F.col("row_id").alias("id_a"),
        F.col("col_id").alias("id_b"),
        F.col("n_common").cast("long"),
        F.when(
            ~F.isnan("score"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "score"))
        ).alias("similarity"),
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return ``id``, ``neighbor_id`` and ``similarity`` for each :func:`pairwise_similarity` pair, in both orders."""
    directed_pairs = F.stack(F.lit(2), "id_a", "id_b", "id_b", "id_a")
    return pairs.select(directed_pairs.alias("id", "neighbor_id"), "similarity")


def nearest_neighbors(
    ratings: DataFrame,
    kind: Kind,
    k: int,
    metric: Metric = Metric.COSINE,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Return neighbor lists of the ``k`` most similar overlapping ids, breaking ties by lowest id.

    Ids without neighbors are omitted. For Pearson, only positively correlated ids count as neighbors. If
    ``targets`` is given, only its ids get a list, but neighbors are still selected from all ratings.
    """
    vectors, scorer = _vectors(ratings, kind, metric)
    if metric == Metric.PEARSON:
        scorer = dataclasses.replace(scorer, minimum=0.5 / BILLION)
    if targets is None or targets is ratings:
        return nearest_vectors(vectors, vectors, k, scorer)
    target_vectors = reusable_lookup(
        vectors, materialize(kind.ids_in(targets), "targets"), "id", "left_semi"
    )
    return nearest_vectors(target_vectors, vectors, k, scorer)


def nearest_vectors(
    target_vectors: DataFrame,
    candidates: DataFrame,
    k: int,
    scorer: Correlation = Correlation(),
) -> DataFrame:
    """Return neighbor lists selected from ``candidates``. Both inputs are sparse vectors with their statistics."""
    neighbor_lists = best_cells(target_vectors, candidates, scorer, k).filter(
        F.size("cols") > 0
    )
    return neighbor_lists.select(
        "id",
        F.col("cols").alias("neighbor_ids"),
        F.col("scores").cast("array<int>").alias("weights"),
    )


def explode_neighbors(
    neighbor_lists: DataFrame, n: int | None = None, least_similar_first: bool = False
) -> DataFrame:
    """Explode neighbor lists into ``id``, ``rank``, ``neighbor_id`` and ``similarity`` rows, up to rank ``n``."""
    entries = F.arrays_zip("weights", "neighbor_ids")
    if least_similar_first:
        entries = F.sort_array(entries)
    if n is not None:
        entries = F.slice(entries, 1, n)
    return neighbor_lists.select(
        "id", F.posexplode(entries).alias("place", "entry")
    ).select(
        "id",
        (F.col("place") + 1).alias("rank"),
        F.col("entry.neighbor_ids").alias("neighbor_id"),
        (F.col("entry.weights") / BILLION).alias("similarity"),
    )


def sort_lists_by_neighbor_id(neighbor_lists: DataFrame) -> DataFrame:
    """Return ``id``, ``n_neighbors`` and ``neighbors``, an array of (neighbor_id, similarity) sorted by neighbor id."""
    neighbors = F.transform(
        F.sort_array(F.arrays_zip("neighbor_ids", "weights")),
        lambda entry: F.struct(
            entry.neighbor_ids.alias("neighbor_id"),
            (entry.weights / BILLION).alias("similarity"),
        ),
    )
    return neighbor_lists.select(
        "id", F.size("neighbor_ids").alias("n_neighbors"), neighbors.alias("neighbors")
    )


def nonzero_entries(ratings: DataFrame, kind: Kind) -> DataFrame:
    """Return ``id``, ``via`` and ``rating`` for non-zero ratings, the only ones that can make two ids overlap."""
    return kind.orient(ratings).filter(F.col("rating") != 0)


def cosine_squared_norm() -> Column:
    """Return the ``spread`` aggregate for cosine similarity: the sum of squared ratings, or NaN if that sum is 0."""
    sum_squares = F.sum(F.col("rating") * F.col("rating"))
    return F.when(sum_squares > 0, sum_squares).otherwise(math.nan).alias("spread")


def _vectors(
    ratings: DataFrame, kind: Kind, metric: Metric
) -> tuple[DataFrame, Correlation]:
    """Return rating vectors with the statistics ``metric`` needs, and its scorer. A zero ``spread`` becomes NaN."""
    entries = nonzero_entries(ratings, kind)
    sum_squares = F.sum(F.col("rating") * F.col("rating"))
    total = F.sum("rating")
    if Metric(metric) == Metric.COSINE:
        scorer = Correlation()
        stats = [cosine_squared_norm()]
    else:
        n_dims = kind.other.ids_in(ratings).count()
        scaled_variance = n_dims * sum_squares - total * total
        has_variance = (
            (F.count("*") < n_dims) | (F.min("rating") < F.max("rating"))
        ) & (scaled_variance > 0)
        scorer = Correlation(n_dims)
        stats = [
            F.when(has_variance, scaled_variance).otherwise(math.nan).alias("spread"),
            total.alias("total"),
        ]
    # Use a left join so the optimizer can eliminate it from plans that only count entries.
    entries_with_stats = reusable_lookup(
        entries, entries.groupBy("id").agg(*stats), "id", "left"
    )
    return from_entries(entries_with_stats, "rating"), scorer

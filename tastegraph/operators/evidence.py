"""Score requested pairs from neighbour lists by gathering and aggregating their rated neighbours (the evidence)."""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.operators.kinds import Kind
from tastegraph.plans.parallel import run_concurrently
from tastegraph.plans.scratch import (
    materialize_and_clean_up,
    materialize,
    ensure_materialized,
)
from tastegraph.plans.skew import fits_broadcast, lookup, lookup_by
from tastegraph.sources.keyed import KeyedRows

# Profiles up to this size are collected into arrays and attached to each request. Longer ones are joined row by row.
SHORT_PROFILE = 2_000
# Requests scored per slice. Each slice re-aggregates the profiles, so beyond MAX_SLICES the slice size grows instead.
SLICE_REQUESTS, MAX_SLICES = 7_000_000, 12


def aggregate_evidence_in_slices(
    requests: DataFrame,
    profiles: KeyedRows,
    lists: KeyedRows,
    kind: Kind,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``aggregate`` to each request's evidence, keeping only one slice of evidence on disk at a time."""
    spark, requests = requests.sparkSession, ensure_materialized(requests, "requests")
    n_slices = (
        1
        if fits_broadcast(requests)
        else min(MAX_SLICES, math.ceil(requests.count() / SLICE_REQUESTS))
    )
    if n_slices <= 1:
        return aggregate(gather_evidence(requests, profiles, lists, kind))
    all_lists = ensure_materialized(lists.rows, "neighbors")

    def aggregate_slice(slice_index: int) -> DataFrame:
        def filter_to_slice(df: DataFrame, key: str) -> DataFrame:
            return df.filter(
                F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(n_slices))
                == slice_index
            )

        slice_lists = KeyedRows(filter_to_slice(all_lists, "id"), "id")
        return aggregate(
            gather_evidence(
                filter_to_slice(requests, kind.column), profiles, slice_lists, kind
            )
        )

    slices = (
        materialize_and_clean_up(spark, "scores", functools.partial(aggregate_slice, i))
        for i in range(n_slices)
    )
    return functools.reduce(DataFrame.unionByName, slices)


def gather_evidence(
    requests: DataFrame, profiles: KeyedRows, lists: KeyedRows, kind: Kind
) -> DataFrame:
    """Return one row per request and rated neighbour, with ``neighbor_id``, ``neighbor_rank``, ``weight`` and ``given``.

    Every request keeps at least one row, in which ``given`` may be null. ``has_profile`` and
    ``has_neighbors`` indicate whether the model has a profile and a neighbour list for the request.

    The scans are filtered to the requested profiles and lists. A short profile is intersected with the neighbour list
    within the row. A long one uses a salted join on each of the k neighbours, so its length doesn't affect the cost.
    """
    profile_key = kind.other.column
    requests = ensure_materialized(requests, "requests")
    fetches = [
        lambda: profiles.rows_for(requests.select(profile_key)),
        lambda: lists.rows_around(requests.select(kind.column)),
    ]
    ratings, requested_lists = run_concurrently(
        requests.sparkSession, lambda fetch: fetch(), fetches
    )
    requested_lists = requested_lists.withColumnRenamed("id", kind.column)
    long_profiles = (
        ratings.groupBy(profile_key).count().filter(F.col("count") > SHORT_PROFILE)
    )
    long_profiles = (
        materialize(long_profiles, "long-profiles") if long_profiles.count() else None
    )
    enriched = lookup(
        requests, _short_profiles(ratings, long_profiles, kind), profile_key, "left"
    )
    enriched = lookup(
        enriched, requested_lists, kind.column, "left", skewed_like=requests
    )

    is_long = F.col("is_long")
    neighbor = F.col("neighbor_id")
    probe_ids = F.when(is_long, F.col("neighbor_ids")).otherwise(
        F.array_intersect("neighbor_ids", "rated_ids")
    )
    rank = F.when(is_long, F.col("place") + 1).otherwise(
        F.array_position("neighbor_ids", neighbor)
    )
    probes = (
        enriched.select(
            "*", F.posexplode_outer(probe_ids).alias("place", "neighbor_id")
        )
        .withColumn("neighbor_rank", rank.cast("int"))
        .select(
            *requests.columns,
            is_long.isNotNull().alias("has_profile"),
            F.col("weights").isNotNull().alias("has_neighbors"),
            "neighbor_id",
            "neighbor_rank",
            F.element_at("weights", F.col("neighbor_rank")).alias("weight"),
            F.get(
                "rated_values", F.array_position("rated_ids", neighbor).cast("int") - 1
            ).alias("given"),
            (is_long.eqNullSafe(True) & neighbor.isNotNull()).alias("is_open"),
        )
    )
    if long_profiles is None:
        return probes.drop("is_open")

    probes = materialize(probes, "probes")
    long_ratings = lookup(ratings, long_profiles, profile_key).selectExpr(
        profile_key, f"{kind.column} AS neighbor_id", "rating AS given"
    )
    resolved = lookup_by(
        probes.filter("is_open").drop("given"),
        long_ratings,
        [profile_key, "neighbor_id"],
        "left",
    )
    # Keep the rank 1 probe even if it is unmatched, so that requests without evidence aren't dropped.
    resolved = resolved.filter("given IS NOT NULL OR neighbor_rank = 1")
    return probes.filter("NOT is_open").unionByName(resolved).drop("is_open")


def weigh_evidence(evidence: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate evidence into ``outcome``, ``support`` and ``score``, grouped by ``keys``.

    The score is the weighted mean of the ``given`` ratings, or 0 if there are none or their weights sum to zero.
    """
    scored = evidence.groupBy(*keys, "has_profile", "has_neighbors").agg(
        *_prediction_columns(F.col("given"))
    )
    return scored.drop("has_profile", "has_neighbors")


def weigh_evidence_by_k(
    evidence: DataFrame, keys: list[str], ks: Sequence[int]
) -> DataFrame:
    """Compute :func:`weigh_evidence` over the top ``k`` neighbours for each ``k``, in a single aggregation."""
    rank = F.col("neighbor_rank")
    rating = F.col("given")
    per_k = F.array(
        *(
            F.struct(
                F.lit(k).alias("k"), *_prediction_columns(F.when(rank <= k, rating))
            )
            for k in ks
        )
    )
    scored = evidence.groupBy(*keys, "has_profile", "has_neighbors").agg(
        per_k.alias("per_k")
    )
    return scored.select(*keys, F.inline_outer("per_k"))


def _prediction_columns(rating: Column) -> list[Column]:
    weighted_mean = F.try_divide(
        F.sum(rating * F.col("weight")),
        F.sum(F.when(rating.isNotNull(), F.col("weight"))),
    )
    is_scorable = F.col("has_profile") & F.col("has_neighbors")
    outcome = (
        F.when(~F.col("has_profile"), "no_profile")
        .when(~F.col("has_neighbors"), "no_neighbors")
        .when(F.count(rating) == 0, "no_evidence")
        .otherwise("scored")
    )
    return [
        outcome.alias("outcome"),
        F.when(is_scorable, F.count(rating).cast("int")).alias("support"),
        F.when(is_scorable, F.coalesce(weighted_mean, F.lit(0.0)) + 0.0).alias("score"),
    ]


def _short_profiles(
    ratings: DataFrame, long_ones: DataFrame | None, kind: Kind
) -> DataFrame:
    """Return one row per profile with an ``is_long`` flag and, for short profiles, ``rated_ids`` and ``rated_values``."""
    profile_key = kind.other.column
    is_long = F.lit(False) if long_ones is None else F.col("count").isNotNull()
    flagged = (
        ratings
        if long_ones is None
        else lookup(ratings, long_ones, profile_key, "left")
    )
    rated = F.collect_list(F.when(~is_long, F.struct(kind.column, "rating"))).alias(
        "rated"
    )
    profiles = flagged.groupBy(profile_key).agg(
        F.bool_or(is_long).alias("is_long"), rated
    )
    return profiles.selectExpr(
        profile_key,
        "is_long",
        f"rated.{kind.column} AS rated_ids",
        "rated.rating AS rated_values",
    )

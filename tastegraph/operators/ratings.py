"""Validation and deduplication of raw rating logs to one rating per user-item pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.numeric import is_finite
from tastegraph.plans.scratch import materialize
from tastegraph.plans.skew import lookup

PAIR_KEY = ["user_id", "item_id"]
# Purchase quantity equivalent to one rating star.
UNITS_PER_STAR = 10


def is_valid_rating() -> Column:
    """Return a predicate for rows with non-null ids and a finite rating. No rating range is enforced."""
    return (
        F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & is_finite(F.col("rating"))
    )


def summarize_pairs(log: DataFrame) -> DataFrame:
    """Aggregate valid rows per user-item pair into ``n_rows``, ``max_rating``, ``mean_rating`` and ``conflicting``."""
    typed_log = log.select(
        *(F.col(name).cast("long") for name in PAIR_KEY), F.col("rating").cast("double")
    )
    return (
        typed_log.filter(is_valid_rating())
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.max("rating").alias("max_rating"),
            F.avg("rating").alias("mean_rating"),
            (F.min("rating") != F.max("rating")).alias("conflicting"),
        )
    )


def deduplicate_ratings(log: DataFrame, on_duplicate: str = "max") -> DataFrame:
    """Drop invalid rows and return one row of ``user_id``, ``item_id`` and ``rating`` per pair.

    ``on_duplicate`` controls how duplicates are resolved: keep the highest rating ("max"), average the
    ratings ("mean"), or fail the job with an error identifying the pair ("error").
    """
    if on_duplicate not in ("max", "mean", "error"):
        raise ValueError(
            f"on_duplicate must be 'max', 'mean' or 'error', not {on_duplicate!r}"
        )
    pairs = summarize_pairs(log)
    if on_duplicate == "error":
        error_message = F.format_string(
            "User %d rated item %d more than once", *PAIR_KEY
        )
        pairs = pairs.filter(
            F.assert_true(F.col("n_rows") == 1, error_message).isNull()
        )
    return pairs.select(
        *PAIR_KEY,
        F.col("mean_rating" if on_duplicate == "mean" else "max_rating").alias(
            "rating"
        ),
    )


def prepare_ratings(log: DataFrame, on_duplicate: str = "max") -> DataFrame:
    """Materialize the output of :func:`deduplicate_ratings` in a scratch table, since training reads it repeatedly."""
    return materialize(deduplicate_ratings(log, on_duplicate), "ratings")


def latest_ratings(log: DataFrame) -> DataFrame:
    """Return the latest valid ``rating`` and its ``rated_at`` for each user-item pair.

    Null timestamps are treated as oldest, and ties are broken by the highest rating. The aggregation is
    associative and idempotent, so batches can be applied in any order and safely replayed.
    """
    latest = (
        log.filter(is_valid_rating())
        .groupBy(*PAIR_KEY)
        .agg(F.max(_version()).alias("winner"))
    )
    return latest.select(*PAIR_KEY, "winner.rating", "winner.rated_at")


def rating_changes(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows to upsert into a :func:`latest_ratings` table, with ``action`` "inserted" or "updated"."""
    joined = latest_ratings(updates).join(
        existing.select(*PAIR_KEY, _version().alias("stored")), PAIR_KEY, "left"
    )
    action = F.when(F.col("stored").isNull(), "inserted").when(
        _version() > F.col("stored"), "updated"
    )
    return (
        joined.withColumn("action", action)
        .filter(F.col("action").isNotNull())
        .drop("stored")
    )


def ratings_from_purchases(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Derive a log of implicit customer-part ratings from purchase quantities."""
    valid_lines = order_lines.filter(is_finite(F.col("l_quantity"))).select(
        "l_orderkey", "l_partkey", "l_quantity"
    )
    order_customers = orders.select(
        F.col("o_orderkey").alias("l_orderkey"), "o_custkey"
    )
    return lookup(valid_lines, order_customers, "l_orderkey").select(
        F.col("o_custkey").alias("user_id"),
        F.col("l_partkey").alias("item_id"),
        F.ceil(F.col("l_quantity") / UNITS_PER_STAR).cast("double").alias("rating"),
    )


def _version() -> Column:
    return F.struct("rated_at", "rating")

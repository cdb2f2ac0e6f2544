"""Summary statistics and degree distributions for a rating log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.numeric import power_of_two_band
from tastegraph.operators.kinds import Kind
from tastegraph.operators.ratings import PAIR_KEY, is_valid_rating

# A HyperLogLog sketch with 2^14 registers has a standard error below 1%.
SKETCH_BITS = 14


def summarize_log(log: DataFrame) -> DataFrame:
    """Return one row with exact counts of rows, valid ratings, their pairs, users and items, and the matrix density."""
    pair_counts = log.groupBy(
        *(F.when(is_valid_rating(), F.col(name)).alias(name) for name in PAIR_KEY)
    ).count()
    counts = pair_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows"),
        F.coalesce(
            F.sum(F.when(F.col("user_id").isNotNull(), F.col("count"))), F.lit(0)
        ).alias("n_ratings"),
        F.count("user_id").alias("n_pairs"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
    )
    return counts.withColumn(
        "density",
        F.try_divide("n_pairs", F.col("n_users").cast("double") * F.col("n_items")),
    )


def estimate_by_month(log: DataFrame) -> DataFrame:
    """Count valid ratings and estimate their distinct users, items and pairs, per ``rated_at`` month and for "all".

    A single scan builds monthly HyperLogLog sketches, which are merged for the "all" row. Only sketches are shuffled.
    """
    id_columns = {
        "users": F.col("user_id"),
        "items": F.col("item_id"),
        "pairs": F.xxhash64(*PAIR_KEY),
    }
    sketches = [
        F.hll_sketch_agg(column, SKETCH_BITS).alias(name)
        for name, column in id_columns.items()
    ]
    month = F.trunc(F.col("rated_at").cast("date"), "month").alias("month")
    monthly_stats = (
        log.filter(is_valid_rating())
        .groupBy(month)
        .agg(F.count("*").alias("n"), *sketches)
    )
    # Add a zero-count row with a null month so that an empty log still produces the "all" row.
    monthly_stats = monthly_stats.unionByName(
        log.sparkSession.range(1).toDF("n"), allowMissingColumns=True
    )
    period = F.explode(
        F.array_compact(F.array(F.date_format("month", "yyyy-MM"), F.lit("all")))
    )
    estimates = [
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(name, True)), F.lit(0)).alias(
            f"approx_{name}"
        )
        for name in id_columns
    ]
    return (
        monthly_stats.withColumn("period", period)
        .groupBy("period")
        .agg(F.sum("n").alias("n_ratings"), *estimates)
    )


def degrees(ratings: DataFrame) -> DataFrame:
    """Return ``kind``, ``id`` and ``n_ratings`` for every user and item in the deduplicated ``ratings``."""
    endpoints = F.array(
        *(F.struct(kind.label, F.col(kind.column).alias("id")) for kind in Kind)
    )
    return (
        ratings.select(F.inline(endpoints))
        .groupBy("kind", "id")
        .agg(F.count("*").alias("n_ratings"))
    )


def degree_histogram(ratings: DataFrame) -> DataFrame:
    """Group users and items into power-of-two degree bands, with the number of co-rating pairs each band generates."""
    degree = F.col("n_ratings")
    return (
        degrees(ratings)
        .groupBy("kind", power_of_two_band(degree).alias("band"))
        .agg(
            F.count("*").alias("n_ids"),
            F.sum(degree).alias("n_ratings"),
            F.max(degree).alias("max_degree"),
            F.sum(F.shiftright(degree * (degree - 1), 1)).alias("n_co_pairs"),
        )
    )

"""Ranking and running aggregates that avoid sending an entire group or table to a single task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegraph.plans.scratch import materialize, ensure_materialized


def top_per_group(
    df: DataFrame, group_key: str, order_by: list[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank`` column.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark limits each group before the
    shuffle. For a larger ``n``, a salted pass does the same, so no task receives an entire hot group.
    """
    spark = df.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(
            F.xxhash64(*df.columns), F.lit(spark.sparkContext.defaultParallelism)
        )
        df = _rank_and_limit(df, [F.col(group_key), salt], order_by, n).drop("rank")
    return _rank_and_limit(df, [F.col(group_key)], order_by, n)


def collect_top(df: DataFrame, order_by: list[Column], n: int) -> list[tuple]:
    """Collect the top ``n`` rows to the driver as tuples."""
    # collect() would fetch n rows from every partition. Going through Arrow merges them on an executor.
    return [
        tuple(row.values())
        for row in df.orderBy(*order_by).limit(n).toArrow().to_pylist()
    ]


def with_running_total(
    df: DataFrame, order_by: list[str], weight: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``weight`` in ascending ``order_by`` order. The ordering must have no ties."""
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    # One row per partition, which bounds both the unpartitioned window and the broadcast.
    totals = partitioned.groupBy("_range").agg(F.sum(weight).alias("_total"))
    offsets = totals.select(
        "_range",
        (F.sum("_total").over(Window.orderBy("_range")) - F.col("_total")).alias(
            "_start"
        ),
    )
    local_sum = F.sum(weight).over(Window.partitionBy("_range").orderBy(*order_by))
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_start") + local_sum).alias(output_col)
    )


def with_running_aggregate(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    agg_func: Callable[[str], Column],
    value_col: str,
) -> DataFrame:
    """Replace ``value_col`` with its running ``agg_func`` aggregate, partitioned by ``keys`` and sorted by ``order_by``.

    Unlike a plain window, this spreads a large key across tasks. Rows are range-partitioned, and a key that spans
    several partitions carries its partial aggregate forward. ``agg_func`` must therefore be able to merge its own
    partial results, as a sum can.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = ensure_materialized(df, "unsorted").repartitionByRange(
        n_partitions, *keys, *order_by
    )
    partitioned = materialize(
        partitioned.withColumn("_range", F.spark_partition_id()), "ranges"
    )
    totals = partitioned.groupBy("_range", *keys).agg(
        agg_func(value_col).alias(value_col)
    )
    key_total = F.struct(*keys, value_col)
    boundaries = totals.groupBy("_range").agg(
        F.array(F.min(key_total), F.max(key_total)).alias("ends")
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = boundaries.select(
        "_range", F.inline(F.array_distinct("ends"))
    ).withColumn(value_col, agg_func(value_col).over(preceding_window))

    combined = partitioned.withColumn("_is_row", F.lit(True)).unionByName(
        carryover, allowMissingColumns=True
    )
    combined = combined.repartitionById(n_partitions, "_range")
    running_window = (
        Window.partitionBy("_range", *keys)
        .orderBy("_is_row", *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        combined.withColumn(value_col, agg_func(value_col).over(running_window))
        .filter("_is_row")
        .select(df.columns)
    )


def _rank_and_limit(
    df: DataFrame, partition_by: list[Column], order_by: list[Column], n: int
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)

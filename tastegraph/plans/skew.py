"""Skew-aware joins and aggregations for data where one user or item accounts for a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.plans.ranking import collect_top
from tastegraph.plans.scratch import materialize, ensure_materialized

SALT_COLUMN = "_salt"
# Keys with fewer rows don't overload a task. A key of this size has about SAMPLES_PER_HOT_KEY rows in the sample.
MIN_HOT_ROWS = 1_000
SAMPLES_PER_HOT_KEY = 20
# Any key beyond this limit has under 0.1% of the rows and is left to adaptive query execution.
MAX_HOT_KEYS = 1_000
# Fraction of the broadcast threshold to use. Spark checks file size, but the driver builds a hash table many times larger.
BROADCAST_SHARE = 1 / 4
# Bounds on rows per partition for a cached table. Within them, the table gets one partition per core.
MIN_CACHED_ROWS = 40_000
MAX_CACHED_ROWS = 2_000_000


@dataclass(frozen=True)
class HotKeys:
    """The values of a key column that are too frequent for a single task.

    ``counts`` holds row counts for up to ``MAX_HOT_KEYS`` of the most frequent values, and ``splits`` the
    number of salt buckets per hot key. All are estimates: they affect partitioning, never results.
    """

    key: str
    n_rows: int
    counts: dict[int | None, int]
    splits: dict[int | None, int]

    @classmethod
    def of(cls, rows: DataFrame, key: str, most_rows: int | None = None) -> HotKeys:
        """Detect keys with more than ``most_rows`` rows by sampling. The default is a quarter of a partition."""
        fraction = min(1.0, SAMPLES_PER_HOT_KEY / MIN_HOT_ROWS)
        sample_counts = (
            rows.select(key)
            .sample(fraction, seed=0)
            .rollup(key)
            .agg(F.count("*").alias("n"), F.grouping(key))
        )
        top_counts = collect_top(sample_counts, [F.desc("n")], MAX_HOT_KEYS + 1)
        n_rows = sum(round(n / fraction) for _, n, is_total in top_counts if is_total)
        counts = {
            value: round(n / fraction)
            for value, n, is_total in top_counts
            if not is_total
        }
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        most_rows = most_rows or max(MIN_HOT_ROWS, n_rows // (4 * n_partitions))
        splits = {
            value: math.ceil(2 * n / most_rows)
            for value, n in counts.items()
            if n > most_rows
        }
        return cls(key, n_rows, counts, splits)

    @property
    def columns(self) -> list[str]:
        """The key columns for joining, grouping or partitioning salted rows."""
        return [self.key, SALT_COLUMN] if self.splits else [self.key]

    def salted(self, rows: DataFrame) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across its salt buckets.

        The salt is a hash of the row and its partition id, so exact duplicates are spread too and the
        assignment stays deterministic across task retries.
        """
        if not self.splits:
            return rows
        hashable_columns = [
            name
            for name, dtype in rows.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        row_hash = F.xxhash64(F.spark_partition_id(), *hashable_columns)
        n_splits = self._split_count()
        return rows.withColumn(
            SALT_COLUMN,
            F.when(n_splits > 1, F.pmod(row_hash, n_splits).cast("int")).otherwise(0),
        )

    def replicated(self, table: DataFrame) -> DataFrame:
        """Replicate each hot key's rows once per salt bucket to match the salted side of a join."""
        if not self.splits:
            return table
        return table.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._split_count() - 1))
        )

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join skewed ``rows`` to ``table`` on a salted key. Supports inner, left, left semi and left anti joins."""
        return (
            self.salted(rows)
            .join(self.replicated(table), [*self.columns, *also_on], how)
            .drop(SALT_COLUMN)
        )

    def _split_count(self) -> Column:
        # Build a single SQL expression, because creating a thousand literals individually takes seconds.
        splits = {
            f"{value:d}L": n for value, n in self.splits.items() if value is not None
        }
        map_entries = ", ".join(f"{value}, {n}" for value, n in splits.items())
        hot_key_clause = (
            f"WHEN `{self.key}` IN ({', '.join(splits)}) THEN map({map_entries})[`{self.key}`]"
            if splits
            else ""
        )
        return F.expr(
            f"CASE WHEN `{self.key}` IS NULL THEN {self.splits.get(None, 1)} {hot_key_clause} ELSE 1 END"
        )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    If the table is small enough to broadcast, ``rows`` is not shuffled. Otherwise, hot keys are salted.
    Detecting them requires a scan, so computed ``rows`` are materialized first, unless ``skewed_like``
    provides a materialized table with the same hot keys.
    """
    if fits_broadcast(table):
        return rows.join(table, key, how)
    if skewed_like is None:
        rows = skewed_like = ensure_materialized(rows, "skewed")
    return HotKeys.of(skewed_like, key).join(rows, _hint_shuffle_hash(table), how)


def reusable_lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Like :func:`lookup`, but materialize the result for repeated reads if the join requires a shuffle."""
    joined = lookup(rows, table, key, how)
    return joined if fits_broadcast(table) else materialize(joined, "joined")


def lookup_by(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`lookup`, for a composite join key or a key of any type. Fields of a struct key may be null."""
    if fits_broadcast(table):
        return rows.join(table, keys, how)
    if skewed_like is None:
        rows = skewed_like = ensure_materialized(rows, "skewed")
    table = _hint_shuffle_hash(table)
    key_hash = F.xxhash64(*(F.col(key).cast(dict(table.dtypes)[key]) for key in keys))
    hot_keys = HotKeys.of(skewed_like.select(key_hash.alias("_key")), "_key")
    if not hot_keys.splits:
        return rows.join(table, keys, how)
    return hot_keys.join(
        rows.withColumn("_key", key_hash),
        table.withColumn("_key", key_hash),
        how,
        also_on=keys,
    ).drop("_key")


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Partition and cache ``rows`` once for repeated joins against different lookup tables.

    Yields a function that performs the inner join. Only the lookup table is shuffled on each call.
    """
    hot_keys = HotKeys.of(rows, key)
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        hot_keys.n_rows // MIN_CACHED_ROWS,
    )
    partitioning = (
        max(2, parallelism, hot_keys.n_rows // MAX_CACHED_ROWS),
        *hot_keys.columns,
    )
    cached = hot_keys.salted(rows).repartition(*partitioning).persist()

    def join_cached(table: DataFrame) -> DataFrame:
        return cached.join(
            hot_keys.replicated(table).repartition(*partitioning).hint("shuffle_hash"),
            hot_keys.columns,
        ).drop(SALT_COLUMN)

    try:
        # Populate the cache first; until then, the planner doesn't know its partitioning.
        cached.count()
        yield join_cached
    finally:
        cached.unpersist()


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is safely below Spark's broadcast join threshold."""
    return estimated_bytes(table) <= BROADCAST_SHARE * _broadcast_threshold(table)


def estimated_bytes(table: DataFrame) -> int:
    """Return the planner's size estimate in bytes. For file-backed tables, it is based on file size."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _hint_shuffle_hash(table: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint if Spark would otherwise broadcast the table."""
    return (
        table.hint("shuffle_hash")
        if estimated_bytes(table) <= _broadcast_threshold(table)
        else table
    )


def _broadcast_threshold(table: DataFrame) -> int:
    return (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )

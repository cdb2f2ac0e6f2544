"""Tables that support point lookups on small sets of 64-bit keys.

:class:`KeyedRows` serves lookups by scanning any DataFrame. :class:`RangePartitionedTable` is a directory of sorted,
range-partitioned Parquet files with a manifest of their key ranges. It prunes files that can't contain a requested key,
and Parquet statistics then skip most of each remaining file. Other readers can still load it as a plain Parquet table.
"""

from __future__ import annotations

import functools
import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.plans.ranking import collect_top
from tastegraph.plans.scratch import materialize, ensure_materialized, write_and_read
from tastegraph.plans.skew import estimated_bytes, fits_broadcast, reusable_lookup
from tastegraph.sources.filesystem import HadoopPath

# FILE_BYTES is the target file size. Small tables still get one file per core, provided each reaches MIN_FILE_BYTES.
FILE_BYTES, MIN_FILE_BYTES = 32 << 20, 64 << 10
# Maximum number of keys to collect to the driver and push down as a scan filter.
FILTER_KEYS = 1_000
RANGES_FILE = "_ranges.json"


class KeyedRows:
    """Looks up ``rows`` by their ``key`` column. Keys are passed as a one-column DataFrame and may repeat or be null."""

    def __init__(self, df: DataFrame, key: str) -> None:
        self.spark = df.sparkSession
        self.rows = df
        self.key = key

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return only the rows matching ``keys``, as a DataFrame that is cheap to reuse."""
        matched = reusable_lookup(
            self.rows, keys.toDF(self.key).distinct(), self.key, "left_semi"
        )
        return matched.select(self.rows.columns)

    def rows_around(self, keys: DataFrame) -> DataFrame:
        """Prefilter rows by ``keys`` for a join. Return all rows if the table is small or filtering needs a shuffle."""
        return (
            self.rows_for(keys)
            if fits_broadcast(keys) and not fits_broadcast(self.rows)
            else self.rows
        )

    def rows_at(self, keys: Sequence[int]) -> DataFrame:
        """Return the rows matching a short list of keys, using predicate pushdown."""
        return _filter_by_keys(self.rows, self.key, keys)

    def keys(self) -> DataFrame:
        """Return the distinct keys as an ``id`` column."""
        return self.rows.select(F.col(self.key).alias("id")).distinct()

    def lowest_keys(self, n: int) -> list[int]:
        """Return the ``n`` smallest keys."""
        return [key for (key,) in collect_top(self.keys(), [F.asc("id")], n)]


class RangePartitionedTable(KeyedRows):
    """A range-partitioned Parquet table. ``ranges`` lists each file's name, min key and max key, in key order."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        ranges: Sequence[Sequence],
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = key
        self._names = [name for name, _, _ in ranges]
        self._bounds = np.array([bounds for _, *bounds in ranges], np.int64).reshape(
            -1, 2
        )

    @classmethod
    def write(
        cls, df: DataFrame, folder: str, key: str, *secondary_keys: str
    ) -> RangePartitionedTable:
        """Write ``df`` to a new directory. The ``secondary_keys`` columns spread a hot key across multiple files."""
        spark = df.sparkSession
        df = ensure_materialized(df, "unsorted")
        if not df.inputFiles():
            # The planner only knows the size of file-backed DataFrames.
            df = materialize(df, "unsorted")
        n_bytes = estimated_bytes(df)
        parallelism = min(
            spark.sparkContext.defaultParallelism, n_bytes // MIN_FILE_BYTES
        )
        partitioned = df.repartitionByRange(
            max(1, parallelism, math.ceil(n_bytes / FILE_BYTES)), key, *secondary_keys
        )
        written = write_and_read(
            partitioned.sortWithinPartitions(key, *secondary_keys), folder
        )
        # This collects one row per file, the same as Spark's own file listing brings to the driver.
        ranges = (
            written.groupBy("_metadata.file_name").agg(F.min(key), F.max(key)).collect()
        )
        ranges.sort(key=lambda file_range: file_range[1:])
        HadoopPath(spark, f"{folder}/{RANGES_FILE}").publish(json.dumps(ranges))
        return cls(spark, folder, written.schema.toDDL(), key, ranges)

    @functools.cached_property
    def rows(self) -> DataFrame:
        """The full table."""
        return self.spark.read.schema(self.schema).parquet(self.folder)

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return only the rows matching ``keys``, pruning files by key range."""
        df, keys = self._pruned(keys)
        return df if keys is None else KeyedRows(df, self.key).rows_for(keys)

    def rows_around(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, possibly with other rows from the same files."""
        df, keys = self._pruned(keys)
        return df if keys is None else KeyedRows(df, self.key).rows_around(keys)

    def rows_at(self, keys: Sequence[int]) -> DataFrame:
        """Return the rows matching a short list of keys, pruning files by key range."""
        return _filter_by_keys(
            self._read(self._finder()(np.array(keys, np.int64))), self.key, keys
        )

    def lowest_keys(self, n: int) -> list[int]:
        """Return the ``n`` smallest keys, reading progressively more files until enough are found."""
        n_files = 1
        while True:
            smallest_keys = KeyedRows(
                self._read(range(len(self._names))[:n_files]), self.key
            ).lowest_keys(n)
            if len(smallest_keys) == n or n_files >= len(self._names):
                return smallest_keys
            n_files *= 4

    def _pruned(self, keys: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the file-pruned rows and the keys still to filter by, or None if the filter was pushed down."""
        keys = keys.toDF(self.key).dropna().distinct()
        collected_keys = collect_top(keys, [F.asc(self.key)], FILTER_KEYS + 1)
        if len(collected_keys) <= FILTER_KEYS:
            return self.rows_at([key for (key,) in collected_keys]), None
        keys, find_files = materialize(keys, "keys"), self._finder()

        def map_to_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"file": find_files(batch[0].to_numpy())})
                for batch in batches
            )

        return (
            self._read(
                index
                for (index,) in keys.mapInArrow(map_to_files, "file long")
                .distinct()
                .collect()
            ),
            keys,
        )

    def _finder(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps keys to the indices of the files whose range contains any of them."""
        min_keys, max_keys = self._bounds.T

        def find_files(keys: np.ndarray) -> np.ndarray:
            keys = np.sort(keys)
            return np.flatnonzero(
                keys.searchsorted(min_keys) < keys.searchsorted(max_keys, "right")
            )

        return find_files

    def _read(self, file_indices: Iterable[int]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.folder}/{self._names[i]}" for i in file_indices)
        )


def open_keyed(spark: SparkSession, folder: str, schema: str, key: str) -> KeyedRows:
    """Open the table in ``folder`` without running a Spark job. Fall back to full scans if it has no range manifest."""
    manifest_path = HadoopPath(spark, f"{folder}/{RANGES_FILE}")
    if manifest_path.exists():
        return RangePartitionedTable(
            spark, folder, schema, key, json.loads(manifest_path.read_text())
        )
    return KeyedRows(spark.read.schema(schema).parquet(folder), key)


def _filter_by_keys(df: DataFrame, key: str, keys: Sequence[int]) -> DataFrame:
    # Use a single SQL string, because building a thousand literals individually takes seconds.
    return df.filter(
        f"`{key}` IN ({', '.join(f'{value:d}L' for value in keys) or 'NULL'})"
    )

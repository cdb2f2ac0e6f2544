"""Readers for the Parquet tables at ``<data_dir>/<name>.parquet``, each a single file or a directory of files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

RATING_LOG_SCHEMA = "user_id long, item_id long, rating double, rated_at timestamp_ntz, received_at timestamp_ntz"

# The columns used by the jobs. Explicit schemas avoid inference from Parquet footers and are required for streaming.
SCHEMAS = {
    "ratings": RATING_LOG_SCHEMA,
    "new_ratings": RATING_LOG_SCHEMA,
    "movies": "item_id long, title string",
    "rating_lines": "line_id long, file_name string, line string",
    "movie_lines": "line_id long, line_bytes binary",
    "score_requests": "request_id long, user_id long, item_id long, requested_at timestamp_ntz",
    "list_requests": "request_id long, choice string, user_id long, item_id long, requested_at timestamp_ntz",
    "orders": "o_orderkey long, o_custkey long",
    "lineitem": "l_orderkey long, l_partkey long, l_quantity double",
    "part": "p_partkey long, p_name string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 8 << 30
) -> DataFrame:
    """Stream a table's existing and new files in micro-batches of about ``bytes_per_batch``."""
    # The file stream source only accepts a single file if its path is a glob pattern.
    pattern = (
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir)) + f"/{{{name}.parquet}}"
    )
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(pattern)
    )

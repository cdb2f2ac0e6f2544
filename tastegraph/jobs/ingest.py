"""Jobs that validate incoming batches and upsert them into the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegraph.operators.ratings import PAIR_KEY, summarize_pairs
from tastegraph.operators.stores import (
    catalog_table,
    current_ratings_table,
    upsert_catalog,
    upsert_ratings,
)
from tastegraph.plans.scratch import scratch_folder
from tastegraph.sources.tables import read_table
from tastegraph.sources.text import (
    check_rating_files,
    latest_titles,
    parse_catalog_lines,
)


def validate_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rating file's malformed lines by error type, and reject any file that has at least one."""
    return check_rating_files(read_table(spark, data_dir, "rating_lines"))


def resolve_duplicate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user-item pair's row count, maximum and mean rating, and whether its ratings conflict."""
    return summarize_pairs(read_table(spark, data_dir, "ratings"))


def ratings_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the new batch into the current ratings table, and return the table with each pair's merge action."""
    table = current_ratings_table(
        spark, folder or scratch_folder(spark, "current-ratings")
    )
    table.replace(read_table(spark, data_dir, "ratings"), number=0)
    changes = upsert_ratings(table, read_table(spark, data_dir, "new_ratings"))
    return (
        table.read()
        .join(changes.select(*PAIR_KEY, "action"), PAIR_KEY, "left")
        .fillna({"action": "kept"})
    )


def catalog_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the distributor's text feed into the catalogue table, and return it with each item's merge action."""
    table = catalog_table(spark, folder or scratch_folder(spark, "catalog"))
    table.replace(read_table(spark, data_dir, "movies"), number=0)
    return upsert_catalog(
        table,
        latest_titles(parse_catalog_lines(read_table(spark, data_dir, "movie_lines"))),
    )

"""Jobs that profile the rating matrix and compute statistics for sizing a training run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegraph.operators.catalog import with_listing
from tastegraph.operators.components import connected_components
from tastegraph.operators.kinds import Kind, for_both_kinds
from tastegraph.operators.profiles import (
    build_paged_profiles,
    profile_entries,
    build_profiles,
)
from tastegraph.operators.ratings import prepare_ratings, deduplicate_ratings
from tastegraph.operators.requests import filter_list_requests
from tastegraph.operators.statistics import (
    summarize_log,
    degree_histogram,
    estimate_by_month,
)
from tastegraph.sources.tables import read_table


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of rows, ratings, pairs, users and items, plus the density of the rating matrix."""
    return summarize_log(read_table(spark, data_dir, "ratings"))


def approx_dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user, item and pair counts, per month and overall, in a single scan."""
    return estimate_by_month(read_table(spark, data_dir, "ratings"))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket users and items by rating count to identify hot keys and their processing cost."""
    return degree_histogram(deduplicate_ratings(read_table(spark, data_dir, "ratings")))


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating matrix as entries of both the user vectors and the item vectors that the models compare."""
    ratings = deduplicate_ratings(read_table(spark, data_dir, "ratings"))
    return for_both_kinds(spark, lambda kind: kind.orient(ratings))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's ratings into an array sorted by item id."""
    ratings = deduplicate_ratings(read_table(spark, data_dir, "ratings"))
    return build_profiles(ratings, Kind.USER).withColumnRenamed("n_ratings", "n_items")


def item_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each item's ratings into an array sorted by user id."""
    ratings = deduplicate_ratings(read_table(spark, data_dir, "ratings"))
    return build_profiles(ratings, Kind.ITEM).withColumnRenamed("n_ratings", "n_users")


def paged_user_profiles(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate each user's ratings to keep row size bounded, even for the most active users."""
    return build_paged_profiles(
        prepare_ratings(read_table(spark, data_dir, "ratings")), Kind.USER, page_size
    )


def paged_item_profiles(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate each item's ratings to keep row size bounded, even for the most popular items."""
    return build_paged_profiles(
        prepare_ratings(read_table(spark, data_dir, "ratings")), Kind.ITEM, page_size
    )


def profile_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings for the users and items in the list requests."""
    ratings = prepare_ratings(read_table(spark, data_dir, "ratings"))
    requests = read_table(spark, data_dir, "list_requests")
    entries = for_both_kinds(
        spark,
        lambda kind: profile_entries(
            ratings, kind, filter_list_requests(requests, kind)
        ),
    )
    return entries.withColumnRenamed("via", "other_id")


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join catalogue titles to the ratings and flag items that are missing from the catalogue."""
    enriched = with_listing(
        deduplicate_ratings(read_table(spark, data_dir, "ratings")),
        read_table(spark, data_dir, "movies"),
    )
    return enriched.select("user_id", "item_id", "rating", "title", "listed")


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user and item to its connected component in the rating graph; components share no rating signal."""
    return connected_components(prepare_ratings(read_table(spark, data_dir, "ratings")))

"""Aggregation of ratings into user and item profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.operators.kinds import Kind
from tastegraph.plans.ranking import with_running_total
from tastegraph.plans.scratch import materialize
from tastegraph.plans.skew import lookup


def build_profiles(ratings: DataFrame, kind: Kind) -> DataFrame:
    """Return one row per id of ``kind``, with ``n_ratings`` and a ``profile`` array sorted by the other kind's id.

    Each profile is a single array value, so it must fit in one task's memory. No model depends on this format; to
    export profiles of any size, use :func:`build_paged_profiles`.
    """
    return ratings.groupBy(kind.column).agg(*_profile_columns(kind))


def build_paged_profiles(ratings: DataFrame, kind: Kind, page_size: int) -> DataFrame:
    """Like :func:`build_profiles`, but split profiles into ``n_pages`` ordered pages of up to ``page_size`` ratings."""
    numbered = materialize(
        with_running_total(
            ratings, [kind.column, kind.other.column], F.lit(1), "place"
        ),
        "placed",
    )
    page_info = numbered.groupBy(kind.column).agg(
        F.min("place").alias("first"), F.ceil(F.count("*") / page_size).alias("n_pages")
    )
    page = F.floor((F.col("place") - F.col("first")) / page_size).alias("page")
    return (
        lookup(numbered, page_info, kind.column)
        .groupBy(kind.column, page, "n_pages")
        .agg(*_profile_columns(kind))
    )


def profile_entries(ratings: DataFrame, kind: Kind, targets: DataFrame) -> DataFrame:
    """Return ``id``, ``via`` and ``rating`` for the ids of ``kind`` in ``targets``."""
    return lookup(kind.orient(ratings), kind.ids_in(targets), "id", "left_semi")


def _profile_columns(kind: Kind) -> list[Column]:
    profile = F.sort_array(F.collect_list(F.struct(kind.other.column, "rating")))
    return [F.count("*").alias("n_ratings"), profile.alias("profile")]

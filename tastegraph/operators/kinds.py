"""Entity kinds (item and user) of the rating matrix. Most operators are generic and take the kind as a parameter."""

from __future__ import annotations

from collections.abc import Callable
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.plans.parallel import union_fits, union_concurrently


class Kind(StrEnum):
    """The entity type an operator works on. Its id column is aliased to ``id``, and the other kind's to ``via``."""

    ITEM = "item"
    USER = "user"

    @property
    def other(self) -> Kind:
        """The opposite kind."""
        return Kind.USER if self is Kind.ITEM else Kind.ITEM

    @property
    def column(self) -> str:
        """The name of this kind's id column in a ratings table."""
        return f"{self.value}_id"

    @property
    def label(self) -> Column:
        """A literal ``kind`` column containing this kind's value."""
        return F.lit(self.value).alias("kind")

    def orient(self, ratings: DataFrame) -> DataFrame:
        """Project ``ratings`` to ``id`` (this kind), ``via`` (the other kind) and ``rating``."""
        return ratings.selectExpr(
            f"bigint({self.column}) AS id",
            f"bigint({self.other.column}) AS via",
            "double(rating) AS rating",
        )

    def ids_in(self, df: DataFrame) -> DataFrame:
        """Return the distinct non-null ids of this kind in ``df`` as an ``id`` column."""
        return df.select(F.col(self.column).alias("id")).dropna().distinct()


def for_both_kinds(spark: SparkSession, func: Callable[[Kind], DataFrame]) -> DataFrame:
    """Run ``func`` concurrently for items and users, and union the results with a leading ``kind`` column."""
    return union_concurrently(
        spark, lambda kind: func(kind).select(kind.label, "*"), Kind
    )


def fit_both_kinds(
    ratings: DataFrame, fit_func: Callable[[Kind], DataFrame]
) -> DataFrame:
    """Like :func:`for_both_kinds`, for training on materialized ``ratings``. Runs sequentially on large inputs."""
    return union_fits(
        ratings, lambda kind: fit_func(kind).select(kind.label, "*"), Kind
    )

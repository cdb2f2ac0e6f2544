"""Reproducible hold-out splits and cross-validation folds."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.hashing import DEFAULT_SEED, pair_bucket
from tastegraph.operators.kinds import Kind
from tastegraph.operators.ratings import deduplicate_ratings
from tastegraph.plans.scratch import materialize
from tastegraph.plans.skew import lookup

TRAIN, VALIDATION, TEST = SPLIT_NAMES = ("train", "validation", "test")
DEFAULT_WEIGHTS = (0.8, 0.1, 0.1)
N_BUCKETS = 10_000


def with_split(
    ratings: DataFrame,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column of "train", "validation" or "test", in the proportions given by ``weights``."""
    if len(weights) != len(SPLIT_NAMES) or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(
            f"Expected three weights that are not negative and not all 0, not {weights}"
        )
    train_end, validation_end, _ = (
        round(N_BUCKETS * end / sum(weights)) for end in itertools.accumulate(weights)
    )
    split = F.when(F.col("_bucket") < train_end, TRAIN).when(
        F.col("_bucket") < validation_end, VALIDATION
    )
    bucketed = ratings.withColumn("_bucket", pair_bucket(N_BUCKETS, seed))
    return bucketed.withColumn("split", split.otherwise(TEST)).drop("_bucket")


def with_fold(ratings: DataFrame, n_folds: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a ``fold`` column with values from 0 to ``n_folds - 1``."""
    return ratings.withColumn("fold", pair_bucket(n_folds, seed))


@dataclass(frozen=True)
class Splits:
    """Deduplicated ratings with a ``split`` column, materialized once and reused across candidate models."""

    ratings: DataFrame

    @classmethod
    def of(
        cls,
        log: DataFrame,
        weights: Sequence[float] = DEFAULT_WEIGHTS,
        seed: int = DEFAULT_SEED,
    ) -> Splits:
        """Split a raw rating log. Pairs are deduplicated first so that none leaks between train and hold-out sets."""
        return cls(
            materialize(with_split(deduplicate_ratings(log), weights, seed), "splits")
        )

    @property
    def train(self) -> DataFrame:
        """The training set, used to fit models."""
        return self._part(TRAIN)

    @property
    def validation(self) -> DataFrame:
        """The validation set, used to tune hyperparameters."""
        return self._part(VALIDATION)

    @property
    def test(self) -> DataFrame:
        """The test set, used to report the final error."""
        return self._part(TEST)

    def counts(self) -> DataFrame:
        """Count ratings, users, items and cold-start pairs (``n_cold``: user or item not in train) per split."""
        flagged = self.ratings
        for kind in Kind:
            train_ids = self.train.select(
                kind.column, F.lit(True).alias(f"{kind}_trained")
            ).distinct()
            flagged = lookup(
                flagged, train_ids, kind.column, "left", skewed_like=self.ratings
            )
        counts = flagged.groupBy("split").agg(
            F.count("*").alias("n_ratings"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("item_id").alias("n_items"),
            F.count_if(
                F.col("user_trained").isNull() | F.col("item_trained").isNull()
            ).alias("n_cold"),
        )
        all_splits = self.ratings.sparkSession.range(1).select(
            F.explode(F.lit(list(SPLIT_NAMES))).alias("split")
        )
        return all_splits.join(counts, "split", "left").fillna(0)

    def _part(self, name: str) -> DataFrame:
        return self.ratings.filter(F.col("split") == name).drop("split")

"""Alternating least squares (ALS) with deterministic per-id initialization.

Each user's initial vector is a hash of its id and the seed, and all later vectors are computed from the ratings alone.
The model is therefore independent of the number of ratings, blocks or executors, and ratings outside an id's connected
component never affect its vector. There is no limit on the number of ids or on the number of ratings per id.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.operators.factor_model import FactorModel
from tastegraph.operators.kinds import Kind
from tastegraph.operators.least_squares import (
    DEFAULT_SETTINGS,
    FactorSettings,
    Solver,
    solve_side,
    initial_factors,
)
from tastegraph.plans.alternating.blocks import SOLVED_SCHEMA, rating_blocks
from tastegraph.plans.scratch import materialize
from tastegraph.plans.skew import lookup
from tastegraph.sources.versions import VersionedFolder


def fit_stepwise(
    ratings: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS
) -> FactorModel:
    """Train on materialized, deduplicated ratings, checkpointing to the shared folder."""
    side = Kind.USER
    factors_by_side = {Kind.USER: _init_user_factors(ratings, settings)}
    with rating_blocks(ratings, settings.equations, settings.n_blocks) as blocks:
        n_full_chains, remainder = divmod(
            2 * settings.iterations - 1, blocks.chain_length
        )
        # Run the last half-step separately because the model also needs the factors from the one before it.
        for n_steps in filter(
            None, [*[blocks.chain_length] * n_full_chains, remainder, 1]
        ):
            solved = blocks.half_steps(side.column, factors_by_side[side], n_steps)
            side = side.other if n_steps % 2 else side
            factors_by_side[side] = solved
        return FactorModel.from_sides(factors_by_side, settings, ratings)


class ResumableRun:
    """A stepwise fit that checkpoints every iteration to ``folder`` so that another application can resume it.

    Only user vectors are checkpointed, since item vectors can be recomputed from the preceding user vectors. A folder
    created with different ratings or settings is rejected; only the number of iterations may differ.
    """

    def __init__(
        self,
        ratings: DataFrame,
        folder: str,
        settings: FactorSettings = DEFAULT_SETTINGS,
    ) -> None:
        self.ratings = ratings
        self.settings = dataclasses.replace(settings, solver=Solver.STEPWISE)
        self._checkpoints = VersionedFolder(ratings.sparkSession, folder)
        checksum = ratings.agg(
            F.bit_xor(F.xxhash64("user_id", "item_id", "rating"))
        ).first()[0]
        fixed_settings = {
            name: getattr(settings, name) for name in ("n_factors", "penalty", "seed")
        }
        self._identity = {**fixed_settings, "iterations": None, "ratings": checksum}
        if (
            latest := self._checkpoints.latest()
        ) and latest.read_notes() != self._identity:
            raise ValueError(
                f"{folder} holds the checkpoints of a run with other ratings or settings"
            )

    def finish(self) -> ResumableRun:
        """Run the remaining iterations, resuming from the latest checkpoint."""
        with rating_blocks(
            self.ratings, self.settings.equations, self.settings.n_blocks
        ) as blocks:
            remaining = range(
                len(self._checkpoints.versions()) + 1, self.settings.iterations + 1
            )
            user_factors = self._users_after(remaining.start - 1)
            for iteration in remaining:
                user_factors = blocks.half_steps(Kind.USER.column, user_factors, 2)
                checkpoint = self._checkpoints.draft(iteration)
                user_factors.drop("block").withColumn(
                    "iteration", F.lit(iteration)
                ).write.parquet(checkpoint.path)
                checkpoint.commit(**self._identity)
        return self

    def history(self) -> DataFrame:
        """Return ``iteration``, ``n_ratings``, ``objective`` and ``train_rmse`` for each completed iteration."""
        return (
            self._read(slice(self.settings.iterations))
            .groupBy("iteration")
            .agg(
                F.sum("n_ratings").alias("n_ratings"),
                F.sum("objective").alias("objective"),
                F.sqrt(F.sum("squared_error") / F.sum("n_ratings")).alias("train_rmse"),
            )
        )

    def model(self) -> FactorModel:
        """Build the model from the checkpoints of a completed run."""
        last_iteration = self.settings.iterations
        previous_user_factors = self._users_after(last_iteration - 1).selectExpr(
            "id AS user_id", "factors"
        )
        item_factors = solve_side(
            lookup(self.ratings, previous_user_factors, "user_id"),
            Kind.ITEM,
            self.settings,
        )
        factors_by_side = {
            Kind.ITEM: item_factors,
            Kind.USER: self._users_after(last_iteration),
        }
        return FactorModel.from_sides(factors_by_side, self.settings, self.ratings)

    def _users_after(self, iteration: int) -> DataFrame:
        if iteration == 0:
            return _init_user_factors(self.ratings, self.settings)
        return self._read(slice(iteration - 1, iteration))

    def _read(self, checkpoint_slice: slice) -> DataFrame:
        paths = [
            checkpoint.path
            for checkpoint in self._checkpoints.versions()[checkpoint_slice]
        ]
        return self.ratings.sparkSession.read.schema(
            f"{SOLVED_SCHEMA}, iteration int"
        ).parquet(*paths)


def _init_user_factors(ratings: DataFrame, settings: FactorSettings) -> DataFrame:
    user_ids = materialize(Kind.USER.orient(ratings).select("id").distinct(), "users")
    return user_ids.withColumn("factors", initial_factors(settings))

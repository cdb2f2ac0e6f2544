"""Alternating least squares (ALS) half-step: solve for one kind's factors while holding the other's fixed."""

from __future__ import annotations

import functools
import itertools
from dataclasses import dataclass
from enum import StrEnum

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.hashing import DEFAULT_SEED
from tastegraph.operators.kinds import Kind
from tastegraph.plans.alternating.blocks import SOLVED_SCHEMA
from tastegraph.plans.alternating.kernel import NormalEquations


class Solver(StrEnum):
    """The ALS implementation to use. The solvers initialise factors differently, so they produce different models."""

    MLLIB = "mllib"
    STEPWISE = "stepwise"


@dataclass(frozen=True)
class FactorSettings:
    """Hyperparameters and solver options for matrix factorisation.

    The objective is the sum of squared errors of the dot products, plus ``penalty`` times each vector's
    squared L2 norm weighted by its rating count (Zhou et al., 2008).

    The stepwise ``solver`` initialises each vector from its id and the ``seed``, and splits a hot id's ratings across
    tasks. Its ``n_blocks`` is derived from the data by default and does not affect the result. The MLlib solver
    processes all of an id's ratings in one task and supports at most 2^31 ids per kind. Its initialisation depends on
    ``n_blocks`` (default 10) and on the full set of ids.
    """

    n_factors: int = 5
    penalty: float = 0.1
    iterations: int = 20
    seed: int = DEFAULT_SEED
    solver: Solver = Solver.STEPWISE
    n_blocks: int | None = None

    def __post_init__(self) -> None:
        if (
            min(
                self.n_factors,
                self.penalty,
                self.iterations,
                1 if self.n_blocks is None else self.n_blocks,
            )
            <= 0
        ):
            raise ValueError(
                f"Factors, penalty, iterations and blocks must all be positive, unlike in {self}"
            )
        if self.solver not in list(Solver):
            raise ValueError(
                f"The solver must be 'mllib' or 'stepwise', not {self.solver!r}"
            )

    @property
    def equations(self) -> NormalEquations:
        """The normal equations used to solve for each factor vector."""
        return NormalEquations(self.n_factors, self.penalty)


DEFAULT_SETTINGS = FactorSettings()


def solve_side(
    ratings: DataFrame,
    kind: Kind,
    settings: FactorSettings,
    current_factors: DataFrame | None = None,
) -> DataFrame:
    """Solve for the ``factors`` of each ``id`` of ``kind``, given ratings joined to the other kind's ``factors``.

    Also returns each id's ``n_ratings``, ``squared_error`` and contribution to the ``objective``. If
    ``current_factors`` is given, ``gain`` is the reduction in that contribution relative to those factors; missing
    vectors default to zero. The normal equations are plain sums, so Spark aggregates them map-side and hot ids do not
    cause skew.
    """
    equations = settings.equations
    terms = [f"factors[{i}]" for i in range(settings.n_factors)] + ["rating"]
    sums_sql = ", ".join(
        f"sum({a} * {b})" for a, b in itertools.combinations_with_replacement(terms, 2)
    )
    sums = ratings.groupBy(F.col(kind.column).alias("id")).agg(
        F.expr(f"array({sums_sql}, count(*))").alias("sums")
    )
    if current_factors is not None:
        zeros = F.array_repeat(F.lit(0.0), settings.n_factors)
        sums = sums.join(current_factors, "id", "left").select(
            "id", "sums", F.coalesce("factors", zeros).alias("current")
        )

    def solve_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        matrices = (
            column.flatten().to_numpy().reshape(batch.num_rows, -1)
            for column in batch.columns[1:]
        )
        return equations.solved_rows(batch["id"], *matrices)

    schema = (
        SOLVED_SCHEMA if current_factors is None else f"{SOLVED_SCHEMA}, gain double"
    )
    return sums.mapInArrow(functools.partial(map, solve_batch), schema)


def initial_factors(settings: FactorSettings) -> Column:
    """Return a deterministic initial vector for ``id``: 1 for the rating baseline, then small pseudorandom values."""
    random_factors = (
        F.xxhash64("id", F.lit(i), F.lit(settings.seed)) / 2.0**64
        for i in range(1, settings.n_factors)
    )
    return F.array(F.lit(1.0), *random_factors)

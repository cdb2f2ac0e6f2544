"""Incrementally refresh a factor model with new ratings, re-solving only the vectors whose inputs changed.

New ratings mark their users and items as active. An active vector is solved against the current vectors of its
neighbors in the rating graph, and is updated if that reduces its share of the objective by more than ``TOLERANCE``.
Only an updated vector activates its neighbors, so one more rating of a popular item neither updates the item nor
activates its raters. Small changes are not lost: a vector is always compared with the optimum over all its ratings,
so it is updated once they accumulate.

For a small batch, each half-step fetches the ratings of the active ids. A large batch activates nearly all ids, so the
ratings are partitioned into blocks once, as in a full fit, and only vectors are shuffled. Both paths take the same
steps and produce the same results.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.operators.factor_model import FactorModel
from tastegraph.operators.kinds import Kind
from tastegraph.operators.least_squares import (
    FactorSettings,
    solve_side,
    initial_factors,
)
from tastegraph.operators.ratings import PAIR_KEY
from tastegraph.plans.alternating.blocks import rating_blocks
from tastegraph.plans.scratch import (
    materialize_and_clean_up,
    materialize,
    scratch_folder,
    scratch_scope,
    ensure_materialized,
    write_and_read,
)
from tastegraph.plans.skew import (
    SALT_COLUMN,
    HotKeys,
    estimated_bytes,
    fits_broadcast,
    lookup,
)
from tastegraph.sources.filesystem import HadoopPath

TOLERANCE = 0.01
# A half-step has converged if it improves the objective of the vectors it solves by at most this fraction.
CONVERGENCE_THRESHOLD = 0.005
# A batch is large if it has at least this many rows and, by estimated size, at least this fraction of all ratings.
LARGE_DELIVERY, LARGE_SHARE = 100_000, 0.01

# Returns all deduplicated ratings for the ids in a DataFrame whose only column is ``user_id`` or ``item_id``.
RatingsLookup = Callable[[DataFrame], DataFrame]
# Given a DataFrame of ``id``, returns ``id``, ``n_ratings`` and ``factors`` for the ids present in the model.
VectorsLookup = Callable[[Kind, DataFrame], DataFrame]


def refresh_factors(
    model: FactorModel, ratings: DataFrame, new_ratings: DataFrame | None = None
) -> FactorModel:
    """Refresh ``model`` to fit all deduplicated ``ratings``. ``new_ratings`` are the unseen ones (default: all)."""
    changed = factor_changes(
        model, ratings, ratings if new_ratings is None else new_ratings
    ).drop("change")
    factors = model.factors.join(changed, ["kind", "id"], "left_anti").unionByName(
        changed
    )
    return FactorModel(materialize(factors, "factors"), model.settings, ratings)


def factor_changes(
    model: FactorModel, ratings: DataFrame, new_ratings: DataFrame
) -> DataFrame:
    """Return the rows that :func:`refresh_factors` upserts, with ``change`` set to "added", "moved" or "recounted"."""

    def lookup_ratings(ids: DataFrame) -> DataFrame:
        return lookup(ratings, ids, ids.columns[0], "left_semi")

    def lookup_vectors(kind: Kind, ids: DataFrame) -> DataFrame:
        return model.factors.filter(F.col("kind") == kind.value).join(
            ids, "id", "left_semi"
        )

    changed = changed_vectors(
        new_ratings, ratings, lookup_ratings, lookup_vectors, model.settings
    )
    compared = changed.join(
        model.factors.selectExpr("kind", "id", "factors AS old"), ["kind", "id"], "left"
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.col("old") != F.col("factors"), "moved")
        .otherwise("recounted")
    )
    return compared.select(*changed.columns, change_type.alias("change"))


def changed_vectors(
    new_ratings: DataFrame,
    ratings: DataFrame,
    lookup_ratings: RatingsLookup,
    lookup_vectors: VectorsLookup,
    settings: FactorSettings,
) -> DataFrame:
    """Return the rows of a model's ``factors`` that are added or updated by the valid ratings in ``new_ratings``.

    The full table of deduplicated ``ratings`` is read only for a large batch.
    """
    sides = {
        kind: _LayeredFactors(kind, lookup_ratings, lookup_vectors, settings)
        for kind in Kind
    }
    new_ratings = ensure_materialized(new_ratings, "arrived")
    active_ids = {kind: kind.ids_in(new_ratings) for kind in Kind}
    sides[Kind.USER].start(active_ids[Kind.USER], sides[Kind.ITEM])

    def run_half_step(kind: Kind) -> bool:
        neighbor_ids, converged = sides[kind].solve(
            active_ids.pop(kind), sides[kind.other]
        )
        active_ids[kind.other] = (
            neighbor_ids.union(active_ids[kind.other]).distinct()
            if kind.other in active_ids
            else neighbor_ids
        )
        return converged

    batch_bytes, total_bytes = (
        estimated_bytes(df.select(*PAIR_KEY)) for df in (new_ratings, ratings)
    )
    if (
        batch_bytes >= LARGE_SHARE * total_bytes
        and new_ratings.count() >= LARGE_DELIVERY
    ):
        _run_blocks_until_converged(ratings, sides, active_ids, settings)
    else:
        _run_until_converged(run_half_step, settings)
    return materialize(
        sides[Kind.ITEM].changes().unionByName(sides[Kind.USER].changes()),
        "changed-vectors",
    )


def _run_until_converged(
    run_half_step: Callable[[Kind], bool], settings: FactorSettings
) -> None:
    """Alternate half-steps, items first, until two in a row converge or the iteration limit is reached."""
    n_converged = 0
    for kind in itertools.islice(
        itertools.cycle([Kind.ITEM, Kind.USER]), 2 * settings.iterations
    ):
        n_converged = n_converged + 1 if run_half_step(kind) else 0
        if n_converged == 2:
            break


def _run_blocks_until_converged(
    ratings: DataFrame,
    sides: dict[Kind, _LayeredFactors],
    active_ids: dict[Kind, DataFrame],
    settings: FactorSettings,
) -> None:
    """Run all half-steps over block-partitioned ratings and add the changed vectors to ``sides`` as new layers."""
    spark = ratings.sparkSession
    output_paths = {kind: scratch_folder(spark, "revised") for kind in Kind}
    state_paths = {}
    with scratch_scope(spark):
        ratings = ensure_materialized(ratings, "ratings")
        states = {
            kind: materialize(side.states(ratings, active_ids[kind]), "states")
            for kind, side in sides.items()
        }
        with rating_blocks(ratings, settings.equations, settings.n_blocks) as blocks:

            def run_half_step(kind: Kind) -> bool:
                previous_path, state_paths[kind] = state_paths.get(
                    kind
                ), scratch_folder(spark, "states")
                updated_states = blocks.revised(
                    kind.column, states[kind], states[kind.other], TOLERANCE
                )
                states[kind] = write_and_read(updated_states, state_paths[kind])
                if previous_path:
                    HadoopPath(spark, previous_path).remove()
                return _has_converged(
                    states[kind].withColumnRenamed("has_moved", "moves")
                )

            _run_until_converged(run_half_step, settings)
        for kind, side in sides.items():
            changed = (
                states[kind].filter("is_changed").select("id", "n_ratings", "factors")
            )
            side.add_layer(write_and_read(changed, output_paths[kind]))


class _LayeredFactors:
    """The factor vectors of one kind: the model's base vectors, overlaid with a small layer of updates per step."""

    def __init__(
        self,
        kind: Kind,
        lookup_ratings: RatingsLookup,
        lookup_vectors: VectorsLookup,
        settings: FactorSettings,
    ) -> None:
        self.kind, self.settings = kind, settings
        self._ratings_of = lookup_ratings
        self._vectors_of = lookup_vectors
        self._layers: list[DataFrame] = []

    def start(self, ids: DataFrame, other_side: _LayeredFactors) -> None:
        """Initialize missing or near-zero vectors of ``ids`` by fold-in against ``other_side``, or else randomly."""
        self.add_layer(
            materialize_and_clean_up(
                ids.sparkSession, "started", lambda: self._started(ids, other_side)
            )
        )

    def solve(
        self, ids: DataFrame, other_side: _LayeredFactors
    ) -> tuple[DataFrame, bool]:
        """Solve the vectors of ``ids``. Return the ids activated on the other side and whether the step converged.

        Only vectors and ids are kept on disk; the intermediate ratings are cleaned up.
        """
        folders = {
            name: scratch_folder(ids.sparkSession, name) for name in ("solved", "woken")
        }
        with scratch_scope(ids.sparkSession):
            ids = ensure_materialized(ids, "woken")
            ratings = self._ratings(ids)
            old_vectors = self.current(ids)
            solved = solve_side(
                other_side.beside(ratings), self.kind, self.settings, old_vectors
            )
            should_update = F.isnull("old_factors") | (
                F.col("gain") > TOLERANCE * F.col("objective")
            )
            solved = solved.join(
                old_vectors.toDF("id", "old_n_ratings", "old_factors"), "id", "left"
            )
            solved = write_and_read(
                solved.withColumn("moves", should_update), folders["solved"]
            )
            updated_ids = solved.filter("moves").select(
                F.col("id").alias(self.kind.column)
            )
            activated_ids = self.kind.other.ids_in(
                lookup(ratings, updated_ids, self.kind.column, "left_semi")
            )
            activated_ids = write_and_read(activated_ids, folders["woken"])

        changed = solved.filter("moves OR n_ratings <> old_n_ratings")
        self.add_layer(
            changed.withColumn("factors", F.expr("if(moves, factors, old_factors)"))
        )
        return activated_ids, _has_converged(solved)

    def states(self, ratings: DataFrame, active_ids: DataFrame) -> DataFrame:
        """Return the initial state of each id in materialized ``ratings``: its vector, if any, and status flags."""
        ids = materialize(self.kind.ids_in(ratings), "ids")
        states = ids.join(self.current(ids), "id", "left").join(
            active_ids.withColumn("is_woken", F.lit(True)), "id", "left"
        )
        states = states.fillna({"n_ratings": 0, "is_woken": False})
        return states.withColumns(
            {"has_moved": F.lit(False), "is_changed": F.lit(False)}
        )

    def current(self, ids: DataFrame) -> DataFrame:
        """Return ``id`` and the latest ``n_ratings`` and ``factors`` for the ``ids`` that have a vector."""
        layers = [_as_layer(self._vectors_of(self.kind, ids), -1)]
        if self._layers:
            layers.append(
                functools.reduce(DataFrame.union, self._layers).join(
                    ids, "id", "left_semi"
                )
            )
        return _merge_layers(layers)

    def beside(self, ratings: DataFrame) -> DataFrame:
        """Join materialized ``ratings`` with this side's ``factors``, dropping ratings without a matching vector.

        Large inputs are repartitioned by the other side's id. If they stayed spread across tasks, nearly every rating
        would produce its own partial sum of normal equations, which is several times the size of a vector.
        """
        vectors = self.current(self.kind.ids_in(ratings)).select(
            F.col("id").alias(self.kind.column), "factors"
        )
        joined = lookup(ratings, vectors, self.kind.column)
        if fits_broadcast(ratings):
            return joined
        hot_keys = HotKeys.of(ratings, self.kind.other.column)
        return hot_keys.salted(joined).repartition(*hot_keys.columns).drop(SALT_COLUMN)

    def changes(self) -> DataFrame:
        """Return the rows to upsert into the model's factors."""
        return _merge_layers(self._layers).select(self.kind.label, "*")

    def add_layer(self, vectors: DataFrame) -> None:
        """Upsert materialized ``vectors`` by adding them as the top layer."""
        self._layers.append(_as_layer(vectors, len(self._layers)))

    def _started(self, ids: DataFrame, other_side: _LayeredFactors) -> DataFrame:
        # Reinitialize zero vectors: they would stay zero and keep their neighbors at zero, regardless of new ratings.
        is_nonzero = F.exists("factors", lambda factor: F.abs(factor) > 1e-3)
        ids = materialize(
            ids.join(self.current(ids).filter(is_nonzero), "id", "left_anti"),
            "newcomers",
        )
        folded_in = solve_side(
            other_side.beside(self._ratings(ids)), self.kind, self.settings
        ).select("id", "factors")
        factors = F.when(is_nonzero, F.col("factors")).otherwise(
            initial_factors(self.settings)
        )
        return ids.join(folded_in, "id", "left").withColumns(
            {"factors": factors, "n_ratings": F.lit(0).cast("long")}
        )

    def _ratings(self, ids: DataFrame) -> DataFrame:
        return materialize(
            self._ratings_of(ids.toDF(self.kind.column)), "active-ratings"
        )


def _has_converged(solved: DataFrame) -> bool:
    gain, objective = solved.agg(
        F.expr("sum(gain) FILTER (WHERE moves)"), F.sum("objective")
    ).first()
    return gain is None or gain <= CONVERGENCE_THRESHOLD * objective


def _as_layer(vectors: DataFrame, number: int) -> DataFrame:
    return vectors.select("id", "n_ratings", "factors", F.lit(number).alias("layer"))


def _merge_layers(layers: list[DataFrame]) -> DataFrame:
    latest = F.max_by(F.struct("n_ratings", "factors"), "layer").alias("newest")
    return (
        functools.reduce(DataFrame.union, layers)
        .groupBy("id")
        .agg(latest)
        .select("id", "newest.*")
    )

"""Matrix factorisation model that scores a user-item pair by the dot product of their latent factor vectors."""

from __future__ import annotations

import dataclasses
import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.functions.numeric import dot
from tastegraph.operators.kinds import Kind
from tastegraph.operators.least_squares import FactorSettings, solve_side
from tastegraph.operators.recommender import (
    Recommender,
    read_metadata,
    require_new_folder,
    write_metadata,
)
from tastegraph.plans.dense.search import VectorIndex
from tastegraph.plans.parallel import run_concurrently
from tastegraph.plans.ranking import top_per_group
from tastegraph.plans.scratch import materialize, scratch_scope, ensure_materialized
from tastegraph.plans.skew import lookup
from tastegraph.sources.filesystem import HadoopPath
from tastegraph.sources.keyed import KeyedRows, RangePartitionedTable, open_keyed

FAMILY = "factors"
SIDE_SCHEMA = "id long, n_ratings long, factors array<double>"
FACTORS_SCHEMA = f"kind string, {SIDE_SCHEMA}"
# Approximate search estimates a cell's best score at this fraction of the way from its mean to its upper bound.
APPROXIMATE_SEARCH_FACTOR = 0.6


class FactorModel(Recommender):
    """Recommender backed by materialized user and item factors.

    ``factors`` is either a DataFrame of ``kind``, ``id``, ``n_ratings`` and ``factors``, or one table per kind keyed
    by id. ``ratings`` holds the deduplicated training ratings, which are required only for ``exclude_seen`` and are
    not saved with the model.
    """

    def __init__(
        self,
        factors: DataFrame | dict[Kind, KeyedRows],
        settings: FactorSettings,
        ratings: DataFrame | None = None,
    ) -> None:
        if isinstance(factors, DataFrame):
            factors = {
                kind: KeyedRows(
                    factors.filter(F.col("kind") == kind.value).drop("kind"), "id"
                )
                for kind in Kind
            }
        super().__init__(factors[Kind.USER].spark)
        self.settings = settings
        self.ratings = ratings
        self._sides = factors
        # Index cache, keyed by kind and whether the vectors are L2-normalised.
        self._indexes: dict[tuple[Kind, bool], VectorIndex] = {}
        self._saved_indexes: str | None = None

    @classmethod
    def from_sides(
        cls,
        factors_by_kind: dict[Kind, DataFrame],
        settings: FactorSettings,
        ratings: DataFrame,
    ) -> FactorModel:
        """Build a model by materializing the union of each kind's ``id``, ``n_ratings`` and ``factors``."""
        factors = F.col("factors").cast("array<double>")
        items, users = (
            factors_by_kind[kind].select(kind.label, "id", "n_ratings", factors)
            for kind in Kind
        )
        return cls(materialize(items.unionByName(users), "factors"), settings, ratings)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, ratings: DataFrame | None = None
    ) -> FactorModel:
        """Load a model without running a Spark job. Later calls read only the files for the ids and cells they need."""
        metadata = read_metadata(spark, path, FAMILY)
        factors_by_kind = {
            kind: open_keyed(spark, f"{path}/factors/kind={kind}", SIDE_SCHEMA, "id")
            for kind in Kind
        }
        model = cls(factors_by_kind, FactorSettings(**metadata["settings"]), ratings)
        model._saved_indexes = path if metadata.get("for_lists") else None
        return model

    def save(self, path: str, for_lists: bool = True) -> None:
        """Write ``factors`` partitioned by kind and id, search ``indexes`` if ``for_lists``, and ``metadata.json``."""
        require_new_folder(self.spark, path)

        def write_factors(kind: Kind) -> None:
            RangePartitionedTable.write(
                self._sides[kind].rows, f"{path}/factors/kind={kind}", "id"
            )

        def write_index(index_key: tuple[Kind, bool]) -> None:
            with scratch_scope(self.spark):
                self._index_of(*index_key).save(
                    self.spark, _index_folder(path, *index_key)
                )

        run_concurrently(self.spark, write_factors, Kind)
        if for_lists:
            run_concurrently(
                self.spark, write_index, itertools.product(Kind, [False, True])
            )
        write_metadata(
            self.spark,
            path,
            FAMILY,
            settings=dataclasses.asdict(self.settings),
            for_lists=for_lists,
        )

    @property
    def factors(self) -> DataFrame:
        """The ``kind``, ``id``, ``n_ratings`` and ``factors`` of all items and users."""
        items, users = (
            self._sides[kind].rows.select(kind.label, "id", "n_ratings", "factors")
            for kind in Kind
        )
        return items.unionByName(users)

    def vectors(self, kind: Kind, targets: DataFrame | None = None) -> DataFrame:
        """Return ``id`` and ``factors`` for ``kind``, optionally filtered to the ids in ``targets``."""
        table = self._sides[kind]
        return (
            table.rows
            if targets is None
            else table.rows_for(targets.select(kind.column))
        ).select("id", "factors")

    def score_pairs(self, requests: DataFrame) -> DataFrame:
        """Add an unclipped ``score`` column, which is null if the user or item has no vector."""
        joined = requests = ensure_materialized(requests, "requests")
        for kind in Kind:
            vectors = self._sides[kind].rows_around(requests.select(kind.column))
            vectors = vectors.selectExpr(
                f"id AS {kind.column}", f"factors AS _{kind}_factors"
            )
            joined = lookup(joined, vectors, kind.column, "left", skewed_like=requests)
        score = dot(
            F.col("_user_factors"), F.col("_item_factors"), self.settings.n_factors
        )
        return joined.select(*requests.columns, score.alias("score"))

    def recommend(
        self,
        kind: Kind,
        n: int,
        targets: DataFrame | None = None,
        exclude_seen: bool = False,
        approximate: bool = False,
    ) -> DataFrame:
        """Return the top ``n`` ids of the other kind per id. ``approximate`` prunes more, but scores stay exact."""
        kind = Kind(kind)
        queries = self.vectors(kind, targets)
        search_factor = APPROXIMATE_SEARCH_FACTOR if approximate else 1.0
        seen_pairs = self._seen_by(kind, targets) if exclude_seen else None
        top_n = self._index_of(kind.other).search(queries, n, search_factor, seen_pairs)
        return top_n.select("id", "rank", "candidate_id", "score").toDF(
            kind.column, "rank", kind.other.column, "score"
        )

    def prepare_lists(self) -> None:
        """Build the item and user search indexes, or load them if they were saved with the model."""
        for kind in Kind:
            self._index_of(kind)

    def most_similar(
        self, kind: Kind, n: int, targets: DataFrame | None = None
    ) -> DataFrame:
        """Return the ``n`` nearest neighbours per id by cosine similarity, excluding zero vectors."""
        kind = Kind(kind)
        candidates = self._index_of(kind, by_direction=True).search(
            self._directions(kind, targets), n + 1
        )
        neighbors = candidates.filter(
            F.col("id") != F.col("candidate_id")
        ).withColumnRenamed("rank", "place")
        neighbors = top_per_group(neighbors, "id", [F.asc("place")], n)
        similarity = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "score"))
        return neighbors.select(
            "id",
            "rank",
            F.col("candidate_id").alias("neighbor_id"),
            similarity.alias("similarity"),
        )

    def fold_in(self, ratings: DataFrame, kind: Kind = Kind.USER) -> DataFrame:
        """Fit vectors for new ids of ``kind`` in ``ratings``, holding the other kind's factors fixed.

        Returns ``id``, ``n_ratings``, ``factors`` and ``fit_rmse``. Ratings that reference an unknown id of the
        other kind are ignored.
        """
        kind = Kind(kind)
        existing, fixed_factors = (
            self.vectors(side).toDF(side.column, "factors")
            for side in (kind, kind.other)
        )
        new_id_ratings = lookup(
            ratings, existing.select(kind.column), kind.column, "left_anti"
        )
        solved = solve_side(
            lookup(
                new_id_ratings, fixed_factors, kind.other.column, skewed_like=ratings
            ),
            kind,
            self.settings,
        )
        return solved.selectExpr(
            "id", "n_ratings", "factors", "sqrt(squared_error / n_ratings) AS fit_rmse"
        )

    def _narrowed_to(self, ids: dict[Kind, int]) -> FactorModel:
        factors_by_kind = {
            kind: KeyedRows(self._sides[kind].rows_at([ids[kind]]), "id")
            for kind in Kind
        }
        return FactorModel(factors_by_kind, self.settings)

    def _directions(self, kind: Kind, targets: DataFrame | None = None) -> DataFrame:
        norm = F.sqrt(dot(F.col("factors"), F.col("factors"), self.settings.n_factors))
        unit_vector = F.array(
            *(F.col("factors")[i] / norm for i in range(self.settings.n_factors))
        )
        return (
            self.vectors(kind, targets)
            .filter(norm > 0)
            .select("id", unit_vector.alias("factors"))
        )

    def _index_of(self, kind: Kind, by_direction: bool = False) -> VectorIndex:
        """Get, load or build a search index. An unsaved index is rebuilt if its scratch table has been cleaned up."""
        index = self._indexes.get((kind, by_direction))
        if index is None and self._saved_indexes:
            index = VectorIndex.load(
                self.spark, _index_folder(self._saved_indexes, kind, by_direction)
            )
        elif index is None or not HadoopPath(self.spark, index.folder).exists():
            index = VectorIndex.build(
                self._directions(kind) if by_direction else self.vectors(kind),
                by_direction,
            )
        self._indexes[kind, by_direction] = index
        return index

    def _seen_by(self, kind: Kind, targets: DataFrame | None) -> DataFrame:
        if self.ratings is None:
            raise ValueError(
                "To exclude seen pairs, load the model together with its ratings"
            )
        seen_pairs = kind.orient(self.ratings).selectExpr("id", "via AS candidate_id")
        return (
            seen_pairs
            if targets is None
            else lookup(seen_pairs, kind.ids_in(targets), "id", "left_semi")
        )


def _index_folder(path: str, kind: Kind, by_direction: bool) -> str:
    return f"{path}/indexes/{kind}-{'directions' if by_direction else 'vectors'}"

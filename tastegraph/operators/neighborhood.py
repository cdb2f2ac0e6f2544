"""Item-based and user-based nearest-neighbour models.

The item-based model scores a pair as the similarity-weighted mean of the user's ratings of the item's k nearest
neighbours. The user-based model swaps the roles of users and items. Neighbours are selected at training time,
independently of the profile being scored, and scores are neither centred nor clipped.

A saved model range-partitions each table by id, so a lookup of a few ids reads only the matching files:

``ratings``       ratings keyed by profile id (the user, in the item-based model)
``similarities``  one neighbour list per id
``vectors``       a copy of the ratings, keyed by the other id
``neighbor_of``   exploded neighbour lists, keyed by neighbour id

The last two are inverted indexes that find all top-N candidates for a given profile or neighbour list.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastegraph.functions.numeric import BILLION
from tastegraph.operators.evidence import (
    gather_evidence,
    weigh_evidence,
    weigh_evidence_by_k,
    aggregate_evidence_in_slices,
)
from tastegraph.operators.kinds import Kind
from tastegraph.operators.recommender import (
    Recommender,
    read_metadata,
    require_new_folder,
    write_metadata,
)
from tastegraph.operators.similarity import Metric, nearest_neighbors, explode_neighbors
from tastegraph.operators.top_lists import top_lists
from tastegraph.plans.parallel import choose_fit_concurrency, run_concurrently
from tastegraph.plans.scratch import (
    materialize_and_clean_up,
    materialize,
    scratch_scope,
    ensure_materialized,
)
from tastegraph.plans.sparse.kernel import WeightedMean
from tastegraph.plans.sparse.vectors import (
    filter_to_shared_vias,
    from_entries,
    to_links,
)
from tastegraph.sources.keyed import KeyedRows, RangePartitionedTable, open_keyed

DEFAULT_K = 500
FAMILY = "neighborhood"
RATINGS_SCHEMA = "user_id long, item_id long, rating double"
LISTS_SCHEMA = "id long, neighbor_ids array<long>, weights array<int>"
ENTRIES_SCHEMA = "neighbor_id long, id long, weight int, rank int"


class NeighborhoodModel(Recommender):
    """k-NN recommender backed by deduplicated ``ratings`` and the ``neighbor_lists`` of one ``kind``."""

    def __init__(
        self,
        ratings: DataFrame | KeyedRows,
        neighbor_lists: DataFrame | KeyedRows,
        kind: Kind,
        k: int,
        metric: Metric,
    ) -> None:
        self.kind = Kind(kind)
        self.k = k
        self.metric = Metric(metric)
        self._profiles = (
            ratings
            if isinstance(ratings, KeyedRows)
            else KeyedRows(ratings, self.kind.other.column)
        )
        self._lists = (
            neighbor_lists
            if isinstance(neighbor_lists, KeyedRows)
            else KeyedRows(neighbor_lists, "id")
        )
        # Inverted indexes, set only when loading a model saved with for_lists=True.
        self._vectors: KeyedRows | None = None
        self._neighbor_of: KeyedRows | None = None
        super().__init__(self._profiles.spark)

    @classmethod
    def train(
        cls,
        ratings: DataFrame,
        kind: Kind,
        k: int = DEFAULT_K,
        metric: Metric = Metric.COSINE,
    ) -> NeighborhoodModel:
        """Train a model on materialized, deduplicated ratings."""
        neighbor_lists = materialize_and_clean_up(
            ratings.sparkSession,
            "neighbors",
            lambda: nearest_neighbors(ratings, Kind(kind), k, metric),
        )
        return cls(ratings, neighbor_lists, kind, k, metric)

    @classmethod
    def for_one_use(
        cls,
        ratings: DataFrame,
        requests: DataFrame,
        kind: Kind,
        k: int = DEFAULT_K,
        metric: Metric = Metric.COSINE,
    ) -> NeighborhoodModel:
        """Build a single-use model whose neighbour lists cover only ``requests`` and are not materialized."""
        return cls(
            ratings,
            nearest_neighbors(ratings, Kind(kind), k, metric, targets=requests),
            kind,
            k,
            metric,
        )

    @classmethod
    def train_into(
        cls,
        path: str,
        ratings: DataFrame,
        kind: Kind,
        k: int = DEFAULT_K,
        metric: Metric = Metric.COSINE,
        for_lists: bool = True,
    ) -> NeighborhoodModel:
        """Train on deduplicated ratings, save to ``path``, clean up scratch tables and return the reloaded model."""
        require_new_folder(ratings.sparkSession, path)
        with scratch_scope(ratings.sparkSession):
            cls.train(ensure_materialized(ratings, "ratings"), kind, k, metric).save(
                path, for_lists
            )
        return cls.load(ratings.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NeighborhoodModel:
        """Load a model without running a Spark job. The kind is read from the saved metadata to prevent a mismatch."""
        metadata = read_metadata(spark, path, FAMILY)
        kind = Kind(metadata["kind"])
        ratings = open_keyed(
            spark, f"{path}/ratings", RATINGS_SCHEMA, kind.other.column
        )
        neighbor_lists = open_keyed(spark, f"{path}/similarities", LISTS_SCHEMA, "id")
        model = cls(ratings, neighbor_lists, kind, metadata["k"], metadata["metric"])
        if metadata.get("for_lists"):
            model._vectors = open_keyed(
                spark, f"{path}/vectors", RATINGS_SCHEMA, kind.column
            )
            model._neighbor_of = open_keyed(
                spark, f"{path}/neighbor_of", ENTRIES_SCHEMA, "neighbor_id"
            )
        return model

    def save(self, path: str, for_lists: bool = True) -> None:
        """Write the model's tables to a new directory, followed by ``metadata.json``."""
        require_new_folder(self.spark, path)
        id_col = self.kind.column
        other_id_col = self.kind.other.column
        ratings = self.ratings.to(StructType.fromDDL(RATINGS_SCHEMA))
        tables = [
            (ratings, f"{path}/ratings", other_id_col, id_col),
            (self.neighbor_lists, f"{path}/similarities", "id"),
        ]
        if for_lists:
            entries = _explode_neighbor_lists(self.neighbor_lists)
            tables += [
                (ratings, f"{path}/vectors", id_col, other_id_col),
                (entries, f"{path}/neighbor_of", "neighbor_id", "id"),
            ]
        # Sort the largest table first, before the other tables take up disk space.
        run_concurrently(
            self.spark,
            lambda table: RangePartitionedTable.write(*table),
            reversed(tables),
            choose_fit_concurrency(ratings),
        )
        write_metadata(
            self.spark,
            path,
            FAMILY,
            kind=self.kind,
            k=self.k,
            metric=self.metric,
            for_lists=for_lists,
        )

    @property
    def ratings(self) -> DataFrame:
        """The ratings used for scoring."""
        return self._profiles.rows

    @property
    def neighbor_lists(self) -> DataFrame:
        """One row of ``neighbor_ids`` and ``weights`` per ``id``."""
        return self._lists.rows

    def ratings_of(self, kind: Kind, targets: DataFrame) -> DataFrame:
        """Return the ratings for the ids of ``kind`` in ``targets``."""
        kind = Kind(kind)
        table = (
            (self._vectors or KeyedRows(self.ratings, kind.column))
            if kind == self.kind
            else self._profiles
        )
        return table.rows_for(targets.select(kind.column))

    def neighbor_of(self, targets: DataFrame) -> DataFrame:
        """Return ``id``, ``rank``, ``neighbor_id`` and ``similarity`` for entries whose neighbour is in ``targets``."""
        table = self._neighbor_of or KeyedRows(
            _explode_neighbor_lists(self.neighbor_lists), "neighbor_id"
        )
        entries = table.rows_for(targets.select(self.kind.column))
        return entries.select(
            "id", "rank", "neighbor_id", (F.col("weight") / BILLION).alias("similarity")
        )

    def score_pairs(self, requests: DataFrame) -> DataFrame:
        """Add ``score``, ``support`` (the number of contributing neighbours) and ``outcome`` to distinct requests.

        If the user or item is missing from the model, the outcome is "no_profile" or "no_neighbors" and the
        score is null. If no neighbour has a rating, the outcome is "no_evidence" and the score is 0.
        """
        agg_func = functools.partial(weigh_evidence, keys=requests.columns)
        return aggregate_evidence_in_slices(
            requests, self._profiles, self._lists, self.kind, agg_func
        )

    def score_pairs_by_k(self, requests: DataFrame, ks: Sequence[int]) -> DataFrame:
        """Like :meth:`score_pairs`, but score once per ``k`` in ``ks`` using only the top ``k`` neighbours."""
        if not ks or min(ks) < 1 or max(ks) > self.k:
            raise ValueError(
                f"Every k must lie between 1 and the model's {self.k}, unlike {ks}"
            )
        agg_func = functools.partial(
            weigh_evidence_by_k, keys=requests.columns, ks=sorted(set(ks))
        )
        return aggregate_evidence_in_slices(
            requests, self._profiles, self._lists, self.kind, agg_func
        )

    def explain(self, requests: DataFrame) -> DataFrame:
        """Return ``similarity``, ``rating`` and score ``contribution`` per distinct request and rated neighbour."""
        total_weight = F.sum("weight").over(Window.partitionBy(*requests.columns))
        contribution = (
            F.coalesce(
                F.try_divide(F.col("weight") * F.col("given"), total_weight), F.lit(0.0)
            )
            + 0.0
        )
        return (
            self.evidence(requests)
            .filter(F.col("given").isNotNull())
            .select(
                *requests.columns,
                "neighbor_id",
                (F.col("weight") / BILLION).alias("similarity"),
                F.col("given").alias("rating"),
                contribution.alias("contribution"),
            )
        )

    def evidence(self, requests: DataFrame) -> DataFrame:
        """Return the rated neighbours used to score each request; see :func:`gather_evidence`."""
        return gather_evidence(requests, self._profiles, self._lists, self.kind)

    def recommend(
        self,
        kind: Kind,
        n: int,
        targets: DataFrame | None = None,
        exclude_seen: bool = False,
    ) -> DataFrame:
        """Return exact top-``n`` recommendations, rounding scores to nine decimals and breaking ties by lowest id.

        Ids of the model's kind are eligible if they have a neighbour, and ids of the other kind if they have a
        rating. A candidate without evidence scores 0 and may still be returned. If ``targets`` is given, the
        matrix product is restricted to entries that overlap the target vectors.
        """
        kind = Kind(kind)
        is_model_kind = kind == self.kind
        query_table, candidate_table = (
            (self._lists, self._profiles)
            if is_model_kind
            else (self._profiles, self._lists)
        )
        if targets is None:
            queries = self._as_vectors(kind, query_table.rows, exclude_seen)
            candidates = self._as_vectors(
                kind.other, candidate_table.rows, exclude_seen
            )
        else:
            target_rows = query_table.rows_for(
                materialize(kind.ids_in(targets), "targets")
            )
            queries = materialize(
                self._as_vectors(kind, target_rows, exclude_seen), "rows"
            )
            candidates = self._met_by(queries, kind.other, exclude_seen)
        top_n = top_lists(
            queries,
            candidates,
            candidate_table,
            WeightedMean(weights="row" if is_model_kind else "col"),
            n,
        )
        return top_n.withColumnsRenamed(
            {"id": kind.column, "candidate_id": kind.other.column}
        )

    def similar(
        self,
        n: int | None = None,
        targets: DataFrame | None = None,
        least_similar_first: bool = False,
    ) -> DataFrame:
        """Return up to ``n`` stored neighbours per id, as ``id``, ``rank``, ``neighbor_id`` and ``similarity``."""
        neighbor_lists = (
            self.neighbor_lists
            if targets is None
            else self._lists.rows_for(targets.select(self.kind.column))
        )
        return explode_neighbors(neighbor_lists, n, least_similar_first)

    def most_similar(
        self, kind: Kind, n: int, targets: DataFrame | None = None
    ) -> DataFrame:
        """Return the top ``n`` stored neighbours per id. ``kind`` must match the model's kind."""
        if Kind(kind) != self.kind:
            raise ValueError(f"A model of kind '{self.kind}' knows no similar {kind}s")
        return self.similar(n, targets)

    def _narrowed_to(self, ids: dict[Kind, int]) -> NeighborhoodModel:
        profile = self._profiles.rows_at([ids[self.kind.other]])
        neighbors = self._lists.rows_at([ids[self.kind]])
        return NeighborhoodModel(profile, neighbors, self.kind, self.k, self.metric)

    def _as_vectors(self, kind: Kind, df: DataFrame, exclude_seen: bool) -> DataFrame:
        """Build sparse vectors from neighbour lists if ``kind`` is the model's kind, or from ratings otherwise."""
        if kind != self.kind:
            return from_entries(kind.orient(df), "rating")
        vectors = df.toDF("id", "vias", "values")
        if not exclude_seen:
            return vectors
        # Add each id as its own neighbour with a NaN weight, which masks the scores of exactly the pairs already rated.
        return vectors.withColumns(
            {
                "vias": F.concat("vias", F.array("id")),
                "values": F.concat("values", F.array(F.lit(math.nan))),
            }
        )

    def _met_by(self, queries: DataFrame, kind: Kind, exclude_seen: bool) -> DataFrame:
        """Return vectors of ``kind`` filtered to entries that overlap ``queries``, using saved indexes if available."""
        if self._neighbor_of is None:
            source_df = self.neighbor_lists if kind == self.kind else self.ratings
            return filter_to_shared_vias(
                queries, self._as_vectors(kind, source_df, exclude_seen)
            )
        via_ids = to_links(queries).select("via")
        if kind != self.kind:
            return self._as_vectors(
                kind, materialize(self._vectors.rows_for(via_ids), "met"), exclude_seen
            )
        entries = self._neighbor_of.rows_for(via_ids).select(
            "id", "neighbor_id", "weight"
        )
        if exclude_seen:
            entries = entries.union(
                self._lists.rows_for(via_ids).select("id", "id", F.lit(math.nan))
            )
        # collect_list is bounded: each id has at most k neighbours plus itself.
        matched = entries.groupBy("id").agg(
            F.collect_list(F.struct("neighbor_id", "weight")).alias("met")
        )
        return materialize(
            matched.selectExpr("id", "met.neighbor_id AS vias", "met.weight AS values"),
            "met",
        )


def neighbor_drift(
    old_model: NeighborhoodModel, new_model: NeighborhoodModel
) -> DataFrame:
    """Compare two models per id, returning the neighbour counts, their overlap and the nearest neighbour in each."""
    old_neighbors = old_model.neighbor_lists.selectExpr("id", "neighbor_ids AS old")
    new_neighbors = new_model.neighbor_lists.selectExpr("id", "neighbor_ids AS new")
    arrays_to_count = {
        "n_old": F.col("old"),
        "n_new": F.col("new"),
        "n_kept": F.array_intersect("old", "new"),
    }
    return old_neighbors.join(new_neighbors, "id", "full").select(
        "id",
        *(
            F.coalesce(F.array_size(ids), F.lit(0)).alias(name)
            for name, ids in arrays_to_count.items()
        ),
        F.get("old", 0).alias("old_nearest_id"),
        F.get("new", 0).alias("new_nearest_id"),
    )


def _explode_neighbor_lists(neighbor_lists: DataFrame) -> DataFrame:
    entries = neighbor_lists.select(
        "id",
        F.posexplode(F.arrays_zip("neighbor_ids", "weights")).alias("place", "entry"),
    )
    return entries.selectExpr(
        "entry.neighbor_ids AS neighbor_id",
        "id",
        "entry.weights AS weight",
        "place + 1 AS rank",
    )

"""Structured Streaming jobs that serve and monitor trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.errors import error_measures, error_totals
from tastegraph.operators.ratings import PAIR_KEY, is_valid_rating
from tastegraph.operators.recommender import Recommender
from tastegraph.operators.releases import ModelReleases
from tastegraph.operators.requests import CHOICES, answer_list_requests
from tastegraph.plans.parallel import union_concurrently
from tastegraph.plans.scratch import materialize, scratch_scope
from tastegraph.sources.versions import VersionedTable
from tastegraph.streaming.base import Stream, first_sightings


class ScoreRequests(Stream):
    """Appends one response per requested user-item pair, with a null score if the model cannot score it."""

    def __init__(self, model: Recommender, folder: str) -> None:
        super().__init__(model.spark, folder)
        self.model = model
        schema = "request_id long, user_id long, item_id long, score double"
        self.table = VersionedTable(self.spark, f"{folder}/answers", schema)

    def _prepare(self, source_df: DataFrame) -> DataFrame:
        return first_sightings(source_df.select("request_id", *PAIR_KEY))

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add(self.model.score_pairs(batch_df), batch_id)


class ListRequests(Stream):
    """Appends the top-``n`` recommendations, with titles, for each request with a supported ``choice``."""

    def __init__(
        self, model: Recommender, catalog: DataFrame, folder: str, n: int = 10
    ) -> None:
        super().__init__(model.spark, folder)
        self.model = model
        self.catalog = catalog
        self.n = n
        model.prepare_lists()
        schema = "request_id long, rank int, choice string, user_id long, item_id long, title string, score double"
        self.table = VersionedTable(self.spark, f"{folder}/answers", schema)

    def _prepare(self, source_df: DataFrame) -> DataFrame:
        requests_df = source_df.filter(F.col("choice").isin(*CHOICES.values()))
        return first_sightings(requests_df.select("request_id", "choice", *PAIR_KEY))

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add(
            answer_list_requests(self.model, batch_df, self.catalog, self.n), batch_id
        )


class VersionedListRequests(Stream):
    """Appends top-``n`` recommendations with titles, using the model ``version`` scheduled for each ``requested_at``.

    Each micro-batch checks for new releases, so models are swapped without a restart. Requests for an announced but
    unpublished version are buffered in a table and served by the first batch after publication, or by :meth:`catch_up`.
    """

    def __init__(
        self, releases: ModelReleases, catalog: DataFrame, folder: str, n: int = 10
    ) -> None:
        super().__init__(releases.spark, folder)
        self.releases = releases
        self.catalog = catalog
        self.n = n
        request_fields = "version int, choice string, user_id long, item_id long"
        schema = (
            f"request_id long, rank int, {request_fields}, title string, score double"
        )
        self.table = VersionedTable(self.spark, f"{folder}/answers", schema)
        self.waiting = VersionedTable(
            self.spark,
            f"{folder}/waiting",
            f"request_id long, {request_fields}, batch_id long",
        )
        # Written once per model version, using that version as the commit number.
        self.late_answers = VersionedTable(self.spark, f"{folder}/late-answers", schema)

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all available input, serve pending requests for published versions, and return :meth:`result`."""
        self.start(source_df).awaitTermination()
        with scratch_scope(self.spark):
            self._answer_waiting(self.releases.n_published())
        return self.result()

    def result(self) -> DataFrame:
        """Return all recommendations written so far, including deferred responses."""
        return self.table.read().unionByName(self.late_answers.read())

    def _prepare(self, source_df: DataFrame) -> DataFrame:
        requests_df = source_df.filter(F.col("choice").isin(*CHOICES.values()))
        return first_sightings(
            requests_df.select("request_id", "choice", *PAIR_KEY, "requested_at")
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        n_published = self.releases.n_published()
        batch_df = batch_df.withColumns(
            {
                "version": self.releases.due_at(F.col("requested_at")),
                "batch_id": F.lit(batch_id),
            }
        )
        # Commit pending requests first and only once, so a batch replayed after a release doesn't serve them twice.
        self.waiting.add(batch_df.filter(F.col("version") > n_published), batch_id)
        if not self.table.has_reached(batch_id):
            pending_df = self.waiting.read().filter(F.col("batch_id") == batch_id)
            ready_df = batch_df.join(pending_df, "request_id", "left_anti")
            self.table.add(
                self._answers(
                    ready_df.withColumn(
                        "version", F.least("version", F.lit(n_published))
                    )
                ),
                batch_id,
            )
        self._answer_waiting(n_published)

    def _answer_waiting(self, n_published: int) -> None:
        last_served_version = (
            latest.number if (latest := self.late_answers.latest()) else 0
        )
        if n_published > last_served_version:
            ready_df = self.waiting.read().filter(
                F.col("version").between(last_served_version + 1, n_published)
            )
            self.late_answers.add(self._answers(ready_df), n_published)

    def _answers(self, requests_df: DataFrame) -> DataFrame:
        requests_df = materialize(requests_df, "requests")

        def recommend_for_version(version: int) -> DataFrame:
            version_requests_df = requests_df.filter(F.col("version") == version)
            responses_df = answer_list_requests(
                self.releases.model(version), version_requests_df, self.catalog, self.n
            )
            return responses_df.withColumn("version", F.lit(version))

        versions = [
            version for (version,) in requests_df.select("version").distinct().collect()
        ]
        return (
            union_concurrently(self.spark, recommend_for_version, versions)
            if versions
            else self.table.read().limit(0)
        )


class ModelErrorMonitor(Stream):
    """Tracks model error and coverage by ``received_at`` date over all valid rows, including duplicates."""

    def __init__(self, model: Recommender, folder: str) -> None:
        super().__init__(model.spark, folder)
        self.model = model
        schema = "received_on date, n_total long, n_scored long, squared_error double"
        self.table = VersionedTable(
            self.spark, f"{folder}/totals", schema, merge=_sum_daily_totals
        )

    def result(self) -> DataFrame:
        """Return counts and error metrics for each ``received_on`` date."""
        return self.table.read().select("received_on", *error_measures())

    def _prepare(self, source_df: DataFrame) -> DataFrame:
        return source_df.filter(is_valid_rating()).select(
            F.col("received_at").cast("date").alias("received_on"), *PAIR_KEY, "rating"
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = self.model.score_pairs(batch_df.groupBy(batch_df.columns).count())
        totals = error_totals(F.col("score"), F.col("rating"), copies=F.col("count"))
        self.table.add(scored_df.groupBy("received_on").agg(*totals), batch_id)


def _sum_daily_totals(totals: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("n_total", "n_scored", "squared_error")
    )
    return totals.groupBy("received_on").agg(*sum_exprs)

"""Point-in-time scoring of historical requests, which prevents leakage from ratings received later.

Snapshotting a profile for every request would cost O(requests * ratings) per user. Instead, each request is joined
once to the user's full rating history, leaving at most k ratings to look up as of the request time. These lookups are
unioned with the rating events, ordered by time, and resolved in a single pass with a running aggregate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.operators.evidence import weigh_evidence
from tastegraph.operators.kinds import Kind
from tastegraph.operators.neighborhood import DEFAULT_K, NeighborhoodModel
from tastegraph.operators.ratings import PAIR_KEY, is_valid_rating, latest_ratings
from tastegraph.operators.similarity import Metric, nearest_neighbors
from tastegraph.plans.parallel import run_concurrently
from tastegraph.plans.ranking import with_running_aggregate
from tastegraph.plans.scratch import materialize
from tastegraph.plans.skew import lookup

REQUEST_COLUMNS = ["request_id", *PAIR_KEY]


def score_requests_as_of(
    log: DataFrame, updates: DataFrame, requests: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Score each distinct request as of its ``requested_at`` timestamp.

    Returns the request's ids, ``n_known`` (the number of items the user had rated by then), ``support`` and ``score``.

    Item neighbours are trained on ``log`` only. Each request uses all of ``log`` plus the ``updates`` received strictly
    before ``requested_at``; an update is excluded if either timestamp is null. For each user-item pair, the latest
    visible row by ``rated_at`` is used, with ties broken by the highest rating. Support and score are null if the user
    has no visible ratings or the item has no neighbours.
    """
    spark = requests.sparkSession
    requests = materialize(
        requests.select(*REQUEST_COLUMNS, F.col("requested_at").alias("at")).distinct(),
        "requests",
    )
    initial_ratings = materialize(latest_ratings(log), "ratings")
    events = materialize(
        _build_rating_events(initial_ratings, updates, requests), "arrivals"
    )
    # Wrap the timestamp in a struct so that min() treats null as the earliest value instead of ignoring it.
    first_events = events.groupBy(*PAIR_KEY).agg(
        F.min(F.struct("at"))["at"].alias("at")
    )
    first_events = materialize(first_events, "first-arrivals")

    def count_rated_items() -> DataFrame:
        new_item_counts = first_events.groupBy("user_id", "at").agg(
            F.count("*").alias("n_known")
        )
        return _aggregate_as_of(
            requests, new_item_counts, ["user_id"], F.sum, "n_known"
        ).fillna(0, "n_known")

    def compute_scores() -> DataFrame:
        neighbor_lists = nearest_neighbors(
            initial_ratings, Kind.ITEM, k, targets=requests
        )
        rated_pairs = first_events.select(*PAIR_KEY, F.lit(0.0).alias("rating"))
        queries = NeighborhoodModel(
            rated_pairs, neighbor_lists, Kind.ITEM, k, Metric.COSINE
        ).evidence(requests)
        versions = events.withColumnRenamed("item_id", "neighbor_id")
        evidence = _aggregate_as_of(
            queries, versions, ["user_id", "neighbor_id"], F.max, "version"
        )
        return weigh_evidence(
            evidence.withColumn("given", F.col("version.rating")), ["request_id"]
        )

    item_counts, scores = run_concurrently(
        spark, lambda task: task(), [count_rated_items, compute_scores]
    )
    score_cols = (
        F.when(F.col("n_known") > 0, F.col(name)).alias(name)
        for name in ("support", "score")
    )
    return item_counts.join(scores, "request_id").select(
        *REQUEST_COLUMNS, "n_known", *score_cols
    )


def _build_rating_events(
    initial_ratings: DataFrame, updates: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the latest ``version`` per user-item pair and arrival time ``at``, for the users in ``requests``.

    ``at`` is null for rows from ``initial_ratings``.
    """
    valid_updates = updates.filter(
        is_valid_rating() & F.isnotnull("received_at")
    ).select(*initial_ratings.columns, "received_at")
    events = initial_ratings.unionByName(valid_updates, allowMissingColumns=True)
    events = lookup(
        events, requests.select("user_id").distinct(), "user_id", "left_semi"
    )
    version = F.max(F.struct("rated_at", "rating")).alias("version")
    return events.groupBy(*PAIR_KEY, F.col("received_at").alias("at")).agg(version)


def _aggregate_as_of(
    queries: DataFrame,
    events: DataFrame,
    keys: list[str],
    agg_func: Callable[[str], Column],
    value_col: str,
) -> DataFrame:
    """For each query, aggregate ``value_col`` over events with the same key and an earlier or null timestamp."""
    events = events.withColumn("turn", F.when(F.isnull("at"), -1).otherwise(1))
    timeline = queries.withColumn("turn", F.lit(0)).unionByName(
        events, allowMissingColumns=True
    )
    return with_running_aggregate(
        timeline, keys, ["at", "turn", "request_id"], agg_func, value_col
    ).filter("turn = 0")

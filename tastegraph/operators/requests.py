"""Process score and recommendation list requests. Retries are exact duplicate rows and are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.operators.catalog import with_titles
from tastegraph.operators.kinds import Kind
from tastegraph.operators.recommender import Recommender
from tastegraph.plans.parallel import union_concurrently
from tastegraph.plans.scratch import materialize
from tastegraph.plans.skew import lookup

# The exact ``choice`` values that select recommendations for a request's user or for its item.
CHOICES = {Kind.USER: "1", Kind.ITEM: "2"}


def distinct_score_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct ``request_id``, ``user_id`` and ``item_id`` rows."""
    return requests.select("request_id", "user_id", "item_id").distinct()


def filter_list_requests(requests: DataFrame, kind: Kind) -> DataFrame:
    """Return the distinct list requests for ``kind``, with ``request_id``, ``choice`` and the id column."""
    return (
        requests.filter(F.col("choice") == CHOICES[kind])
        .select("request_id", "choice", kind.column)
        .distinct()
    )


def answer_list_requests_for_kind(
    model: Recommender, requests: DataFrame, kind: Kind, n: int
) -> DataFrame:
    """Serve the list requests for ``kind``. Recommendations are computed once per id, even if requested repeatedly."""
    list_requests = materialize(filter_list_requests(requests, kind), "asked")
    return lookup(
        list_requests, model.recommend(kind, n, targets=list_requests), kind.column
    )


def answer_list_requests(
    model: Recommender, requests: DataFrame, catalog: DataFrame | None, n: int = 10
) -> DataFrame:
    """Serve user and item lists, with titles from ``catalog`` if given. Invalid choices and unknown ids are dropped."""
    responses = union_concurrently(
        requests.sparkSession,
        lambda kind: answer_list_requests_for_kind(model, requests, kind, n),
        Kind,
    )
    with_null_titles = responses.withColumn("title", F.lit(None).cast("string"))
    enriched = with_null_titles if catalog is None else with_titles(responses, catalog)
    return enriched.select(
        "request_id", "rank", "choice", "user_id", "item_id", "title", "score"
    )

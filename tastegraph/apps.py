"""End-to-end recommendation and evaluation applications that read raw text files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tastegraph.operators.evaluation import DEFAULT_KS, sweep_k
from tastegraph.operators.factor_model import FactorModel
from tastegraph.operators.factorization import train_factors
from tastegraph.operators.least_squares import DEFAULT_SETTINGS, FactorSettings
from tastegraph.operators.ratings import prepare_ratings
from tastegraph.operators.requests import answer_list_requests
from tastegraph.operators.splitting import SPLIT_NAMES, Splits
from tastegraph.operators.statistics import summarize_log
from tastegraph.plans.scratch import ensure_materialized
from tastegraph.sources.text import (
    LENIENT_OPTIONS,
    TextOptions,
    read_catalog_files,
    read_rating_files,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Recommendations:
    """The input ``counts``, the trained ``model``, and the recommendations for each request (``answers``)."""

    counts: dict[str, int]
    model: FactorModel
    answers: DataFrame


@dataclass(frozen=True)
class Evaluation:
    """The input ``counts``, the ``split_sizes``, and the validation ``errors`` per model kind and k."""

    counts: dict[str, int]
    split_sizes: dict[str, int]
    errors: DataFrame


def recommend_from_text(
    spark: SparkSession,
    ratings_path: str,
    catalog_path: str,
    requests: DataFrame,
    n: int = 10,
    settings: FactorSettings = DEFAULT_SETTINGS,
    options: TextOptions = LENIENT_OPTIONS,
) -> Recommendations:
    """Train a factor model on rating text files, and return top-``n`` recommendations with titles per request."""
    catalog = read_catalog_files(spark, catalog_path, options)
    raw_ratings, counts = _load_ratings(spark, ratings_path, options)
    model = train_factors(prepare_ratings(raw_ratings), settings)
    return Recommendations(
        counts, model, answer_list_requests(model, requests, catalog, n)
    )


def evaluate_from_text(
    spark: SparkSession,
    ratings_path: str,
    ks: Sequence[int] = DEFAULT_KS,
    options: TextOptions = LENIENT_OPTIONS,
) -> Evaluation:
    """Load and split the ratings, and evaluate both neighbourhood models at each k. The test split is not used."""
    raw_ratings, counts = _load_ratings(spark, ratings_path, options)
    splits = Splits.of(raw_ratings)
    split_sizes = dict.fromkeys(SPLIT_NAMES, 0) | dict(
        splits.ratings.groupBy("split").count().collect()
    )
    logger.info(
        "Split into %(train)d train, %(validation)d validation and %(test)d test pairs",
        split_sizes,
    )
    return Evaluation(counts, split_sizes, sweep_k(splits.train, splits.validation, ks))


def _load_ratings(
    spark: SparkSession, path: str, options: TextOptions
) -> tuple[DataFrame, dict[str, int]]:
    raw_ratings = ensure_materialized(
        read_rating_files(spark, path, options), "rating-log"
    )
    counts = (
        summarize_log(raw_ratings)
        .select("n_ratings", "n_users", "n_items")
        .first()
        .asDict()
    )
    logger.info(
        "Read %(n_ratings)d ratings by %(n_users)d users of %(n_items)d items", counts
    )
    return raw_ratings, counts

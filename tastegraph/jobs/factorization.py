"""Jobs that train, serve and evaluate the ALS factor model (5 factors, 20 iterations, regularisation 0.1)."""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.operators.blending import Blend
from tastegraph.operators.catalog import with_titles
from tastegraph.operators.evaluation import (
    error_on_common_pairs,
    list_quality,
    lists_with_hits,
)
from tastegraph.operators.factor_model import FactorModel
from tastegraph.operators.factorization import grid_search, train_factors
from tastegraph.operators.kinds import Kind
from tastegraph.operators.least_squares import DEFAULT_SETTINGS, FactorSettings
from tastegraph.operators.neighborhood import NeighborhoodModel
from tastegraph.operators.ratings import prepare_ratings, deduplicate_ratings
from tastegraph.operators.recommender import Recommender
from tastegraph.operators.refresh import factor_changes
from tastegraph.operators.reports import answer_from_saved_model
from tastegraph.operators.requests import distinct_score_requests
from tastegraph.operators.splitting import Splits
from tastegraph.operators.stepwise import ResumableRun
from tastegraph.plans.parallel import choose_fit_concurrency, run_concurrently
from tastegraph.plans.scratch import (
    materialize_and_clean_up,
    scratch_folder,
    scratch_scope,
)
from tastegraph.sources.tables import read_table

LIST_LENGTH = 10
GRID_FACTORS = (5, 10)
GRID_PENALTIES = (0.01, 0.1, 1.0)


def als_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorise the full rating matrix, and return the user and item factor vectors."""
    return _model(spark, data_dir).factors


def als_convergence(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report the objective and error per training iteration, checkpointing each so that a rerun can resume."""
    ratings = prepare_ratings(read_table(spark, data_dir, "ratings"))
    return (
        ResumableRun(ratings, folder or scratch_folder(spark, "iterations"))
        .finish()
        .history()
    )


def als_recommend_items(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``n`` items for each user, with item titles."""
    recommendations = with_titles(
        _model(spark, data_dir).recommend_items(n),
        read_table(spark, data_dir, "movies"),
    )
    return recommendations.select("user_id", "rank", "item_id", "title", "score")


def als_recommend_users(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``n`` users for each item, with item titles."""
    recommendations = with_titles(
        _model(spark, data_dir).recommend_users(n),
        read_table(spark, data_dir, "movies"),
    )
    return recommendations.select("item_id", "rank", "title", "user_id", "score")


def als_recommend_unseen(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``n`` items for each user, excluding items they have already rated."""
    return materialize_and_clean_up(
        spark,
        "unseen-lists",
        lambda: _model(spark, data_dir).recommend_items(n, exclude_seen=True),
    )


def approx_als_recommend_items(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Return the approximate top ``n`` items for each user, searching only a candidate subset of the catalogue."""
    return _train_without_ratings(spark, data_dir).recommend(
        Kind.USER, n, approximate=True
    )


def als_similar_items(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Find each item's nearest neighbours by cosine similarity of factor vectors, which needs no common raters."""
    return (
        _train_without_ratings(spark, data_dir)
        .most_similar(Kind.ITEM, n)
        .withColumnRenamed("id", "item_id")
    )


def als_load_predict(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save and reload the model, then score the requests, dropping those with an unknown user or item."""
    folder = folder or scratch_folder(spark, "factor-model")
    _model(spark, data_dir).save(folder, for_lists=False)
    requests = distinct_score_requests(read_table(spark, data_dir, "score_requests"))
    return FactorModel.load(spark, folder).score_pairs(requests).dropna()


def als_load_recommend(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save and reload the model, then serve the recommendation requests with titles and similar items."""
    folder = folder or scratch_folder(spark, "factor-model")
    with scratch_scope(spark):
        _model(spark, data_dir).save(folder)
    return answer_from_saved_model(
        folder,
        *(read_table(spark, data_dir, name) for name in ("list_requests", "movies")),
    )


def als_fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in the new users from the latest batch, computing their factor vectors without retraining."""
    batch = deduplicate_ratings(read_table(spark, data_dir, "new_ratings"))
    return (
        _train_without_ratings(spark, data_dir)
        .fold_in(batch)
        .withColumnRenamed("id", "user_id")
    )


def als_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the model with the latest batch, and return only the changed factor vectors."""
    ratings, batch = (
        read_table(spark, data_dir, name) for name in ("ratings", "new_ratings")
    )
    return factor_changes(
        _model(spark, data_dir),
        prepare_ratings(ratings.union(batch)),
        deduplicate_ratings(batch),
    )


def als_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the train split, and return the predictions with the actual test ratings."""
    splits = Splits.of(read_table(spark, data_dir, "ratings"))
    return (
        train_factors(splits.train)
        .score_pairs(splits.test)
        .withColumnRenamed("rating", "actual")
        .dropna()
    )


def als_ranking_metrics(
    spark: SparkSession, data_dir: str, n: int = 15, liked_from: float = 4.0
) -> DataFrame:
    """Return each user's top ``n`` unseen items and test hits, with the overall ranking metrics as extra columns."""

    def compute_hits() -> DataFrame:
        splits = Splits.of(read_table(spark, data_dir, "ratings"))
        return lists_with_hits(
            train_factors(splits.train), splits.train, splits.test, n, liked_from
        )

    hits = materialize_and_clean_up(spark, "hits", compute_hits)
    metrics = list_quality(hits, n)
    metrics_row = metrics.first()
    return hits.withColumns(
        {name: F.lit(metrics_row[name]).cast(dtype) for name, dtype in metrics.dtypes}
    )


def als_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search two ranks and three regularisation values, and flag the setting with the lowest validation error."""
    grid = [
        FactorSettings(*params)
        for params in itertools.product(GRID_FACTORS, GRID_PENALTIES)
    ]
    return grid_search(Splits.of(read_table(spark, data_dir, "ratings")), grid)


def als_vs_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the factor model with both neighbourhood models, on the test pairs that all three can score."""
    splits = Splits.of(read_table(spark, data_dir, "ratings"))
    return error_on_common_pairs(_train_all_models(splits.train), splits.test)


def blend_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the held-out pairs with a blend of all three models, using weights fitted on the validation split."""
    return _fit_blend(spark, data_dir).predictions()


def blend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the blend weights, and the test error of the blend and of each individual model."""
    return _fit_blend(spark, data_dir).report()


def _fit_blend(spark: SparkSession, data_dir: str) -> Blend:
    splits = Splits.of(read_table(spark, data_dir, "ratings"))
    return Blend.fit(_build_trainers(splits.train), splits)


def _build_trainers(train: DataFrame) -> dict[str, Callable[[], Recommender]]:
    return {
        "item": lambda: NeighborhoodModel.train(train, Kind.ITEM),
        "user": lambda: NeighborhoodModel.train(train, Kind.USER),
        "als": lambda: train_factors(train),
    }


def _train_all_models(train: DataFrame) -> dict[str, Recommender]:
    trainers = _build_trainers(train)
    models = run_concurrently(
        train.sparkSession,
        lambda fit: fit(),
        trainers.values(),
        choose_fit_concurrency(train),
    )
    return dict(zip(trainers, models, strict=True))


def _model(spark: SparkSession, data_dir: str) -> FactorModel:
    return train_factors(prepare_ratings(read_table(spark, data_dir, "ratings")))


def _train_without_ratings(spark: SparkSession, data_dir: str) -> FactorModel:
    """Train the model and discard its ratings, so that only the factor vectors stay on disk while it is in use."""
    return FactorModel(
        materialize_and_clean_up(
            spark, "factors", lambda: _model(spark, data_dir).factors
        ),
        DEFAULT_SETTINGS,
    )

"""Jobs that split the ratings and evaluate the neighbourhood models and simple baselines on held-out data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegraph.operators.baselines import fit_biases, evaluate_mean_predictors
from tastegraph.operators.evaluation import (
    choose_k,
    coverage_by_k,
    cross_validate,
    error_by_user_activity,
    item_exposure,
    list_quality,
    lists_with_hits,
    neighborhood_error,
    sweep_k,
)
from tastegraph.operators.kinds import Kind, fit_both_kinds
from tastegraph.operators.neighborhood import DEFAULT_K, NeighborhoodModel
from tastegraph.operators.ratings import PAIR_KEY, prepare_ratings, deduplicate_ratings
from tastegraph.operators.similarity import Metric
from tastegraph.operators.splitting import TRAIN, Splits, with_split
from tastegraph.plans.scratch import materialize
from tastegraph.sources.tables import read_table


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pair to train, validation or test (80/10/10) by hashing its ids."""
    return with_split(deduplicate_ratings(read_table(spark, data_dir, "ratings")))


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's size and its number of cold-start pairs, whose user or item is missing from train."""
    return _load_splits(spark, data_dir).counts()


def request_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out pairs without their ratings, as unlabelled scoring requests for model evaluation."""
    ratings = split_ratings(spark, data_dir)
    return ratings.filter(ratings["split"] != TRAIN).select("split", *PAIR_KEY)


def predictions_vs_actuals(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Return the item-based and user-based predictions with the actual validation ratings."""
    splits = _load_splits(spark, data_dir)
    train = splits.train
    validation = splits.validation
    predictions = fit_both_kinds(
        train,
        lambda kind: NeighborhoodModel.for_one_use(
            train, validation, kind, k
        ).score_pairs(validation),
    )
    return predictions.selectExpr(
        "kind", *PAIR_KEY, "rating AS actual", "score"
    ).dropna()


def compare_models(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Compare the test error of the item-based and user-based models."""
    splits = _load_splits(spark, data_dir)
    return fit_both_kinds(
        splits.train,
        lambda kind: neighborhood_error(splits.train, splits.test, kind, k),
    )


def rmse(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Compute the item-based model's out-of-time RMSE: train on all ratings, test on the next batch's new pairs."""
    ratings = prepare_ratings(read_table(spark, data_dir, "ratings"))
    new_pairs = deduplicate_ratings(read_table(spark, data_dir, "new_ratings")).join(
        ratings, PAIR_KEY, "left_anti"
    )
    return neighborhood_error(
        ratings, materialize(new_pairs, "new-pairs"), Kind.ITEM, k
    )


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation error of both models at five neighbourhood sizes."""
    splits = _load_splits(spark, data_dir)
    return sweep_k(splits.train, splits.validation)


def select_k_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each model's neighbourhood size on the validation split, and report its error on the test split."""
    return choose_k(_load_splits(spark, data_dir))


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each k, the validation pairs that are dropped and those with and without neighbour support."""
    splits = _load_splits(spark, data_dir)
    return coverage_by_k(splits.train, splits.validation)


def knn_cross_validation(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K, n_folds: int = 5
) -> DataFrame:
    """Cross-validate the item-based model to show how its error varies across folds."""
    return cross_validate(read_table(spark, data_dir, "ratings"), Kind.ITEM, k, n_folds)


def rmse_by_user_activity(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Break down the user-based model's test error by the user's number of training ratings."""
    splits = _load_splits(spark, data_dir)
    model = NeighborhoodModel.for_one_use(splits.train, splits.test, Kind.USER, k)
    return error_by_user_activity(model, splits.train, splits.test)


def pearson_knn_rmse(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Compute the test error of an item-based model that uses Pearson correlation as its similarity metric."""
    splits = _load_splits(spark, data_dir)
    return neighborhood_error(splits.train, splits.test, Kind.ITEM, k, Metric.PEARSON)


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test error of the global-mean, user-mean and item-mean baselines."""
    splits = _load_splits(spark, data_dir)
    return evaluate_mean_predictors(splits.train, splits.test)


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and item biases to separate users' rating tendencies from item quality."""
    return fit_biases(prepare_ratings(read_table(spark, data_dir, "ratings")))


def ranking_metrics(
    spark: SparkSession, data_dir: str, n: int = 15, liked_from: float = 4.0
) -> DataFrame:
    """Compute test precision, recall and hit rate for the item-based top-``n`` recommendations of unseen items."""
    splits = _load_splits(spark, data_dir)
    model = NeighborhoodModel.train(splits.train, Kind.ITEM)
    return list_quality(
        lists_with_hits(model, splits.train, splits.test, n, liked_from), n
    )


def recommendation_exposure(
    spark: SparkSession, data_dir: str, n: int = 15
) -> DataFrame:
    """Compare each item's popularity with its exposure in user-based recommendations, including zero exposure."""
    ratings = prepare_ratings(read_table(spark, data_dir, "ratings"))
    return item_exposure(
        ratings, NeighborhoodModel.train(ratings, Kind.USER).recommend_items(n)
    )


def _load_splits(spark: SparkSession, data_dir: str) -> Splits:
    return Splits.of(read_table(spark, data_dir, "ratings"))

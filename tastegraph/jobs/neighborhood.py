"""Jobs that train, save and serve the item-based and user-based k-NN models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegraph.operators.catalog import with_titles
from tastegraph.operators.history import score_requests_as_of
from tastegraph.operators.kinds import Kind, fit_both_kinds
from tastegraph.operators.neighborhood import (
    DEFAULT_K,
    NeighborhoodModel,
    neighbor_drift,
)
from tastegraph.operators.publishing import PublishedLists
from tastegraph.operators.ratings import (
    PAIR_KEY,
    prepare_ratings,
    ratings_from_purchases,
    deduplicate_ratings,
)
from tastegraph.operators.reports import (
    answer_from_saved_model,
    lists_with_fallback,
    look_up_in_saved_models,
    spot_check,
)
from tastegraph.operators.requests import distinct_score_requests
from tastegraph.plans.parallel import choose_fit_concurrency, run_concurrently
from tastegraph.plans.scratch import materialize, scratch_folder
from tastegraph.sources.tables import read_table
from tastegraph.sources.versions import VersionedFolder, VersionedTable, table_digest

LIST_LENGTH = 15


def item_knn_train_save(
    spark: SparkSession, data_dir: str, folder: str | None = None, k: int = DEFAULT_K
) -> DataFrame:
    """Train the item-based model, save it to a new folder, and return the neighbours from the saved model."""
    model = _train_and_save_model(spark, data_dir, Kind.ITEM, folder, k)
    return model.similar().selectExpr(
        "id AS item_id", "neighbor_id", "similarity", "rank"
    )


def user_knn_train_save(
    spark: SparkSession, data_dir: str, folder: str | None = None, k: int = DEFAULT_K
) -> DataFrame:
    """Train the user-based model, save it to a new folder, and return the neighbours from the saved model."""
    model = _train_and_save_model(spark, data_dir, Kind.USER, folder, k)
    return model.similar().selectExpr(
        "id AS user_id", "neighbor_id", "similarity", "rank"
    )


def item_knn_load_predict(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save and reload the item-based model, then score the requests, dropping any that cannot be scored."""
    return _predict_requests(
        _train_and_save_model(spark, data_dir, Kind.ITEM, folder), data_dir
    )


def user_knn_load_predict(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save and reload the user-based model, then score the requests, dropping any that cannot be scored."""
    return _predict_requests(
        _train_and_save_model(spark, data_dir, Kind.USER, folder), data_dir
    )


def item_knn_retrain(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Add an item-based model version that includes ``new_ratings``, and return the neighbour drift per item.

    Each version records a digest of its training data. Matching versions are reused instead of retrained, so the
    job is idempotent. The previous version remains the latest until the new one is committed.
    """
    model_versions = VersionedFolder(
        spark, folder or scratch_folder(spark, "item-models")
    )

    def load_or_train_model(ratings_log: DataFrame) -> NeighborhoodModel:
        digest = table_digest(ratings_log)
        if (version := model_versions.find(ratings=digest)) is None:
            version = model_versions.draft()
            NeighborhoodModel.train_into(
                version.path,
                deduplicate_ratings(ratings_log),
                Kind.ITEM,
                for_lists=False,
            )
            version.commit(ratings=digest)
        return NeighborhoodModel.load(spark, version.path)

    ratings_log = read_table(spark, data_dir, "ratings")
    old_model = load_or_train_model(ratings_log)
    new_model = load_or_train_model(
        ratings_log.unionByName(read_table(spark, data_dir, "new_ratings"))
    )
    return neighbor_drift(old_model, new_model).withColumnRenamed("id", "item_id")


def knn_load_recommend(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save and reload both models, then return recommendations and the most similar ids for each list request."""
    folder = folder or scratch_folder(spark, "models")
    ratings = prepare_ratings(read_table(spark, data_dir, "ratings"))
    requests = read_table(spark, data_dir, "list_requests")

    def train_and_recommend(kind: Kind) -> DataFrame:
        NeighborhoodModel.train_into(f"{folder}/{kind}", ratings, kind)
        return answer_from_saved_model(f"{folder}/{kind}", requests, n=LIST_LENGTH)

    return fit_both_kinds(ratings, train_and_recommend)


def saved_model_lookup(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save both models, then query them for each requested id's ratings, neighbours and reverse neighbours."""
    folder = folder or scratch_folder(spark, "models")
    paths = {kind: f"{folder}/{kind}" for kind in Kind}
    ratings = prepare_ratings(read_table(spark, data_dir, "ratings"))
    concurrency = choose_fit_concurrency(ratings)
    run_concurrently(
        spark,
        lambda kind: NeighborhoodModel.train_into(paths[kind], ratings, kind),
        Kind,
        concurrency,
    )
    return look_up_in_saved_models(paths, read_table(spark, data_dir, "list_requests"))


def point_in_time_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the item-based model, using only the ratings received before the request time."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("ratings", "new_ratings", "score_requests")
    )
    return score_requests_as_of(*tables)


def refresh_published_lists(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish each user's top unseen items, ingest ``new_ratings``, retrain, republish, and return the changes."""
    published_lists = PublishedLists(
        spark, folder or scratch_folder(spark, "published"), LIST_LENGTH
    )
    published_lists.take_in(read_table(spark, data_dir, "ratings"))
    return published_lists.take_in(read_table(spark, data_dir, "new_ratings"))


def item_knn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an item-based score to each scorable row of ``new_ratings``, preserving duplicates."""
    new_ratings = read_table(spark, data_dir, "new_ratings").select(*PAIR_KEY, "rating")
    return _build_scoring_model(data_dir, new_ratings, Kind.ITEM).transform(new_ratings)


def user_knn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a user-based score to each scorable row of ``new_ratings``, preserving duplicates."""
    new_ratings = read_table(spark, data_dir, "new_ratings").select(*PAIR_KEY, "rating")
    return _build_scoring_model(data_dir, new_ratings, Kind.USER).transform(new_ratings)


def item_knn_predict_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item-based score and support for each request, or the reason it cannot be scored."""
    requests = _load_score_requests(spark, data_dir)
    return _build_scoring_model(data_dir, requests, Kind.ITEM).score_pairs(requests)


def user_knn_predict_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-based score and support for each request, or the reason it cannot be scored."""
    requests = _load_score_requests(spark, data_dir)
    return _build_scoring_model(data_dir, requests, Kind.USER).score_pairs(requests)


def weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with the weighted mean of the user's ratings of similar items, for outlier detection."""
    ratings = prepare_ratings(read_table(spark, data_dir, "ratings"))
    model = NeighborhoodModel.for_one_use(ratings, ratings, Kind.ITEM)
    return model.score_pairs(ratings).filter("score IS NOT NULL").drop("outcome")


def explain_weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each requested item-based score into the contributions of the user's rated items."""
    contributions = _model(spark, data_dir, Kind.ITEM).explain(
        _load_score_requests(spark, data_dir)
    )
    enriched = with_titles(
        contributions,
        read_table(spark, data_dir, "movies"),
        "neighbor_id",
        "neighbor_title",
    )
    return enriched.select(
        "request_id",
        "neighbor_id",
        "neighbor_title",
        "similarity",
        "rating",
        "contribution",
    )


def item_knn_recommend_items(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the top ``n`` items for each user with the item-based model."""
    return _model(spark, data_dir, Kind.ITEM).recommend_items(n)


def item_knn_recommend_users(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the top ``n`` users for each item with the item-based model."""
    return _model(spark, data_dir, Kind.ITEM).recommend_users(n)


def user_knn_recommend_items(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the top ``n`` items for each user with the user-based model."""
    return _model(spark, data_dir, Kind.USER).recommend_items(n)


def user_knn_recommend_users(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the top ``n`` users for each item with the user-based model."""
    return _model(spark, data_dir, Kind.USER).recommend_users(n)


def user_knn_recommend_unseen(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the top ``n`` items that each user has not rated, using the user-based model."""
    return _model(spark, data_dir, Kind.USER).recommend_items(n, exclude_seen=True)


def recommend_unseen_titles(
    spark: SparkSession, data_dir: str, folder: str | None = None, n: int = 10
) -> DataFrame:
    """Publish each user's top ``n`` unrated items with their titles. A rerun replaces the whole table atomically."""
    schema = "user_id long, rank int, item_id long, title string, score double"
    output_table = VersionedTable(
        spark, folder or scratch_folder(spark, "unseen-titles"), schema
    )
    recommendations = _model(spark, data_dir, Kind.ITEM).recommend_items(
        n, exclude_seen=True
    )
    output_table.replace(
        with_titles(recommendations, read_table(spark, data_dir, "movies"))
    )
    return output_table.read()


def cold_start_lists(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Serve requests for items with the item-based model, falling back to the most-rated items for unknown users."""
    return lists_with_fallback(
        _model(spark, data_dir, Kind.ITEM),
        read_table(spark, data_dir, "list_requests"),
        n,
    )


def recommendation_report(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Spot-check a user-based model by reporting the requested scores and recommendations alongside known ratings."""
    requests = (
        read_table(spark, data_dir, name)
        for name in ("score_requests", "list_requests")
    )
    return spot_check(_model(spark, data_dir, Kind.USER), *requests, n)


def purchase_recommendations(
    spark: SparkSession, data_dir: str, k: int = 20, n: int = 10
) -> DataFrame:
    """Return the top ``n`` parts and their names for each customer, deriving ratings from purchase quantities."""
    ratings_log = ratings_from_purchases(
        read_table(spark, data_dir, "orders"), read_table(spark, data_dir, "lineitem")
    )
    recommendations = NeighborhoodModel.train(
        prepare_ratings(ratings_log), Kind.ITEM, k
    ).recommend_items(n)
    enriched = with_titles(
        recommendations, read_table(spark, data_dir, "part").toDF("item_id", "title")
    )
    return enriched.select("user_id", "rank", "item_id", "title", "score")


def _model(spark: SparkSession, data_dir: str, kind: Kind) -> NeighborhoodModel:
    return NeighborhoodModel.train(
        prepare_ratings(read_table(spark, data_dir, "ratings")), kind
    )


def _build_scoring_model(
    data_dir: str, requests: DataFrame, kind: Kind
) -> NeighborhoodModel:
    ratings = prepare_ratings(read_table(requests.sparkSession, data_dir, "ratings"))
    return NeighborhoodModel.for_one_use(ratings, requests, kind)


def _train_and_save_model(
    spark: SparkSession,
    data_dir: str,
    kind: Kind,
    folder: str | None,
    k: int = DEFAULT_K,
) -> NeighborhoodModel:
    folder = folder or scratch_folder(spark, f"{kind}-model")
    ratings = deduplicate_ratings(read_table(spark, data_dir, "ratings"))
    return NeighborhoodModel.train_into(folder, ratings, kind, k, for_lists=False)


def _load_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        distinct_score_requests(read_table(spark, data_dir, "score_requests")),
        "requests",
    )


def _predict_requests(model: NeighborhoodModel, data_dir: str) -> DataFrame:
    return (
        model.score_pairs(_load_score_requests(model.spark, data_dir))
        .select("request_id", *PAIR_KEY, "score")
        .dropna()
    )

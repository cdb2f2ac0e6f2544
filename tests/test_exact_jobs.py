"""Tests comparing every batch job that has an exact result with its reference SQL."""

import pytest

from tastegraph import NeighborhoodModel
from tastegraph.jobs import (
    evaluation,
    evaluation_sql,
    ingest,
    ingest_sql,
    neighborhood,
    neighborhood_sql,
    profiling,
    profiling_sql,
)
from tastegraph.sources.versions import Version, VersionedFolder
from tests.comparison import assert_matches_sql, data_dir
from tests.samples import collect_sorted_rows

SQL_BY_JOB = {
    ingest.validate_rating_files: ingest_sql.RATING_FILE_CHECKS,
    ingest.resolve_duplicate_ratings: ingest_sql.PAIR_SUMMARIES,
    ingest.ratings_upsert: ingest_sql.MERGED_RATINGS,
    ingest.catalog_upsert: ingest_sql.MERGED_CATALOG,
    profiling.dataset_stats: profiling_sql.LOG_COUNTS,
    profiling.degree_distribution: profiling_sql.DEGREE_BANDS,
    profiling.rating_matrix: profiling_sql.MATRIX_BY_USER_AND_ITEM,
    profiling.user_profiles: profiling_sql.USER_PROFILES,
    profiling.item_profiles: profiling_sql.ITEM_PROFILES,
    profiling.profile_lookup: profiling_sql.REQUESTED_PROFILES,
    profiling.attach_titles: profiling_sql.TITLED_RATINGS,
    neighborhood.item_knn_train_save: neighborhood_sql.ITEM_NEIGHBORS,
    neighborhood.user_knn_train_save: neighborhood_sql.USER_NEIGHBORS,
    neighborhood.item_knn_load_predict: neighborhood_sql.ITEM_BASED_REQUEST_SCORES,
    neighborhood.user_knn_load_predict: neighborhood_sql.USER_BASED_REQUEST_SCORES,
    neighborhood.item_knn_retrain: neighborhood_sql.NEIGHBOR_DRIFT,
    neighborhood.item_knn_predict: neighborhood_sql.ITEM_BASED_DELIVERY_SCORES,
    neighborhood.user_knn_predict: neighborhood_sql.USER_BASED_DELIVERY_SCORES,
    neighborhood.item_knn_predict_one: neighborhood_sql.ITEM_BASED_REQUEST_OUTCOMES,
    neighborhood.user_knn_predict_one: neighborhood_sql.USER_BASED_REQUEST_OUTCOMES,
    neighborhood.weighted_score: neighborhood_sql.RATINGS_WITH_WEIGHTED_MEANS,
    neighborhood.explain_weighted_score: neighborhood_sql.SCORE_CONTRIBUTIONS,
    neighborhood.item_knn_recommend_items: neighborhood_sql.ITEM_BASED_TOP_ITEMS,
    neighborhood.item_knn_recommend_users: neighborhood_sql.ITEM_BASED_TOP_USERS,
    neighborhood.user_knn_recommend_items: neighborhood_sql.USER_BASED_TOP_ITEMS,
    neighborhood.user_knn_recommend_users: neighborhood_sql.USER_BASED_TOP_USERS,
    neighborhood.recommend_unseen_titles: neighborhood_sql.UNSEEN_TITLES,
    neighborhood.user_knn_recommend_unseen: neighborhood_sql.USER_BASED_UNSEEN_ITEMS,
    neighborhood.knn_load_recommend: neighborhood_sql.LISTS_AND_SIMILAR_IDS,
    neighborhood.saved_model_lookup: neighborhood_sql.REQUESTED_ID_LOOKUPS,
    neighborhood.point_in_time_scores: neighborhood_sql.SCORES_AS_OF_REQUESTS,
    neighborhood.cold_start_lists: neighborhood_sql.LISTS_WITH_FALLBACK,
    neighborhood.recommendation_report: neighborhood_sql.SPOT_CHECK,
    neighborhood.purchase_recommendations: neighborhood_sql.RECOMMENDED_PARTS,
    evaluation.split_ratings: evaluation_sql.SPLIT_RATINGS,
    evaluation.split_counts: evaluation_sql.SPLIT_COUNTS,
    evaluation.request_pairs: evaluation_sql.HELD_OUT_PAIRS,
    evaluation.predictions_vs_actuals: evaluation_sql.VALIDATION_PREDICTIONS,
    evaluation.compare_models: evaluation_sql.TEST_ERRORS,
    evaluation.rmse: evaluation_sql.NEXT_DELIVERY_ERROR,
    evaluation.k_sweep: evaluation_sql.ERRORS_BY_K,
    evaluation.select_k_and_test: evaluation_sql.BEST_K,
    evaluation.prediction_coverage: evaluation_sql.COVERAGE_BY_K,
    evaluation.knn_cross_validation: evaluation_sql.FOLD_ERRORS,
    evaluation.rmse_by_user_activity: evaluation_sql.ERRORS_BY_USER_ACTIVITY,
    evaluation.pearson_knn_rmse: evaluation_sql.PEARSON_TEST_ERROR,
    evaluation.baseline_rmse: evaluation_sql.MEAN_PREDICTOR_ERRORS,
    evaluation.bias_baseline: evaluation_sql.BIASES,
    evaluation.ranking_metrics: evaluation_sql.LIST_QUALITY,
    evaluation.recommendation_exposure: evaluation_sql.ITEM_EXPOSURE,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql_on_dirty_data(spark, odd_dir, job):
    assert_matches_sql(job(spark, odd_dir), SQL_BY_JOB[job], odd_dir)


@pytest.mark.parametrize(
    "job",
    [
        neighborhood.recommendation_report,
        evaluation.ranking_metrics,
        evaluation.k_sweep,
    ],
)
def test_job_matches_sql_when_k_truncates_neighbor_lists(spark, job):
    assert_matches_sql(
        job(spark, data_dir("sf0.01")), SQL_BY_JOB[job], data_dir("sf0.01")
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job", [neighborhood.point_in_time_scores, neighborhood.saved_model_lookup]
)
def test_job_matches_sql_when_hot_user_spans_multiple_partitions(
    spark, odd_dir, set_conf, job
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_matches_sql(job(spark, odd_dir), SQL_BY_JOB[job], odd_dir)


def test_republishing_overwrites_all_recommendations(spark, odd_dir, tmp_path):
    top_3 = collect_sorted_rows(
        neighborhood.recommend_unseen_titles(spark, odd_dir, str(tmp_path), n=3)
    )
    top_1 = collect_sorted_rows(
        neighborhood.recommend_unseen_titles(spark, odd_dir, str(tmp_path), n=1)
    )
    assert top_1 == [row for row in top_3 if row[1] == 1]


def test_previous_model_is_loadable_after_interrupted_retrain(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_commit = Version.commit

    def commit_first_version_only(version, **metadata):
        if version.number > 0:
            raise InterruptedError
        original_commit(version, **metadata)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Version, "commit", commit_first_version_only)
        neighborhood.item_knn_retrain(spark, odd_dir, str(tmp_path))

    previous_model = NeighborhoodModel.load(
        spark, VersionedFolder(spark, str(tmp_path)).latest().path
    )
    neighbors_df = previous_model.similar().selectExpr(
        "id AS item_id", "neighbor_id", "similarity", "rank"
    )
    assert_matches_sql(neighbors_df, neighborhood_sql.ITEM_NEIGHBORS, odd_dir)
    rerun_df = neighborhood.item_knn_retrain(spark, odd_dir, str(tmp_path))
    assert_matches_sql(rerun_df, neighborhood_sql.NEIGHBOR_DRIFT, odd_dir)

"""End-to-end tests for the corpus jobs and pipeline on complete data directories."""

import re
from collections import Counter
from html import unescape

import pytest

import corpus_pipeline
from tastegraph.llm import jobs, jobs_sql
from tastegraph.llm.tables import SCHEMAS, read_corpus_table
from tastegraph.plans.scratch import materialize
from tests.comparison import assert_matches_sql, assert_same_rows, data_dir
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_prose,
    run_sql_on_documents,
    with_clashing_columns,
)
from tests.samples import make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        make_df(spark, [], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def null_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("nulls")
    for name, schema in SCHEMAS.items():
        null_row = (None,) * len(schema.split(","))
        make_df(spark, [null_row, null_row], schema).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(jobs.exact_dedup, jobs_sql.EXACT_DUPLICATE_GROUPS, id="groups"),
        pytest.param(jobs.language_model_scores, jobs_sql.UNIGRAM_SCORES, id="scores"),
        pytest.param(jobs.source_mix, jobs_sql.SOURCE_SIZES, id="sizes"),
    ],
)
def test_exact_columns_match_reference_sql(spark, job, sql):
    expected = run_sql_on_documents(
        sql, read_corpus_table(spark, data_dir(), "documents")
    )
    assert_same_rows(
        job(spark, data_dir()).select(expected.column_names).toArrow(), expected
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            jobs.source_divergence, jobs_sql.SOURCE_DIVERGENCES, id="divergence"
        ),
        pytest.param(
            jobs.embedding_clusters, jobs_sql.EMBEDDING_CLUSTERS, id="clusters"
        ),
        pytest.param(
            jobs.substring_dedup, jobs_sql.WORDS_OUTSIDE_REPEATS, id="substring"
        ),
    ],
)
def test_exact_results_match_reference_sql(spark, job, sql):
    assert_matches_sql(job(spark, data_dir()), sql, data_dir())


@pytest.mark.parametrize("job", [*jobs.JOBS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


AGGREGATING_JOBS = [
    jobs.source_divergence,
    jobs.embedding_clusters,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", AGGREGATING_JOBS)
def test_aggregating_jobs_return_no_rows_for_all_null_input(spark, null_dir, job):
    assert job(spark, null_dir).collect() == []


@pytest.mark.parametrize(
    "job", [job for job in jobs.JOBS if job not in AGGREGATING_JOBS]
)
def test_row_level_jobs_return_one_result_per_all_null_row(spark, null_dir, job):
    assert [row[0] for row in job(spark, null_dir).collect()] == [None, None]


def test_toxicity_classifier_has_high_precision_and_recall_on_held_out_documents(spark):
    scored_df = jobs.toxicity_scores(spark, data_dir("sf0.1")).filter("held_out")
    labelled_df = scored_df.join(
        read_corpus_table(spark, data_dir("sf0.1"), "labels"), "doc_id"
    )
    confusion_matrix = Counter(collect_sorted_rows(labelled_df, "toxic", "predicted"))
    assert confusion_matrix[1, 1] > 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )


def test_quality_rules_generalize_to_another_corpus(spark):
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    report_df = (
        jobs.fit_quality_rules(spark, data_dir())
        .report(docs_df)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(collect_sorted_rows(report_df, "quality", "kept"))
    assert confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 20 * confusion_matrix[0, True]


def test_page_texts_extracts_article_blocks(spark):
    def extract_article_text(html):
        blocks = re.split(
            "<h1>|<p>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = collect_sorted_rows(
        read_corpus_table(spark, data_dir("sf0.01"), "pages"), "page_id", "html"
    )
    actual = collect_sorted_rows(
        jobs.page_texts(spark, data_dir("sf0.01")), "page_id", "text"
    )
    assert actual == [(page_id, extract_article_text(html)) for page_id, html in pages]


def test_each_pipeline_stage_transforms_previous_stage_output(spark, empty_dir):
    original = make_prose(100, 3_000)
    shared_passage = make_prose(101, 60)
    injected_rows = [
        (100, f"{original}\n{shared_passage}", "a"),
        (101, f"{original}\n{shared_passage}", "a"),
        (102, f"{original} {shared_passage} Changed.", "a"),
        (103, f"{make_prose(103)}\n{shared_passage}", "b"),
        (104, make_prose(104).replace(" ", " | "), "b"),
        (105, f"{make_prose(105, 9)}\n{shared_passage}", "b"),
    ]
    docs_df = with_clashing_columns(
        make_documents(spark, injected_rows + EDGE_CASE_ROWS)
    )
    stage_outputs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs.append(
            materialize(stage(spark, stage_outputs[-1], empty_dir), name)
        )
    _, filtered_df, passage_deduped_df, doc_deduped_df, mixed_df, tokens_df = (
        stage_outputs
    )
    assert all(
        df.columns == docs_df.columns
        for df in (filtered_df, passage_deduped_df, doc_deduped_df, mixed_df)
    )

    def collect_injected_ids(df):
        return [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                df.filter("doc_id BETWEEN 100 AND 105"), "doc_id"
            )
        ]

    assert collect_injected_ids(filtered_df) == [100, 101, 102, 103, 105]
    assert collect_injected_ids(passage_deduped_df) == [100, 102, 103]
    assert collect_sorted_rows(
        passage_deduped_df.filter("doc_id = 103"), "text", "n_chars"
    ) == [(make_prose(103), len(make_prose(103)))]
    assert collect_injected_ids(doc_deduped_df) == [100, 103]
    assert doc_deduped_df.filter("doc_id = 8").count() == 1
    assert collect_injected_ids(mixed_df) == [100, 100, 103, 103]
    assert collect_sorted_rows(
        tokens_df.filter("round_trip"), "doc_id"
    ) == collect_sorted_rows(mixed_df, "doc_id")

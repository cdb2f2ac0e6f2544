"""Tests for cell-based maximum inner product search, compared against brute-force scoring."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tastegraph.plans.dense import kernel, search
from tastegraph.plans.dense.search import VectorIndex
from tastegraph.plans.scratch import ensure_checkpoint_folder, materialize
from tests.samples import make_df, collect_sorted_rows

VECTORS_SCHEMA = "id long, factors array<double>"


def make_vectors_df(spark, matrix):
    return make_df(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)


def make_vectors_with_duplicates(seed, n):
    """Generate n random vectors, the first third of which are identical."""
    vectors = np.random.default_rng(seed).normal(
        [2, 0, 0, 0], [0.3, 1, 0.5, 2], size=(n, 4)
    )
    vectors[: n // 3] = vectors[0]
    return vectors


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize(("unit_length", "n"), [(False, 5), (True, 5), (False, 400)])
def test_search_is_exact(spark, unit_length, n):
    queries, candidates = make_vectors_with_duplicates(
        1, 60
    ), make_vectors_with_duplicates(2, 300)
    if unit_length:
        queries, candidates = (
            side / np.linalg.norm(side, axis=1, keepdims=True)
            for side in (queries, candidates)
        )
    else:
        queries[-1] = candidates[-1] = 0
    results = VectorIndex.build(make_vectors_df(spark, candidates), unit_length).search(
        make_vectors_df(spark, queries), n
    )
    query_ids, _, candidate_ids, scores = map(
        np.array,
        zip(
            *collect_sorted_rows(results, "id", "rank", "candidate_id", "score"),
            strict=True
        ),
    )

    all_scores = queries @ candidates.T
    assert len(set(zip(query_ids, candidate_ids, strict=True))) == len(query_ids)
    np.testing.assert_allclose(scores, all_scores[query_ids, candidate_ids], atol=1e-12)
    np.testing.assert_allclose(
        scores.reshape(60, -1),
        -np.sort(-all_scores)[:, :n],
        atol=2 * kernel.TIE_TOLERANCE,
    )


@pytest.mark.usefixtures("as_if_large")
def test_queries_are_not_replicated_per_cell_and_only_results_stay_on_disk(
    spark, monkeypatch
):
    index = VectorIndex.build(
        make_vectors_df(spark, make_vectors_with_duplicates(2, 300))
    )
    checkpoint_dir = Path(ensure_checkpoint_folder(spark))
    existing_paths = set(checkpoint_dir.iterdir())
    vector_counts = []

    def spy_materialize(df, name):
        materialized_df = materialize(df, name)
        vector_counts.append(
            materialized_df.count() if "factors" in materialized_df.columns else 0
        )
        return materialized_df

    monkeypatch.setattr(search, "materialize", spy_materialize)
    assert (
        index.search(
            make_vectors_df(spark, make_vectors_with_duplicates(1, 60)), 20
        ).count()
        == 60 * 20
    )
    assert (
        max(vector_counts) == 60
        and len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_excludes_seen_pairs_in_every_cell_and_cleans_up_intermediate_tables(
    spark, set_conf
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    queries = make_vectors_with_duplicates(1, 40)
    candidates = make_vectors_with_duplicates(2, 200)
    all_scores = queries @ candidates.T
    is_seen = (
        np.random.default_rng(0).random(all_scores.shape)
        < np.linspace(0, 1, 40)[:, None]
    )
    seen = make_df(
        spark,
        list(map(tuple, np.argwhere(is_seen).tolist())),
        "id long, candidate_id long",
    )
    index = VectorIndex.build(make_vectors_df(spark, candidates))
    checkpoint_dir = Path(ensure_checkpoint_folder(spark))
    existing_paths = set(checkpoint_dir.iterdir())
    results = collect_sorted_rows(
        index.search(make_vectors_df(spark, queries), 4, seen=seen),
        "id",
        "rank",
        "candidate_id",
        "score",
    )

    top_scores = -np.sort(np.where(is_seen, np.inf, -all_scores))[:, :4]
    np.testing.assert_allclose(
        [score for *_, score in results],
        top_scores[np.isfinite(top_scores)],
        atol=2 * kernel.TIE_TOLERANCE,
    )
    assert not any(
        is_seen[query_id, candidate_id] for query_id, _, candidate_id, _ in results
    )
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1


def test_empty_index_or_queries_return_no_rows(spark):
    vectors_df = make_vectors_df(spark, make_vectors_with_duplicates(1, 9))
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    assert VectorIndex.build(empty_df).search(vectors_df, 3).isEmpty()
    assert VectorIndex.build(vectors_df).search(empty_df, 3).isEmpty()


def test_duplicate_vectors_are_distributed_evenly_across_cells():
    duplicates = pa.table({"id": np.arange(800), "factors": [[1.0, 2.0]] * 800})
    (assignments,) = kernel.KDTree.grow(duplicates, depth=3, unit_length=False).place(
        duplicates.to_batches()
    )
    assert np.unique(assignments["cell"], return_counts=True)[1].tolist() == [100] * 8


@settings(deadline=None, database=None, derandomize=True)
@given(*2 * [arrays(float, (6, 3), elements=st.floats(-10, 10))])
def test_bounding_box_gives_upper_bound_on_member_scores(members, queries):
    tree = kernel.KDTree.grow(
        pa.table({"id": np.arange(6), "factors": members.tolist()}),
        depth=0,
        unit_length=False,
    )
    points = (members @ tree.basis)[None]
    box = kernel.BoundingBoxes(
        tree.basis,
        False,
        np.ones(1),
        points.min(axis=1),
        points.mean(axis=1),
        points.max(axis=1),
    )
    assert (
        (queries @ members.T).max(axis=1)
        <= box.promise(queries, reach=1.0)[:, 0] + kernel.TIE_TOLERANCE
    ).all()

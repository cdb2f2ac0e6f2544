"""Tests for substring deduplication against an exact window set, and the sparse sketch against a dense one."""

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tastegraph.llm import count_min, substring_dedup
from tastegraph.llm.alignment import find_consecutive_ranges
from tastegraph.llm.count_min import CountMin
from tastegraph.llm.documents import doc_key
from tastegraph.llm.substring_dedup import SubstringDedup
from tests.llm.corpus import (
    make_documents,
    sort_nulls_first,
    make_prose,
    with_clashing_columns,
    split_words,
)
from tests.samples import collect_sorted_rows


def reference_dedup_report(docs, window_size):
    seen, results, report = set(), {}, []
    for key, doc_id, text in collect_sorted_rows(
        docs.select(doc_key(), "doc_id", "text")
    ):
        if key not in results:
            words, removed_indices = split_words(text, lower=False), set()
            for start in range(len(words) - window_size + 1):
                if (window := tuple(words[start : start + window_size])) in seen:
                    removed_indices.update(range(start, start + window_size))
                seen.add(window)
            leading_whitespace, *words_with_whitespace = re.split(
                r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", text or ""
            )
            retained_indices = [
                i for i in range(len(words)) if i not in removed_indices
            ]
            deduped_texts = " ".join(
                words[i] for i in retained_indices
            ), leading_whitespace + "".join(
                words_with_whitespace[i] for i in retained_indices
            )
            results[key] = (
                len(words),
                len(removed_indices),
                find_consecutive_ranges(removed_indices),
                *deduped_texts,
            )
        report.append((doc_id, *results[key]))
    return sort_nulls_first(report)


def assert_matches_reference(docs, dedup):
    assert collect_sorted_rows(dedup.report(docs)) == reference_dedup_report(
        docs, dedup.window
    )


def make_random_text(seed):
    rng = random.Random(seed)
    return "".join(
        rng.choice("aAbé😀") + rng.choice([" ", " ", "\n", " \t"])
        for _ in range(rng.randrange(40))
    )


def test_edge_case_rows_and_long_duplicate_match_reference(spark, odd_docs):
    duplicates_df = make_documents(
        spark,
        [
            (13, make_prose(12, 50, 1_200)),
            (14, " " + "again " * 45),
            (0, make_prose(9)),
        ],
    )
    assert_matches_reference(
        odd_docs.unionByName(duplicates_df, allowMissingColumns=True), SubstringDedup()
    )


@pytest.mark.usefixtures("as_if_large")
def test_matches_reference_with_many_slices_tree_merge_and_short_passages(
    spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "SLICE_BYTES", 700)
    monkeypatch.setattr(substring_dedup, "PASSAGE_WINDOWS", 3)
    monkeypatch.setattr(count_min, "FAN_IN", 4)
    rows = [(100 - seed, make_random_text(seed)) for seed in range(50)] + [
        (doc_id, make_random_text(3)) for doc_id in range(25)
    ]
    assert_matches_reference(make_documents(spark, rows), SubstringDedup(window=4))


@pytest.mark.parametrize(
    "dedup",
    [SubstringDedup(4, depth=1, counters_per_byte=1e-6), SubstringDedup(1, depth=3)],
)
def test_results_are_independent_of_sketch_size(spark, dedup):
    assert_matches_reference(
        make_documents(
            spark, [(doc_id, make_random_text(doc_id)) for doc_id in range(30)]
        ),
        dedup,
    )


def test_prefilter_prunes_most_unique_windows(spark):
    docs = make_documents(
        spark,
        [(doc_id, make_prose(doc_id, 519)) for doc_id in range(40)]
        + [(40, make_prose(0, 519))],
    )
    assert (
        1_000
        <= sum(
            n
            for (n,) in collect_sorted_rows(
                SubstringDedup().suspects(docs), "n_windows"
            )
        )
        < 1_200
    )


def test_deduplicate_preserves_schema_and_drops_fully_duplicated_documents(spark):
    passage = make_prose(1, 20)
    rows = [
        (1, passage),
        (2, passage),
        (3, f"Before\n{passage}\nafter."),
        (4, None),
        (5, " "),
        (6, make_prose(1, 19)),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    deduped_df = SubstringDedup().deduplicate(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        rows[0],
        (3, "Before\nafter."),
        *rows[3:],
    ]


@pytest.mark.parametrize("fan_in", [3, 1_024])
def test_merged_sparse_sketches_match_dense_sketch(spark, monkeypatch, fan_in):
    monkeypatch.setattr(count_min, "FAN_IN", fan_in)
    slices = np.random.default_rng(0).integers(0, 9_000, (20, 100)).astype(np.uint64)
    sketch = CountMin(width=3_000, depth=2, n_slices=len(slices))
    counter_indices = np.array(
        [sketch._counters(slices, row) for row in range(sketch.depth)]
    )
    estimates = np.bincount(counter_indices.ravel())[counter_indices].min(axis=0)
    assert (estimates >= np.bincount(slices.ravel().astype(int))[slices]).all()

    partial_sketches = pa.concat_tables(
        sketch.fill(node, np.split(hashes, [30])) for node, hashes in enumerate(slices)
    )
    assert len(partial_sketches) < len(slices) * (fan_in + sketch.depth)
    merged = sketch.merge(spark.createDataFrame(partial_sketches)).toArrow()
    for node, hashes in enumerate(slices):
        candidate_indices = sketch.prefilter(merged.filter(pc.field("node") == node))(
            hashes
        )
        assert (
            candidate_indices.tolist() == np.flatnonzero(estimates[node] > 1).tolist()
        )

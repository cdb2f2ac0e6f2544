"""Tests for exact deduplication with the extendible hash index against a dictionary-based reference."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from tastegraph.llm import exact_dedup
from tastegraph.llm.exact_dedup import (
    HashIndex,
    drop_exact_duplicates,
    duplicate_groups,
    split_buckets,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    fold_case,
    sort_nulls_first,
    make_prose,
)
from tests.samples import collect_sorted_rows


def expected_groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in sort_nulls_first(rows):
        ids_by_text[fold_case(text)].append(doc_id)
    return sort_nulls_first(
        (
            doc_id,
            ids[-1],
            len(ids),
            position == len(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for position, doc_id in enumerate(ids, 1)
    )


def test_duplicate_groups_match_reference_on_edge_cases(odd_docs):
    assert collect_sorted_rows(duplicate_groups(odd_docs)) == expected_groups(
        EDGE_CASE_ROWS
    )


def test_deduplication_keeps_one_complete_row_per_group(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_nulls_first(
        {fold_case(row[1]): row for row in sort_nulls_first(EDGE_CASE_ROWS)}.values()
    )


def test_hash_collisions_are_resolved_by_byte_comparison(spark):
    rows = [(i, make_prose(i % 40, 5)) for i in range(100)]
    index = HashIndex(spark, key_bits=2).add(make_documents(spark, rows))
    assert index.entries.select("key").distinct().count() == 4
    assert collect_sorted_rows(index.groups()) == expected_groups(rows)


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_uses_overflow_pages_and_index_can_be_reopened(
    spark, set_conf, tmp_path
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = [(i, make_prose(i if i % 3 else 0, 10)) for i in range(600)]
    index = HashIndex(spark, str(tmp_path), bucket_bytes=2_000).add(
        make_documents(spark, rows)
    )
    slots = index.directory.collect()
    assert len(slots) >= 32
    assert len({slot.local_depth for slot in slots}) > 1
    assert max(slot.n_pages for slot in slots) >= 10
    assert collect_sorted_rows(
        HashIndex(spark, str(tmp_path)).groups()
    ) == expected_groups(rows)


def test_incremental_index_groups_duplicates_across_batches(spark, set_conf, tmp_path):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    first_batch = [(i, make_prose(i, 10)) for i in range(20)] + EDGE_CASE_ROWS[:8]
    second_batch = [
        (100 + i, make_prose(i if i % 3 else 0, 10).upper()) for i in range(300)
    ] + EDGE_CASE_ROWS[8:-1]
    index = HashIndex(spark, str(tmp_path), bucket_bytes=2_000, key_bits=7)
    assert index.groups().isEmpty()
    n_slots = index.add(make_documents(spark, first_batch)).directory.count()

    reopened = HashIndex(spark, str(tmp_path), bucket_bytes=2_000).add(
        make_documents(spark, second_batch)
    )
    assert reopened.directory.count() >= 4 * n_slots
    assert collect_sorted_rows(reopened.groups()) == expected_groups(
        first_batch + second_batch
    )


def test_interrupted_batch_is_not_committed_and_replay_is_idempotent(
    spark, monkeypatch
):
    rows = [(1, "a"), (2, "A"), (3, "b")]
    index = HashIndex(spark)

    def raise_interrupted(df):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(exact_dedup, "_chains", raise_interrupted)
        index.add(make_documents(spark, rows), number=0)
    index.add(make_documents(spark, rows), number=0).add(
        make_documents(spark, rows), number=0
    )
    assert collect_sorted_rows(index.groups()) == expected_groups(rows)


def test_splits_only_buckets_over_capacity():
    assert split_buckets(np.array([1, 1, 1, 1, 9, 9, 1, 1]), capacity=10).tolist() == [
        1,
        1,
        1,
        1,
        3,
        3,
        2,
        2,
    ]
    assert split_buckets(np.array([1, 1, 1, 1]), capacity=10).tolist() == [0]

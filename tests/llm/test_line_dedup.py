"""Tests for line deduplication and the underlying patience diff alignment."""

import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegraph.llm import line_dedup
from tastegraph.llm.alignment import patience_diff, index_line_positions
from tastegraph.llm.line_dedup import LineDedup
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_nulls_first,
    make_prose,
)
from tests.samples import collect_sorted_rows

A, B, C, D = (make_prose(seed, 10) for seed in range(4))


def test_removes_short_lines_only_within_aligned_blocks(spark):
    lines_by_doc = {
        1: [A, "Yes.", "", B, C, A, "one by one", "two by two", "three"],
        2: [D, A, "Yes.", "", B, "Own."],
        3: ["Yes.", "Mine.", C, "Between.", B, "Again.", C],
        4: ["one by one", "two by two", "three", "End."],
        5: ["three", "two by two", "one by one"],
    }
    report = LineDedup().report(
        make_documents(
            spark,
            [(doc_id, "\n".join(lines)) for doc_id, lines in lines_by_doc.items()],
        )
    )
    assert collect_sorted_rows(report, "doc_id", "text", "removed_lines") == [
        (1, "\n".join(lines_by_doc[1]), []),
        (2, f"{D}\nOwn.", [1, 2, 3, 4]),
        (3, "Yes.\nMine.\nBetween.\nAgain.", [2, 4, 6]),
        (4, "End.", [0, 1, 2]),
        (5, "\n".join(lines_by_doc[5]), []),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_keeps_long_lines_only_in_first_document_regardless_of_frequency(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "PAGE_LINES", 4)
    rng = random.Random(2)
    pool = [make_prose(seed, 12) for seed in range(300)]
    rows = [
        (doc_id, rng.choices(pool, k=rng.randint(1, 15)) + [A] * (doc_id % 3 == 0))
        for doc_id in range(90)
    ]
    seen, expected = set(), []
    for doc_id, lines in rows:
        expected.append((doc_id, "\n".join(line for line in lines if line not in seen)))
        seen.update(lines)
    docs = make_documents(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in reversed(rows)]
    )
    assert (
        collect_sorted_rows(
            LineDedup(max_rare_holders=4).report(docs), "doc_id", "text"
        )
        == expected
    )


@pytest.mark.parametrize("page_lines", [2, 512])
def test_short_and_blank_line_removal_matches_brute_force_for_any_page_size(
    spark, monkeypatch, page_lines
):
    monkeypatch.setattr(line_dedup, "PAGE_LINES", page_lines)
    rng = random.Random(5)
    pool = ["", "", " ", "a", "eight ch", "é" * 9, "eleven char", A]
    texts = [rng.choices(pool, k=rng.randint(1, 25)) for _ in range(60)]
    texts += [[f"line {n:07}"] for n in range(10)] + 2 * [
        [f"line {n:07}" for n in range(10)]
    ]
    cross_page_block = ["over the", "edge of", "two pages"]
    texts += [[f"own {n}" for n in range(511)] + cross_page_block, cross_page_block]

    def find_block_spans(lines):
        spans = itertools.combinations(
            range(max(0, len(lines) - 25), len(lines) + 1), 2
        )
        return [
            (a, b)
            for a, b in spans
            if sum(len(line) for line in lines[a:b] if line.strip()) >= 20
        ]

    seen_blocks, expected = set(), []
    for doc_id, lines in enumerate(texts):
        duplicate_ranges = [
            range(a, b)
            for a, b in find_block_spans(lines)
            if tuple(lines[a:b]) in seen_blocks
        ]
        expected.append((doc_id, sorted(set().union(*duplicate_ranges))))
        seen_blocks.update(tuple(lines[a:b]) for a, b in find_block_spans(lines))
    docs = make_documents(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(texts)]
    )
    assert (
        collect_sorted_rows(LineDedup().report(docs), "doc_id", "removed_lines")
        == expected
    )
    assert expected[-3][1] == list(range(10)) and expected[-1][1] == [0, 1, 2]


def test_removes_block_with_blank_lines_consistently_at_100_and_101_copies(spark):
    rows, expected = [], []
    for n_copies, body in [(100, A), (101, B)]:
        block = f"\nTitle {n_copies}\n\n{body}\n \nBye {n_copies}\n"
        for copy_index in range(n_copies):
            doc_id = 1_000 * n_copies + copy_index
            rows.append((doc_id, f"Own {doc_id}\n{block}"))
            expected.append((doc_id, f"Own {doc_id}") if copy_index else rows[-1])
    assert (
        collect_sorted_rows(
            LineDedup().report(make_documents(spark, rows)), "doc_id", "text"
        )
        == expected
    )


@pytest.mark.usefixtures("either_scale")
def test_preserves_edge_case_rows_except_duplicate_with_null_id(odd_docs):
    deduped_df = LineDedup().deduplicate(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_nulls_first(
        row for row in EDGE_CASE_ROWS if row != (None, make_prose(9))
    )


def test_alignment_anchors_on_unique_lines_first():
    lines = [0, 0, 0, 7, 0, 8]
    assert patience_diff(lines, index_line_positions(lines), [7, 0, 8, 0, 0, 0]) == {
        3: 0,
        4: 1,
        5: 2,
    }


@settings(deadline=None, database=None, derandomize=True)
@given(*2 * [st.lists(st.integers(0, 9), max_size=25)])
def test_alignment_is_common_subsequence(lines, other_lines):
    matches = sorted(
        patience_diff(lines, index_line_positions(lines), other_lines).items()
    )
    assert all(lines[i] == other_lines[j] for i, j in matches)
    assert [j for _, j in matches] == sorted({j for _, j in matches})
    assert len(patience_diff(lines, index_line_positions(lines), lines)) == len(lines)

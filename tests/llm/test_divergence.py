"""Tests for the source divergence audit against brute-force sums over all terms and source pairs."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tastegraph.llm import divergence
from tastegraph.llm.divergence import SourceAudit
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    fold_case,
    sort_nulls_first,
    make_prose,
    with_clashing_columns,
)
from tests.samples import make_df, collect_sorted_rows


def corpus():
    """Build rows with edge cases, identical sources, a source with no terms and a language with an empty vocabulary."""
    rng = random.Random(0)
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        make_prose(seed, 30) + " École_😀x9Z" * (seed % 3) for seed in range(40)
    ]
    rows = [
        (text, rng.choice(["en", "", None]), rng.choice([*"abcdé", "", None]))
        for text in texts
    ]
    rows += [(make_prose(1), "en", source) for source in ("twin", "ｚ", "😀")]
    return rows + [
        ("12 34", "en", "digits"),
        ("once", "xx", "a"),
        (None, "xx", "b"),
        ("alone", "yy", "a"),
    ]


def table(spark, rows):
    return with_clashing_columns(
        make_df(spark, [(None, *row, None) for row in rows], DOCUMENTS_SCHEMA)
    )


def reference_term_counts(rows):
    counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", fold_case(text))
        counts[lang or "", source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    return counts, {
        lang: [term for term, n in freqs.items() if n >= 3]
        for lang, freqs in doc_freqs.items()
    }


def reference_divergence_report(counts, vocabularies, n_terms):
    def estimate_distribution(lang, term_counts):
        smoothed_total = sum(term_counts[term] + 1 for term in vocabularies[lang])
        return {
            term: 1 + 10**9 * (term_counts[term] + 1) // smoothed_total
            for term in vocabularies[lang]
        }

    report = []
    for (lang, source), term_counts in counts.items():
        p = estimate_distribution(lang, term_counts)
        other_distributions = {
            other: estimate_distribution(lang, c)
            for (other_lang, other), c in counts.items()
            if other_lang == lang and other != source
        }
        pair_divergences = {
            other: sum((p[term] - q[term]) ** 2 // q[term] for term in p)
            for other, q in other_distributions.items()
        }
        q = estimate_distribution(
            lang,
            sum(
                (c for (other_lang, _), c in counts.items() if other_lang == lang),
                Counter(),
            ),
        )
        term_contributions = {
            term: (p[term] - q[term]) ** 2 // q[term]
            for term in p
            if term_counts[term] and p[term] > q[term]
        }
        for part, values, limit in (
            ("pair", pair_divergences, None),
            ("term", term_contributions, n_terms),
        ):
            ranked = sorted(
                values.items(), key=lambda entry: (-entry[1], entry[0].encode())
            )[:limit]
            report += [
                (lang, source, part, *entry, rank)
                for rank, entry in enumerate(ranked, 1)
            ]
    return sort_nulls_first(report)


def test_report_matches_reference(spark):
    assert collect_sorted_rows(
        SourceAudit.of(table(spark, corpus())).report(20)
    ) == reference_divergence_report(*reference_term_counts(corpus()), 20)


@pytest.mark.usefixtures("as_if_large")
def test_joint_tables_and_report_match_reference_with_small_blocks_and_panels(
    spark, monkeypatch
):
    for name, value in {
        "BLOCK_TERMS": 40,
        "PANEL_GROUPS": 3,
        "PRODUCT_COLUMNS": 8,
        "SLICE_BYTES": 500,
    }.items():
        monkeypatch.setattr(divergence, name, value)
    audit = SourceAudit.of(table(spark, corpus()))
    counts, vocabularies = reference_term_counts(corpus())
    groups = collect_sorted_rows(audit.groups, "lang", "source", "number")
    expected_cells = Counter(
        (
            lang,
            group_id,
            other_group_id,
            counts[lang, source][term],
            counts[lang, other_source][term],
        )
        for lang, source, group_id in groups
        for other_lang, other_source, other_group_id in groups
        for term in vocabularies[lang]
        if other_lang == lang
        and group_id < other_group_id
        and counts[lang, source][term] + counts[lang, other_source][term]
    )
    assert collect_sorted_rows(audit.joint_tables()) == sorted(
        (*cell, n) for cell, n in expected_cells.items()
    )
    assert collect_sorted_rows(audit.report()) == reference_divergence_report(
        counts, vocabularies, 200
    )


def test_divergence_is_exact_when_scaled_counts_exceed_int64(spark):
    counts = {
        ("en", "a"): Counter(x=7 * 10**12, y=1),
        ("en", "b"): Counter(y=3 * 10**12 + 1, z=10**11),
    }
    lang_counts = sum(counts.values(), Counter())
    rows = [
        (*group, term, n, lang_counts[term])
        for group in counts
        for term, n in counts[group].items()
    ]
    counts_df = make_df(
        spark, rows, "lang string, source string, term string, n long, lang_n long"
    )
    audit = SourceAudit(divergence._summarize_groups(counts_df, counts_df), counts_df)
    assert collect_sorted_rows(audit.report()) == reference_divergence_report(
        counts, {"en": list(lang_counts)}, 200
    )


def test_one_hot_products_respect_column_limit(monkeypatch):
    widths, original_one_hot = [], divergence._one_hot
    monkeypatch.setattr(
        divergence,
        "_one_hot",
        lambda columns: widths.append(columns.max() + 1) or original_one_hot(columns),
    )
    levels = np.arange(300 * 8).reshape(300, 8)
    assert (
        sum(
            cells[:, -1].sum() for cells in divergence._one_hot_products(levels, levels)
        )
        == 300 * 8 * 8
    )
    assert max(widths) <= divergence.PRODUCT_COLUMNS

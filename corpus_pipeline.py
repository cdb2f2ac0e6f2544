"""Pipeline that turns raw documents into the token ids of a training mix.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Each result is
materialized in the shared checkpoint folder, so losing an executor never recomputes an earlier stage. All stages
but the last preserve their input columns. See each stage's operator for how it handles nulls, duplicates and
empty tables. No stage truncates or skips a text for being too long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.llm.jobs import (
    MIX_BUDGET,
    fit_quality_rules,
    tokenize_documents,
    plan_training_mix,
)
from tastegraph.llm.line_dedup import LineDedup
from tastegraph.llm.near_dedup import SimHash
from tastegraph.llm.quality import QualityRules
from tastegraph.llm.tables import read_corpus_table
from tastegraph.plans.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null and empty texts.

    The rules are fitted on the labels in ``sf_dir``. Every line is evaluated, even in very long texts.
    """
    return fit_quality_rules(spark, sf_dir).filter(docs)


def remove_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks seen in an earlier document, drop documents left too short, and recompute ``n_chars``."""
    return (
        LineDedup()
        .deduplicate(docs, QualityRules.min_words)
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Texts are fingerprinted without truncation."""
    return SimHash().deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Each document appears 0, 1 or 2 times and is never truncated."""
    return plan_training_mix(docs).apply(docs, MIX_BUDGET)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids, and check that they decode back to the original text."""
    return tokenize_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_copied_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece_ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

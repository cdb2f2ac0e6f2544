"""Bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.documents import doc_id, text_or_empty


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``label`` for the ``max_rows`` labelled ids with the lowest hashes.

    Null ids and null labels are dropped. Duplicate ids resolve to the maximum label and lexicographically last text.
    """
    labels = labels.select(
        doc_id(), F.col(label_col).cast("boolean").alias("label")
    ).dropna()
    sampled = (
        labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled_docs = docs.select(doc_id(), text_or_empty().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))

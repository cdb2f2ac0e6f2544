"""Column expressions and small aggregations shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.batches import OUTPUT_ROWS, WordBatch, map_batches, text_slices

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_DOC_ID = 2**63 - 1


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def doc_id() -> Column:
    """Return the document id cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def doc_key() -> Column:
    """Return the composite document key ``doc``, which sorts by id (nulls last) and then by text hash."""
    return F.struct(
        F.coalesce(doc_id(), F.lit(MAX_DOC_ID)).alias("id"),
        F.xxhash64("text").alias("digest"),
    ).alias("doc")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with operator columns. Unpack with ``row.*``."""
    return F.struct("*").alias("row")


def row_digest(df: DataFrame) -> Column:
    """Hash all columns to distinguish rows that share an id but differ in other columns."""
    columns = [df["`" + name.replace("`", "``") + "`"] for name in df.columns]
    return F.xxhash64(
        *(
            part
            for column in columns
            for part in (column.isNull(), column.cast("string"))
        )
    )


def assign_fold(n_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id as a string, modulo ``n_folds``. Null if the id is null."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def word_counts(docs: DataFrame) -> DataFrame:
    """Return each ASCII-lowercased ``word`` in the corpus with its count ``n``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch["text"], 8 << 20):
                words, counts = (
                    WordBatch.of(texts, lower=True).values.value_counts().flatten()
                )
                yield from pa.table({"word": words, "n": counts}).to_batches(
                    OUTPUT_ROWS
                )

    partial_counts = map_batches(
        docs.select("text"), count_words, "word string, n long"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))

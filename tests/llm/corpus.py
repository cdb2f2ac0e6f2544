"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CLASHING_COLUMNS = "row key doc size count kept score fingerprint digest draw origin copies ids blob removed _salt".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = True) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters by default."""
    return re.findall(r"[^\x20\x09-\x0D]+", fold_case(text) if lower else text or "")


def fold_case(text: str | None) -> str:
    """Lowercase ASCII letters, treating null as an empty string."""
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def make_prose(seed: int, n_words: int = 60, n_lines: int = 1) -> str:
    """Generate ``n_lines`` lines, each a sentence of ``n_words`` random pseudo-words."""
    rng = random.Random(seed)
    syllables = "ba ke mi no ru sa te vi lo da an er".split()
    lines = (
        [("".join(rng.choices(syllables, k=rng.randint(1, 3)))) for _ in range(n_words)]
        for _ in range(n_lines)
    )
    return "\n".join(" ".join(words).capitalize() + "." for words in lines)


# Null, empty, blank, non-ASCII and very long texts; null, boundary and duplicate ids; and duplicate rows.
EDGE_CASE_ROWS = [
    (1, make_prose(1)),
    (2, make_prose(1).upper()),
    (3, None),
    (4, ""),
    (5, " \t\r\n\x0b\x0c"),
    (6, "École   x y 😀 İ\x00\x1c\x85"),
    (7, "école   x y 😀 İ\x00\x1c\x85"),
    (8, make_prose(8, 20, 3)),
    (8, make_prose(8, 20, 3)),
    (9, make_prose(9)),
    (9, make_prose(10)),
    (None, make_prose(9)),
    (None, make_prose(11)),
    (None, None),
    (-(2**63), "one"),
    (2**63 - 1, "one two three"),
    (12, make_prose(12, 50, 1_200)),
]


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (id, text) or (id, text, source) tuples."""
    full_rows = [
        (doc_id, text, None, next(iter(rest), None), text and len(text) or None)
        for doc_id, text, *rest in rows
    ]
    return make_df(spark, full_rows, DOCUMENTS_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide or need quoting, plus a map column, which Spark cannot hash or compare."""
    extra_columns = dict.fromkeys([*CLASHING_COLUMNS, "label", "a.b`c"], F.lit("extra"))
    return df.withColumns(
        {**extra_columns, "tags": F.create_map(F.lit(1), F.lit("tag"))}
    )


def sort_nulls_first(rows) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql_on_documents(sql: str, docs_df: DataFrame) -> pa.Table:
    """Run DuckDB SQL with ``docs_df`` registered as the ``documents`` table."""
    with duckdb.connect() as conn:
        conn.register("documents", docs_df.toArrow())
        return conn.sql(sql).to_arrow_table()

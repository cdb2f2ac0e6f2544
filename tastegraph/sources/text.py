"""Readers for raw text files: tab-separated ratings and a pipe-separated catalogue, both without headers or quoting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.functions.parsing import decode_text, parse_id, parse_rating
from tastegraph.plans.scratch import materialize

# Error codes for malformed lines. Each line is assigned the first one that applies.
SHORT = "short"
BAD_ID = "bad_id"
BAD_RATING = "bad_rating"


class MalformedLineError(ValueError):
    """Raised in strict mode when a line cannot be parsed."""


@dataclass(frozen=True)
class TextOptions:
    """Options for reading text files. Malformed lines are always excluded from the result.

    If ``bad_lines_path`` is set, they are appended to the ``ratings`` and ``catalog`` quarantine tables under it.
    With ``strict``, any malformed line raises :class:`MalformedLineError`. ``line_end`` overrides the default line
    separators (LF, CR and CRLF).
    """

    strict: bool = False
    bad_lines_path: str | None = None
    line_end: str | None = None


LENIENT_OPTIONS = TextOptions()


def read_rating_files(
    spark: SparkSession, path: str, options: TextOptions = LENIENT_OPTIONS
) -> DataFrame:
    """Read ``user_id``, ``item_id`` and ``rating`` from valid lines, keeping duplicates. The text is parsed only once."""
    lines = _read_lines(spark, path, options).select(
        "file_name", F.col("value").alias("line")
    )
    parsed = parse_rating_lines(lines)
    if options.strict or options.bad_lines_path:
        parsed = materialize(
            parsed.withColumn(
                "line", F.when(F.col("problem").isNotNull(), F.col("line"))
            ),
            "parsed",
        )
    _quarantine_bad_lines(
        parsed.select("file_name", "problem", "line"), "ratings", options
    )
    return parsed.filter(F.col("problem").isNull()).select(
        "user_id", "item_id", "rating"
    )


def read_catalog_files(
    spark: SparkSession, path: str, options: TextOptions = LENIENT_OPTIONS
) -> DataFrame:
    """Read one ``title`` per ``item_id``, keeping the last occurrence by file path and line order."""
    # The generated id depends on the partitioning, but it always increases within a file split.
    position = F.struct("file_name", "split_start", F.monotonically_increasing_id())
    lines = _read_lines(spark, path, options).select(
        "file_name",
        position.alias("line_id"),
        F.col("value").cast("binary").alias("line_bytes"),
    )
    parsed = parse_catalog_lines(lines)
    _quarantine_bad_lines(
        parsed.select("file_name", "problem", "line_bytes"), "catalog", options
    )
    return latest_titles(parsed)


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse the leading fields of ``line`` into ``user_id``, ``item_id`` and ``rating``. ``problem`` is null if valid."""
    fields = F.col("_fields")
    error_code = (
        F.when(F.size(fields) < 3, SHORT)
        .when(F.col("user_id").isNull() | F.col("item_id").isNull(), BAD_ID)
        .when(F.col("rating").isNull(), BAD_RATING)
    )
    parsed = F.struct(
        parse_id(F.get(fields, 0)).alias("user_id"),
        parse_id(F.get(fields, 1)).alias("item_id"),
        parse_rating(F.get(fields, 2)).alias("rating"),
    )
    split_lines = lines.withColumn("_fields", F.split("line", "\t", 4))
    return (
        split_lines.select("*", _expand_struct_once(parsed))
        .withColumn("problem", error_code)
        .drop("_fields")
    )


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Parse the leading fields of ``line_bytes`` into ``item_id`` and ``title``. ``problem`` is null if valid.

    Each line may be UTF-8 or ISO-8859-1. A missing or empty title becomes null and is not an error.
    """
    fields = F.split(decode_text(F.col("line_bytes")), r"\|", 3)
    parsed = F.struct(
        parse_id(F.get(fields, 0)).alias("item_id"),
        F.nullif(F.get(fields, 1), F.lit("")).alias("title"),
    )
    return lines.select("*", _expand_struct_once(parsed)).withColumn(
        "problem", F.when(F.col("item_id").isNull(), BAD_ID)
    )


def latest_titles(parsed_lines: DataFrame) -> DataFrame:
    """Return the ``title`` of the valid line with the highest ``line_id`` for each ``item_id``, even if it is null."""
    valid_lines = parsed_lines.filter(F.col("problem").isNull())
    return valid_lines.groupBy("item_id").agg(
        F.max_by("title", "line_id").alias("title")
    )


def check_rating_files(lines: DataFrame) -> DataFrame:
    """Report the line count, error counts by type, first malformed line and ``accepted`` flag per ``file_name``."""
    error_code = F.col("problem")
    return (
        parse_rating_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            *(
                F.count_if(error_code == name).alias(f"n_{name}")
                for name in (SHORT, BAD_ID, BAD_RATING)
            ),
            F.min(F.when(error_code.isNotNull(), F.col("line_id"))).alias(
                "first_bad_line_id"
            ),
            (F.count(error_code) == 0).alias("accepted"),
        )
    )


def _expand_struct_once(struct_col: Column) -> Column:
    """Expand a struct into columns. Using a generator stops downstream filters from re-evaluating the parsing logic."""
    return F.inline_outer(F.array(struct_col))


def _read_lines(spark: SparkSession, path: str, options: TextOptions) -> DataFrame:
    lines = spark.read.schema("value string").text(path, lineSep=options.line_end)
    return lines.selectExpr(
        "value",
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
    )


def _quarantine_bad_lines(lines: DataFrame, table: str, options: TextOptions) -> None:
    bad_lines = lines.filter(F.col("problem").isNotNull())
    if options.bad_lines_path:
        bad_lines.write.mode("append").parquet(f"{options.bad_lines_path}/{table}")
    if options.strict and (example := bad_lines.first()):
        file_name, error_code, text = example
        raise MalformedLineError(
            f"{file_name} has a line with the problem {error_code}: {text!r}"
        )

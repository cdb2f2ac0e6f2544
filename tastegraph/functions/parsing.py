"""Strict parsers for raw text fields. Each returns null for a malformed field."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastegraph.functions.numeric import is_finite

# Spark's casts alone would also accept padded ids, and ratings such as "4d" or "0x1p2".
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"


def parse_id(field: Column) -> Column:
    """Parse a 64-bit integer: an optional sign and ASCII digits, with no whitespace."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("long"))


def parse_rating(field: Column) -> Column:
    """Parse a finite decimal number, allowing a sign, a decimal point, an exponent and surrounding spaces."""
    number = field.try_cast("double")
    return F.when(field.rlike(DECIMAL_PATTERN) & is_finite(number), number)


def decode_text(raw: Column) -> Column:
    """Decode bytes as UTF-8, falling back to ISO-8859-1 if they are not valid UTF-8."""
    return F.coalesce(
        F.try_validate_utf8(raw.cast("string")), F.decode(raw, "ISO-8859-1")
    )

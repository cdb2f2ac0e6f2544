"""Numeric column helpers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

BILLION = 1e9


def is_finite(value: Column) -> Column:
    """Return true for a finite number, and false for null, NaN and positive or negative infinity."""
    # Spark orders NaN above infinity, so two comparisons suffice, and both can be pushed down to Parquet scans.
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def to_billionths(value: Column) -> Column:
    """Scale ``value`` by 1e9 and round half away from zero, returning a double."""
    # Avoid floor(): it returns a long, which cannot hold very large values.
    shifted = F.abs(value) * BILLION + 0.5
    return F.signum(value) * (shifted - F.nanvl(shifted % 1, F.lit(0.0))) + 0.0


def power_of_two_band(count: Column) -> Column:
    """Round ``count`` down to a power of two. Return 0 for 0 and for null."""
    highest_bit = F.length(F.bin(count)) - 1
    return F.when(
        count > 0, F.call_function("shiftleft", F.lit(1).cast("long"), highest_bit)
    ).otherwise(0)


def dot(left: Column, right: Column, size: int) -> Column:
    """Return the dot product of two arrays of length ``size``, unrolled to stay within whole-stage codegen."""
    return sum((left[i] * right[i] for i in range(1, size)), left[0] * right[0])

"""Sparse vectors stored as records of ``id``, ``vias`` and ``values``.

A vector can span any number of records, so a long vector never has to fit in a single one. Any additional
column is a vector-level statistic: a double with the same value in all of the vector's records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.plans.scratch import materialize
from tastegraph.plans.skew import fits_broadcast
from tastegraph.plans.sparse.sieve import prefilter_and_materialize


def from_entries(entries: DataFrame, value_col: str) -> DataFrame:
    """Build vectors from rows of ``id``, ``via``, the column named by ``value_col``, and any statistics."""
    return entries.withColumns(
        {"vias": F.array("via"), "values": F.array(value_col)}
    ).drop("via", value_col)


def to_entries(vectors: DataFrame) -> DataFrame:
    """Explode vectors into one row per entry, with ``id``, ``via``, ``value`` and the statistics."""
    return vectors.select(
        "id",
        F.inline(F.arrays_zip("vias", "values")).alias("via", "value"),
        *stat_columns(vectors),
    )


def to_links(vectors: DataFrame) -> DataFrame:
    """Explode vectors into one row per entry, with only ``id`` and ``via``."""
    return vectors.select("id", F.explode("vias").alias("via"))


def filter_to_shared_vias(rows: DataFrame, cols: DataFrame) -> DataFrame:
    """Filter ``cols`` to entries whose via appears in ``rows``, leaving their product unchanged.

    Filtering happens during the scan. If ``rows`` has too many vias to broadcast, some or all unmatched entries remain.
    """
    vias = materialize(to_links(rows).select("via").distinct(), "vias")
    if not fits_broadcast(vias):
        return prefilter_and_materialize(rows, cols)
    entries = to_entries(cols.withColumn("record", F.get("vias", 0))).join(
        vias, "via", "left_semi"
    )
    matched = entries.groupBy("id", "record", *stat_columns(cols)).agg(
        F.collect_list(F.struct("via", "value")).alias("kept")
    )
    return materialize(
        matched.selectExpr(
            "id", "kept.via AS vias", "kept.value AS values", *stat_columns(cols)
        ),
        "met",
    )


def stat_columns(vectors: DataFrame) -> list[str]:
    """Return the names of the vector-level statistic columns."""
    return [name for name in vectors.columns if name not in ("id", "vias", "values")]

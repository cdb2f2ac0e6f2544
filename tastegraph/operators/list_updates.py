"""Incremental updates to stored neighbour lists when only some vectors have changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.plans.skew import lookup


def merge_neighbor_candidates(
    neighbor_lists: DataFrame, changed_ids: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Merge updated similarities into the top-``k`` lists of unchanged ids, returning only the lists that differ.

    ``candidates`` holds each unchanged id's ``k`` nearest neighbours among ``changed_ids``. Any unchanged id missing
    from a full list ranks below that list's previous last entry. The merged list therefore ``is_exact`` if the previous
    list was not full, or if the new k-th entry ranks at least as high as the previous one.
    """
    existing = neighbor_lists.join(changed_ids, "id", "left_anti").select(
        "id", _sortable_entries().alias("old")
    )
    entries = existing.select("id", F.explode("old").alias("entry")).withColumn(
        "member", F.col("entry.neighbor_id")
    )
    stale = (
        lookup(entries, changed_ids.toDF("member"), "member")
        .groupBy("id")
        .agg(F.collect_list("entry").alias("stale"))
    )
    affected = stale.join(
        candidates.select("id", _sortable_entries().alias("offered")), "id", "full"
    ).join(existing, "id", "left")
    affected = affected.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("old", "stale", "offered")}
    )

    merged = affected.withColumn(
        "new",
        F.slice(
            F.sort_array(F.concat(F.array_except("old", "stale"), "offered")), 1, k
        ),
    )
    meets_cutoff = F.coalesce(F.get("new", k - 1) <= F.get("old", k - 1), F.lit(False))
    return merged.filter("new <> old").select(
        "id",
        F.col("new.neighbor_id").alias("neighbor_ids"),
        F.transform("new", lambda entry: -entry.order).alias("weights"),
        ((F.size("old") < k) | meets_cutoff).alias("is_exact"),
    )


def _sortable_entries() -> Column:
    """Zip a neighbour list into structs that sort by descending weight, then ascending neighbour id."""
    return F.zip_with(
        "weights",
        "neighbor_ids",
        lambda w, i: F.struct((-w).alias("order"), i.alias("neighbor_id")),
    )

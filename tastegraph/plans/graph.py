"""Connected components of a graph given as an edge list with 64-bit node ids ``a`` and ``b``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.plans.scratch import materialize
from tastegraph.plans.skew import lookup

# Reusing a node ordering for a few levels lets a large component's minimum node merge with all its neighbours at once.
LEVELS_PER_ORDER = 4


def component_roots(edges: DataFrame, level: int = 0) -> DataFrame | None:
    """Map each ``node`` on an edge to its component id, ``target``. Return None if there are no edges.

    Self-loops are ignored. Each node is relabelled with the minimum of itself and its neighbours under a random
    ordering. A new ordering shrinks any graph by a constant factor on average, so even a long chain needs only
    a logarithmic number of levels (randomised contraction; Bögeholz et al., 2020).
    """
    edges = materialize(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct(),
        "edges",
    )
    if edges.isEmpty():
        return None

    def hash_node(column: str) -> Column:
        return F.xxhash64(column, F.lit(level // LEVELS_PER_ORDER))

    min_endpoint = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("target")
    )
    mapping = materialize(
        endpoints.groupBy("node").agg(
            F.min_by("target", hash_node("target")).alias("target")
        ),
        "moves",
    )
    contracted = relabel(relabel(edges, "a", mapping), "b", mapping, skewed_like=edges)
    return relabel(mapping, "target", component_roots(contracted, level + 1))


def relabel(
    df: DataFrame,
    column: str,
    mapping: DataFrame | None,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Replace each node in ``column`` with its ``target`` in ``mapping``. Unmapped nodes are unchanged."""
    if mapping is None:
        return df
    joined = lookup(
        df,
        mapping.selectExpr(f"node AS {column}", "target AS _target"),
        column,
        "left",
        skewed_like,
    )
    return joined.withColumn(column, F.coalesce("_target", column)).select(*df.columns)

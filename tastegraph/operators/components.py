"""Connected components of the bipartite user-item graph, where each rating is an edge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.operators.kinds import Kind
from tastegraph.plans.graph import component_roots, relabel
from tastegraph.plans.scratch import materialize
from tastegraph.plans.skew import lookup


def connected_components(ratings: DataFrame) -> DataFrame:
    """Return the ``component_id`` (its lowest user id), ``n_users`` and ``n_items`` for each ``kind`` and ``id``."""
    # Link every user who rated an item to the item's lowest user id. This gives a user-only graph with no extra edges.
    item_min_users = ratings.groupBy("item_id").agg(F.min("user_id").alias("node"))
    edges = lookup(ratings, item_min_users, "item_id").selectExpr(
        "user_id AS a", "node AS b"
    )
    members = Kind.USER.ids_in(ratings).select(
        Kind.USER.label, "id", F.col("id").alias("node")
    )
    members = members.union(item_min_users.select(Kind.ITEM.label, "item_id", "node"))
    members = materialize(relabel(members, "node", component_roots(edges)), "members")

    is_user = F.col("kind") == Kind.USER.value
    components = members.groupBy("node").agg(
        F.min(F.when(is_user, F.col("id"))).alias("component_id"),
        F.count_if(is_user).alias("n_users"),
        F.count_if(~is_user).alias("n_items"),
    )
    return lookup(members, components, "node").drop("node")

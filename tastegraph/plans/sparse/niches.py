"""Detect communities (niches) in a neighbour graph, so that lists with common neighbours can share a tile.

Uses label propagation (Raghavan et al., 2007) on the bipartite graph of lists and their vias: each via takes the most
common label of its lists, and each list the most common label of its vias. Labels only determine the sort order, and
tiles are then split by load, so a community of any size is balanced across tasks and labels never affect results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.plans.alternating.blocks import detect_user_communities

# The first vias of a list are its nearest neighbours. Including more has a negligible effect.
MAX_VOTING_VIAS = 32


def niches_of(neighbour_lists: DataFrame) -> DataFrame:
    """Assign a community label (``niche``) to the ``id`` of each sparse vector with at least one via."""
    edges = neighbour_lists.select("id", F.explode(F.slice("vias", 1, MAX_VOTING_VIAS)))
    return detect_user_communities(edges.toDF("user_id", "item_id"))

"""DuckDB reference queries for the exact results of the jobs in :mod:`tastegraph.jobs.similarity`."""

from tastegraph.jobs.sql_parts import (
    DIGEST,
    REQUESTED_IDS,
    union_both_kinds,
    neighbors_cte,
    pairs,
    query,
    similarities,
)


def _upper_triangle_query(kind: str, columns: str) -> str:
    return query(
        pairs(),
        f"SELECT id AS {kind}_a, neighbor_id AS {kind}_b, {columns} FROM ({similarities(kind)}) WHERE id < neighbor_id",
    )


def _item_and_user_neighbors_query(k: int) -> str:
    final_select = "SELECT id, rank, neighbor_id, similarity FROM neighbors"
    return union_both_kinds(
        lambda kind: query(pairs(), neighbors_cte(kind, k), final_select)
    )


ITEM_COSINE = _upper_triangle_query("item", "n_common, cosine")
USER_COSINE = _upper_triangle_query("user", "n_common, cosine")
ITEM_PEARSON = _upper_triangle_query("item", "pearson")
USER_PEARSON = _upper_triangle_query("user", "pearson")

ITEM_COSINE_SYMMETRIC = query(
    pairs(),
    f"SELECT id AS item_id, neighbor_id, cosine AS similarity FROM ({similarities('item')})",
)

NEAREST_200 = _item_and_user_neighbors_query(200)

PACKED_NEIGHBORS = f"""
    SELECT kind, id, CAST(count(*) AS INT) AS n_neighbors,
        list(struct_pack(neighbor_id, similarity) ORDER BY neighbor_id) AS neighbors
    FROM ({_item_and_user_neighbors_query(500)}) GROUP BY kind, id"""

REQUESTED_NEIGHBORS = query(
    REQUESTED_IDS,
    f"SELECT kind, id, neighbor_id, similarity FROM ({_item_and_user_neighbors_query(500)}) JOIN listed_ids USING (kind, id)",
)

USER_PEARSON_NEIGHBORS = query(
    pairs(),
    neighbors_cte("user", metric="pearson"),
    "SELECT id AS user_id, neighbor_id, similarity, rank FROM neighbors",
)

SIMILAR_ITEMS = query(
    pairs(),
    neighbors_cte("item", 10),
    """SELECT id AS item_id, rank, neighbor_id, similarity, a.title, b.title AS neighbor_title
    FROM neighbors LEFT JOIN movies a ON a.item_id = id LEFT JOIN movies b ON b.item_id = neighbor_id""",
)

SIMILAR_USERS = query(
    pairs(),
    neighbors_cte("user", 10),
    "SELECT id AS user_id, rank, neighbor_id, similarity FROM neighbors",
)

WEAKEST_USER_NEIGHBORS = query(
    pairs(),
    neighbors_cte("user"),
    """upward AS (
        SELECT *, CAST(row_number() OVER (PARTITION BY id ORDER BY weight, neighbor_id) AS INT) AS place
        FROM neighbors)""",
    "SELECT id AS user_id, place AS rank, neighbor_id, similarity FROM upward WHERE place <= 10",
)

SAMPLED_ITEM_NEIGHBORS = query(
    pairs(),
    f"kept AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {DIGEST}) <= 100)",
    neighbors_cte("item", source="kept"),
    "SELECT id AS item_id, neighbor_id, similarity, rank FROM neighbors",
)

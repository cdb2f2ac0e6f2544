"""DuckDB reference queries for the jobs in :mod:`tastegraph.jobs.neighborhood`."""

from tastegraph.jobs.sql_parts import (
    BOTH_DELIVERIES,
    REQUESTED_IDS,
    SCORE_REQUESTS,
    VALID_RATING_FILTER,
    all_scores_cte,
    union_both_kinds,
    latest,
    top_n_cte,
    neighbors_cte,
    pairs,
    query,
    scored_cte,
    unseen_lists_query,
)


def _neighbors_query(kind: str) -> str:
    return query(
        pairs(),
        neighbors_cte(kind),
        f"SELECT id AS {kind}_id, neighbor_id, similarity, rank FROM neighbors",
    )


def _request_outcomes_query(kind: str) -> str:
    return query(
        pairs(),
        neighbors_cte(kind),
        SCORE_REQUESTS,
        scored_cte(kind, "asked"),
        "SELECT * FROM scored",
    )


def _request_scores_query(kind: str) -> str:
    return f"SELECT request_id, user_id, item_id, score FROM ({_request_outcomes_query(kind)}) WHERE score IS NOT NULL"


def _delivery_scores_query(kind: str) -> str:
    final_select = (
        "SELECT user_id, item_id, rating, score FROM scored WHERE score IS NOT NULL"
    )
    return query(
        pairs(), neighbors_cte(kind), scored_cte(kind, "new_ratings"), final_select
    )


def _top_15_query(kind: str, target: str) -> str:
    return query(
        pairs(),
        neighbors_cte(kind),
        all_scores_cte(kind),
        top_n_cte(target, 15),
        "SELECT * FROM lists",
    )


def _list_responses_query(kind: str) -> str:
    return query(
        pairs(),
        neighbors_cte(kind),
        all_scores_cte(kind),
        top_n_cte("user", 15, name="for_users"),
        top_n_cte("item", 15, name="for_items"),
        f"""SELECT request_id, 'items' AS section, rank, l.item_id AS listed_id, score
        FROM list_requests JOIN for_users l USING (user_id) WHERE choice = '1'
        UNION SELECT request_id, 'users', rank, l.user_id, score
        FROM list_requests JOIN for_items l USING (item_id) WHERE choice = '2'
        UNION SELECT request_id, 'similar', rank, neighbor_id, similarity
        FROM list_requests JOIN neighbors ON id = {kind}_id AND rank <= 10
        WHERE choice = '{1 if kind == "user" else 2}'""",
    )


def _id_lookup_query(kind: str) -> str:
    other_kind = "item" if kind == "user" else "user"
    return query(
        pairs(),
        neighbors_cte(kind),
        REQUESTED_IDS,
        f"""held AS (
            SELECT {kind}_id AS id, 'rating' AS section, {other_kind}_id AS other_id, rating AS value, NULL AS rank
            FROM pairs
            UNION ALL SELECT id, 'neighbor', neighbor_id, similarity, rank FROM neighbors
            UNION ALL SELECT neighbor_id, 'neighbor_of', id, similarity, rank FROM neighbors)""",
        f"SELECT * FROM held WHERE id IN (SELECT id FROM listed_ids WHERE kind = '{kind}')",
    )


ITEM_NEIGHBORS = _neighbors_query("item")
USER_NEIGHBORS = _neighbors_query("user")
ITEM_BASED_REQUEST_OUTCOMES = _request_outcomes_query("item")
USER_BASED_REQUEST_OUTCOMES = _request_outcomes_query("user")
ITEM_BASED_REQUEST_SCORES = _request_scores_query("item")
USER_BASED_REQUEST_SCORES = _request_scores_query("user")
ITEM_BASED_DELIVERY_SCORES = _delivery_scores_query("item")
USER_BASED_DELIVERY_SCORES = _delivery_scores_query("user")
ITEM_BASED_TOP_ITEMS = _top_15_query("item", target="user")
ITEM_BASED_TOP_USERS = _top_15_query("item", target="item")
USER_BASED_TOP_ITEMS = _top_15_query("user", target="user")
USER_BASED_TOP_USERS = _top_15_query("user", target="item")

NEIGHBOR_DRIFT = query(
    pairs(),
    pairs(BOTH_DELIVERIES, "all_pairs"),
    neighbors_cte("item", name="before"),
    neighbors_cte("item", source="all_pairs", name="later"),
    """SELECT id AS item_id, CAST(count(a.rank) AS INT) AS n_old, CAST(count(b.rank) AS INT) AS n_new,
        CAST(count(a.rank + b.rank) AS INT) AS n_kept,
        max(neighbor_id) FILTER (a.rank = 1) AS old_nearest_id, max(neighbor_id) FILTER (b.rank = 1) AS new_nearest_id
    FROM before a FULL JOIN later b USING (id, neighbor_id) GROUP BY id""",
)

RATINGS_WITH_WEIGHTED_MEANS = query(
    pairs(),
    neighbors_cte("item"),
    scored_cte("item", "pairs"),
    "SELECT * EXCLUDE (outcome) FROM scored WHERE score IS NOT NULL",
)

SCORE_CONTRIBUTIONS = query(
    pairs(),
    neighbors_cte("item"),
    SCORE_REQUESTS,
    """SELECT request_id, neighbor_id, title AS neighbor_title, similarity, rating,
        coalesce(weight * rating / nullif(sum(weight) OVER (PARTITION BY request_id), 0), 0) AS contribution
    FROM asked q JOIN neighbors ON id = q.item_id
    JOIN pairs r ON r.user_id = q.user_id AND r.item_id = neighbor_id
    LEFT JOIN movies m ON m.item_id = neighbor_id""",
)

UNSEEN_TITLES = query(
    pairs(),
    neighbors_cte("item"),
    all_scores_cte("item"),
    top_n_cte("user", 10, scores="all_scores ANTI JOIN pairs USING (user_id, item_id)"),
    "SELECT user_id, rank, item_id, title, score FROM lists LEFT JOIN movies USING (item_id)",
)

LISTS_WITH_FALLBACK = query(
    pairs(),
    neighbors_cte("item"),
    all_scores_cte("item"),
    top_n_cte("user", 15),
    "asked AS (SELECT DISTINCT request_id, user_id FROM list_requests WHERE choice = '1')",
    """popular AS (
        SELECT item_id, CAST(row_number() OVER (ORDER BY count(*) DESC, item_id) AS INT) AS rank
        FROM pairs GROUP BY item_id QUALIFY rank <= 15)""",
    """SELECT request_id, rank, user_id, item_id, 'model' AS source, score FROM asked JOIN lists USING (user_id)
    UNION ALL
    SELECT request_id, rank, user_id, item_id, 'popular', NULL FROM asked ANTI JOIN pairs USING (user_id), popular""",
)

SPOT_CHECK = query(
    pairs(),
    neighbors_cte("user"),
    all_scores_cte("user"),
    top_n_cte("user", 15, name="for_users"),
    top_n_cte("item", 15, name="for_items"),
    """answers AS (
        SELECT 'predict' AS section, request_id, 1 AS rank, user_id, item_id, score
        FROM score_requests JOIN pairs USING (user_id, item_id) JOIN all_scores USING (user_id, item_id)
        UNION SELECT 'items', request_id, rank, user_id, l.item_id, score
        FROM list_requests JOIN for_users l USING (user_id) WHERE choice = '1'
        UNION SELECT 'users', request_id, rank, l.user_id, item_id, score
        FROM list_requests JOIN for_items l USING (item_id) WHERE choice = '2')""",
    "SELECT answers.*, rating AS known_rating FROM answers LEFT JOIN pairs USING (user_id, item_id)",
)

RECOMMENDED_PARTS = query(
    """purchases AS (
        SELECT o_custkey AS user_id, l_partkey AS item_id, ceil(l_quantity / 10) AS rating
        FROM lineitem JOIN orders ON l_orderkey = o_orderkey)""",
    pairs("purchases"),
    neighbors_cte("item", 20),
    all_scores_cte("item"),
    top_n_cte("user", 10),
    "SELECT user_id, rank, item_id, p_name AS title, score FROM lists LEFT JOIN part ON p_partkey = item_id",
)

USER_BASED_UNSEEN_ITEMS = unseen_lists_query("user", pairs())

LIST_CHANGES = query(
    f"before AS ({unseen_lists_query('item', latest('ratings', 'pairs'))})",
    f"later AS ({unseen_lists_query('item', latest(BOTH_DELIVERIES, 'pairs'))})",
    """SELECT user_id, item_id,
        CASE WHEN a.rank IS NULL THEN 'added' WHEN b.rank IS NULL THEN 'removed' ELSE 'moved' END AS change,
        a.rank AS old_rank, b.rank AS new_rank
    FROM before a FULL JOIN later b USING (user_id, item_id) WHERE a.rank IS DISTINCT FROM b.rank""",
)

LISTS_AND_SIMILAR_IDS = union_both_kinds(_list_responses_query)

REQUESTED_ID_LOOKUPS = union_both_kinds(_id_lookup_query)

SCORES_AS_OF_REQUESTS = query(
    latest("ratings", "starting"),
    neighbors_cte("item", source="starting"),
    "asked AS (SELECT DISTINCT * FROM score_requests)",
    f"""known AS (
        SELECT request_id, r.* FROM asked JOIN (FROM ratings WHERE {VALID_RATING_FILTER}) r USING (user_id)
        UNION ALL
        SELECT request_id, r.* FROM asked JOIN (FROM new_ratings WHERE {VALID_RATING_FILTER}) r USING (user_id)
        WHERE received_at < requested_at)""",
    """profiles AS (
        SELECT request_id, item_id AS rated_id, rating FROM known
        QUALIFY row_number() OVER (
            PARTITION BY request_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1)""",
    """sums AS (
        SELECT request_id, user_id, item_id, count(rating) AS n_known, CAST(count(weight) AS INT) AS n_rated,
            coalesce(sum(rating * weight) / nullif(sum(weight), 0), 0) AS mean
        FROM asked LEFT JOIN profiles USING (request_id) LEFT JOIN neighbors ON id = item_id AND neighbor_id = rated_id
        GROUP BY ALL)""",
    """SELECT request_id, user_id, item_id, n_known, if(n_known > 0 AND id = item_id, n_rated, NULL) AS support,
        if(n_known > 0 AND id = item_id, mean, NULL) AS score
    FROM sums LEFT JOIN (SELECT DISTINCT id FROM neighbors) ON id = item_id""",
)

"""DuckDB reference queries for the exact final tables of the jobs in :mod:`tastegraph.jobs.streams`."""

from tastegraph.jobs.sql_parts import (
    BOTH_DELIVERIES,
    ERROR_METRICS,
    RATING_LINES,
    SCORE_REQUESTS,
    VALID_RATING_FILTER,
    latest,
    neighbors_cte,
    pairs,
    query,
    scored_cte,
    unseen_lists_query,
)

VALID_RATING_LINES = query(
    RATING_LINES,
    f"SELECT line_id, file_name, user_id, item_id, rating FROM parsed_lines WHERE {VALID_RATING_FILTER}",
)

CURRENT_RATINGS = query(latest("ratings", "winners"), "SELECT * FROM winners")

DAILY_COUNTS = f"""
    SELECT CAST(rated_at AS DATE) AS rated_on, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
        count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating
    FROM (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings WHERE {VALID_RATING_FILTER} AND rated_at IS NOT NULL)
    GROUP BY rated_on"""

CURRENT_SIMILAR_ITEMS = query(
    latest("ratings", "winners"),
    neighbors_cte("item", 10, "winners"),
    "SELECT id AS item_id, rank, neighbor_id, similarity FROM neighbors",
)

CURRENT_SIMILAR_USERS = query(
    latest("ratings", "winners"),
    neighbors_cte("user", 10, "winners"),
    "SELECT id AS user_id, rank, neighbor_id, similarity FROM neighbors",
)

CURRENT_UNSEEN_LISTS = unseen_lists_query(
    "item",
    latest("ratings", "starting"),
    latest(BOTH_DELIVERIES, "pairs"),
    trained_on="starting",
)

ANSWERED_SCORE_REQUESTS = query(
    pairs(),
    neighbors_cte("user"),
    SCORE_REQUESTS,
    scored_cte("user", "asked"),
    "SELECT request_id, user_id, item_id, score FROM scored",
)

DAILY_MODEL_ERROR = query(
    pairs(),
    neighbors_cte("item"),
    scored_cte("item", f"(FROM new_ratings WHERE {VALID_RATING_FILTER})"),
    f"SELECT CAST(received_at AS DATE) AS received_on, {ERROR_METRICS} FROM scored GROUP BY received_on",
)

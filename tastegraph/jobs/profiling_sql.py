"""DuckDB reference queries for the exact results of the jobs in :mod:`tastegraph.jobs.profiling`."""

from tastegraph.jobs.sql_parts import REQUESTED_IDS, VALID_RATING_FILTER, pairs, query

_MATRIX = """matrix AS (
    SELECT 'item' AS kind, item_id AS id, user_id AS via, rating FROM pairs
    UNION ALL SELECT 'user', user_id, item_id, rating FROM pairs)"""

LOG_COUNTS = query(
    pairs(),
    f"""SELECT (SELECT count(*) FROM ratings) AS n_rows, (SELECT count(*) FROM ratings WHERE {VALID_RATING_FILTER}) AS n_ratings,
        count(*) AS n_pairs, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
        n_pairs / nullif(n_users * n_items, 0) AS density
    FROM pairs""",
)

DEGREE_BANDS = query(
    pairs(),
    _MATRIX,
    "degrees AS (SELECT kind, id, count(*) AS d FROM matrix GROUP BY ALL)",
    """SELECT kind, CAST(2 ** floor(log2(d)) AS BIGINT) AS band, count(*) AS n_ids, CAST(sum(d) AS BIGINT) AS n_ratings,
        max(d) AS max_degree, CAST(sum(d * (d - 1) // 2) AS BIGINT) AS n_co_pairs
    FROM degrees GROUP BY ALL""",
)

MATRIX_BY_USER_AND_ITEM = query(pairs(), _MATRIX, "SELECT * FROM matrix")

USER_PROFILES = query(
    pairs(),
    """SELECT user_id, count(*) AS n_items, list({item_id: item_id, rating: rating} ORDER BY item_id) AS profile
    FROM pairs GROUP BY user_id""",
)

ITEM_PROFILES = query(
    pairs(),
    """SELECT item_id, count(*) AS n_users, list({user_id: user_id, rating: rating} ORDER BY user_id) AS profile
    FROM pairs GROUP BY item_id""",
)

REQUESTED_PROFILES = query(
    pairs(),
    _MATRIX,
    REQUESTED_IDS,
    "SELECT kind, id, via AS other_id, rating FROM matrix JOIN listed_ids USING (kind, id)",
)

TITLED_RATINGS = query(
    pairs(),
    "SELECT p.*, title, m.item_id IS NOT NULL AS listed FROM pairs p LEFT JOIN movies m ON m.item_id = p.item_id",
)

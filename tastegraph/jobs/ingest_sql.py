"""DuckDB reference queries for the jobs in :mod:`tastegraph.jobs.ingest`."""

from tastegraph.jobs.sql_parts import (
    CATALOG_LINES,
    RATING_LINES,
    VALID_RATING_FILTER,
    latest,
    query,
)

RATING_FILE_CHECKS = query(
    RATING_LINES,
    """problems AS (
        SELECT *, CASE WHEN n_fields < 3 THEN 'short' WHEN user_id IS NULL OR item_id IS NULL THEN 'id'
                       WHEN rating IS NULL THEN 'rating' END AS problem
        FROM parsed_lines)""",
    """SELECT file_name, count(*) AS n_lines, count(*) FILTER (problem = 'short') AS n_short,
        count(*) FILTER (problem = 'id') AS n_bad_id, count(*) FILTER (problem = 'rating') AS n_bad_rating,
        min(line_id) FILTER (problem IS NOT NULL) AS first_bad_line_id, count(problem) = 0 AS accepted
    FROM problems GROUP BY file_name""",
)

PAIR_SUMMARIES = f"""
    SELECT user_id, item_id, count(*) AS n_rows, max(rating) AS max_rating, avg(rating) AS mean_rating,
        count(DISTINCT rating) > 1 AS conflicting
    FROM ratings WHERE {VALID_RATING_FILTER} GROUP BY user_id, item_id"""

MERGED_RATINGS = query(
    latest("ratings", "stored"),
    latest("(FROM ratings UNION ALL FROM new_ratings)", "merged"),
    """SELECT m.*,
        CASE WHEN s.rating IS NULL THEN 'inserted'
             WHEN s.rating = m.rating AND s.rated_at IS NOT DISTINCT FROM m.rated_at THEN 'kept'
             ELSE 'updated' END AS action
    FROM merged m LEFT JOIN stored s USING (user_id, item_id)""",
)

MERGED_CATALOG = query(
    CATALOG_LINES,
    """SELECT coalesce(d.item_id, m.item_id) AS item_id, coalesce(d.title, m.title) AS title,
        CASE WHEN m.item_id IS NULL THEN 'inserted'
             WHEN d.title IS NOT NULL AND d.title IS DISTINCT FROM m.title THEN 'updated' ELSE 'kept' END AS action
    FROM movies m FULL JOIN delivered_titles d ON m.item_id = d.item_id""",
)

"""DuckDB common table expressions (CTEs) shared by the ``*_sql`` modules.

These are naive reference implementations that use self-joins and cross joins, so they only suit small datasets.
"""

from __future__ import annotations

from collections.abc import Callable

_OPPOSITE_KIND = {"item": "user", "user": "item"}

VALID_RATING_FILTER = "user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)"
BOTH_DELIVERIES = "(FROM ratings UNION ALL FROM new_ratings)"
DIGEST = "md5('42:' || user_id || ':' || item_id)"
PAIR_HASH = f"CAST('0x' || substr({DIGEST}, 1, 8) AS BIGINT)"
ERROR_METRICS = """count(*) AS n_total, count(score) AS n_scored,
    sqrt(sum((score - rating) ** 2) / count(*)) AS rmse, sqrt(avg((score - rating) ** 2)) AS rmse_scored"""

SCORE_REQUESTS = (
    "asked AS (SELECT DISTINCT request_id, user_id, item_id FROM score_requests)"
)

REQUESTED_IDS = """listed_ids AS (
    SELECT 'user' AS kind, user_id AS id FROM list_requests WHERE choice = '1'
    UNION SELECT 'item', item_id FROM list_requests WHERE choice = '2')"""

SPLITS = f"""splits AS (
    SELECT *, CASE WHEN {PAIR_HASH} % 10000 < 8000 THEN 'train'
                   WHEN {PAIR_HASH} % 10000 < 9000 THEN 'validation' ELSE 'test' END AS split
    FROM pairs),
train AS (SELECT * EXCLUDE (split) FROM splits WHERE split = 'train'),
validation AS (SELECT * EXCLUDE (split) FROM splits WHERE split = 'validation'),
test AS (SELECT * EXCLUDE (split) FROM splits WHERE split = 'test')"""

RATING_LINES = r"""parsed_lines AS (
    SELECT line_id, file_name, len(f) AS n_fields,
        CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
        CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS item_id,
        CASE WHEN regexp_full_match(f[3], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              AND isfinite(TRY_CAST(f[3] AS DOUBLE)) THEN TRY_CAST(f[3] AS DOUBLE) END AS rating
    FROM (SELECT *, string_split(line, chr(9)) AS f FROM rating_lines))"""

CATALOG_LINES = """decoded_lines AS (
    SELECT line_id, coalesce(
        TRY(decode(line_bytes)),
        array_to_string([chr(CAST('0x' || h AS INT)) FOR h IN regexp_extract_all(hex(line_bytes), '..')], '')) AS line
    FROM movie_lines),
delivered_titles AS (
    SELECT TRY_CAST(f[1] AS BIGINT) AS item_id, nullif(f[2], '') AS title
    FROM (SELECT line_id, string_split(line, '|') AS f FROM decoded_lines)
    WHERE regexp_full_match(f[1], '[+-]?[0-9]+') AND item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_id DESC) = 1)"""


def query(*parts: str) -> str:
    """Build a query from a sequence of CTEs followed by a final SELECT."""
    return "WITH " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def union_both_kinds(build_query: Callable[[str], str]) -> str:
    """Union the item and user variants of a query, adding a leading ``kind`` column."""
    return "\nUNION ALL ".join(
        f"SELECT '{kind}' AS kind, * FROM ({build_query(kind)})"
        for kind in _OPPOSITE_KIND
    )


def pairs(source: str = "ratings", name: str = "pairs") -> str:
    """Build a CTE with the highest valid rating for each user-item pair."""
    return f"{name} AS (SELECT user_id, item_id, max(rating) AS rating FROM {source} WHERE {VALID_RATING_FILTER} GROUP BY ALL)"


def latest(source: str, name: str) -> str:
    """Build a CTE with the latest valid rating for each user-item pair."""
    return f"""{name} AS (
    SELECT user_id, item_id, rating, rated_at FROM {source} WHERE {VALID_RATING_FILTER}
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1)"""


def similarities(kind: str, source: str = "pairs") -> str:
    """Build a query returning ``id``, ``neighbor_id``, ``n_common``, ``cosine`` and ``pearson`` for co-occurring ids."""
    return f"""
    WITH entries AS (SELECT {kind}_id AS id, {_OPPOSITE_KIND[kind]}_id AS via, rating FROM {source}),
    sums AS (
        SELECT id, sum(rating) AS total, sum(rating * rating) AS squares, (SELECT count(DISTINCT via) FROM entries) AS n
        FROM entries GROUP BY id),
    dots AS (
        SELECT a.id, b.id AS neighbor_id, count(*) AS n_common, sum(a.rating * b.rating) AS dot
        FROM entries a JOIN entries b ON a.via = b.via AND a.id <> b.id AND a.rating <> 0 AND b.rating <> 0
        GROUP BY ALL)
    SELECT dots.id, neighbor_id, n_common, dot / sqrt(a.squares * b.squares) AS cosine,
        (a.n * dot - a.total * b.total)
            / nullif(sqrt((a.n * a.squares - a.total * a.total) * (b.n * b.squares - b.total * b.total)), 0) AS pearson
    FROM dots JOIN sums a ON a.id = dots.id JOIN sums b ON b.id = neighbor_id"""


def neighbors_cte(
    kind: str,
    k: int = 500,
    source: str = "pairs",
    metric: str = "cosine",
    name: str = "neighbors",
) -> str:
    """Build a CTE of each id's ``k`` nearest neighbours, with ``similarity``, its fixed-point ``weight`` and ``rank``."""
    return f"""{name} AS (
    SELECT id, neighbor_id, weight, weight / 1e9 AS similarity,
        CAST(row_number() OVER (PARTITION BY id ORDER BY weight DESC, neighbor_id) AS INT) AS rank
    FROM (SELECT *, CAST(round({metric} * 1e9) AS BIGINT) AS weight FROM ({similarities(kind, source)}))
    WHERE {"weight > 0" if metric == "pearson" else "true"}
    QUALIFY rank <= {k})"""


def scored_cte(
    kind: str, requests: str, source: str = "pairs", max_rank: str = "n.rank"
) -> str:
    """Build the ``scored`` CTE, which adds ``outcome``, ``support`` and ``score`` to each row of ``requests``."""
    id_col = f"{kind}_id"
    other_id_col = f"{_OPPOSITE_KIND[kind]}_id"
    return f"""numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS number FROM {requests}),
evidence AS (
    SELECT number, count(*) AS n_rated, sum(r.rating * weight) / nullif(sum(weight), 0) AS mean
    FROM numbered q JOIN neighbors n ON n.id = q.{id_col} AND n.rank <= {max_rank}
    JOIN {source} r ON r.{other_id_col} = q.{other_id_col} AND r.{id_col} = n.neighbor_id
    GROUP BY number),
outcomes AS (
    SELECT * EXCLUDE (number),
        CASE WHEN NOT EXISTS (FROM {source} r WHERE r.{other_id_col} = q.{other_id_col}) THEN 'no_profile'
             WHEN NOT EXISTS (FROM neighbors n WHERE n.id = q.{id_col}) THEN 'no_neighbors'
             WHEN n_rated IS NULL THEN 'no_evidence' ELSE 'scored' END AS outcome
    FROM numbered q LEFT JOIN evidence USING (number)),
scored AS (
    SELECT * EXCLUDE (n_rated, mean),
        CASE WHEN outcome IN ('no_evidence', 'scored') THEN CAST(coalesce(n_rated, 0) AS INT) END AS support,
        CASE WHEN outcome IN ('no_evidence', 'scored') THEN coalesce(mean, 0) END AS score
    FROM outcomes)"""


def all_scores_cte(kind: str, source: str = "pairs") -> str:
    """Build the ``all_scores`` CTE of all scorable user-item pairs, with ``score`` rounded to nine decimal places."""
    id_col = f"{kind}_id"
    other_id_col = f"{_OPPOSITE_KIND[kind]}_id"
    return f"""means AS (
    SELECT n.id AS {id_col}, r.{other_id_col}, sum(rating * weight) / nullif(sum(weight), 0) AS mean
    FROM neighbors n JOIN {source} r ON r.{id_col} = n.neighbor_id GROUP BY ALL),
all_scores AS (
    SELECT user_id, item_id, round(coalesce(mean, 0), 9) + 0.0 AS score
    FROM (SELECT DISTINCT id AS {id_col} FROM neighbors) CROSS JOIN (SELECT DISTINCT {other_id_col} FROM {source})
    LEFT JOIN means USING (user_id, item_id))"""


def top_n_cte(
    target: str, n: int, scores: str = "all_scores", name: str = "lists"
) -> str:
    """Build a CTE with the top ``n`` recommendations by score for each id of the ``target`` kind."""
    return f"""{name} AS (
    SELECT {target}_id,
        CAST(row_number() OVER (PARTITION BY {target}_id ORDER BY score DESC, {_OPPOSITE_KIND[target]}_id) AS INT) AS rank,
        {_OPPOSITE_KIND[target]}_id, score
    FROM {scores} QUALIFY rank <= {n})"""


def unseen_lists_query(kind: str, *ctes: str, trained_on: str = "pairs") -> str:
    """Build a query for each user's top 15 unseen items. ``ctes`` must define ``pairs``, the users' ratings."""
    top_unseen_cte = top_n_cte(
        "user", 15, scores="all_scores ANTI JOIN pairs USING (user_id, item_id)"
    )
    return query(
        *ctes,
        neighbors_cte(kind, source=trained_on),
        all_scores_cte(kind),
        top_unseen_cte,
        "SELECT * FROM lists",
    )

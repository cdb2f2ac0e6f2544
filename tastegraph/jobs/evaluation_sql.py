"""DuckDB reference queries for the jobs in :mod:`tastegraph.jobs.evaluation`."""

from tastegraph.jobs.sql_parts import (
    PAIR_HASH,
    ERROR_METRICS,
    SPLITS,
    all_scores_cte,
    union_both_kinds,
    top_n_cte,
    neighbors_cte,
    pairs,
    query,
    scored_cte,
)


def _holdout_query(kind: str, split: str, select: str, metric: str = "cosine") -> str:
    return query(
        pairs(),
        SPLITS,
        neighbors_cte(kind, 500, "train", metric),
        scored_cte(kind, split, "train"),
        select,
    )


def evaluate_by_kind_and_k(select: str, *rating_ctes: str) -> str:
    """Build a query that runs ``select`` on the held-out pairs, scored by both model kinds at five values of ``k``."""
    per_k_cte = "per_k AS (SELECT *, unnest([200, 400, 600, 800, 1000]) AS k FROM splits WHERE split <> 'train')"

    def build_query(kind: str) -> str:
        model_cte = neighbors_cte(kind, 1000, "train")
        return query(
            *rating_ctes,
            SPLITS,
            per_k_cte,
            model_cte,
            scored_cte(kind, "per_k", "train", "q.k"),
            select,
        )

    return union_both_kinds(build_query)


def _fold_error_query(fold: int) -> str:
    return query(
        pairs(),
        f"held_out AS (SELECT * FROM pairs WHERE {PAIR_HASH} % 5 = {fold})",
        f"train AS (SELECT * FROM pairs WHERE {PAIR_HASH} % 5 <> {fold})",
        neighbors_cte("item", source="train"),
        scored_cte("item", "held_out", "train"),
        f"SELECT {fold} AS fold, {ERROR_METRICS} FROM scored",
    )


def _bias_iteration_ctes(step: int) -> str:
    return f"""items_{step} AS MATERIALIZED (
    SELECT item_id, count(*) AS n_ratings, sum(rest - u.bias) / (1.1::DOUBLE * count(*)) AS bias
    FROM centred JOIN users_{step - 1} u USING (user_id) GROUP BY item_id),
users_{step} AS MATERIALIZED (
    SELECT user_id, count(*) AS n_ratings, sum(rest - i.bias) / (1.1::DOUBLE * count(*)) AS bias
    FROM centred JOIN items_{step} i USING (item_id) GROUP BY user_id)"""


SPLIT_RATINGS = query(pairs(), SPLITS, "SELECT * FROM splits")

HELD_OUT_PAIRS = query(
    pairs(), SPLITS, "SELECT split, user_id, item_id FROM splits WHERE split <> 'train'"
)

SPLIT_COUNTS = query(
    pairs(),
    SPLITS,
    """SELECT split, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
        count(rating) FILTER (
            user_id NOT IN (SELECT user_id FROM train) OR item_id NOT IN (SELECT item_id FROM train)) AS n_cold
    FROM (SELECT unnest(['train', 'validation', 'test']) AS split) LEFT JOIN splits USING (split) GROUP BY split""",
)

_PREDICTIONS = "SELECT user_id, item_id, rating AS actual, score FROM scored WHERE score IS NOT NULL"

VALIDATION_PREDICTIONS = union_both_kinds(
    lambda kind: _holdout_query(kind, "validation", _PREDICTIONS)
)

TEST_ERRORS = union_both_kinds(
    lambda kind: _holdout_query(kind, "test", f"SELECT {ERROR_METRICS} FROM scored")
)

PEARSON_TEST_ERROR = _holdout_query(
    "item", "test", f"SELECT {ERROR_METRICS} FROM scored", "pearson"
)

NEXT_DELIVERY_ERROR = query(
    pairs(),
    pairs("new_ratings ANTI JOIN pairs USING (user_id, item_id)", "later"),
    neighbors_cte("item"),
    scored_cte("item", "later"),
    f"SELECT {ERROR_METRICS} FROM scored",
)

VALIDATION_ERROR_PER_K = (
    f"SELECT k, {ERROR_METRICS} FROM scored WHERE split = 'validation' GROUP BY k"
)

ERRORS_BY_K = evaluate_by_kind_and_k(VALIDATION_ERROR_PER_K, pairs())

BEST_K = evaluate_by_kind_and_k(
    f"""SELECT k, max(rmse) FILTER (split = 'validation') AS validation_rmse,
        max(rmse) FILTER (split = 'test') AS test_rmse
    FROM (SELECT k, split, {ERROR_METRICS} FROM scored GROUP BY k, split)
    GROUP BY k ORDER BY round(validation_rmse, 6), k LIMIT 1""",
    pairs(),
)

COVERAGE_BY_K = evaluate_by_kind_and_k(
    """SELECT k, count(*) FILTER (support IS NULL) AS n_dropped, count(*) FILTER (support = 0) AS n_no_evidence,
        count(*) FILTER (support > 0) AS n_supported, avg(support) AS mean_support
    FROM scored WHERE split = 'validation' GROUP BY k""",
    pairs(),
)

FOLD_ERRORS = "\nUNION ALL ".join(f"({_fold_error_query(fold)})" for fold in range(5))

ERRORS_BY_USER_ACTIVITY = _holdout_query(
    "user",
    "test",
    f"""SELECT coalesce(CAST(2 ** floor(log2(n)) AS BIGINT), 0) AS band, {ERROR_METRICS}
    FROM scored LEFT JOIN (SELECT user_id, count(*) AS n FROM train GROUP BY user_id) USING (user_id) GROUP BY band""",
)

MEAN_PREDICTOR_ERRORS = query(
    pairs(),
    SPLITS,
    """guesses AS (
        SELECT model, rating, CASE model WHEN 'user_mean' THEN by_user WHEN 'item_mean' THEN by_item END AS own_mean
        FROM (SELECT unnest(['global_mean', 'user_mean', 'item_mean']) AS model) LEFT JOIN test ON true
        LEFT JOIN (SELECT user_id, avg(rating) AS by_user FROM train GROUP BY user_id) USING (user_id)
        LEFT JOIN (SELECT item_id, avg(rating) AS by_item FROM train GROUP BY item_id) USING (item_id))""",
    """SELECT model, count(rating) AS n_total,
        count(rating) FILTER (own_mean IS NULL AND model <> 'global_mean') AS n_fallback,
        sqrt(avg((coalesce(own_mean, (SELECT avg(rating) FROM train)) - rating) ** 2)) AS rmse
    FROM guesses GROUP BY model""",
)

BIASES = query(
    pairs(),
    "centred AS MATERIALIZED (SELECT user_id, item_id, rating - avg(rating) OVER () AS rest FROM pairs)",
    "users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM pairs)",
    *(_bias_iteration_ctes(step) for step in range(1, 21)),
    "SELECT 'item' AS kind, item_id AS id, n_ratings, bias FROM items_20 UNION ALL SELECT 'user', * FROM users_20",
)

LIST_QUALITY = query(
    pairs(),
    SPLITS,
    neighbors_cte("item", source="train"),
    all_scores_cte("item", "train"),
    top_n_cte("user", 15, scores="all_scores ANTI JOIN train USING (user_id, item_id)"),
    """per_user AS (
        SELECT count(rank) AS hits, count(*) AS liked
        FROM test SEMI JOIN train USING (user_id) LEFT JOIN lists USING (user_id, item_id)
        WHERE rating >= 4 GROUP BY user_id)""",
    """SELECT count(*) AS n_users, avg(hits / 15) AS precision_at_15, avg(hits / liked) AS recall_at_15,
        avg(least(hits, 1)) AS hit_rate
    FROM per_user""",
)

ITEM_EXPOSURE = query(
    pairs(),
    neighbors_cte("user"),
    all_scores_cte("user"),
    top_n_cte("user", 15),
    """SELECT item_id, n_raters, count(rank) AS n_lists, min(rank) AS best_rank
    FROM (SELECT item_id, count(*) AS n_raters FROM pairs GROUP BY item_id) LEFT JOIN lists USING (item_id)
    GROUP BY ALL""",
)

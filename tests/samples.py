"""Small synthetic rating matrices for tests, represented as ``{(user_id, item_id): rating}``."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Ratings = dict[tuple[int, int], float]

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
RATINGS_SCHEMA = "user_id long, item_id long, rating double"

# User 5 and item 50 are disconnected from all other users and items.
_TINY_RATINGS_BY_USER = {
    1: {10: 5, 20: 3, 30: 4},
    2: {10: 4, 30: 5, 40: 1},
    3: {20: 2, 40: 5},
    4: {10: 1, 20: 5, 40: 4},
    5: {50: 3},
}
TINY_RATINGS = {
    (user, item): float(rating)
    for user, row in _TINY_RATINGS_BY_USER.items()
    for item, rating in row.items()
}
TINY_HELD_OUT = {
    (1, 40): 2.0,
    (2, 20): 3.0,
    (3, 10): 1.0,
    (4, 30): 2.0,
    (5, 10): 4.0,
    (1, 50): 3.0,
    (9, 10): 5.0,
}

BUSY_USER, HIT_ITEM = 7, 11


def make_edge_case_ratings(
    seed: int = 0, n_users: int = 50, n_items: int = 40
) -> Ratings:
    """Generate sparse, skewed ratings where one user rates almost every item and almost every user rates one item.

    Covers all valid edge cases: zero and negative ratings, min/max ids, an isolated pair, and ids with only a zero rating.
    """
    rng = random.Random(seed)
    users = [*range(n_users), LOWEST_ID, HIGHEST_ID]
    items = [*range(n_items), LOWEST_ID, 5_000_000_000]
    rating_values = [1.0, 2.0, 2.5, 3.0, 4.0, 4.0, 5.0, 5.0] * 3 + [
        0.0,
        -1.0,
        -4.0,
        10.0,
    ]
    pairs = [
        (user, item) for user in users for item in rng.sample(items, rng.randint(0, 4))
    ]
    pairs += [(BUSY_USER, item) for item in items[:-3]] + [
        (user, HIT_ITEM) for user in users[3:]
    ]
    return {pair: rng.choice(rating_values) for pair in pairs} | {
        (9001, 9001): 3.0,
        (9002, 0): 0.0,
        (0, 9002): 0.0,
    }


def make_low_rank_ratings(
    seed: int = 0, n_users: int = 60, n_items: int = 50
) -> Ratings:
    """Generate ratings from two latent factors, so a model can beat the mean baseline on held-out data."""
    rng = random.Random(seed)
    user_factors = {
        user: (rng.gauss(0, 1), rng.gauss(0, 1))
        for user in [*range(n_users), HIGHEST_ID]
    }
    item_factors = {
        item: (rng.gauss(0, 1), rng.gauss(0, 1))
        for item in [*range(n_items), LOWEST_ID]
    }
    return {
        (user, item): round(6 + 1.5 * (a * c + b * d)) / 2
        for user, (a, b) in user_factors.items()
        for item, (c, d) in item_factors.items()
        if rng.random() < 0.5 or (user == BUSY_USER and item > 2)
    }


def transpose_ratings(ratings: Ratings) -> Ratings:
    """Return the ratings with user and item ids swapped."""
    return {(item, user): rating for (user, item), rating in ratings.items()}


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a JVM-backed DataFrame, so reading it does not start a Python worker."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_ratings_df(spark: SparkSession, ratings: Ratings) -> DataFrame:
    """Create a ratings DataFrame with one row per user-item pair."""
    return make_df(
        spark, [(*pair, rating) for pair, rating in ratings.items()], RATINGS_SCHEMA
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )

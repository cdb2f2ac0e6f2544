"""Deterministic hashing of user-item pairs.

The hash depends only on the seed and the two ids. Row order, partitioning, task retries and later
batches therefore never move a pair to another split, fold or sample.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def pair_digest(seed: int = DEFAULT_SEED) -> Column:
    """Return the MD5 of ``<seed>:<user_id>:<item_id>`` in lower-case hex."""
    return F.md5(F.concat_ws(":", F.lit(seed), F.col("user_id"), F.col("item_id")))


def pair_bucket(n_buckets: int, seed: int = DEFAULT_SEED) -> Column:
    """Return a hash bucket in ``[0, n_buckets)``, computed from the first eight hex digits of the pair's digest."""
    return (
        F.conv(F.substring(pair_digest(seed), 1, 8), 16, 10).cast("long") % n_buckets
    ).cast("int")

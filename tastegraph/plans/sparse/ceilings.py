"""Exact early termination for top-N weighted means: most rows only need to score the first few columns.

With non-negative weights, a weighted mean cannot exceed its maximum value. That maximum is the upper bound (``ceiling``)
of a value vector. The bound of a weight vector is infinity if any weight is negative, and minus infinity otherwise.
No positive score exceeds both its row's bound and its column's bound.

Columns are sorted by descending bound and then by id, and rows are scored against the leading columns first. A row is
*finalized* if no later column could outscore the last entry of its top-N list, or tie with it and have a lower id.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tastegraph.functions.numeric import to_billionths
from tastegraph.plans.ranking import with_running_total
from tastegraph.plans.scratch import (
    materialize_and_clean_up,
    materialize,
    scratch_folder,
    write_and_read,
)
from tastegraph.plans.skew import estimated_bytes, lookup
from tastegraph.plans.sparse.kernel import WeightedMean
from tastegraph.plans.sparse.product import best_cells
from tastegraph.plans.sparse.sieve import prefilter_cols
from tastegraph.sources.filesystem import HadoopPath

# Below both thresholds (total input records, column bytes), one full product is cheaper than several partial ones.
MIN_RECORDS = 1_000_000
MIN_COLUMN_BYTES = 128 << 20
# Fraction of the bounded columns scored in each pass. Unbounded columns are always included.
LEADING_SHARES = (1 / 16, 1 / 4)
# Stop after a pass that finalizes less than this fraction of its rows.
MIN_SETTLED_SHARE = 0.1
# Tolerance for floating-point error, which can push a computed mean above its maximum value.
_MARGIN = 1e-12


def finalize_lists_early(
    rows: DataFrame, cols: DataFrame, scorer: WeightedMean, n: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return DataFrames of finalized top-N lists (``id``, ``cols``, ``scores``) and the remaining row vectors."""
    n_records = cols.count()
    # The planner's size estimate is only reliable for file-backed tables.
    if rows.count() + n_records < MIN_RECORDS and not (
        cols.inputFiles() and estimated_bytes(cols) >= MIN_COLUMN_BYTES
    ):
        return [], rows
    pending_ids = _ceilings(rows, scorer.weights == "row")
    ranked_cols = _ceilings(cols, scorer.weights == "col").withColumn(
        "order", -F.col("ceiling")
    )
    ranked_cols = materialize(
        with_running_total(ranked_cols, ["order", "id"], F.lit(1), "place"), "lined-up"
    )
    n_cols, n_unbounded = ranked_cols.agg(
        F.count("*"), F.count_if(F.col("ceiling") == math.inf)
    ).first()

    def select_leading_cols(pending_rows: DataFrame, next_col: Row) -> DataFrame:
        if n_records > n_cols:
            leading_ids = materialize(
                ranked_cols.filter(F.col("place") < next_col.place).select("id"),
                "leading-ids",
            )
            return lookup(cols, leading_ids, "id", "left_semi")
        # Each column is a single record, so compute its bound inline. A join would also shuffle the non-leading columns.
        upper_bound = _ceiling(
            F.array_min("values"), F.array_max("values"), scorer.weights == "col"
        )
        is_leading = (upper_bound > next_col.ceiling) | (
            (upper_bound == next_col.ceiling) & (F.col("id") < next_col.id)
        )
        return prefilter_cols(pending_rows, cols.filter(is_leading))

    def compute_finalized_lists(
        pending_rows: DataFrame, row_bounds: DataFrame, next_col: Row
    ) -> DataFrame:
        top_lists = best_cells(
            pending_rows,
            materialize(select_leading_cols(pending_rows, next_col), "leading"),
            scorer,
            n,
        )
        last_score = F.get("scores", n - 1)
        last_col = F.get("cols", n - 1)
        upper_bound = F.greatest("ceiling", F.lit(next_col.ceiling))
        beats_bound = (last_score > upper_bound) | (
            (last_score == upper_bound) & (last_col < next_col.id)
        )
        return (
            top_lists.join(row_bounds, "id")
            .filter((last_score > 0) & beats_bound)
            .select("id", "cols", "scores")
        )

    finalized, folders = [], []
    for fraction in LEADING_SHARES:
        n_leading = n_unbounded + math.ceil(fraction * (n_cols - n_unbounded))
        next_col, n_pending = (
            ranked_cols.filter(F.col("place") == n_leading + 1).first(),
            pending_ids.count(),
        )
        if not n_pending or next_col is None or 2 * n_leading > n_cols:
            break
        finalized.append(
            materialize_and_clean_up(
                rows.sparkSession,
                "settled",
                functools.partial(compute_finalized_lists, rows, pending_ids, next_col),
            )
        )
        pending_ids = materialize(
            pending_ids.join(finalized[-1], "id", "left_anti"), "open-ids"
        )
        folders.append(scratch_folder(rows.sparkSession, "open-rows"))
        rows = write_and_read(
            lookup(rows, pending_ids.select("id"), "id", "left_semi"), folders[-1]
        )
        if len(folders) > 1:
            HadoopPath(rows.sparkSession, folders.pop(0)).remove()
        if finalized[-1].count() < MIN_SETTLED_SHARE * n_pending:
            break
    return finalized, rows


def _ceilings(vectors: DataFrame, are_weights: bool) -> DataFrame:
    """Compute the upper bound (``ceiling``) for each ``id``, in billionths."""
    upper_bound = _ceiling(
        F.min(F.array_min("values")), F.max(F.array_max("values")), are_weights
    )
    return materialize(
        vectors.groupBy("id").agg(upper_bound.alias("ceiling")), "ceilings"
    )


def _ceiling(min_value: Column, max_value: Column, are_weights: bool) -> Column:
    if are_weights:
        return F.when(min_value < 0, math.inf).otherwise(-math.inf)
    max_value = F.nanvl(F.zeroifnull(max_value.cast("double")), F.lit(math.inf))
    return to_billionths(max_value + F.abs(max_value) * _MARGIN)

"""Exact pruning for a hub: a via (dimension) shared by most rows and columns, such as a film that everybody rated.

Scoring every pair would be quadratic, but only a few can reach a top-N list. Columns that share only the hub
with a row rank in the same order for every row, so the hub's posting list is truncated to its leading columns.
The pruned columns store their hub value separately, and it is added whenever they match on another via.

Each top-N list is then checked against an upper bound on the scores of the pruned columns. A list that
doesn't beat the bound may be incorrect and is recomputed without pruning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.numeric import to_billionths
from tastegraph.plans.scratch import materialize
from tastegraph.plans.skew import HotKeys, lookup
from tastegraph.plans.sparse.kernel import Correlation, Scorer
from tastegraph.plans.sparse.vectors import stat_columns

# Minimum number of products a hub must generate, in total and per input entry. Below either threshold,
# scoring every pair is cheaper than pruning.
MIN_HUB_PRODUCTS = 50_000_000
MIN_HUB_PRODUCTS_PER_ENTRY = 30
# For top-n lists, the hub's posting list retains 2n columns plus this many.
SPARE_LEADERS = 256
# Tolerance for floating-point differences between an upper bound and a score, which the kernel computes differently.
_UPPER_BOUND_MARGIN = 1e-14


def find_hub_vias(row_vias: HotKeys, col_vias: HotKeys, n: int, most: int) -> list[int]:
    """Return up to ``most`` vias that together generate enough products to justify top-``n`` pruning, or an empty list."""
    long_list_lengths = {
        via: length
        for via, length in col_vias.counts.items()
        if length > 2 * (2 * n + SPARE_LEADERS)
    }
    product_counts = {
        via: length * row_vias.counts.get(via, 0)
        for via, length in long_list_lengths.items()
    }
    threshold = max(
        MIN_HUB_PRODUCTS,
        MIN_HUB_PRODUCTS_PER_ENTRY * (row_vias.n_rows + col_vias.n_rows),
    )
    vias = [
        via
        for via in sorted(product_counts, key=product_counts.get, reverse=True)[:most]
        if product_counts[via] >= threshold / most
    ]
    return vias if sum(product_counts[via] for via in vias) >= threshold else []


@dataclass(frozen=True)
class Hub:
    """A hub, its column ``entries``, and bounds on the columns pruned from its posting list.

    ``priority`` and ``first_id`` identify the top-ranked pruned column. The others have the same priority and
    a higher id, or a priority of at most ``next_priority``. ``lowest_offset`` is a lower bound on the
    mean-centering term in Pearson correlation.
    """

    via: int
    scorer: Scorer
    entries: DataFrame
    priority: float
    first_id: int
    next_priority: float | None
    lowest_offset: float

    @classmethod
    def find(
        cls,
        cols: DataFrame,
        row_vias: HotKeys,
        col_vias: HotKeys,
        scorer: Scorer,
        n: int,
    ) -> Hub | None:
        """Return the hub that generates the most products, or None if top-``n`` pruning is not worthwhile."""
        vias = find_hub_vias(row_vias, col_vias, n, most=1)
        if not vias:
            return None
        via, n_leading = vias[0], 2 * n + SPARE_LEADERS
        priority = F.nanvl(_priority(scorer), F.lit(-math.inf))
        entries = materialize(
            _entries_at(cols, via).withColumn("priority", priority), "hub"
        )
        first_pruned = (
            entries.orderBy(F.desc("priority"), "id").offset(n_leading).first()
        )
        if first_pruned is None:
            return None
        next_priority, lowest_offset = entries.agg(
            F.max(F.when(F.col("priority") < first_pruned.priority, F.col("priority"))),
            F.min(_offset(scorer)),
        ).first()
        return cls(
            via,
            scorer,
            entries,
            first_pruned.priority,
            first_pruned.id,
            next_priority,
            lowest_offset,
        )

    def shorten(self, rows: DataFrame, cols: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Move each pruned column's hub entry into ``carries_hub`` and ``hub_value``. For rows, copy it instead."""
        is_pruned = (F.col("priority") < self.priority) | (
            (F.col("priority") == self.priority) & (F.col("id") >= self.first_id)
        )
        hub_position = F.array_position("vias", self.via).cast("int")

        def add_hub_stats(vectors: DataFrame, entries: DataFrame) -> DataFrame:
            joined = lookup(
                vectors,
                entries.selectExpr("id", "double(value) AS hub_value"),
                "id",
                "left",
            )
            has_hub_value = F.col("hub_value").isNotNull().cast("double")
            return joined.withColumns(
                {
                    "carries_hub": has_hub_value,
                    "hub_value": F.coalesce("hub_value", F.lit(0.0)),
                }
            )

        def remove_hub_entry(name: str) -> Column:
            remaining = F.concat(
                F.slice(name, 1, hub_position - 1),
                F.slice(name, hub_position + 1, F.size(name)),
            )
            return F.when(
                (F.col("carries_hub") > 0) & (hub_position > 0), remaining
            ).otherwise(F.col(name))

        pruned_arrays = {name: remove_hub_entry(name) for name in ("vias", "values")}
        cols = add_hub_stats(cols, self.entries.filter(is_pruned)).withColumns(
            pruned_arrays
        )
        return materialize(
            add_hub_stats(rows, _entries_at(rows, self.via)), "hub-rows"
        ), materialize(cols, "hub-columns")

    def rows_in_doubt(self, rows: DataFrame, top_lists: DataFrame, n: int) -> DataFrame:
        """Return the ``id`` of each row whose top-N list might be missing a pruned column."""
        last_score = F.get("scores", n - 1)
        last_col = F.get("cols", n - 1)
        upper_bound = self._ceiling(self.priority)
        wins_tie = (last_score == upper_bound) & (last_col < self.first_id)
        if self.next_priority is not None:
            wins_tie &= last_score > self._ceiling(self.next_priority)
        # A list whose scores drop to 0 may have been padded with a column that actually matches on the hub.
        is_exact = (
            (F.size("cols") == n)
            & (last_score > 0)
            & ((last_score > upper_bound) | wins_tie)
        )
        return (
            top_lists.join(_entries_at(rows, self.via), "id")
            .filter(~is_exact)
            .select("id")
        )

    def _ceiling(self, priority: float) -> Column:
        """Return a row's score upper bound, in billionths, for hub-only matches with at most this priority."""
        value = F.col("value").cast("double")
        if isinstance(self.scorer, Correlation):
            product_term = (self.scorer.size or 1) * priority * value / F.sqrt("spread")
            score = F.when(
                (value > 0) & (_offset(self.scorer) >= 0),
                product_term
                - _offset(self.scorer) * self.lowest_offset
                + _UPPER_BOUND_MARGIN,
            )
        else:
            score = F.greatest(
                value if self.scorer.weights == "col" else F.lit(priority), F.lit(0.0)
            )
        return F.coalesce(to_billionths(score), F.lit(math.inf))


def _entries_at(vectors: DataFrame, via: int) -> DataFrame:
    value = F.get("values", F.array_position("vias", via).cast("int") - 1)
    return vectors.filter(F.array_contains("vias", via)).select(
        "id", value.alias("value"), *stat_columns(vectors)
    )


def _priority(scorer: Scorer) -> Column:
    """Return the sort key for a column's hub entry. Scores of hub-only matches increase with this key."""
    value = F.col("value").cast("double")
    if isinstance(scorer, Correlation):
        # Square first so that mathematically equal ratios are bitwise identical and compare as ties.
        return F.signum(value) * F.sqrt(
            F.coalesce(F.try_divide(value * value, "spread"), F.lit(0.0))
        )
    return value if scorer.weights == "row" else F.lit(0.0)


def _offset(scorer: Scorer) -> Column:
    is_pearson = isinstance(scorer, Correlation) and scorer.size is not None
    return F.col("total") / F.sqrt("spread") if is_pearson else F.lit(0.0)

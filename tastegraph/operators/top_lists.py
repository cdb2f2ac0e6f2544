"""Exact top-N recommendations for a neighborhood model, without scoring every target against every candidate.

The sparse product of profiles and neighbor lists only has cells for pairs with supporting ratings. All other
candidates score 0, and since ties are broken by lowest id, only the lowest of those ids can appear in a list.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.numeric import BILLION, to_billionths
from tastegraph.plans.ranking import top_per_group, with_running_total
from tastegraph.plans.scratch import materialize_and_clean_up, materialize
from tastegraph.plans.skew import lookup, reusable_lookup
from tastegraph.plans.sparse.ceilings import finalize_lists_early
from tastegraph.plans.sparse.kernel import WeightedMean
from tastegraph.plans.sparse.product import all_cells, best_cells
from tastegraph.plans.sparse.sieve import prefilter_and_materialize
from tastegraph.plans.sparse.vectors import filter_to_shared_vias
from tastegraph.sources.keyed import KeyedRows

# Every tile receives the lowest n + SPARE_FILL candidate ids, used to pad lists with zero-score candidates.
SPARE_FILL = 1_000
_POSITIONS_PER_ROW = 10_000


def top_lists(
    targets: DataFrame,
    candidates: DataFrame,
    eligible: KeyedRows,
    scorer: WeightedMean,
    n: int,
) -> DataFrame:
    """Return ``id``, ``rank``, ``candidate_id`` and ``score`` for the top ``n`` candidates of each target.

    Both sides are sparse vectors. Every key of ``eligible`` is a candidate, whether or not it has a vector. Scores are
    rounded to nine decimal places, and ties are broken by lowest id.
    """
    fill_ids = eligible.lowest_keys(n + SPARE_FILL)
    early_results, targets = finalize_lists_early(targets, candidates, scorer, n)
    if early_results:
        candidates = prefilter_and_materialize(targets, candidates)

    last_score = F.get("scores", n - 1)
    last_id = F.get("cols", n - 1)
    has_enough_fill = (
        F.lit(True)
        if len(fill_ids) < n + SPARE_FILL
        else (last_score == 0) & (last_id <= fill_ids[-1])
    )
    is_final = F.coalesce(
        (last_score > 0) | (F.col("filled") & has_enough_fill), F.lit(False)
    )
    compute_lists = functools.partial(
        best_cells, targets, candidates, scorer, n, fill_ids
    )
    lists = materialize_and_clean_up(
        targets.sparkSession,
        "top-lists",
        lambda: compute_lists().withColumn("is_final", is_final),
    )

    final_lists = functools.reduce(
        DataFrame.unionByName,
        early_results,
        lists.filter("is_final").select("id", "cols", "scores"),
    )
    entries = final_lists.select(
        "id", F.posexplode(F.arrays_zip("cols", "scores")).alias("place", "entry")
    )
    ranked = entries.select(
        "id",
        (F.col("place") + 1).alias("rank"),
        F.col("entry.cols").alias("candidate_id"),
        F.col("entry.scores").alias("score"),
    )
    pending_ids = lists.filter("NOT is_final").select("id")
    if not pending_ids.isEmpty():
        pending_targets = reusable_lookup(
            targets, materialize(pending_ids, "still-open"), "id"
        )
        ranked = ranked.unionByName(
            _backfill_exhausted_lists(
                pending_targets,
                filter_to_shared_vias(pending_targets, candidates),
                eligible.keys(),
                scorer,
                n,
            )
        )
    return ranked.withColumn("score", F.col("score") / BILLION)


def _backfill_exhausted_lists(
    targets: DataFrame,
    candidates: DataFrame,
    candidate_ids: DataFrame,
    scorer: WeightedMean,
    n: int,
) -> DataFrame:
    """Compute the top-N lists for targets that ran out of fill ids.

    For a target with c cells, the lowest c + n ids include at least n zero-score candidates.
    """
    cells = all_cells(targets, candidates, scorer).select(
        F.col("row_id").alias("id"),
        F.col("col_id").alias("candidate_id"),
        to_billionths(F.col("score")).alias("score"),
    )
    cells = materialize(cells, "cells")
    cell_counts = (
        targets.select("id").distinct().join(cells.groupBy("id").count(), "id", "left")
    )
    search_depths = cell_counts.select(
        "id", (F.coalesce("count", F.lit(0)) + n).alias("depth")
    )

    chunks = search_depths.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "depth", F.lit(_POSITIONS_PER_ROW)))
    )
    positions = F.sequence(
        "first", F.least("depth", F.col("first") + _POSITIONS_PER_ROW - 1)
    )
    target_positions = chunks.repartition("id", "first").select(
        "id", F.explode(positions).alias("position")
    )
    ranked_ids = with_running_total(
        candidate_ids.toDF("candidate_id"), ["candidate_id"], F.lit(1), "position"
    )
    zero_score_pairs = lookup(target_positions, ranked_ids, "position").join(
        cells, ["id", "candidate_id"], "left_anti"
    )

    scored = cells.filter(~F.isnan("score")).unionByName(
        zero_score_pairs.select("id", "candidate_id", F.lit(0.0).alias("score"))
    )
    return top_per_group(scored, "id", [F.desc("score"), F.asc("candidate_id")], n)

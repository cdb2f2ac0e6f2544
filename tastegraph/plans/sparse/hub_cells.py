"""Exact nearest-neighbour search for vectors that share several hubs (very frequent vias, i.e. hot join keys).

With one hub, all rows rank the columns the same way. With several, each row weights the hubs differently, and their
contribution to a score is the dot product of two low-dimensional dense points. The hubs are therefore removed from the
sparse product: each vector stores its hub values as statistics, whose products are added to every score it is part of.

That leaves the pairs that share only hubs. The columns are partitioned into k-d tree cells by their points, and each
cell becomes a synthetic via with value 0, which joins a row to the cell's members without affecting their scores. A row
first probes its most promising cells. If the upper bound of any other cell could still reach its top-n list, the row is
recomputed with all such cells. Only points with large norms reach the lists, so cells are small there and grow towards
the origin.
"""

from __future__ import annotations

import dataclasses
import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.numeric import to_billionths
from tastegraph.plans.ranking import with_running_total
from tastegraph.plans.scratch import materialize
from tastegraph.plans.skew import lookup
from tastegraph.plans.sparse.hub_kernel import BoundingBoxes, KDTree, matrix_of
from tastegraph.plans.sparse.kernel import Correlation, CorrelationWithHubs
from tastegraph.plans.sparse.vectors import (
    from_entries,
    stat_columns,
    to_entries,
    to_links,
)

# Each hub adds a value to every entry, and bounding boxes prune less with each extra dimension.
MAX_HUBS = 12
# A cell holds about MIN_CELL_SIZE columns, or 1 / CELLS_PER_SHELL of the columns with a larger norm. The cell count,
# and so the data collected to the driver, is logarithmic in the column count: about 20,000 cells for a trillion.
MIN_CELL_SIZE, CELLS_PER_SHELL = 16, 1_024
SAMPLES_PER_CELL = 8

_PROBES_SCHEMA = "id long, cells array<long>"


def top_cells_with_hubs(
    rows: DataFrame,
    cols: DataFrame,
    hubs: Sequence[int],
    scorer: Correlation,
    n: int,
    multiply: Callable[[DataFrame, DataFrame, Correlation], DataFrame],
) -> DataFrame:
    """Compute each row's top-``n`` list with ``multiply``, without joining the vectors on the ``hubs``."""
    col_side = _Operand.of(cols, hubs, scorer)
    row_side = col_side if rows is cols else _Operand.of(rows, hubs, scorer)
    hub_scorer = CorrelationWithHubs(
        scorer.size, scorer.minimum, scorer.upper_only, n_hubs=len(hubs)
    )
    if col_side.carriers.isEmpty():
        return multiply(row_side.rest, col_side.rest, hub_scorer)

    assignments, boxes = _assign_cells(
        col_side.carriers.select("id", "point"), len(hubs)
    )
    first_via = _unused_vias(
        row_side.rest.unionByName(col_side.rest), int(boxes.cell.max()) + 1
    )
    cols = col_side.with_cells(
        assignments.select("id", F.array("cell").alias("cells")), first_via
    )
    queries = row_side.carriers.select(
        "id", _query_point(len(hubs), scorer).alias("point")
    )

    probes = queries.mapInArrow(
        functools.partial(boxes.first_probes, n_members=4 * (n + 1)), _PROBES_SCHEMA
    )
    probes = materialize(probes, "hub-probes")
    lists = materialize(
        multiply(row_side.with_cells(probes, first_via), cols, hub_scorer),
        "lists-past-hubs",
    )

    cutoffs = queries.join(probes, "id").join(lists, "id")
    cutoffs = cutoffs.select(
        *queries.columns,
        "cells",
        F.coalesce(F.get("scores", n - 1), to_billionths(F.lit(scorer.minimum))).alias(
            "last_score"
        ),
        F.coalesce(F.get("cols", n - 1), F.lit(2**63 - 1)).alias("last_id"),
    )
    probes = materialize(
        cutoffs.mapInArrow(boxes.final_probes, _PROBES_SCHEMA), "hub-probes"
    )
    if probes.isEmpty():
        return lists
    unresolved = dataclasses.replace(
        row_side, rest=lookup(row_side.rest, probes.select("id"), "id", "left_semi")
    )
    recomputed = multiply(unresolved.with_cells(probes, first_via), cols, hub_scorer)
    return lists.join(probes, "id", "left_anti").unionByName(recomputed)


@dataclasses.dataclass(frozen=True)
class _Operand:
    """An operand split into non-hub entries (``rest``) and the ``point`` of each vector with hubs (``carriers``)."""

    rest: DataFrame
    carriers: DataFrame

    @classmethod
    def of(
        cls, vectors: DataFrame, hubs: Sequence[int], scorer: Correlation
    ) -> _Operand:
        entries = to_entries(vectors).withColumn("value", F.col("value").cast("double"))
        hub_names = [f"hub_{i}" for i in range(len(hubs))]
        is_hub = F.col("via").isin(*hubs)
        hub_values = (
            F.sum(F.when(F.col("via") == via, F.col("value")).otherwise(0.0))
            for via in hubs
        )
        hub_vectors = entries.filter(is_hub & ~F.isnan("spread")).groupBy(
            "id", *stat_columns(vectors)
        )
        hub_vectors = hub_vectors.agg(
            *(
                value.alias(name)
                for value, name in zip(hub_values, hub_names, strict=True)
            )
        )
        # Squaring first makes mathematically equal coordinates bit-identical, so they compare as ties.
        axis_names = [*hub_names, "total"] if scorer.size else hub_names
        point = F.array(
            *(
                F.expr(f"signum({name}) * sqrt({name} * {name} / spread)")
                for name in axis_names
            )
        )
        hub_vectors = materialize(
            hub_vectors.withColumn("point", point), "hub-carriers"
        )
        rest = lookup(
            entries.filter(~is_hub), hub_vectors.select("id", *hub_names), "id", "left"
        ).fillna(0.0, hub_names)
        return cls(from_entries(materialize(rest, "beside-hubs"), "value"), hub_vectors)

    def with_cells(self, probes: DataFrame, first_via: int) -> DataFrame:
        """Add a zero entry to each vector for each of its ``cells``, using synthetic vias offset by ``first_via``."""
        entries = {
            "vias": F.transform("cells", lambda cell: cell + first_via),
            "values": F.array_repeat(F.lit(0.0), F.size("cells")),
        }
        records = (
            self.carriers.join(probes, "id")
            .withColumns(entries)
            .select(self.rest.columns)
        )
        return materialize(self.rest.unionByName(records), "past-hubs")


def _query_point(n_hubs: int, scorer: Correlation) -> Column:
    """Build a row's query point. For Pearson, scale the hub coordinates by the vector size and negate the total."""
    point = F.col("point")
    return (
        F.array(*(point[i] * scorer.size for i in range(n_hubs)), -point[n_hubs])
        if scorer.size
        else point
    )


def _assign_cells(points: DataFrame, n_hubs: int) -> tuple[DataFrame, BoundingBoxes]:
    """Assign each column to a ``cell`` and compute the cells' bounding boxes.

    Only the splits come from a sample; the boxes cover all members.
    """
    norm = F.sqrt(F.aggregate("point", F.lit(0.0), lambda acc, x: acc + x * x))
    ranked = with_running_total(
        points.withColumn("order", -F.round(norm, 12)),
        ["order", "id"],
        F.lit(1),
        "rank",
    )
    cell_size = F.greatest(
        F.lit(MIN_CELL_SIZE), F.floor(F.col("rank") / CELLS_PER_SHELL)
    )
    is_sampled = (F.pmod(F.xxhash64("id"), cell_size) < SAMPLES_PER_CELL) | (
        F.col("rank") == 1
    )
    sample = ranked.filter(is_sampled).select("id", "point").toArrow().sort_by("id")
    tree = KDTree.grow(sample, SAMPLES_PER_CELL)
    assignments = materialize(
        points.mapInArrow(tree.place, "id long, point array<double>, cell long"),
        "hub-cells",
    )

    axes = range(len(sample["point"][0]))
    axis_aggs = (
        F.array(*(agg_fn(F.col("point")[axis]) for axis in axes))
        for agg_fn in (F.min, F.avg, F.max)
    )
    cell_stats = assignments.groupBy("cell").agg(
        F.count("*"), F.min("id").alias("first_id"), F.max(norm), *axis_aggs
    )
    *stats, low, mean, high = cell_stats.toArrow().sort_by("first_id").columns
    return assignments, BoundingBoxes(
        n_hubs, *(stat.to_numpy() for stat in stats), *map(matrix_of, (low, mean, high))
    )


def _unused_vias(vectors: DataFrame, n_vias: int) -> int:
    """Return the start of a range of ``n_vias`` consecutive via ids that no vector uses."""
    start = -(2**62)
    while (
        not to_links(vectors)
        .filter(F.col("via").between(start, start + n_vias - 1))
        .isEmpty()
    ):
        start += 2**40 + n_vias
    return start

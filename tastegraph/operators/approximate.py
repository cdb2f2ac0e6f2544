"""Cheaper approximations of exact similarity, whose cost is the sum of the squared degrees of the ``via`` join keys.

All three trade accuracy for speed, each using a different strategy to prune the highest-degree keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegraph.functions.hashing import DEFAULT_SEED, pair_digest
from tastegraph.functions.numeric import BILLION, power_of_two_band, to_billionths
from tastegraph.operators.kinds import Kind
from tastegraph.operators.similarity import nonzero_entries
from tastegraph.plans.ranking import top_per_group
from tastegraph.plans.scratch import materialize
from tastegraph.plans.skew import lookup
from tastegraph.plans.sparse.kernel import Correlation
from tastegraph.plans.sparse.product import all_cells, best_cells
from tastegraph.plans.sparse.vectors import from_entries

_SCORE_UNIT = 2.0**-30


def cap_degree(
    ratings: DataFrame, kind: Kind, max_degree: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a deterministic sample of at most ``max_degree`` ratings per id of ``kind``."""
    return top_per_group(
        ratings.withColumn("draw", pair_digest(seed)),
        kind.column,
        [F.asc("draw")],
        max_degree,
    ).drop("draw", "rank")


def find_similar_pairs(
    ratings: DataFrame, kind: Kind, threshold: float, ignored_share: float = 0.1
) -> DataFrame:
    """Return ``id_a``, ``id_b`` and ``similarity`` for pairs whose estimated cosine is at least ``threshold``.

    Each vector drops its highest-degree ``via`` keys, up to ``ignored_share`` of its squared norm. These
    keys generate most of the pairs, and by the Cauchy-Schwarz inequality their effect on the cosine is
    small (prefix filtering; Bayardo et al., 2007).
    """
    entries = nonzero_entries(ratings, kind)
    degree_bands = entries.groupBy("via").agg(
        power_of_two_band(F.count("*")).alias("band")
    )
    banded = lookup(entries, degree_bands, "via")

    band_desc_window = Window.partitionBy("id").orderBy(F.desc("band"))
    band_sums = banded.groupBy("id", "band").agg(
        F.sum(F.col("rating") * F.col("rating")).alias("squares")
    )
    band_sums = band_sums.withColumns(
        {
            "so_far": F.sum("squares").over(band_desc_window),
            "spread": F.sum("squares").over(Window.partitionBy("id")),
        }
    )
    retained_bands = band_sums.filter(F.col("so_far") > ignored_share * F.col("spread"))
    cutoffs = retained_bands.groupBy("id").agg(
        F.max("band").alias("busiest_kept"), F.max("spread").alias("spread")
    )

    retained_entries = lookup(banded, cutoffs, "id", skewed_like=entries).filter(
        F.col("band") <= F.col("busiest_kept")
    )
    vectors = from_entries(
        materialize(retained_entries.drop("band", "busiest_kept"), "thinned-ratings"),
        "rating",
    )
    cells = all_cells(vectors, vectors, Correlation(minimum=threshold, upper_only=True))
    return cells.selectExpr(
        "row_id AS id_a", "col_id AS id_b", "least(score, 1D) AS similarity"
    )


def approximate_nearest_neighbors(
    ratings: DataFrame,
    kind: Kind,
    k: int,
    max_ids_per_via: int = 200,
    candidate_factor: int = 3,
) -> DataFrame:
    """Return ``id``, ``rank``, ``neighbor_id`` and exact cosine ``similarity`` for ``k`` approximate nearest neighbours.

    Each ``via`` key contributes at most ``max_ids_per_via`` candidates: the ids with the largest absolute
    normalized rating for it. This keeps the cost linear in the number of ratings. The top
    ``candidate_factor * k`` candidates per id are then rescored by adding back the pruned terms.
    """
    entries = nonzero_entries(ratings, kind)
    norms = entries.groupBy("id").agg(
        F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("length")
    )
    normalized = lookup(entries, norms.filter("length > 0"), "id").select(
        "id", "via", F.expr("rating / length AS part")
    )
    sort_key = F.struct((-F.abs("part")).alias("smallness"), "id")
    cutoffs = top_per_group(
        normalized, "via", [sort_key.asc()], max_ids_per_via
    ).filter(F.col("rank") == max_ids_per_via)
    normalized = lookup(
        normalized,
        cutoffs.select("via", sort_key.alias("last_place")),
        "via",
        "left",
        skewed_like=entries,
    )
    normalized = materialize(
        normalized.select(
            "id", "via", "part", (sort_key > F.col("last_place")).alias("left_out")
        ),
        "parts",
    )

    # The vectors have unit norm. A tiny spread scales their scores up to avoid losing precision to rounding.
    vectors = from_entries(normalized.withColumn("spread", F.lit(_SCORE_UNIT)), "part")
    rows = vectors.drop("left_out")
    cols = vectors.filter("left_out IS NOT TRUE").drop("left_out")
    candidates = materialize(
        best_cells(rows, cols, Correlation(), candidate_factor * k), "shortlists"
    )
    pairs = candidates.select(
        "id", F.inline(F.arrays_zip("cols", "scores")).alias("neighbor_id", "score")
    )

    partial_scores = pairs.select(
        "id", "neighbor_id", (F.col("score") / BILLION * _SCORE_UNIT).alias("term")
    )
    terms = partial_scores.unionByName(
        _compute_pruned_terms(
            pairs.drop("score"), normalized.filter("left_out IS NOT NULL")
        )
    )
    cosines = terms.groupBy("id", "neighbor_id").agg(
        (to_billionths(F.sum("term")) / BILLION).alias("similarity")
    )
    top_k = top_per_group(
        cosines, "id", [F.desc("similarity"), F.asc("neighbor_id")], k
    )
    return top_k.select("id", "rank", "neighbor_id", "similarity")


def _compute_pruned_terms(
    pairs: DataFrame, high_degree_entries: DataFrame
) -> DataFrame:
    """Return each pair's dot product terms where the neighbour was pruned. The shorter vector probes the longer one."""
    sizes = high_degree_entries.groupBy("id").count()
    with_sizes = lookup(pairs, sizes, "id")
    with_sizes = lookup(
        with_sizes,
        sizes.toDF("neighbor_id", "other_count"),
        "neighbor_id",
        skewed_like=pairs,
    )
    ordered = with_sizes.selectExpr(
        "id",
        "neighbor_id",
        "if(count <= other_count, id, neighbor_id) AS shorter",
        "if(count <= other_count, neighbor_id, id) AS longer",
    )
    probes = lookup(
        ordered,
        high_degree_entries.toDF("shorter", "via", "shorter_part", "shorter_left_out"),
        "shorter",
    )
    matched = probes.join(
        high_degree_entries.toDF("longer", "via", "longer_part", "longer_left_out"),
        ["longer", "via"],
    )
    pruned = matched.filter(
        "if(neighbor_id = shorter, shorter_left_out, longer_left_out)"
    )
    return pruned.selectExpr("id", "neighbor_id", "shorter_part * longer_part AS term")

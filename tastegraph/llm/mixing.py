"""Mix sources to target weights by deterministic sampling, with hash thresholds computed from histograms.

A source's target is met by full epochs over it, plus the documents whose hash is below a threshold. To find the
threshold, word counts are aggregated by source and hash prefix. Only the bucket in which the running total crosses
the target is refined with a longer prefix, until it contains a single hash. Documents are then selected by a
filter and are never sorted. Every budget uses the same hashes, so the samples are nested: a smaller mix is always
a subset of a larger one.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegraph.llm.documents import WORD_PATTERN, doc_id, text_or_empty, row_struct
from tastegraph.plans.ranking import with_running_total
from tastegraph.plans.scratch import materialize
from tastegraph.plans.skew import lookup_by

HASH_BITS = 60
BITS_PER_LEVEL = 10


@dataclass(frozen=True)
class Mix:
    """A sampling plan for each budget and source. Sizes are word counts; null is treated as a separate source.

    ``quotas`` has a row per ``budget`` and source, with its ``source_size``, ``target``, full ``epochs`` and hash
    ``threshold``. A source's sampled word count is within half a document of its target. Sampling depends only on
    the id, text and seed, so it is reproducible, and rows with the same id and text are kept or dropped together.
    Documents are never truncated for counting or sampling, regardless of length.
    """

    sized: DataFrame
    quotas: DataFrame
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        budgets: Sequence[float] = (1.0,),
        max_epochs: float = 1,
        seed: int = 0,
    ) -> Mix:
        """Allocate each budget, a multiple of the corpus size, across sources in proportion to ``weights``.

        ``weights`` has ``source`` and ``weight``; a source without a positive weight is not sampled. Targets are capped
        at ``max_epochs`` times the source size, and the excess is redistributed to the other sources by weight.
        """
        word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
        doc_sizes = materialize(
            docs.select(
                doc_id(),
                _source_join_key(),
                word_count.alias("size"),
                _sampling_hash(seed),
            ),
            "sized",
        )
        weights = (
            weights.filter("weight > 0")
            .groupBy(_source_join_key())
            .agg(F.sum("weight").cast("double").alias("weight"))
        )
        sources = (
            doc_sizes.groupBy("origin")
            .agg(F.sum("size").alias("source_size"))
            .join(weights, "origin", "left")
        )
        sources = materialize(sources, "sources")
        targets = functools.reduce(
            DataFrame.union,
            (_allocate_budget(sources, b, max_epochs) for b in sorted(set(budgets))),
        )
        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        return cls(
            doc_sizes,
            _with_thresholds(doc_sizes, targets.withColumn("epochs", epochs)),
            seed,
        )

    def report(self) -> DataFrame:
        """Return ``size``, ``copies``, sampled words (``taken``) and source statistics per document and budget."""
        rows = lookup_by(self.sized, self.quotas, ["origin"]).withColumn(
            "copies", _copy_count()
        )
        sampled_words = (F.col("copies") * F.col("size")).alias("taken")
        return rows.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "origin.source",
            "budget",
        )

    def apply(self, docs: DataFrame, budget: float) -> DataFrame:
        """Sample ``docs`` for one of the planned budgets, repeating each row according to its copy count."""
        rows = docs.select(row_struct(), _source_join_key(), _sampling_hash(self.seed))
        rows = lookup_by(
            rows,
            self.quotas.filter(F.col("budget") == budget),
            ["origin"],
            skewed_like=self.sized,
        )
        return rows.select(
            "row", F.explode(F.array_repeat(F.lit(0), _copy_count().cast("int")))
        ).select("row.*")


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` to sources round-robin, in code point order with nulls last."""
    sources = materialize(
        docs.select("source").distinct().withColumn("is_null", F.isnull("source")),
        "sources",
    )
    ranked = with_running_total(sources, ["is_null", "source"], F.lit(1), "place")
    return ranked.select(
        "source", F.lit(list(cycle))[(F.col("place") - 1) % len(cycle)].alias("weight")
    )


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), doc_id(), text_or_empty()), 64 - HASH_BITS
    ).alias("draw")


def _copy_count() -> Column:
    return F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("long")


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        candidate = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if candidate is None or candidate <= words_per_weight:
            break
        words_per_weight = candidate
    target = F.least(F.coalesce("weight", F.lit(0)) * words_per_weight, cap)
    return sources.select(
        F.lit(float(budget)).alias("budget"),
        "origin",
        "source_size",
        target.alias("target"),
    )


def _with_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add a hash ``threshold`` to each target by iterative refinement.

    Until it converges, a threshold is the start of a bucket that must still supply ``missing`` words.
    """
    remaining_words = F.col("target") - F.col("epochs") * F.col("source_size")
    quotas = targets.withColumns(
        {"threshold": F.lit(0).cast("long"), "missing": remaining_words}
    )
    for remaining_bits in range(HASH_BITS, 0, -BITS_PER_LEVEL):
        pending = quotas.filter("missing > 0")
        if pending.isEmpty():
            break
        refined = quotas.join(
            _refine_thresholds(doc_sizes, pending, remaining_bits),
            ["budget", "origin"],
            "left",
        )
        updates = {
            "threshold": F.coalesce("finer", "threshold"),
            "missing": F.coalesce("still_missing", F.lit(0.0)),
        }
        quotas = materialize(
            refined.withColumns(updates).select(*quotas.columns), "quotas"
        )
    return quotas.drop("missing")


def _refine_thresholds(
    doc_sizes: DataFrame, pending: DataFrame, remaining_bits: int
) -> DataFrame:
    """Split each boundary bucket by its next hash bits and select the sub-bucket in which the target is reached."""

    def bucket_start(bits: int) -> Column:
        return F.shiftleft(F.shiftright("draw", bits), bits)

    rows = doc_sizes.filter("size > 0").withColumn(
        "threshold", bucket_start(remaining_bits)
    )
    if remaining_bits < HASH_BITS:
        rows = rows.join(pending, ["origin", "threshold"], "left_semi")
    histogram = rows.groupBy(
        "origin",
        "threshold",
        bucket_start(remaining_bits - BITS_PER_LEVEL).alias("start"),
    ).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    running_total = F.sum("words").over(
        Window.partitionBy("origin", "threshold").orderBy("start")
    )
    sub_buckets = histogram.withColumn("before", running_total - F.col("words")).join(
        pending, ["origin", "threshold"]
    )

    remaining_words = F.col("missing") - F.col("before")
    has_single_hash = F.col("lowest") == F.col("highest")
    nearest_threshold = F.col("lowest") + (2 * remaining_words >= F.col("words")).cast(
        "long"
    )
    return sub_buckets.filter(
        (remaining_words > 0) & (remaining_words <= F.col("words"))
    ).select(
        "budget",
        "origin",
        F.when(has_single_hash, nearest_threshold)
        .otherwise(F.col("start"))
        .alias("finer"),
        F.when(~has_single_hash, remaining_words).alias("still_missing"),
    )

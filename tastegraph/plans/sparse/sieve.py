"""Filter out column entries that match no row during the scan, before they are shuffled.

The rows' vias (join keys) are hashed into a bitmap of bounded size, like a single-hash Bloom filter. Collisions cause
false positives, more often as the bitmap fills up. There are no false negatives, so the product is unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.plans.scratch import materialize
from tastegraph.plans.skew import estimated_bytes

# Below this size, shuffling the column vectors is cheaper than prefiltering them.
MIN_SIFTED_BYTES = 64 << 20
# The false positive rate is about 1 in 32 until the bitmap reaches its 16 MB cap.
BITS_PER_VIA, MAX_BITS = 32, 1 << 27
# Prefiltering is worthwhile if it retains at most this fraction of the entries, as estimated on a sample of records.
MAX_KEPT_SHARE, SAMPLED_SHARE = 2 / 3, 0.02
# Number of records a worker filters at a time.
SIFTED_RECORDS = 1_000


def prefilter_cols(rows: DataFrame, cols: DataFrame) -> DataFrame:
    """Drop most entries of ``cols`` with no matching via in ``rows``. Return ``cols`` itself if that saves little."""
    if estimated_bytes(cols) < MIN_SIFTED_BYTES:
        return cols
    vias = rows.select(F.explode("vias").alias("via"))
    # An odd size reduces collisions between ids that are multiples of a power of two.
    n_bits = (
        min(
            MAX_BITS, BITS_PER_VIA * vias.agg(F.approx_count_distinct("via")).first()[0]
        )
        | 1
    )
    bitmap = rows.sparkSession.sparkContext.broadcast(_build_bitmap(vias, n_bits))

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(SIFTED_RECORDS)
        ):
            slots = records["vias"].flatten().to_numpy() % n_bits
            matched_indices = np.flatnonzero(
                bitmap.value[slots >> 6] >> (slots & 63) & 1
            )
            input_offsets = np.append(
                0, records["vias"].value_lengths().fill_null(0).to_numpy().cumsum()
            )
            offsets = matched_indices.searchsorted(input_offsets).astype(np.int32)
            columns = dict(zip(records.column_names, records.columns, strict=True))
            for name in ("vias", "values"):
                columns[name] = pa.ListArray.from_arrays(
                    offsets, records[name].flatten().take(matched_indices)
                )
            yield pa.record_batch(columns).filter(np.diff(offsets) > 0)

    def prefilter(records: DataFrame) -> DataFrame:
        return records.mapInArrow(filter_batches, cols.schema.toNullable())

    sample = cols.sample(SAMPLED_SHARE, seed=0)
    return (
        prefilter(cols)
        if count_entries(prefilter(sample)) < MAX_KEPT_SHARE * count_entries(sample)
        else cols
    )


def prefilter_and_materialize(rows: DataFrame, cols: DataFrame) -> DataFrame:
    """Run :func:`prefilter_cols` and, if the filter was applied, materialize the result for repeated reads."""
    filtered_cols = prefilter_cols(rows, cols)
    return cols if filtered_cols is cols else materialize(filtered_cols, "met")


def count_entries(vectors: DataFrame) -> int:
    """Count the entries across all vectors."""
    return vectors.agg(F.sum(F.size("vias"))).first()[0] or 0


def _build_bitmap(vias: DataFrame, n_bits: int) -> np.ndarray:
    """Build a bitmap of 64-bit words, with bit ``via % n_bits`` set for each via."""
    slots = vias.select(F.pmod("via", F.lit(n_bits)).cast("int").alias("slot"))
    word_masks = (
        slots.groupBy(F.shiftright("slot", 6))
        .agg(F.expr("bit_or(shiftleft(1L, slot % 64))"))
        .toArrow()
    )
    words = np.zeros(n_bits // 64 + 1, np.int64)
    words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return words

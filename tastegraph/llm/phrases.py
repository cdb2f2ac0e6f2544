"""Distributed phrase (n-gram) counting and lookup for inputs of any size.

A ``phrase`` column stores 64-bit symbols as bytes. Texts are encoded as 32-bit token ``symbols``, plus ``hashes``
for out-of-vocabulary tokens. Phrases are shuffled in compressed packs, one per slice of texts and hash bucket, and
the number of buckets grows with the input. Above ``FAN_OUT`` buckets the shuffle is multi-stage: a pack is first
routed to a range of buckets, then merged with others and split again, so that packs stay large at any input size.
Matched weights are pre-aggregated across the buckets of a task and shuffled back to their texts in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.batches import Batches, slice_by_size, map_batches, broadcast_model
from tastegraph.llm.suffix_tree import ABSENT, END, SuffixTree
from tastegraph.plans.scratch import materialize
from tastegraph.plans.skew import lookup_by

SYMBOL_BYTES = 8
SLICE_TOKENS = BUCKET_PHRASES = 400_000
FAN_OUT, SAMPLES_PER_BUCKET = 1_024, 4_000
# Number of weights a task buffers before summing them by text and flushing.
MAX_BUFFERED_WEIGHTS = 1_000_000
SIEVE_BITS_PER_PHRASE = 32
MAX_SIEVE_BITS = 1 << 27
# Fixed-point quantization step. Sums of its multiples are exact up to half a million, and so are order-independent.
WEIGHT_STEP = 2.0**-34
PACK_SCHEMA = "length long, bucket long, size long, pack binary"
# Sentinel length for a text's weight from the broadcast tree, which is shuffled with the phrases but needs no lookup.
IN_TREE = 0


@dataclass(frozen=True)
class BloomFilter:
    """A single-hash Bloom filter. It has false positives but no false negatives, so it is only an optimization."""

    cells: np.ndarray

    @classmethod
    def of(cls, table: DataFrame, n_rows: int) -> BloomFilter:
        """Build a Bloom filter from the ``phrase`` column of a table."""
        n_cells = min(SIEVE_BITS_PER_PHRASE * n_rows, MAX_SIEVE_BITS) // 64 + 1

        def compute_bits(batches: Batches) -> Batches:
            for _, phrases in _group_by_length(batches):
                yield pa.record_batch(
                    list(_bloom_bits(phrases, n_cells)), ["cell", "bit"]
                )

        cell_bits = map_batches(
            table.select("phrase"), compute_bits, "cell long, bit long"
        )
        cell_bits = (
            cell_bits.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
        )
        cells = np.zeros(n_cells, np.int64)
        cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
        return cls(cells)

    def passes(self, phrases: np.ndarray) -> np.ndarray:
        """Return whether the filter might contain each row of symbols."""
        cell, bit = _bloom_bits(phrases, len(self.cells))
        return (self.cells[cell] & bit) != 0


def find_frequent_phrases(
    texts: DataFrame,
    n_tokens: int,
    subphrase_filter: BloomFilter,
    length: int,
    min_count: int,
) -> DataFrame:
    """Return each ``phrase`` of ``length`` with a count ``n`` of at least ``min_count``, and its ``in_alphabet`` flag.

    ``in_alphabet`` is true if no token is out of vocabulary. ``subphrase_filter`` must contain all frequent phrases
    of ``length - 1`` tokens.
    """
    bloom_bc = broadcast_model(texts.sparkSession, subphrase_filter)
    n_buckets = _bucket_count(texts, n_tokens)

    def pack_partial_counts(batches: Batches) -> Batches:
        for _, tokens in _iter_token_slices(batches):
            phrases, within_text = _sliding_windows(tokens, length)
            is_candidate = (
                within_text
                & bloom_bc.value.passes(phrases[:, :-1])
                & bloom_bc.value.passes(phrases[:, 1:])
            )
            distinct, counts = as_bytes(phrases[is_candidate]).value_counts().flatten()
            yield from _encode_packs(
                as_symbols(distinct, length), counts.to_numpy(), length, n_buckets
            )

    def merge_counts(packs):
        phrases, counts = _sum_by_phrase(*_unpacked(packs, length))
        frequent = phrases.filter(counts >= min_count)
        in_alphabet = (as_symbols(frequent, length) >= 0).all(axis=1)
        columns = [frequent.cast(pa.binary()), counts[counts >= min_count], in_alphabet]
        return pa.table(columns, ["phrase", "n", "in_alphabet"])

    buckets = _route_packs(
        map_batches(
            texts.select("symbols", "hashes"), pack_partial_counts, PACK_SCHEMA
        ),
        n_buckets,
    ).groupBy("bucket")
    return buckets.applyInArrow(
        merge_counts, "phrase binary, n long, in_alphabet boolean"
    )


def sum_phrase_weights(
    texts: DataFrame,
    n_tokens: int,
    weights: DataFrame,
    tree: SuffixTree,
    max_length: int,
) -> DataFrame:
    """Return the total ``weight`` per ``row`` of ``texts``: its weight in ``tree`` plus its phrases' ``weights``.

    A phrase may have several weights. Phrases in ``tree`` are not looked up. Other phrases may still be hot keys in
    these texts, so skewed buckets are detected by sampling and split by salting.
    """
    n_weights = weights.count()
    model_bc = broadcast_model(
        texts.sparkSession, (BloomFilter.of(weights, n_weights), tree)
    )
    texts, n_buckets = texts.select("row", "symbols", "hashes"), _bucket_count(
        texts, n_tokens + n_weights
    )
    n_text_buckets = max(
        texts.sparkSession.sparkContext.defaultParallelism, n_tokens // BUCKET_PHRASES
    )

    def iter_probes(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        bloom_filter, suffix_tree = model_bc.value
        for chunk, tokens in _iter_token_slices(batches):
            sizes = pc.binary_length(chunk["symbols"]).to_numpy() // 4
            root_probs, state_probs, covered_lengths = suffix_tree.probabilities(
                np.append(END, np.maximum(tokens, ABSENT))
            )
            log_ratios = np.add.reduceat(
                np.log10(state_probs / root_probs), np.cumsum(sizes) - sizes
            )
            yield chunk["row"].to_numpy()[:, None], _steps(log_ratios), IN_TREE
            row_ids = np.repeat(chunk["row"].to_numpy(), sizes)
            for length in range(1, max_length + 1):
                phrases, within_text = _sliding_windows(tokens, length)
                needs_lookup = (
                    within_text
                    & (covered_lengths < length)
                    & bloom_filter.passes(phrases)
                )
                yield phrases[needs_lookup], row_ids[needs_lookup], length

    def count_probes(batches: Batches) -> Batches:
        for phrases, _, length in iter_probes(batches):
            buckets, sizes = np.unique_counts(_assign_buckets(phrases, n_buckets))
            yield pa.record_batch(
                {
                    "length": np.full(len(sizes), length),
                    "bucket": buckets,
                    "size": sizes,
                }
            )

    def pack_probes(batches: Batches) -> Batches:
        for probe in iter_probes(batches):
            yield from _encode_packs(*probe, n_buckets)

    def pack_weights(batches: Batches) -> Batches:
        for group, phrases in _group_by_length(batches):
            yield from _encode_packs(
                phrases, _steps(group["weight"].to_numpy()), phrases.shape[1], n_buckets
            )

    def join_weights(batches: Batches) -> Batches:
        for row_ids, quantized_weights in _sum_in_batches(
            map(_match_phrase_weights, _iter_key_groups(batches, keys))
        ):
            yield from _encode_packs(
                row_ids[:, None], quantized_weights, IN_TREE, n_text_buckets
            )

    def merge_weights(packs):
        row_ids, quantized_weights = _sum_by_row(*_unpacked(packs, IN_TREE))
        return pa.table({"row": row_ids, "weight": quantized_weights * WEIGHT_STEP})

    fraction, keys = min(1.0, SAMPLES_PER_BUCKET / BUCKET_PHRASES), ["length", "bucket"]
    sizes = map_batches(
        texts.sample(fraction, seed=0),
        count_probes,
        "length long, bucket long, size long",
    ).groupBy(keys)
    n_salts = F.floor(F.sum("size") / (fraction * BUCKET_PHRASES)).alias("n_shares")
    skewed_buckets = materialize(sizes.agg(n_salts).filter("n_shares > 1"), "crowded")
    probe_side, build_side = (
        _route_packs(map_batches(*side, PACK_SCHEMA), n_buckets)
        for side in [(texts, pack_probes), (weights, pack_weights)]
    )
    if not skewed_buckets.isEmpty():
        probe_side, build_side = (
            lookup_by(side, skewed_buckets, keys, "left").fillna(1, "n_shares")
            for side in (probe_side, build_side)
        )
        probe_side = probe_side.withColumn(
            "share", F.pmod(F.xxhash64("pack"), "n_shares")
        )
        build_side, keys = build_side.withColumn(
            "share", F.expr("explode(sequence(0L, n_shares - 1))")
        ), [*keys, "share"]
    combined = probe_side.withColumn("is_asked", F.lit(True)).unionByName(
        build_side.withColumn("is_asked", F.lit(False))
    )
    partial_sums = map_batches(
        combined.repartition(*keys).sortWithinPartitions(keys),
        join_weights,
        PACK_SCHEMA,
    )
    return (
        _route_packs(partial_sums, n_text_buckets)
        .groupBy("bucket")
        .applyInArrow(merge_weights, "row long, weight double")
    )


def as_bytes(phrases: np.ndarray) -> pa.Array:
    """Encode each row of symbols as a fixed-size binary value."""
    data = pa.py_buffer(np.ascontiguousarray(phrases, np.int64).ravel())
    return pa.Array.from_buffers(
        pa.binary(SYMBOL_BYTES * phrases.shape[1]), len(phrases), [None, data]
    )


def as_symbols(phrases: pa.Array, length: int) -> np.ndarray:
    """Decode binary phrases into rows of symbols; the inverse of :func:`as_bytes`."""
    if not len(phrases):
        return np.empty((0, length), np.int64)
    width = SYMBOL_BYTES * length
    phrases = phrases.cast(pa.binary(width))
    symbols = np.frombuffer(
        phrases.buffers()[1], np.int64, len(phrases) * length, phrases.offset * width
    )
    return symbols.reshape(-1, length)


def _bucket_count(texts: DataFrame, n_phrases: int) -> int:
    return max(
        4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        n_phrases // BUCKET_PHRASES,
    )


def _iter_token_slices(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield slices of texts, each with the concatenated 64-bit symbols of its tokens."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["symbols"]).to_numpy(), 4 * SLICE_TOKENS
        ):
            chunk = batch[row_slice]
            tokens = np.frombuffer(
                b"".join(chunk["symbols"].to_pylist()), np.int32
            ).astype(np.int64)
            tokens[tokens < 0] = chunk["hashes"].flatten().to_numpy()
            yield chunk, tokens
        pa.default_memory_pool().release_unused()


def _group_by_length(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group each batch by phrase length and yield each group with its decoded symbols."""
    for batch in batches:
        lengths = pc.binary_length(batch["phrase"]).to_numpy() // SYMBOL_BYTES
        for length in np.unique(lengths).tolist():
            group = batch.filter(lengths == length)
            yield group, as_symbols(group["phrase"], length)


def _sliding_windows(tokens: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the phrase ending at each token, and a mask of the phrases that lie within a single text."""
    phrases = sliding_window_view(np.append(np.full(length - 1, END), tokens), length)
    within_text = np.ones(len(tokens), bool)
    for symbols in phrases.T[1:-1]:
        within_text &= symbols != END
    return phrases, within_text


def _digests(phrases: np.ndarray) -> np.ndarray:
    digests = np.ones(len(phrases), np.uint64)
    for symbols in phrases.T:
        digests += symbols.view(np.uint64)
        digests *= np.uint64(0x9E3779B97F4A7C15)
        digests ^= digests >> np.uint64(29)
    return (digests >> np.uint64(1)).view(np.int64)


def _bloom_bits(phrases: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    digests = _digests(phrases)
    return (digests >> 6) % n_cells, 1 << (digests & 63)


def _steps(weights: np.ndarray) -> np.ndarray:
    return np.rint(weights / WEIGHT_STEP).astype(np.int64)


def _assign_buckets(phrases: np.ndarray, n_buckets: int) -> np.ndarray:
    return (_digests(phrases) >> 24) % n_buckets


def _spans(n_buckets: int) -> list[int]:
    """Return the number of buckets a pack covers at each shuffle stage."""
    spans = [1]
    while spans[0] * FAN_OUT < n_buckets:
        spans.insert(0, spans[0] * FAN_OUT)
    return spans


def _route_packs(packs: DataFrame, n_buckets: int, stage: int = 0) -> DataFrame:
    """Route packs to their final buckets.

    Each intermediate group receives about ``FAN_OUT`` packs and decompresses one slice at a time.
    """
    span = _spans(n_buckets)[stage]
    if span == 1:
        return packs

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch["length"][0].as_py()
            for row_slice in slice_by_size(batch["size"].to_numpy(), SLICE_TOKENS):
                yield from _encode_packs(
                    *_unpacked(batch[row_slice], length), length, n_buckets, stage + 1
                )

    salt = F.pmod(F.xxhash64("pack", F.spark_partition_id()), F.lit(span))
    salted_groups = packs.withColumn("relay", salt).groupBy("length", "bucket", "relay")
    return _route_packs(
        salted_groups.applyInArrow(repack, PACK_SCHEMA), n_buckets, stage + 1
    )


def _encode_packs(
    phrases: np.ndarray, values: np.ndarray, length: int, n_buckets: int, stage: int = 0
) -> Batches:
    """Encode phrases and their integer values as one pack per bucket. Bytes are transposed to improve compression."""
    if not len(phrases):
        return
    buckets = _assign_buckets(phrases, n_buckets) // _spans(n_buckets)[stage]
    min_bucket = buckets.min()
    buckets = (buckets - min_bucket).astype(np.min_scalar_type(FAN_OUT))
    rows = (
        np.column_stack([phrases, values])
        .take(np.argsort(buckets, kind="stable"), axis=0)
        .view(np.uint8)
    )
    sizes = np.bincount(buckets)
    nonempty = np.flatnonzero(sizes)
    codec = pa.Codec("zstd")
    packs = [
        codec.compress(chunk.T.copy(), asbytes=True)
        for chunk in np.split(rows, np.cumsum(sizes[nonempty])[:-1])
    ]
    lengths = np.full(len(nonempty), length)
    yield pa.record_batch(
        {
            "length": lengths,
            "bucket": min_bucket + nonempty,
            "size": sizes[nonempty],
            "pack": packs,
        }
    )


def _unpacked(packs: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    width = SYMBOL_BYTES * (max(1, length) + 1)
    codec = pa.Codec("zstd")
    chunks = [
        np.frombuffer(
            codec.decompress(pack, size * width, asbytes=True), np.uint8
        ).reshape(width, size)
        for size, pack in zip(packs["size"].to_pylist(), packs["pack"].to_pylist())
    ]
    rows = np.hstack(chunks).T.copy().view(np.int64)
    return rows[:, :-1], rows[:, -1]


def _sum_by_phrase(
    phrases: np.ndarray, values: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct phrases and the sum of the values for each."""
    encoded = as_bytes(phrases).dictionary_encode()
    return encoded.dictionary, np.bincount(encoded.indices.to_numpy(), values).astype(
        np.int64
    )


def _iter_key_groups(batches: Batches, keys: list[str]) -> Iterator[pa.Table]:
    """Yield each group of consecutive rows with equal ``keys``. Key values must be non-negative."""
    buffer = []
    previous_key = np.full((1, len(keys)), -1)
    for batch in filter(len, batches):
        values = np.column_stack([batch[key].to_numpy() for key in keys])
        start = 0
        for end in np.flatnonzero(
            np.diff(values, axis=0, prepend=previous_key).any(axis=1)
        ).tolist():
            if buffer or end:
                yield pa.Table.from_batches([*buffer, batch[start:end]])
            buffer, start = [], end
        buffer.append(batch[start:])
        previous_key = values[-1:]
    if buffer:
        yield pa.Table.from_batches(buffer)


def _match_phrase_weights(packs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hash join one bucket's phrases to its weights; return the matched row ids and their summed quantized weights."""
    probe_side = packs.filter(packs["is_asked"])
    build_side = packs.filter(pc.invert(packs["is_asked"]))
    length = packs["length"][0].as_py()
    if length == IN_TREE:
        return _sum_by_row(*_unpacked(probe_side, length))
    if not (len(probe_side) and len(build_side)):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    (probe_keys, row_ids), (build_keys, quantized_weights) = _unpacked(
        probe_side, length
    ), _sum_by_phrase(*_unpacked(build_side, length))
    indices = (
        pc.index_in(as_bytes(probe_keys), value_set=build_keys)
        .fill_null(ABSENT)
        .to_numpy()
    )
    return _sum_by_row(row_ids[indices >= 0], quantized_weights[indices[indices >= 0]])


def _sum_in_batches(
    matches: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial sums of quantized weights by row id, buffering about ``MAX_BUFFERED_WEIGHTS`` at a time."""
    buffer, n_buffered = [], 0
    for row_ids, quantized_weights in matches:
        buffer.append((row_ids, quantized_weights))
        n_buffered += len(row_ids)
        if n_buffered >= MAX_BUFFERED_WEIGHTS:
            yield _sum_by_row(*map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if buffer:
        yield _sum_by_row(*map(np.concatenate, zip(*buffer)))


def _sum_by_row(
    row_ids: np.ndarray, quantized_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(row_ids.ravel()).dictionary_encode()
    return encoded.dictionary.to_numpy(), np.bincount(
        encoded.indices.to_numpy(), quantized_weights
    ).astype(np.int64)

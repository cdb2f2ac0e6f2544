"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, 2016).

Each bit position is assigned a non-zero vector of ``radius + 1`` bits. Each such vector ``v`` also defines a hash
table, whose mask keeps the positions that have an odd dot product with ``v``. Any ``radius`` vectors have a ``v``
orthogonal to all of them, so two fingerprints within the radius collide under at least one mask: there are no false
negatives.

Exact duplicates share a fingerprint and are searched once. A bucket is a task's unit of work, and emits a spanning
forest instead of all matching pairs. A skewed bucket is split into tiles that are searched independently. That
connects nearly all of a large near-duplicate group, so only the fingerprints outside the bucket's largest connected
component still need to be compared against the other tiles.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.batches import map_batches, map_texts
from tastegraph.llm.documents import doc_id, row_digest, row_struct
from tastegraph.plans.graph import component_roots, relabel
from tastegraph.plans.scratch import materialize
from tastegraph.plans.skew import lookup, lookup_by

# Fingerprints per tile, and how many of them are sampled to estimate tile counts. Both affect only partitioning.
TILE_SIZE, SAMPLES_PER_TILE = 2048, 32
SHINGLES_PER_BLOCK = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """SimHash over shingles of ``shingle_words`` words, matching fingerprints within Hamming distance ``radius``.

    ASCII letters are lowercased, and repeated shingles count each time. A text shorter than ``shingle_words`` is one
    shingle. A null, empty or blank text has fingerprint zero, which is matched like any other. Each text is
    fingerprinted in full by a single task, regardless of length.
    """

    shingle_words: int = 4
    radius: int = 4
    seed: int = 42

    def fingerprint(self, text: Column | str) -> Column:
        """Return a long whose bits are those set in more than half of the shingles' XXH64 hashes."""
        width, seed = self.shingle_words, self.seed

        def fingerprint_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    _simhash(text, width, seed)
                    for text in texts.cast(pa.binary()).to_pylist()
                ],
                pa.int64(),
            )

        return map_texts(fingerprint_batch, "long", text)

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each document's hex ``fingerprint``, ``component_id`` and ``group_size``.

        The component id is the smallest document id in the connected component. It is null only if all those ids are.
        """
        members, groups = self._grouped(
            docs.select(doc_id(), "text", F.lit(0).alias("digest"))
        )
        return lookup(members, groups, "root").select(
            "doc_id",
            F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
            F.col("first.doc_id").alias("component_id"),
            "group_size",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per group: the one with the smallest id, with nulls last and ties broken by row hash."""
        members, groups = self._grouped(
            docs.select(doc_id(), "text", row_digest(docs).alias("digest"))
        )
        # Exclude singleton groups from the lookup table, so the texts are shuffled only if there are many duplicates.
        key = F.struct("doc_id", "digest")
        canonical_key = F.struct("first.doc_id", "first.digest")
        duplicates = lookup(
            members, materialize(groups.filter("group_size > 1"), "groups"), "root"
        )
        key_counts = duplicates.groupBy(key.alias("key")).agg(
            F.count_if(key == canonical_key).alias("n_staying")
        )
        key_counts = materialize(key_counts.filter("n_staying <> 1"), "fates")
        rows = docs.select(
            F.struct(doc_id(), row_digest(docs).alias("digest")).alias("key"),
            row_struct(),
        )
        deduped = lookup_by(
            rows,
            key_counts,
            ["key"],
            "left_anti",
            skewed_like=members.select(key.alias("key")),
        )
        repeated_keys = key_counts.filter("n_staying > 1")
        if not repeated_keys.isEmpty():
            deduped = deduped.union(
                lookup_by(rows, repeated_keys, ["key"], "left_semi").dropDuplicates(
                    ["key"]
                )
            )
        return deduped.select("row.*")

    def _grouped(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows labeled with their component ``root``, and each root's ``first`` row and ``group_size``."""
        rows = materialize(
            rows.select(
                "doc_id", "digest", self.fingerprint("text").alias("fingerprint")
            ),
            "simhash",
        )
        roots = component_roots(
            find_spanning_edges(rows.select("fingerprint"), self.radius)
        )
        members = materialize(
            relabel(rows.withColumn("root", F.col("fingerprint")), "root", roots),
            "members",
        )
        sort_key = F.struct(F.isnull("doc_id").alias("is_null"), "doc_id", "digest")
        return members, members.groupBy("root").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("group_size")
        )


def covering_masks(radius: int) -> list[int]:
    """Return ``2 ** (radius + 1) - 1`` signed 64-bit masks such that any ``radius`` bits are cleared by some mask."""
    vectors = np.arange(1, 2 << radius)
    position_vectors = np.resize(np.random.default_rng(0).permutation(vectors), 64)
    mask_bits = np.bitwise_count(vectors[:, None] & position_vectors) & 1
    return (
        np.packbits(mask_bits, axis=1, bitorder="little").view("<i8").ravel().tolist()
    )


def find_spanning_edges(rows: DataFrame, radius: int) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all ``fingerprint`` pairs within ``radius``."""
    distinct = materialize(rows.select("fingerprint").distinct(), "fingerprints")
    sample = distinct.filter(
        F.pmod(F.hash("fingerprint"), F.lit(max(1, TILE_SIZE // SAMPLES_PER_TILE))) == 0
    )
    tile_counts = (
        _assign_buckets(sample, radius)
        .groupBy("bucket")
        .agg(F.ceil(F.count("*") / SAMPLES_PER_TILE).alias("n_tiles"))
    )
    skewed_buckets = materialize(tile_counts.filter("n_tiles > 1"), "crowded")

    placed = lookup(
        _assign_buckets(distinct, radius), skewed_buckets, "bucket", "left"
    ).fillna({"n_tiles": 1})
    intra_tile_edges = _build_spanning_forests(
        placed.withColumn("unit", F.xxhash64("bucket", _assign_tile("n_tiles"))), radius
    )
    if skewed_buckets.isEmpty():
        return intra_tile_edges

    labeled = relabel(
        distinct.withColumn("root", F.col("fingerprint")),
        "root",
        component_roots(intra_tile_edges),
    )
    labeled = materialize(labeled, "rooted")
    members = materialize(
        lookup(_assign_buckets(labeled, radius), skewed_buckets, "bucket", "left_semi"),
        "in-crowded",
    )
    return _build_spanning_forests(
        assign_candidate_tile_pairs(members), radius
    ).unionByName(labeled.toDF("a", "b"))


def assign_candidate_tile_pairs(members: DataFrame) -> DataFrame:
    """Replicate each ``fingerprint`` so it shares a ``unit`` with all in its ``bucket`` that have another ``root``.

    A unit is a pair of tiles. Tiles of a bucket's core (its largest component) are never paired with each other.
    """
    component_sizes = members.groupBy("bucket", "root").count()
    cores = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "root"))["root"].alias("core"),
        F.ceil(F.max("count") / TILE_SIZE).alias("n_core"),
        F.ceil((F.sum("count") - F.max("count")) / TILE_SIZE).alias("n_loose"),
    )
    candidates = lookup(
        members, materialize(cores.filter("n_loose > 0"), "cores"), "bucket"
    )

    in_core = F.col("root") == F.col("core")
    n_non_core = F.col("n_loose")
    tile = F.when(in_core, n_non_core + _assign_tile("n_core")).otherwise(
        _assign_tile("n_loose")
    )
    other_tiles = F.sequence(
        F.lit(0),
        F.when(in_core, n_non_core).otherwise(n_non_core + F.col("n_core")) - 1,
    )
    pairs = candidates.select(
        "bucket",
        "fingerprint",
        tile.alias("tile"),
        F.explode(other_tiles).alias("other"),
    )
    unit = F.xxhash64("bucket", F.least("tile", "other"), F.greatest("tile", "other"))
    return pairs.filter("tile <> other").select(unit.alias("unit"), "fingerprint")


def _assign_buckets(fingerprints: DataFrame, radius: int) -> DataFrame:
    masked = fingerprints.withColumn(
        "mask", F.explode(F.lit(covering_masks(radius)).cast("array<long>"))
    )
    return masked.withColumn(
        "bucket", F.xxhash64("mask", F.expr("fingerprint & mask"))
    ).drop("mask")


def _assign_tile(n_tiles: str) -> Column:
    return F.pmod(F.xxhash64("fingerprint"), F.col(n_tiles))


def _build_spanning_forests(placed: DataFrame, radius: int) -> DataFrame:
    """Return the edges of a spanning forest over the fingerprints of each ``unit``."""
    # Use a fixed partition count, because adaptive query execution can't see that the rows were just exploded.
    n_partitions = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    units = (
        placed.select("unit", "fingerprint")
        .repartition(n_partitions, "unit")
        .groupBy("unit")
    )
    units = units.agg(F.collect_list("fingerprint").alias("members"))

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = {
                edge
                for members in batch["members"]
                for edge in _iter_forest_edges(members.values.to_numpy(), radius)
            }
            a, b = np.array(list(edges), np.uint64).view(np.int64).reshape(-1, 2).T
            yield pa.record_batch({"a": a, "b": b})

    return map_batches(
        units.filter(F.size("members") > 1).select("members"),
        build_edges,
        "a long, b long",
    )


def _iter_forest_edges(members: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges by breadth-first search, comparing each fingerprint only with unvisited ones."""
    unvisited = np.sort(members).view(np.uint64)
    while len(unvisited) > 1:
        queue = unvisited[:1].tolist()
        unvisited = unvisited[1:]
        for fingerprint in queue:
            is_neighbor = np.bitwise_count(unvisited ^ np.uint64(fingerprint)) <= radius
            if neighbors := unvisited[is_neighbor].tolist():
                yield from zip(itertools.repeat(fingerprint), neighbors)
                queue.extend(neighbors)
                unvisited = unvisited[~is_neighbor]
            if not len(unvisited):
                return


def _simhash(text: bytes, width: int, seed: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(itertools.islice(words, i, None) for i in range(min(width, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(seed)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BLOCK):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BLOCK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )

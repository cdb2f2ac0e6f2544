"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

The index is built incrementally. Each batch writes three Parquet tables, which are committed atomically:

``entries``    normalised texts with their hash keys, deduplicated within each input slice
``directory``  maps key prefixes to buckets; doubles in size until no bucket exceeds its capacity
``chains``     maps each entry to its head (the first entry with identical bytes), sorted by key

Each task processes the key range of one bucket. It chains entries with the same key and compares their bytes, so a
hash collision never merges different texts. Splitting can't separate duplicates, so a bucket skewed by them gets
overflow pages that are processed independently. A second pass compares only the heads of those pages.
"""

from __future__ import annotations

import hashlib
import math
import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.llm.batches import to_list_array, map_batches, text_slices
from tastegraph.llm.documents import doc_id, row_digest, text_or_empty, row_struct
from tastegraph.plans.scratch import materialize, scratch_folder, write_and_read
from tastegraph.plans.skew import lookup
from tastegraph.sources.versions import CHANGES, Version, VersionedFolder

KEY_BITS = 63
BUCKET_BYTES = 32 << 20
# Cap the directory at about four million slots to bound the histogram and broadcast sizes. Larger buckets overflow.
MAX_DEPTH = 22
# Per-entry overhead in bytes, and the minimum number of keys a bucket can hold regardless of text length.
ENTRY_OVERHEAD, MIN_BUCKET_KEYS = 100, 8
SCHEMAS = {
    "entries": "key long, digest binary, body binary, ids array<long>, entry long, weight long",
    "directory": "slot long, bucket long, local_depth int, n_pages int",
    "chains": "key long, entry long, head long",
}


class HashIndex:
    """A single-writer hash index stored in ``folder``. Defaults to a new index in the shared checkpoint folder.

    Texts are duplicates if they are identical after ASCII lowercasing. ``bucket_bytes`` limits the data a task holds,
    and ``key_bits`` sets the key width of a new index. Neither affects the results. Texts of any length are hashed
    and compared in full, and buckets grow to fit them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = KEY_BITS,
    ) -> None:
        self.batches = VersionedFolder(
            spark, folder or scratch_folder(spark, "hash-index")
        )
        self.bucket_bytes = bucket_bytes
        self.key_bits = (
            latest.read_notes()["key_bits"]
            if (latest := self.batches.latest())
            else key_bits
        )

    @property
    def entries(self) -> DataFrame:
        """The entries of all batches."""
        return self._read("entries", self.batches.versions())

    @property
    def chains(self) -> DataFrame:
        """The chains of all batches."""
        return self._read("chains", self.batches.versions())

    @property
    def directory(self) -> DataFrame:
        """The hash directory as of the latest batch."""
        return self._read("directory", self.batches.versions()[-1:])

    def add(self, docs: DataFrame, number: int | None = None) -> HashIndex:
        """Insert ``docs`` and return the index. Skip the batch if the index has already reached version ``number``.

        Writes are append-only. Existing entries are only compared again if they are chain heads that share a key
        with a new text. New entries get higher ids, so existing heads do not change.
        """
        if number is not None and self.batches.has_reached(number):
            return self
        batch = self.batches.draft(number, CHANGES)
        existing_entries = self.entries
        first_entry_id = existing_entries.agg(
            F.coalesce(F.max("entry") + 1, F.lit(0))
        ).first()[0]
        candidates = new_entries = write_and_read(
            _build_entries(docs, self.key_bits, first_entry_id), f"{batch.path}/entries"
        )
        if first_entry_id:
            matched_heads = (
                self.chains.filter("entry = head")
                .join(new_entries.select("key").distinct(), "key")
                .select("entry")
            )
            candidates = new_entries.unionByName(
                existing_entries.join(
                    materialize(matched_heads, "met"), "entry", "left_semi"
                )
            )

        slots, global_depth = _grow_directory(
            existing_entries.unionByName(new_entries), self.bucket_bytes
        )
        directory = write_and_read(slots, f"{batch.path}/directory")
        bucketed = candidates.withColumn(
            "slot", F.shiftright("key", KEY_BITS - global_depth)
        ).join(F.broadcast(directory), "slot")
        _chains(bucketed).filter(F.col("entry") >= first_entry_id).write.parquet(
            f"{batch.path}/chains"
        )
        batch.commit(key_bits=self.key_bits)
        return self

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

        Each duplicate group keeps the row with the largest id, with null ids ranked last. Null and empty texts form
        one group. Rows tied for the largest id all count towards the group size, and exactly one is kept.
        """
        members = self.entries.join(self.chains.select("entry", "head"), "entry")
        groups = members.groupBy("head").agg(
            F.max(F.struct(F.col("ids")[0].alias("id"), "entry")).alias("keeper"),
            F.sum(F.size("ids")).alias("group_size"),
        )
        exploded = lookup(members, groups, "head", skewed_like=self.chains).select(
            "*", F.posexplode("ids")
        )
        return exploded.select(
            F.col("col").alias("doc_id"),
            F.col("keeper.id").alias("keep_id"),
            "group_size",
            ((F.col("entry") == F.col("keeper.entry")) & (F.col("pos") == 0)).alias(
                "kept"
            ),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def _read(self, table: str, batches: list[Version]) -> DataFrame:
        return self.batches.spark.read.schema(SCHEMAS[table]).parquet(
            *(f"{batch.path}/{table}" for batch in batches)
        )


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Index ``docs`` and return :meth:`HashIndex.groups`."""
    return HashIndex(docs.sparkSession).add(docs).groups()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per duplicate group, preserving its original text."""
    retained_keys = (
        duplicate_groups(docs)
        .filter("kept")
        .select(F.struct("doc_id", "text_sha256").alias("key"))
    )
    lowercase_text = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    join_key = F.struct(
        doc_id(), F.sha2(lowercase_text, 256).alias("text_sha256")
    ).alias("key")
    rows_by_key = docs.select(
        join_key, row_struct(), row_digest(docs).alias("digest")
    ).groupBy("key")
    return (
        rows_by_key.agg(F.min_by("row", "digest").alias("row"))
        .join(retained_keys, "key", "left_semi")
        .select("row.*")
    )


def split_buckets(prefix_sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return the local depth of each directory slot, given the data size under every fixed-length key prefix.

    A bucket over capacity splits on its next bit. If it is already at the global depth, the directory doubles first.
    """
    local_depths = np.zeros(1, np.int32)
    while len(local_depths) < len(prefix_sizes):
        over_capacity = (
            prefix_sizes.reshape(len(local_depths), -1).sum(axis=1) > capacity
        )
        if not over_capacity.any():
            break
        local_depths = np.repeat(local_depths + over_capacity, 2)
    return local_depths


def _build_entries(docs: DataFrame, key_bits: int, first_entry_id: int) -> DataFrame:
    """Build one entry per distinct text in each input slice, with its document ``ids`` in descending order."""

    def deduplicate_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in text_slices(batch["text"], 8 << 20):
                encoded = pc.ascii_lower(texts).cast(pa.binary()).dictionary_encode()
                codes = encoded.indices.to_numpy()
                digests = [
                    hashlib.sha256(body).digest()
                    for body in encoded.dictionary.to_pylist()
                ]
                keys = [
                    int.from_bytes(digest) >> (256 - key_bits) << (KEY_BITS - key_bits)
                    for digest in digests
                ]
                ids = to_list_array(
                    batch["doc_id"][row_slice].take(np.argsort(codes)),
                    np.bincount(codes),
                )
                yield pa.record_batch(
                    {
                        "key": keys,
                        "digest": digests,
                        "body": encoded.dictionary,
                        "ids": ids,
                    }
                )

    schema = "key long, digest binary, body binary, ids array<long>"
    return map_batches(
        docs.select(doc_id(), "text"), deduplicate_slices, schema
    ).withColumns(
        {
            "entry": F.monotonically_increasing_id() + first_entry_id,
            "weight": F.length("body").cast("long") + ENTRY_OVERHEAD,
            "ids": F.sort_array("ids", asc=False),
        }
    )


def _grow_directory(entries: DataFrame, bucket_bytes: int) -> tuple[DataFrame, int]:
    """Return the directory (``slot``, ``bucket``, ``local_depth``, ``n_pages``) and its global depth."""
    spark = entries.sparkSession
    total_bytes = entries.agg(F.sum("weight")).first()[0] or 1
    target_buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    capacity = max(
        min(bucket_bytes, total_bytes // target_buckets),
        ENTRY_OVERHEAD * MIN_BUCKET_KEYS,
    )
    prefix_bits = min(MAX_DEPTH, math.ceil(math.log2(1 + total_bytes / capacity)) + 2)

    # Bucket splits count each key once, while page counts include all of its entries.
    key_sizes = entries.groupBy("key").agg(
        F.max("weight").alias("once"), F.sum("weight").alias("weight")
    )
    histogram = key_sizes.groupBy(F.shiftright("key", KEY_BITS - prefix_bits)).agg(
        F.sum(F.least("once", F.lit(capacity // MIN_BUCKET_KEYS))), F.sum("weight")
    )
    prefixes, *sums = (column.to_numpy() for column in histogram.toArrow().columns)
    prefix_sizes = np.zeros((2, 1 << prefix_bits), np.int64)
    prefix_sizes[:, prefixes] = sums

    local_depths = split_buckets(prefix_sizes[0], capacity)
    slots = np.arange(len(local_depths))
    global_depth = len(local_depths).bit_length() - 1
    buckets = slots >> (global_depth - local_depths) << (global_depth - local_depths)
    bucket_sizes = np.bincount(
        buckets, prefix_sizes[1].reshape(len(slots), -1).sum(axis=1)
    )[buckets]
    n_pages = np.maximum(1, bucket_sizes // capacity).astype(np.int32)
    table = pa.table(
        {
            "slot": slots,
            "bucket": buckets,
            "local_depth": local_depths,
            "n_pages": n_pages,
        }
    )
    return spark.createDataFrame(table), global_depth


def _chains(placed: DataFrame) -> DataFrame:
    """Resolve each entry's ``head``, first within its page and then across the pages of its bucket."""
    page_chains = materialize(_chain_by_bucket(placed, page_by="entry"), "pages")
    overflow = page_chains.filter("n_pages > 1")
    head_mapping = _chain_by_bucket(
        overflow.filter("entry = head"), page_by="key"
    ).selectExpr("entry AS head", "head AS first")
    merged = (
        overflow.join(head_mapping, "head")
        .drop("head")
        .withColumnRenamed("first", "head")
    )
    chains = page_chains.filter("n_pages = 1").unionByName(merged)
    return chains.select("key", "entry", "head").sortWithinPartitions("key")


def _chain_by_bucket(entries: DataFrame, page_by: str) -> DataFrame:
    page = F.pmod(F.xxhash64(page_by), F.col("n_pages")).alias("page")
    pages = entries.select("bucket", "n_pages", "key", "entry", "body", page).groupBy(
        "bucket", "page"
    )
    return pages.applyInArrow(
        _chain_page,
        "bucket long, n_pages int, key long, entry long, head long, body binary",
    )


def _chain_page(page: pa.Table) -> pa.Table:
    """Resolve chain heads within one page. Only heads of overflow pages retain ``body``, for the second pass."""
    page = page.sort_by("entry")
    chains: dict[int, list[tuple[bytes, int]]] = defaultdict(list)
    heads = []
    for key, entry, body in zip(
        *(page[name].to_pylist() for name in ("key", "entry", "body"))
    ):
        head = next(
            (
                stored_entry
                for stored_body, stored_entry in chains[key]
                if stored_body == body
            ),
            entry,
        )
        if head == entry:
            chains[key].append((body, entry))
        heads.append(head)
    is_overflow_head = (page["entry"].to_numpy() == heads) & (
        page["n_pages"].to_numpy() > 1
    )
    bodies = pc.if_else(is_overflow_head, page["body"], None)
    return (
        page.drop_columns(["page", "body"])
        .append_column("head", [heads])
        .append_column("body", bodies)
    )

"""SentencePiece encoding and decoding, with long texts distributed across tasks using a max-plus scan.

A text longer than one chunk is split at fixed offsets, regardless of token boundaries. The chunks are repartitioned
and a small transfer matrix is computed for each. A text's matrices are combined to find the state at every chunk
boundary. Each chunk is then backtracked independently between its two boundary states, and the token ids are
concatenated in order. A single-chunk text is encoded without a shuffle. The ids don't depend on the chunk size.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.llm.batches import (
    slice_by_size,
    to_list_array,
    map_texts,
    broadcast_model,
    text_slices,
)
from tastegraph.llm.documents import doc_id, text_or_empty
from tastegraph.llm.pieces import Chunk, PieceModel, boundary_states
from tastegraph.plans.scratch import materialize

CHUNK_CHARS = 32_768
# Larger encoding batches contain a higher proportion of repeated words.
SLICE_BYTES, IDS_PER_SLICE = 8 << 20, 1 << 19
CHUNKS_TYPE = "array<struct<window: string, start: int, stop: int>>"


class PieceTokenizer:
    """SentencePiece tokenizer loaded from ``model_file``, which only needs to exist on the driver."""

    def __init__(
        self, spark: SparkSession, model_file: str, chunk_chars: int = CHUNK_CHARS
    ) -> None:
        self.model = broadcast_model(spark, PieceModel(Path(model_file).read_bytes()))
        self.chunk_chars = chunk_chars

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, token ``ids`` (without BOS or EOS) and the text's XXH64 ``checksum`` for each row.

        A null or empty text has no ids. Duplicates within a batch, as in a data mix, are encoded once unless they
        are longer than one chunk.
        """
        model = self.model

        def encode_batch(texts: pa.Array) -> pa.Array:
            distinct = texts.dictionary_encode()
            normalized = [
                model.value.normalize(text) for text in distinct.dictionary.to_pylist()
            ]
            return model.value.encode(normalized).take(distinct.indices)

        rows = docs.select(doc_id(), text_or_empty().alias("text")).withColumn(
            "checksum", F.xxhash64("text")
        )
        is_long = F.length("text") > self.chunk_chars
        ids = map_texts(encode_batch, "array<int>", "text", SLICE_BYTES).alias("ids")
        encoded_short = rows.filter(~is_long).select("doc_id", ids, "checksum")
        return encoded_short.unionByName(self._scan(self._chunks(rows.filter(is_long))))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text (empty for null). As in SentencePiece, a literal ``▁`` decodes to a space."""
        model = self.model

        def decode_batch(id_lists):
            slices = slice_by_size(
                id_lists.value_lengths().fill_null(0).to_numpy(), IDS_PER_SLICE
            )
            return pa.concat_arrays(
                [model.value.decode(id_lists[rows]) for rows in slices]
            )

        return F.arrow_udf(decode_batch, "string")(ids)

    def _chunks(self, long_docs: DataFrame) -> DataFrame:
        """Split texts and materialize one row per chunk. ``row`` is a surrogate key, as ``doc_id`` may not be unique."""
        model, chunk_size = self.model, self.chunk_chars

        def iter_windows(text: str) -> Iterator[tuple[str, int, int]]:
            normalized = model.value.normalize(text)
            overlap = model.value.longest
            for start in range(0, max(1, len(normalized)), chunk_size):
                offset = max(0, start - overlap)
                stop = min(len(normalized), start + chunk_size)
                yield normalized[offset : stop + overlap], start - offset, stop - offset

        def split_into_chunks(texts: pa.Array) -> pa.Array:
            chunk_type = pa.struct(
                {"window": pa.string(), "start": pa.int32(), "stop": pa.int32()}
            )
            return pa.array(
                [list(iter_windows(text)) for text in texts.to_pylist()],
                pa.list_(chunk_type),
            )

        texts = long_docs.select(
            "doc_id",
            "checksum",
            map_texts(split_into_chunks, CHUNKS_TYPE, "text").alias("chunks"),
        )
        texts = texts.withColumn("row", F.monotonically_increasing_id())
        chunks = texts.select(
            "row", "doc_id", "checksum", F.posexplode("chunks").alias("place", "chunk")
        )
        return materialize(chunks, "chunks")

    def _scan(self, chunks: DataFrame) -> DataFrame:
        model = self.model

        @F.arrow_udf("array<array<double>>")
        def compute_transfer_matrix(chunk):
            matrices = [
                Chunk(model.value, **bounds.as_py()).matrix() for bounds in chunk
            ]
            return pa.array(matrices, pa.list_(pa.list_(pa.float64())))

        @F.arrow_udf("array<array<int>>")
        def compute_state_pairs(matrices):
            states_by_text = [
                boundary_states([np.array(matrix) for matrix in text.as_py()])
                for text in matrices
            ]
            return pa.array(
                [list(zip(states, states[1:])) for states in states_by_text],
                pa.list_(pa.list_(pa.int32())),
            )

        @F.arrow_udf("array<int>")
        def backtrace(chunk, states):
            slices = (
                rows for rows, _ in text_slices(chunk.field("window"), SLICE_BYTES)
            )
            return pa.concat_arrays(
                [
                    _backtrack_token_ids(model.value, chunk[rows], states[rows])
                    for rows in slices
                ]
            )

        n_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        repartitioned = chunks.select("row", "place", "chunk").repartition(
            n_partitions, "row", "place"
        )
        matrices = repartitioned.select(
            "row", "place", compute_transfer_matrix("chunk").alias("matrix")
        )
        matrices = matrices.groupBy("row").agg(
            _collect_ordered("matrix").alias("matrices")
        )
        states = matrices.select(
            "row",
            F.posexplode(compute_state_pairs("matrices")).alias("place", "states"),
        )
        encoded_chunks = repartitioned.join(
            states.hint("shuffle_hash"), ["row", "place"]
        )
        encoded_chunks = encoded_chunks.withColumn("ids", backtrace("chunk", "states"))
        encoded_docs = encoded_chunks.groupBy("row").agg(
            F.flatten(_collect_ordered("ids")).alias("ids")
        )
        doc_metadata = chunks.filter("place = 0").select("row", "doc_id", "checksum")
        return encoded_docs.join(doc_metadata.hint("shuffle_hash"), "row").drop("row")


def _collect_ordered(column: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("place", column)))[column]


def _backtrack_token_ids(
    model: PieceModel, bounds: pa.Array, states: pa.Array
) -> pa.ListArray:
    chunks = [Chunk(model, **row) for row in bounds.to_pylist()]
    boundary_ids = [
        chunk.backtrace(*state_pair)
        for chunk, state_pair in zip(chunks, states.to_pylist())
    ]
    interior_ids = model.encode([chunk.whole_words for chunk in chunks])
    ids = [
        np.concatenate([prefix, interior.values, suffix])
        for (prefix, suffix), interior in zip(boundary_ids, interior_ids)
    ]
    return to_list_array(
        np.concatenate(ids).astype(np.int32),
        np.array([len(chunk_ids) for chunk_ids in ids]),
    )

"""Utilities for processing Arrow text columns within a Spark task, in slices of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sized
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays use a few dozen times as much memory as the input text.
SLICE_BYTES = 1 << 20
# Spark defaults to 64 MB per batch, and every running task holds several copies off-heap.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 << 20
# Rows per output batch when returning counts to Spark.
OUTPUT_ROWS = 20_000
MEMO_ENTRIES, MEMO_KEY_LENGTH = 400_000, 64
_HASH_BASE = 0x9E3779B97F4A7C15

Batches = Iterator[pa.RecordBatch]


def slice_by_size(sizes: np.ndarray, max_size: int) -> list[slice]:
    """Split rows into contiguous slices whose total size, excluding each slice's first row, is below ``max_size``."""
    bounds = [
        0,
        *(
            np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // max_size)) + 1
        ).tolist(),
        len(sizes),
    ]
    return [slice(start, stop) for start, stop in zip(bounds, bounds[1:])]


def text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield contiguous row slices of about ``max_bytes`` and their texts, with nulls replaced by empty strings."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes):
        yield row_slice, texts[row_slice]
    pa.default_memory_pool().release_unused()


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    texts: Column | str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF, one slice at a time, producing one value per text."""

    def apply_to_slices(column):
        return pa.concat_arrays(
            [kernel(chunk) for _, chunk in text_slices(column, max_bytes)]
        )

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_to_slices, return_type)(texts)


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a batch size limit suited to rows that contain full texts."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(kernel, schema)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size using cloudpickle, since a plain broadcast does not serialise its code."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def factorize_values(values: pa.Array) -> np.ndarray:
    """Encode values as integer codes, numbering distinct values in order of first appearance."""
    return values.dictionary_encode().indices.to_numpy()


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Encode the rows of several 32-bit integer columns as integer codes, like :func:`factorize_values`."""
    rows = np.column_stack([column.astype(np.int32, copy=False) for column in columns])
    return factorize_values(
        pa.Array.from_buffers(
            pa.binary(4 * len(columns)), len(rows), [None, pa.py_buffer(rows)]
        )
    )


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each window of unsigned 64-bit ``hashes``, in constant time per window."""
    powers, inverses = (
        np.full(len(hashes), pow(_HASH_BASE, sign, 2**64), np.uint64).cumprod()
        for sign in (1, -1)
    )
    prefix_sums = np.append(np.uint64(0), (hashes * powers).cumsum())
    return (prefix_sums[stops] - prefix_sums[starts]) * inverses[starts]


class BoundedCache(dict):
    """Memoisation cache for a one-argument function. Long keys are not cached, and the cache is cleared when full."""

    def __init__(self, compute: Callable) -> None:
        self.compute = compute

    def __missing__(self, key: Sized) -> Any:
        value = self.compute(key)
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        if len(key) <= MEMO_KEY_LENGTH:
            self[key] = value
        return value


@dataclass(frozen=True)
class WordBatch:
    """Flattened words of a batch of texts, with each word's text index in ``owners`` and words per text in ``counts``."""

    values: pa.Array
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> WordBatch:
        """Tokenise on ASCII whitespace, lowercasing A-Z first if ``lower`` is set."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        values = tokens.flatten()
        is_word = pc.binary_length(values).to_numpy() > 0
        text_indices = np.repeat(
            np.arange(len(texts), dtype=np.int32), tokens.value_lengths().to_numpy()
        )[is_word]
        return cls(
            values.filter(is_word),
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already configures a limit."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)

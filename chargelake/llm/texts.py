"""Vectorized text processing in size-bounded chunks, and array helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20
WHITESPACE = b" \t\n\x0b\x0c\r"

# Functions that emit a variable number of rows per text return each row's source text index under this key.
TEXT_INDEX = "text_index"

ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

# Spark's default batch sizes assume short rows. A batch of texts would use tens of MB in several buffers at once.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(3 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow and Parquet batches to a few megabytes, unless their sizes are already configured."""
    for name, value in _SMALL_BATCH_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def map_texts(
    df: DataFrame,
    func: Callable[..., Mapping[str, Any]],
    output_ddl: str,
    prepare: Callable[[], Any] | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace the ``text`` column with the ``output_ddl`` columns that ``func`` computes from it, without a shuffle.

    ``func`` receives an Arrow array of full texts, with nulls as empty strings, and returns its columns by name.
    If given, ``prepare`` runs once per task and its result is passed as the second argument. A chunk holds at most
    ``chunk_bytes``, or else a single text, so memory usage scales with the longest text rather than the partition.
    """
    use_small_batches(df.sparkSession)
    passthrough_schema = df.drop("text").schema
    output_schema = StructType.fromDDL(output_ddl)
    passthrough_names = passthrough_schema.names
    arrow_schema = to_arrow_schema(output_schema)

    # Workers are reused across tasks, so release unused memory after each chunk and again at the end of the task.
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        extra_args = None
        for batch in batches:
            extra_args = extra_args or ([prepare()] if prepare else [])
            texts = batch.column("text").cast(pa.large_string())
            for start, count in iter_chunks(text_bytes(texts)[1], chunk_bytes):
                result = func(texts.slice(start, count), *extra_args)
                passthrough_cols = [
                    batch.column(name).slice(start, count) for name in passthrough_names
                ]
                if TEXT_INDEX in result:
                    passthrough_cols = [
                        column.take(result[TEXT_INDEX]) for column in passthrough_cols
                    ]
                output_cols = [
                    pa.array(result[field.name], field.type) for field in arrow_schema
                ]
                yield pa.record_batch(
                    passthrough_cols + output_cols,
                    names=passthrough_names + arrow_schema.names,
                )
                pa.default_memory_pool().release_unused()
        del extra_args
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    filled_df = df.withColumn("text", coalesce(col("text").cast("string"), lit("")))
    return filled_df.mapInArrow(
        process_partition, StructType(passthrough_schema.fields + output_schema.fields)
    )


def iter_chunks(offsets: np.ndarray, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and text count of each chunk, which holds at most ``chunk_bytes`` or a single text."""
    start = 0
    while start < len(offsets) - 1:
        count = max(
            1,
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right"))
            - 1
            - start,
        )
        yield start, count
        start += count


def text_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, and the bounds of each text within them."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_slices(values: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy binary array with the raw bytes of ``values[bounds[i]:bounds[i + 1]]`` for each i."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Return :func:`binary_slices` as a Spark-compatible binary column."""
    return binary_slices(values, bounds).cast(pa.binary())


def unpacked(column: pa.Array, dtype: np.dtype | type) -> np.ndarray:
    """Return a flat, zero-copy view of all values in a :func:`pack_binary` column."""
    return text_bytes(column.cast(pa.large_binary()))[0].view(dtype)


def bytes_isin(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``byte_set``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_set for byte in range(256))),
        np.bool_,
    )


def bounds_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to bounds, where segment i is ``bounds[i]:bounds[i + 1]``."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, np.bool_)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_positions(bounds: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = bounds[1:] > bounds[:-1]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers bijectively to uniformly distributed 64-bit values (the SplitMix64 finalizer)."""
    mixed = values.astype(np.uint64) + ROLLING_HASH_BASE
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def segment_digests(hashes: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Return an order-independent 128-bit digest of each segment of hashes."""
    halves = [
        segment_sums(half, bounds, np.uint64) for half in (hashes, splitmix64(hashes))
    ]
    return binary_slices(np.column_stack(halves).ravel(), 2 * np.arange(len(bounds)))


class Words(NamedTuple):
    """Dictionary-encoded words of a chunk of texts, in order. Text i spans words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: pa.LargeBinaryArray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike dictionary codes, hashes are stable across chunks."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(False)), np.uint64
        )[self.codes]


def split_words(texts: pa.LargeStringArray, separators: bytes = WHITESPACE) -> Words:
    """Split texts into words, defined as maximal runs of bytes not in ``separators``."""
    data, offsets = text_bytes(texts)
    is_word_byte = ~bytes_isin(data, separators)
    starts, sizes = _find_runs(is_word_byte, offsets)
    encoded = binary_slices(
        data[is_word_byte], bounds_from_sizes(sizes)
    ).dictionary_encode()
    return Words(
        starts,
        np.searchsorted(starts, offsets),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def hash_words(
    texts: pa.LargeStringArray, separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes and per-text bounds without building a vocabulary. NUL is also a separator."""
    data, offsets = text_bytes(texts)
    starts, sizes = _find_runs(~bytes_isin(data, separators + b"\0"), offsets)
    padded = data.tobytes() + bytes(16)
    # Nearly every word fits in two uint64 values, which are read in place through a strided view.
    u64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    head, tail = (
        u64_view[starts + offset] & _LOW_BYTE_MASKS.take(sizes - offset, mode="clip")
        for offset in (0, 8)
    )
    hashes = splitmix64(splitmix64(head) ^ tail)
    long_ids = np.flatnonzero(sizes > 16)
    spans = zip(starts[long_ids].tolist(), sizes[long_ids].tolist())
    hashes[long_ids] = np.fromiter(
        (xxhash.xxh3_64_intdigest(padded[i : i + size]) for i, size in spans), np.uint64
    )
    return hashes, np.searchsorted(starts, offsets)


def _find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of each run of true values in ``mask``, splitting runs at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, np.bool_)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    last_indices = np.flatnonzero(mask & ~continues_run[1:])
    return starts, last_indices + 1 - starts

"""Candidate generation for near-duplicate lines, with no false negatives and without shuffling their words.

Chance key collisions grow with corpus size. Each key is therefore shuffled as a fixed-size posting that includes a
sketch of its line, so false positives can be pruned within the task that finds them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from chargelake.llm.fuzzy_lines import LONG_LINE_MATCHES, N_SLOTS, PrefixFilter
from chargelake.llm.line_sketches import (
    PAIR_SCHEMA,
    narrow_posting_dtype,
    find_pairs_by_key,
)
from chargelake.llm.line_wordings import BLOCK_WORDS, unpack_blocks
from chargelake.llm.texts import bounds_from_sizes, pack_binary, run_bounds, unpacked
from chargelake.sources.scratch import Materializer

# Keys are shuffled sequentially in up to this many shards, so only one shard's shuffle data is on disk at a time.
_MAX_SHARDS = 4
_MIN_SHARE_WORDS = 4_000_000

# Each shard is split into slices covering the keys of about this many words. A task loads one slice at a time.
_SLICE_WORDS = 200_000
_POSTINGS_PER_BATCH = 250_000

_KEY_DTYPE = np.dtype([("slice", "<u2"), ("key", "<u4")])
_MAX_SLICES = (1 << 16) - 1
_FREQUENCY_COUNT_BLOCKS = 256


class KeyedLines(NamedTuple):
    """An index over blocks of lines. The ``holders`` column contains their postings, with dtype ``holder``.

    ``shares`` names two columns per shard: the number of keys each line has in that shard, and the keys themselves.
    """

    rows: DataFrame
    holder: np.dtype
    shares: list[tuple[str, str]]
    n_slices: int
    min_similarity: float


def build_line_index(
    blocks: DataFrame, min_similarity: float, store: Materializer
) -> KeyedLines:
    """Materialize each line's keys and sketch for the blocks from :func:`.line_wordings.deduplicate_exact_lines`."""
    max_exprs = {name: F.max(f"top_{name}") for name in ("size", "doc_id", "line")}
    n_words, *max_values = blocks.agg(
        *map(zeroifnull, (F.sum("n_words"), *max_exprs.values()))
    ).first()
    posting_dtype = narrow_posting_dtype(**dict(zip(max_exprs, max_values)))
    n_shards = min(n_words // _MIN_SHARE_WORDS + 1, _MAX_SHARDS)
    shards = [
        (f"n_keys_{shard_id}", f"keys_{shard_id}") for shard_id in range(n_shards)
    ]
    names = ["holders", *chain(*shards)]
    lines = blocks.select("lines", "codes")
    prefix_filter = fit_prefix_filter(lines, min_similarity)

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in unpack_blocks(batches):
            postings = np.zeros(len(chunk.numbers), posting_dtype)
            bounds = run_bounds(chunk.bounds[1:] // BLOCK_WORDS)
            postings["doc_id"], postings["line"] = chunk.texts, chunk.numbers
            postings["size"], postings["sketch"] = (
                np.diff(chunk.bounds),
                chunk.sketches(),
            )
            columns = [
                pack_binary(postings, bounds),
                *_shard_keys(prefix_filter.keys(chunk), n_shards, bounds),
            ]
            yield pa.record_batch(columns, names=names)

    rows = store(
        lines.mapInArrow(add_keys, ", ".join(f"{name} binary" for name in names))
    )
    return KeyedLines(
        rows,
        posting_dtype,
        shards,
        min(n_words // (n_shards * _SLICE_WORDS) + 1, _MAX_SLICES),
        min_similarity,
    )


def find_candidate_pairs(index: KeyedLines, store: Materializer) -> DataFrame:
    """Return candidate pairs of a line (``doc_id``, ``line``) and an earlier line (``first_id``, ``first_line``).

    Any two similar lines are either paired directly or both paired with the same earlier line.
    """
    shard_pairs = []
    for shard_columns in index.shares:
        rows = index.rows.select("holders", *shard_columns)
        postings = rows.mapInArrow(
            partial(_partition_postings, index.holder, index.n_slices),
            "slice int, holders binary",
        )
        sorted_postings = postings.repartition("slice").sortWithinPartitions("slice")
        shard_pairs.append(
            store(
                sorted_postings.mapInArrow(
                    partial(_find_pairs_in_slices, index.holder, index.min_similarity),
                    PAIR_SCHEMA,
                )
            )
        )
    pairs = reduce(DataFrame.union, shard_pairs).groupBy(
        "first_id", "first_line", "doc_id", "line"
    )
    return (
        pairs.agg(F.sum("matches").alias("matches"))
        .filter(col("matches") >= LONG_LINE_MATCHES)
        .drop("matches")
    )


def fit_prefix_filter(lines: DataFrame, min_similarity: float) -> PrefixFilter:
    """Fit a prefix filter on corpus-wide word and n-gram frequencies, counted in a fixed-size table."""

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(N_SLOTS, np.uint32)
        unfitted_filter = PrefixFilter(min_similarity)
        for slots, counts in map(unfitted_filter.tally, unpack_blocks(batches)):
            np.add.at(totals, slots, counts)
        blocks = [
            block.tobytes() for block in np.split(totals, _FREQUENCY_COUNT_BLOCKS)
        ]
        yield pa.record_batch(
            {"block": np.arange(_FREQUENCY_COUNT_BLOCKS), "counts": blocks}
        )

    def merge_counts(block: pa.Table) -> pa.Table:
        totals = sum(
            np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
            for counts in block["counts"]
        )
        return pa.table({"block": block["block"][:1], "counts": [totals.tobytes()]})

    schema = "block long, counts binary"
    blocks = (
        lines.mapInArrow(count_frequencies, schema)
        .groupBy("block")
        .applyInArrow(merge_counts, schema)
        .toArrow()
        .sort_by("block")
    )
    prefix_filter = PrefixFilter(min_similarity)
    prefix_filter.learn(
        np.arange(N_SLOTS),
        np.frombuffer(b"".join(blocks["counts"].to_pylist()), np.int64),
    )
    return prefix_filter


def _shard_keys(
    keys: pa.ListArray, n_shards: int, block_bounds: np.ndarray
) -> Iterator[pa.BinaryArray]:
    """Yield each shard's key count and key columns. 16 bits of a key select its shard; the other 48 are stored."""
    key_parts = keys.values.to_numpy().view(
        [("stored", f"V{_KEY_DTYPE.itemsize}"), ("share", "<u2")]
    )
    stored_keys = key_parts["stored"].copy()
    shard_ids = key_parts["share"] % n_shards
    for shard_id in range(n_shards):
        indices = np.flatnonzero(shard_ids == shard_id)
        line_bounds = np.searchsorted(indices, keys.offsets.to_numpy())
        yield pack_binary(np.diff(line_bounds).astype(np.int32), block_bounds)
        yield pack_binary(stored_keys.take(indices), line_bounds[block_bounds])


def _partition_postings(
    holder: np.dtype, n_slices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each line's record into one posting per key, and pack each batch's postings into one row per slice."""
    for batch in _coalesce_batches(batches):
        records, n_keys, keys = map(
            unpacked, batch.columns, (holder, np.int32, _KEY_DTYPE)
        )
        slice_ids = keys["slice"] % np.uint16(n_slices)
        order = np.argsort(slice_ids, kind="stable")
        sizes = np.bincount(slice_ids)
        postings = records.take(
            np.repeat(np.arange(len(records), dtype=np.int32), n_keys).take(order)
        )
        postings["key"] = keys["key"].take(order)
        nonempty = np.flatnonzero(sizes)
        yield pa.record_batch(
            {
                "slice": nonempty.astype(np.int32),
                "holders": pack_binary(postings, bounds_from_sizes(sizes[nonempty])),
            }
        )


def _find_pairs_in_slices(
    holder: np.dtype, min_similarity: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate pairs within each slice. Input rows must be sorted by slice."""
    prefix_filter = PrefixFilter(min_similarity)
    for _, group in groupby(_split_by_slice(batches), itemgetter(0)):
        slice_batches = _coalesce_batches(map(itemgetter(1), group), holder.itemsize)
        yield from find_pairs_by_key(
            (unpacked(batch["holders"], holder) for batch in slice_batches),
            prefix_filter,
        )


def _split_by_slice(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for slice_id, start, size in zip(
            *np.unique(batch["slice"].to_numpy(), return_index=True, return_counts=True)
        ):
            yield slice_id, batch.slice(start, size)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], bytes_per_key: int = _KEY_DTYPE.itemsize
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches until they contain about ``_POSTINGS_PER_BATCH`` keys, estimated from byte size."""
    buffered, n_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        n_bytes += batch.columns[-1].nbytes
        if n_bytes >= _POSTINGS_PER_BATCH * bytes_per_key:
            yield pa.concat_batches(buffered)
            buffered, n_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)

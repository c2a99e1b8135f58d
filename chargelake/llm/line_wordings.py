"""Exact deduplication of normalised lines, packing the first occurrence of each into blocks.

Downstream stages read every distinct line several times. With blocks, Spark processes one row per few thousand words
instead of one row per line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, inline

from chargelake.llm.fuzzy_lines import TokenizedLines, decode_lines, normalise_lines
from chargelake.llm.texts import (
    CHUNK_BYTES,
    bounds_from_sizes,
    iter_chunks,
    pack_binary,
    run_bounds,
    text_bytes,
    unpacked,
    use_small_batches,
)
from chargelake.sources.scratch import Materializer

BLOCK_WORDS = 4096
_BLOCKS_PER_BATCH = 64

_LINE_DTYPE = np.dtype([("doc_id", "<i8"), ("line", "<i4"), ("size", "<i4")])
_BLOCK_SCHEMA = """lines binary, codes binary, n_words long, top_doc_id long, top_line long, top_size long,
    repeats array<struct<doc_id long, line int, first_id long, first_line int, is_nearby boolean>>"""


def deduplicate_exact_lines(
    texts: DataFrame, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the blocks of distinct lines, and a mapping from each duplicate ``node`` to its ``first`` occurrence.

    Each block has ``n_words`` words. ``top_doc_id``, ``top_line`` and ``top_size`` bound the bit widths of its fields.
    """
    use_small_batches(texts.sparkSession)
    non_null_texts = texts.select("doc_id", col("text").cast("string")).filter(
        col("text").isNotNull()
    )
    lines = non_null_texts.mapInArrow(
        _encode_lines, "digest binary, doc_id long, line int, codes binary"
    )
    sorted_lines = lines.repartition("digest").sortWithinPartitions(
        "digest", "doc_id", "line"
    )
    blocks = store(sorted_lines.mapInArrow(_pack_blocks, _BLOCK_SCHEMA))

    duplicates = blocks.select(inline("repeats")).selectExpr(
        "struct(doc_id, line) AS node",
        "struct(first_id AS doc_id, first_line AS line) AS first",
        "is_nearby",
    )
    cross_chunk = duplicates.filter("NOT is_nearby").select("node", "first")
    within_chunk = duplicates.filter("is_nearby").join(
        cross_chunk.toDF("first", "onward"), "first", "left"
    )
    return blocks.drop("repeats"), cross_chunk.union(
        within_chunk.select("node", coalesce("onward", "first"))
    )


def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenizedLines]:
    """Decode the ``lines`` and ``codes`` columns, a bounded number of blocks at a time."""
    for batch in batches:
        for start in range(0, len(batch), _BLOCKS_PER_BATCH):
            blocks = batch.slice(start, _BLOCKS_PER_BATCH)
            if len(lines := unpacked(blocks["lines"], _LINE_DTYPE)):
                yield decode_lines(
                    lines["doc_id"],
                    lines["line"],
                    lines["size"],
                    unpacked(blocks["codes"], np.uint16),
                )


def _encode_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each line's digest (the shuffle key) and word codes.

    To avoid skew from frequent lines, only the first occurrence in a chunk is keyed by its content digest. That line
    and its in-chunk duplicates are also emitted as a group without codes, keyed by its document id and line number.
    """
    for batch in filter(len, batches):
        texts = batch["text"].cast(pa.large_string())
        for start, count in iter_chunks(text_bytes(texts)[1], CHUNK_BYTES):
            lines = normalise_lines(texts.slice(start, count))
            doc_ids = batch["doc_id"].to_numpy()[start + lines.texts]
            line_nums = lines.numbers.astype(np.int32)
            digests = lines.digests().cast(pa.binary())
            codes = lines.codes().cast(pa.binary())
            rows = pa.record_batch(
                {
                    "digest": digests,
                    "doc_id": doc_ids,
                    "line": line_nums,
                    "codes": codes,
                }
            )

            digest_ids = digests.dictionary_encode().indices.to_numpy()
            duplicates = np.flatnonzero(np.bincount(digest_ids)[digest_ids] > 1)
            duplicates = duplicates[
                np.lexsort(
                    (line_nums[duplicates], doc_ids[duplicates], digest_ids[duplicates])
                )
            ]
            bounds = run_bounds(digest_ids[duplicates])
            first_indices = np.repeat(duplicates[bounds[:-1]], np.diff(bounds))
            yield rows.take(
                np.delete(np.arange(len(rows)), duplicates[duplicates != first_indices])
            )

            group_keys = pack_binary(
                np.column_stack(
                    [doc_ids[first_indices], line_nums[first_indices]]
                ).ravel(),
                2 * np.arange(len(duplicates) + 1),
            )
            yield pa.record_batch(
                [
                    group_keys,
                    doc_ids[duplicates],
                    line_nums[duplicates],
                    pa.repeat(b"", len(duplicates)),
                ],
                schema=rows.schema,
            )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack lines sorted by (``digest``, ``doc_id``, ``line``) into blocks, dropping copies from duplicate rows."""
    carryover = []
    for batch in filter(len, batches):
        # A digest group can span batches, so prepend the first and last rows of the previous batch's final group.
        rows = pa.concat_batches([*carryover, batch])
        indices, digests, lines = (
            np.arange(len(rows)),
            rows["digest"],
            np.zeros(len(rows), _LINE_DTYPE),
        )
        doc_ids = rows["doc_id"].to_numpy()
        line_nums = rows["line"].to_numpy()
        sizes = pc.binary_length(rows["codes"]).to_numpy() // 2
        lines["doc_id"], lines["line"], lines["size"] = doc_ids, line_nums, sizes

        is_first = np.append(
            True, pc.not_equal(digests[1:], digests[:-1]).to_numpy(zero_copy_only=False)
        )
        is_distinct_row = np.append(
            True, (doc_ids[1:] != doc_ids[:-1]) | (line_nums[1:] != line_nums[:-1])
        )
        first_indices = np.maximum.accumulate(indices * is_first)
        is_new = indices >= len(rows) - len(batch)
        is_canonical = is_new & is_first & (sizes > 0)
        is_duplicate = is_new & ~is_first & is_distinct_row
        carryover = [rows.take([first_indices[-1], indices[-1]])]

        block_bounds = run_bounds(np.cumsum(sizes + 1) // BLOCK_WORDS)
        word_bounds = bounds_from_sizes(sizes * is_canonical)[block_bounds]
        codes = unpacked(rows["codes"], np.uint16)[np.repeat(is_canonical, sizes)]
        fields = {
            "doc_id": doc_ids,
            "line": line_nums,
            "first_id": doc_ids[first_indices],
            "first_line": line_nums[first_indices],
        }
        duplicates = (
            pa.record_batch({**fields, "is_nearby": sizes == 0})
            .filter(is_duplicate)
            .to_struct_array()
        )
        yield pa.record_batch(
            {
                "lines": pack_binary(
                    lines[is_canonical], bounds_from_sizes(is_canonical)[block_bounds]
                ),
                "codes": pack_binary(codes, word_bounds),
                "n_words": np.diff(word_bounds),
                **{
                    f"top_{name}": np.full(
                        len(block_bounds) - 1, _max_magnitude(lines[name])
                    )
                    for name in _LINE_DTYPE.names
                },
                "repeats": pa.ListArray.from_arrays(
                    bounds_from_sizes(is_duplicate)[block_bounds].astype(np.int32),
                    duplicates,
                ),
            }
        )


def _max_magnitude(values: np.ndarray) -> int:
    """Return the maximum value, treating each negative as its bitwise complement, which has the same bit width."""
    return int(max(values.max(), ~values.min()))

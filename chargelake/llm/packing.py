"""Packing documents into training sequences with as little padding as possible."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from chargelake.llm.tokenizing import Vocabulary, tokenize_into_pieces
from chargelake.sources.scratch import materialize

SEQUENCE_LENGTH = 1024
END_OF_TEXT_ID = 2

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = END_OF_TEXT_ID,
) -> DataFrame:
    """Tokenize with :func:`~chargelake.llm.tokenizing.tokenize_into_pieces`, then pack with :func:`pack_pieces`."""
    return pack_pieces(
        tokenize_into_pieces(docs, vocabulary, capacity, end_id), capacity
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a zero-based ``sequence_id`` and a contiguous ``offset``.

    Pieces of equal length are interchangeable, so :func:`pack_min_bin_slack` plans the whole corpus from a length
    histogram of at most ``capacity`` rows. Pieces are ranked within each length, and the rank determines their slot
    in the plan. The result is as tight as single-machine packing.

    To avoid skew from common lengths, ranking is salted with as many buckets as there are shuffle partitions.
    Ties are broken by row values, so task retries are deterministic. Duplicate rows are placed separately, and other
    columns pass through. Raises ``ValueError`` if a length is not between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    salt = pmod(
        xxhash64("doc_id", "piece"),
        lit(int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )
    salted = pieces.select("length", salt.alias("lane"), struct("*").alias("row"))
    bucket_counts = materialize(
        salted.groupBy("length", "lane").agg(F.count("*").alias("n")), "lanes"
    )

    length_counts = dict(
        bucket_counts.groupBy("length").agg(F.sum("n")).take(capacity + 1)
    )
    if not all(
        length is not None and 1 <= length <= capacity for length in length_counts
    ):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    # The plan has only a few rows per length, regardless of corpus size.
    plan = [
        dict(zip(_SLOT_COLUMNS, slot))
        for slot in _allocate_slots(length_counts, capacity)
    ]
    slots = spark.createDataFrame(
        pa.Table.from_pylist(plan, pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64())))
    )

    bucket_offset = F.sum("n").over(Window.partitionBy("length").orderBy("lane")) - col(
        "n"
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("row")) - 1
    )
    ranked = salted.join(
        bucket_counts.withColumn("before", bucket_offset), ["length", "lane"]
    ).withColumn("rank", col("before") + rank_in_bucket)
    return ranked.join(
        broadcast(slots),
        expr("length = slot_length AND rank >= first_rank AND rank < end_rank"),
    ).selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * slot_length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one training-ready row per sequence: its ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        aggregate("parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "token_ids"
        ),
    )


def pack_min_bin_slack(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Pack by minimum bin slack, yielding each pattern (piece counts by length) and the number of bins that use it.

    Each bin starts with the longest remaining piece, which would be hardest to place later, then adds the combination
    of pieces that minimizes slack. A pattern remains optimal until its pieces run out.
    """
    remaining = Counter(dict(sorted(length_counts.items(), reverse=True)))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = Counter([longest, *_solve_subset_sum(remaining, capacity - longest)])
        remaining[longest] += 1
        n_bins = min(remaining[length] // n for length, n in pattern.items())
        remaining -= Counter({length: n * n_bins for length, n in pattern.items()})
        yield pattern, n_bins


def _solve_subset_sum(length_counts: Mapping[int, int], target: int) -> list[int]:
    """Solve subset sum with a bitset, where bit s marks sum s as reachable. Short pieces are used last."""
    reachable, mask = 1, (2 << target) - 1
    steps = []
    for length, count in length_counts.items():
        for _ in range(min(count, target // length)):
            steps.append((length, reachable))
            reachable |= (reachable << length) & mask
        if reachable >> target:
            break
    total, selected = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected


def _allocate_slots(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern, n_bins in pack_min_bin_slack(length_counts, capacity):
        offset = 0
        for length, n in pattern.items():
            yield length, next_rank[length], next_rank[
                length
            ] + n * n_bins, n, sequence_id, offset
            next_rank[length] += n * n_bins
            offset += n * length
        sequence_id += n_bins

"""Pairwise comparison within regions (candidate groups), including skewed regions too large for a single task.

A member is a row with a ``region`` (a string key), a ``node`` id, a ``weight`` that gives its processing cost, and a
``mask``. Two members of a region are compared only if their bitmasks are disjoint: a shared bit means that the pair
is handled elsewhere.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chargelake.sources.scratch import Materializer

# The two highest bits of a mask are reserved for the left and right sides of a tile.
_SIDE_BITS = (1 << 62, 1 << 61)
_OUTPUT_BATCH = 2000


def find_pending_regions(members: DataFrame) -> DataFrame:
    """Return each ``region`` that still has a pair to compare, with its ``region_weight``."""
    totals = members.groupBy("region").agg(
        F.sum("weight").alias("region_weight"),
        bit_and("mask").alias("common"),
        count("*").alias("n"),
    )
    return totals.where("common = 0 AND n > 1").select("region", "region_weight")


def split_into_tiles(
    members: DataFrame, max_weight: int, materialize: Materializer
) -> DataFrame:
    """Split regions into tiles of about ``max_weight``, so that each pending pair is compared in exactly one tile.

    This is the exact fallback for regions that cannot be split any other way. Members with the same mask are
    hash-partitioned into blocks, and a tile is a pair of blocks with disjoint masks.
    """
    groups = materialize(
        members.groupBy("region", "mask").agg(
            ceil(2 * F.sum("weight") / max_weight).alias("n_blocks")
        )
    )
    blocks = groups.select(
        "region", "mask", explode(sequence(lit(0), col("n_blocks") - 1)).alias("number")
    )
    left, right = (
        blocks.select("region", struct("mask", "number").alias(name))
        for name in ("a", "b")
    )
    block_pairs = left.join(right, "region").where("a <= b AND a.mask & b.mask = 0")

    def tag_side(block: str, bit: int) -> Column:
        return struct(
            f"{block}.mask", f"{block}.number", lit(bit).cast("long").alias("bit")
        )

    sides = when(col("a") == col("b"), array(tag_side("a", 0))).otherwise(
        array(*map(tag_side, "ab", _SIDE_BITS))
    )
    tile_id = concat_ws("/", "region", "a.mask", "a.number", "b.mask", "b.number")
    tile_assignments = block_pairs.select(
        "region", tile_id.alias("tile"), inline(sides)
    )
    return (
        members.join(groups, ["region", "mask"])
        .withColumn("number", pmod(xxhash64("node"), "n_blocks"))
        .join(tile_assignments, ["region", "mask", "number"])
        .withColumns({"region": col("tile"), "mask": col("mask").bitwiseOR(col("bit"))})
        .select(*members.columns)
    )


def map_regions(
    members: DataFrame,
    func: Callable[[list], Iterable[tuple]],
    output_ddl: str,
    keys: Sequence[str] = ("region",),
) -> DataFrame:
    """Apply ``func`` to the members of each region, producing rows with the schema ``output_ddl``.

    The caller must bound each region's weight. Most regions have two or three members, so they are streamed from
    sorted partitions: the per-group overhead of a grouped map would far exceed the cost of the comparisons.
    """
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)
    input_columns = members.columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        member_cls = namedtuple("Member", input_columns)
        rows = (
            member_cls(*row)
            for batch in batches
            for row in zip(*batch.to_pydict().values())
        )
        results = (
            result
            for _, region in groupby(rows, attrgetter(*keys))
            for result in func(list(region))
        )
        while output_rows := list(islice(results, _OUTPUT_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*output_rows)], schema=arrow_schema
            )

    return (
        members.repartition(*keys)
        .sortWithinPartitions(*keys, "node")
        .mapInArrow(process_partition, schema)
    )

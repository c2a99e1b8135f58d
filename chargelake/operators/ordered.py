"""Order-dependent operations that stay parallel on skewed keys.

A plain window sends all rows of a key to one task. These operators split each key's rows into blocks,
apply the window within each block, and pass only one or two summary rows per block through a window over
the whole key. That second window is bounded by the number of days or partitions, not by the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    unix_micros,
    when,
)

from chargelake.functions.clock import (
    SECONDS_PER_DAY,
    seconds_between,
    time_bucket_index,
)
from chargelake.sources.scratch import materialize

_BLOCK_COLUMN = "_block"


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``, nulls first. Partial aggregation reduces the data shuffled."""
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest = df.groupBy(*keys).agg(F.max(struct(*order, *value_cols)).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*df.columns)


def with_previous(
    df: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous_<name>`` for ``time_col`` and ``columns``. ``time_col`` must be non-null and unique per key."""
    return _with_adjacent_row(df, keys, time_col, columns, "previous")


def with_next(
    df: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``next_<name>`` for ``time_col`` and ``columns``. ``time_col`` must be non-null and unique per key."""
    return _with_adjacent_row(df, keys, time_col, columns, "next")


def _with_adjacent_row(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    direction: str,
) -> DataFrame:
    shift, boundary_agg, neighbour_agg = (
        (lag, min_by, max_by) if direction == "previous" else (lead, max_by, min_by)
    )
    shifted_cols = {f"{direction}_{name}": name for name in (time_col, *columns)}
    blocks = df.withColumn(
        _BLOCK_COLUMN, time_bucket_index(time_col, SECONDS_PER_DAY)
    ).repartition(*keys, _BLOCK_COLUMN)

    block_window = Window.partitionBy(*keys, _BLOCK_COLUMN).orderBy(time_col)
    shifted_rows = blocks.withColumns(
        {alias: shift(name).over(block_window) for alias, name in shifted_cols.items()}
    )

    # One boundary row per block has its neighbour in the adjacent block, at that block's nearest boundary.
    cross_block_window = Window.partitionBy(*keys).orderBy(_BLOCK_COLUMN)
    boundary_rows = blocks.groupBy(*keys, _BLOCK_COLUMN).agg(
        *(
            boundary_agg(name, time_col).alias(name)
            for name in df.columns
            if name not in keys
        ),
        *(
            neighbour_agg(name, time_col).alias(alias)
            for alias, name in shifted_cols.items()
        ),
    )
    boundary_rows = boundary_rows.withColumns(
        {alias: shift(alias).over(cross_block_window) for alias in shifted_cols}
    )
    return (
        shifted_rows.filter(col(f"{direction}_{time_col}").isNotNull())
        .unionByName(boundary_rows)
        .drop(_BLOCK_COLUMN)
    )


def with_preceding_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    keys: Sequence[str],
    order: Sequence[str | Column],
) -> DataFrame:
    """Add ``output_col`` as ``agg_func`` of ``value`` over the key's preceding rows, or null if there are none.

    ``agg_func`` must be able to merge its own partial results, like ``sum``, ``min`` and ``max``. The blocks
    are evenly sized range partitions on ``keys`` and ``order``, which together should be unique.
    """
    preceding_frame = Window.unboundedPreceding, -1
    # Range boundaries are sampled, so materialize the blocks to give both uses below the same partitioning.
    partitioned = df.repartitionByRange(*keys, *order)
    blocks = materialize(
        partitioned.withColumns(
            {_BLOCK_COLUMN: spark_partition_id(), output_col: value}
        ),
        "blocks",
    )

    block_totals = blocks.groupBy(*keys, _BLOCK_COLUMN).agg(
        agg_func(output_col).alias(output_col)
    )
    cross_block_window = (
        Window.partitionBy(*keys).orderBy(_BLOCK_COLUMN).rowsBetween(*preceding_frame)
    )
    seed_rows = block_totals.withColumns(
        {
            output_col: agg_func(output_col).over(cross_block_window),
            "_is_data": lit(False),
        }
    )

    # Prepend a seed row to each block that holds the aggregate of all preceding blocks.
    seeded = blocks.withColumn("_is_data", lit(True)).unionByName(
        seed_rows, allowMissingColumns=True
    )
    block_window = (
        Window.partitionBy(*keys, _BLOCK_COLUMN)
        .orderBy("_is_data", *order)
        .rowsBetween(*preceding_frame)
    )
    return (
        seeded.withColumn(output_col, agg_func(output_col).over(block_window))
        .filter("_is_data")
        .drop("_is_data", _BLOCK_COLUMN)
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    label: str,
    max_gap_s: int | None = None,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Collapse each key's consecutive rows with the same ``label`` into one row per run (gaps and islands).

    ``time_col`` must be unique per key, and neither it nor ``label`` may be null. A gap longer than
    ``max_gap_s`` starts a new run. Returns the keys, the label, ``started_at``, ``last_at``, ``n_rows`` and
    the sum of each column in ``sum_cols``.
    """
    additive_cols = ["n_rows", *sum_cols]

    def merge_segments(
        segments: DataFrame, partition_cols: Sequence[str], across_blocks: bool
    ) -> DataFrame:
        time_window = Window.partitionBy(*partition_cols).orderBy("started_at")
        is_same_run = lag(label).over(time_window) == col(label)
        if max_gap_s is not None:
            gap_us = unix_micros("started_at") - unix_micros(
                lag("last_at").over(time_window)
            )
            is_same_run &= gap_us <= max_gap_s * 1_000_000
        if across_blocks:
            is_same_run &= lag(_BLOCK_COLUMN).over(time_window) != col(_BLOCK_COLUMN)
        cumulative_window = time_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            segments.withColumn("_starts", when(is_same_run, 0).otherwise(1))
            .withColumn("_run", F.sum("_starts").over(cumulative_window))
            .groupBy(*partition_cols, "_run", label)
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("last_at").alias("last_at"),
                *(F.sum(name).alias(name) for name in additive_cols),
            )
        )

    single_row_segments = df.select(
        *keys,
        label,
        *sum_cols,
        time_bucket_index(time_col, SECONDS_PER_DAY).alias(_BLOCK_COLUMN),
        col(time_col).alias("started_at"),
        col(time_col).alias("last_at"),
        lit(1).alias("n_rows"),
    )
    block_runs = merge_segments(
        single_row_segments, [*keys, _BLOCK_COLUMN], across_blocks=False
    )
    last_run = F.max("_run").over(Window.partitionBy(*keys, _BLOCK_COLUMN))
    block_runs = materialize(
        block_runs.withColumn(
            "_at_edge", (col("_run") == 1) | (col("_run") == last_run)
        ),
        "runs",
    )

    output_cols = [*keys, label, "started_at", "last_at", *additive_cols]
    boundary_runs = merge_segments(
        block_runs.filter("_at_edge"), keys, across_blocks=True
    )
    return (
        block_runs.filter(~col("_at_edge"))
        .select(*output_cols)
        .unionByName(boundary_runs.select(*output_cols))
    )


def with_seconds_to_next(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add ``held_s``, the seconds until the key's next row, or 0 for its last row."""
    next_time_col = f"next_{time_col}"
    seconds_to_next = coalesce(seconds_between(time_col, next_time_col), lit(0))
    return (
        with_next(df, keys, time_col)
        .withColumn("held_s", seconds_to_next)
        .drop(next_time_col)
    )

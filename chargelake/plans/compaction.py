"""Compact the small files that repeated ingestion leaves in bronze into fewer, larger files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from chargelake.errors import DataQualityError
from chargelake.plans import bronze
from chargelake.plans.bronze import PARTITION_COLUMNS
from chargelake.sources import parquet
from chargelake.sources.scratch import materialize
from chargelake.sources.swap import PartitionSwap

TARGET_BYTES = 128 * 1024 * 1024

# Each batch is committed separately, so a retry after a failure redoes roughly this many partitions at most.
PARTITIONS_PER_STEP = 5000


def compact_bronze(
    spark: SparkSession, bronze_dir: str, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Compact each partition to at most ``ceil(size / target_bytes)`` files, without changing any rows.

    Partitions already within that limit are skipped. New files replace the old only after their row counts are
    validated. Returns each partition with ``bytes_before``, ``files_before`` and ``files_after``.
    """
    if target_bytes < 1:
        raise ValueError("the target size must be positive")
    swap = bronze.recover_and_open_store(spark, bronze_dir)
    stats_before = materialize(
        _get_partition_file_stats(spark, bronze_dir, "before"), "bronze-files"
    )
    max_files = greatest(ceil(col("bytes_before") / target_bytes), lit(1))
    to_compact = stats_before.filter(col("files_before") > max_files).select(
        *PARTITION_COLUMNS, max_files.alias("_allowance")
    )

    n_batches = -(-to_compact.count() // PARTITIONS_PER_STEP)
    for batch in range(n_batches):
        _rewrite_partitions(
            to_compact.filter(
                pmod(xxhash64(*PARTITION_COLUMNS), lit(n_batches)) == batch
            ),
            swap,
        )
    return stats_before.join(
        _get_partition_file_stats(spark, bronze_dir, "after").drop("bytes_after"),
        PARTITION_COLUMNS,
    )


def count_partition_contents(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return ``n_rows`` and ``n_sessions`` for each bronze partition."""
    sessions = (
        bronze.read_bronze(spark, bronze_dir)
        .groupBy(*bronze.SESSION_KEYS, "session_dt")
        .count()
    )
    return sessions.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("count").alias("n_rows"), count(lit(1)).alias("n_sessions")
    )


def _get_partition_file_stats(
    spark: SparkSession, bronze_dir: str, when: str
) -> DataFrame:
    files = parquet.list_data_files(spark, bronze_dir, "site string", "session_dt date")
    if files.columns[-len(PARTITION_COLUMNS) :] != PARTITION_COLUMNS:
        raise DataQualityError(
            f"{bronze_dir} is not partitioned by site and date alone"
        )
    totals = F.sum("length").alias(f"bytes_{when}"), count(lit(1)).alias(
        f"files_{when}"
    )
    return files.groupBy(bronze.site_from_partition().alias("site"), "session_dt").agg(
        *totals
    )


def _rewrite_partitions(partitions: DataFrame, swap: PartitionSwap) -> None:
    folders = parquet.get_partition_folders(partitions, PARTITION_COLUMNS)
    if not folders:
        return
    existing = bronze.read_folders(swap.spark, swap.path, folders)
    # Salt by file name and row index, which are stable across task retries and distinguish duplicate rows.
    salted = existing.withColumn(
        "_place", xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    repartitioned = salted.join(partitions, PARTITION_COLUMNS).repartition(
        *PARTITION_COLUMNS, pmod("_place", "_allowance")
    )
    # A single numeric key clusters each session's rows, and sorts much faster than the underlying string columns.
    sort_key = shiftleft(xxhash64(*PARTITION_COLUMNS), 44).bitwiseOR(
        shiftrightunsigned(xxhash64(*bronze.SESSION_KEYS), 20)
    )
    sorted_rows = repartitioned.withColumn("_session", sort_key).sortWithinPartitions(
        "_session", "reading_ts_raw"
    )
    stage = swap.stage(sorted_rows.select(*existing.columns))

    compacted = bronze.read_bronze(swap.spark, swap.staged_path(stage))
    count_deltas = existing.select(*PARTITION_COLUMNS, lit(1).alias("sign")).union(
        compacted.select(*PARTITION_COLUMNS, lit(-1))
    )
    if (
        n_mismatched := count_deltas.groupBy(*PARTITION_COLUMNS)
        .agg(F.sum("sign").alias("lost"))
        .filter("lost != 0")
        .count()
    ):
        raise DataQualityError(
            f"{n_mismatched:,} compacted partitions have another row count; their old files stay"
        )
    swap.commit(stage, cleared=folders)

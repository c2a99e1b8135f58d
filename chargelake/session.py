"""Helpers for creating and tuning a Spark session and running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Unless this is enabled, a cached result keeps one task per shuffle partition, however few rows it has.
COALESCE_CACHED_PLAN_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# These settings only affect performance and display: results are the same in any session.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    COALESCE_CACHED_PLAN_KEY: "true",
    # Unlike the default INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A site-date partition is often one small file; the default open cost would pack only 32 of them into a task.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # Lets a task with only a few output partitions write them without sorting its rows first.
    _MAX_FILE_WRITERS_KEY: "16",
    # File creation dominates partitioned writes, so even small datasets benefit from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

# A reading takes under 10 bytes in Parquet but over 100 in a sort or hash table. Spark's default partition sizes
# (128 MB for scans, 64 MB for shuffles) would therefore need gigabytes of memory per task.
_SCAN_SIZE_KEY = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SMALL_TASK_SETTINGS = {
    _SCAN_SIZE_KEY: "8m",
    "spark.sql.files.openCostInBytes": RECOMMENDED_SETTINGS[
        "spark.sql.files.openCostInBytes"
    ],
    _SHUFFLE_SIZE_KEY: "16m",
}

# AQE coalesces small shuffle partitions but never splits one for an aggregate or a window, so the initial
# partition count must be high enough.
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_FILE_BYTES_PER_PARTITION = 4 << 20
_MAX_INITIAL_PARTITIONS = 20_000

# Lower bound on the estimated row size: readings that compress better still use the same amount of memory.
_MIN_FILE_BYTES_PER_ROW = 8

# Cluster-wide partition sizes are treated as upper bounds. Minimum partition counts keep tasks below them.
_MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_MIN_SHUFFLE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionNum"
_FILE_BYTES_PER_SCAN_TASK = 8 << 20

# These cannot be changed once Spark has started.
_STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def get_spark(
    app_name: str = "chargelake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with ``settings``, using recommended defaults for keys not set by the caller or the cluster."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    use_recommended_settings(spark)
    return spark


def use_recommended_settings(spark: SparkSession) -> None:
    """Apply the recommended settings to a running session, such as a notebook's, preserving explicitly set values."""
    _set_if_unset(spark, RECOMMENDED_SETTINGS)


def use_small_tasks(spark: SparkSession, table_bytes: int = 0, n_rows: int = 0) -> None:
    """Keep tasks small by scaling partition counts with a table's on-disk size (``table_bytes``) or ``n_rows``.

    Explicitly configured partition sizes remain upper bounds, and explicit partition counts are preserved.
    The settings last for the session, since Spark only plans partitions when an action runs.
    """
    _set_if_unset(spark, _SMALL_TASK_SETTINGS)
    table_bytes = max(table_bytes, n_rows * _MIN_FILE_BYTES_PER_ROW)
    n_partitions = min(
        -(-table_bytes // _FILE_BYTES_PER_PARTITION), _MAX_INITIAL_PARTITIONS
    )
    _increase_unless_overridden(
        spark,
        _INITIAL_PARTITIONS_KEY,
        n_partitions,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    n_cores = spark.sparkContext.defaultParallelism
    if spark.conf.get(_SCAN_SIZE_KEY) != _SMALL_TASK_SETTINGS[_SCAN_SIZE_KEY]:
        default_parallelism = int(
            spark.conf.get("spark.sql.leafNodeDefaultParallelism", None) or n_cores
        )
        _increase_unless_overridden(
            spark,
            _MIN_SCAN_PARTITIONS_KEY,
            -(-table_bytes // _FILE_BYTES_PER_SCAN_TASK),
            default_parallelism,
        )
    if spark.conf.get(_SHUFFLE_SIZE_KEY) != _SMALL_TASK_SETTINGS[_SHUFFLE_SIZE_KEY]:
        _increase_unless_overridden(
            spark, _MIN_SHUFFLE_PARTITIONS_KEY, n_partitions, n_cores
        )


def use_unsorted_writes(spark: SparkSession) -> None:
    """Enable concurrent output file writers, unless the writer limit is already configured.

    Without them, each task first sorts its rows by partition, which spills readings to disk. The setting lasts for
    the session, since reverting it would break a write that another thread has planned without the sort.
    """
    _set_if_unset(
        spark, {_MAX_FILE_WRITERS_KEY: RECOMMENDED_SETTINGS[_MAX_FILE_WRITERS_KEY]}
    )


def _set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def _increase_unless_overridden(
    spark: SparkSession, name: str, needed: int, usual: int
) -> None:
    """Increase a partition count to ``needed``. Never decrease it, since a scan of a larger table may be pending."""
    # The tracking key distinguishes a value computed here from a user or cluster override.
    tracking_key = f"chargelake.{name}"
    current_value = spark.conf.get(name, None)
    if current_value not in (None, spark.conf.get(tracking_key, None)):
        return
    if current_value or needed > usual:
        for setting in (tracking_key, name):
            spark.conf.set(setting, str(max(needed, usual, int(current_value or 0))))


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply any ``settings`` that are not already configured, and unset them when the block exits."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in submission order.

    Waits for all jobs to finish before returning or raising, so none is still writing when a failure propagates.
    """
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]

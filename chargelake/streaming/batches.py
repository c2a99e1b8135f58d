"""Shared streaming utilities: starting and resuming jobs, and idempotent micro-batch appends."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from chargelake.session import COALESCE_CACHED_PLAN_KEY
from chargelake.sources import parquet

BATCH_COLUMN = "batch_id"


class StreamingJob(ABC):
    """Base class for jobs that update the tables under ``output_dir`` from a stream.

    The checkpoint is stored in the same directory because batch IDs are only meaningful with the tables that
    recorded them. Starting a job on a previously used directory resumes from its checkpoint.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir

    @abstractmethod
    def handle_batch(self, batch_df: DataFrame, batch_id: int, /) -> None:
        """Process one micro-batch. Must be idempotent because Spark replays the batch after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of the latest batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that triggers every ``interval``. If omitted, process all available input and stop."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.output_dir}/checkpoint"
        )
        return writer.foreachBatch(self._run_batch).trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input from ``stream`` and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # A streaming query runs in a cloned session, so this does not affect the caller's config.
        batch_df.sparkSession.conf.set(COALESCE_CACHED_PLAN_KEY, "true")
        self.handle_batch(batch_df, batch_id)


def interval_seconds(spark: SparkSession, interval: str) -> float:
    """Convert a trigger interval such as ``5 minutes`` to seconds."""
    return (
        spark.range(1).select(expr(f"INTERVAL '{interval}'")).first()[0].total_seconds()
    )


def append_batch(
    df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Append a batch idempotently. Each batch writes its own partitions, which a replay overwrites."""
    rebalanced_df = (
        parquet.rebalance_partitions(df, partition_by)
        if partition_by
        else df.hint("rebalance")
    )
    output_df = rebalanced_df.withColumn(BATCH_COLUMN, lit(batch_id))
    parquet.overwrite_partitions(output_df, path, [*partition_by, BATCH_COLUMN])

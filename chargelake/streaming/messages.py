"""Streaming jobs for charger messages. A redelivered message is an exact duplicate of the original."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    pmod,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType, LongType, StructField, StructType

from chargelake.functions.clock import (
    SECONDS_PER_HOUR,
    fractional_seconds_between,
    time_bucket_start,
    utc_date,
    utc_month,
)
from chargelake.operators import transactions
from chargelake.operators.stations import FAULTED, is_status_message
from chargelake.schemas import CHARGER_MESSAGES
from chargelake.session import run_concurrently
from chargelake.sources import parquet
from chargelake.sources.layered import LayeredTable
from chargelake.sources.upsert import UpsertTable, cached, get_partition_values
from chargelake.streaming import batches

# These two constants define the storage layout: changing either requires rebuilding the transactions table.
# Transaction IDs increase over time, so a batch spans only a few ID ranges.
TRANSACTIONS_PER_RANGE = 2**20
TRANSACTION_BUCKETS = 4096


class MessageLog:
    """An append-only message table, deduplicated by ``message_id``.

    It is partitioned by the ``period`` of ``received_at``, which is the same for duplicates. However late they
    arrive, a batch only needs to be checked against the IDs in the partitions it touches.
    """

    _SCHEMA = StructType(
        [
            *CHARGER_MESSAGES,
            StructField("period", DateType()),
            StructField(batches.BATCH_COLUMN, LongType()),
        ]
    )

    def __init__(
        self, spark: SparkSession, path: str, period: Callable[[str], Column]
    ) -> None:
        self.spark = spark
        self.path = path
        self.period = period

    def add(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Append and return messages not seen in earlier batches. A replay writes and returns the same rows."""
        batch_df = messages.withColumn("period", self.period("received_at"))
        existing_df = self._read_periods(
            get_partition_values(batch_df, "period")
        ).filter(col(batches.BATCH_COLUMN) < batch_id)
        # Semi-join the log against the batch, not the reverse, to avoid shuffling the log when the batch is small.
        duplicates_df = existing_df.join(
            messages.select("message_id"), "message_id", "left_semi"
        )
        new_df = batch_df.distinct().join(duplicates_df, "message_id", "left_anti")
        batches.append_batch(new_df, self.path, batch_id, ["period"])
        return new_df

    def read(self) -> DataFrame:
        """Return all stored messages."""
        periods = parquet.list_partition_values(self.spark, self.path, "period")
        return self._read_periods(periods).select(*CHARGER_MESSAGES.names)

    def _read_periods(self, periods: list[str]) -> DataFrame:
        return parquet.read_partitions(
            self.spark, self.path, self._SCHEMA, "period", periods
        )


class MessageLanding(batches.StreamingJob):
    """Ingests each message exactly once into ``messages``, or ``untimed_messages`` if its event time is null."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.timed = MessageLog(spark, f"{output_dir}/messages", utc_date)
        self.untimed = MessageLog(spark, f"{output_dir}/untimed_messages", utc_month)

    def handle_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Deduplicate a batch and append its new messages."""
        has_event_time = col("event_ts").isNotNull()
        with cached(messages):
            run_concurrently(
                messages.sparkSession,
                lambda: self.timed.add(messages.filter(has_event_time), batch_id),
                lambda: self.untimed.add(messages.filter(~has_event_time), batch_id),
            )

    def read(self, late_threshold_s: float = 600) -> DataFrame:
        """Return message counts and arrival delay metrics by site, UTC event hour and message type."""
        delay = fractional_seconds_between("event_ts", "received_at")
        hourly_groups = self.timed.read().groupBy(
            "site",
            time_bucket_start("event_ts", SECONDS_PER_HOUR).alias("hour_start"),
            "message_type",
        )
        return hourly_groups.agg(
            count(lit(1)).alias("n_messages"),
            count_if(delay > late_threshold_s).alias("n_late"),
            F.max(delay).alias("max_delay_s"),
        )


class TransactionPairing(batches.StreamingJob):
    """Pairs the earliest start and stop events of each transaction, regardless of arrival order or delay."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        empty_df = self._with_bucket(
            transactions.extract_transaction_events(
                parquet.create_empty_table(spark, CHARGER_MESSAGES)
            )
        )
        self.table = UpsertTable(
            spark, f"{output_dir}/transactions", empty_df.schema, "bucket"
        )

    def handle_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Upsert a batch's start and stop events into the transactions table."""
        events = self._with_bucket(transactions.extract_transaction_events(messages))
        self.table.merge(
            events,
            lambda df: self._with_bucket(transactions.get_earliest_events(df)),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return one row per transaction, including those missing a start or stop event."""
        return transactions.build_transactions(self.table.read())

    @staticmethod
    def _with_bucket(events: DataFrame) -> DataFrame:
        id_range = floor(col("transaction_id") / TRANSACTIONS_PER_RANGE)
        return events.withColumn("bucket", pmod(id_range, lit(TRANSACTION_BUCKETS)))


class StationBoard(batches.StreamingJob):
    """Tracks each station's latest status, last-seen time and fault count."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.faults = MessageLog(spark, f"{output_dir}/fault_messages", utc_month)
        empty_df = parquet.create_empty_table(spark, CHARGER_MESSAGES)
        self.table = LayeredTable(
            spark,
            f"{output_dir}/board",
            self._news(empty_df, empty_df).schema,
            self._combine,
        )

    def handle_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Update the stations in a batch. Faults are deduplicated in a separate log to avoid double counting."""
        with cached(messages):
            is_fault = is_status_message() & (col("connector_status") == FAULTED)
            new_faults = self.faults.add(messages.filter(is_fault), batch_id)
            self.table.add(self._news(messages, new_faults), batch_id)

    def read(self, silent_after_hr: float = 336) -> DataFrame:
        """Return station statuses, flagging stations not seen for over ``silent_after_hr`` hours of stream time."""
        status_df = self.table.read()
        stream_time = status_df.agg(F.max("last_seen_at")).scalar()
        return status_df.select(
            "site",
            "station_id",
            "status.connector_status",
            col("status.event_ts").alias("status_at"),
            "last_seen_at",
            (
                fractional_seconds_between("last_seen_at", stream_time)
                > silent_after_hr * SECONDS_PER_HOUR
            ).alias("is_silent"),
            "n_faults",
        )

    @classmethod
    def _news(cls, messages: DataFrame, new_faults: DataFrame) -> DataFrame:
        station_updates = messages.select(
            "site",
            "station_id",
            when(
                is_status_message(),
                struct("event_ts", "message_id", "connector_status"),
            ).alias("status"),
            col("received_at").alias("last_seen_at"),
        )
        faults = new_faults.select("site", "station_id", lit(1).alias("n_faults"))
        return cls._combine(
            station_updates.unionByName(faults, allowMissingColumns=True)
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy("site", "station_id").agg(
            F.max("status").alias("status"),
            F.max("last_seen_at").alias("last_seen_at"),
            zeroifnull(F.sum("n_faults")).alias("n_faults"),
        )

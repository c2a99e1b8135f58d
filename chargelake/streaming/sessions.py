"""Streaming updates to sessions and the daily mart, from a meter log directory or a stream of bronze rows."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, to_date, trunc

from chargelake.functions.clock import week_start
from chargelake.operators import landing, marts
from chargelake.operators import sessions as session_ops
from chargelake.operators.readings import rejected_readings
from chargelake.plans import bronze
from chargelake.schemas import SILVER_READINGS, SILVER_SESSIONS
from chargelake.session import run_concurrently
from chargelake.sources import session_logs
from chargelake.sources.feeds import FILES_PER_BATCH
from chargelake.sources.parquet import create_empty_table
from chargelake.sources.upsert import UpsertTable, cached, in_partitions
from chargelake.streaming import batches

# ``(session_dt, start_week)`` pairs that map reporting dates to partitions of the session table.
PartitionPairs = set[tuple[str, str]]


class LiveSessions:
    """The session table under ``output_dir``, stored as partial aggregates so later readings can be merged in.

    It is partitioned by session start week, which, unlike ``session_dt``, later readings cannot change.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.output_dir = output_dir
        empty_df = self._with_week(
            session_ops.preaggregate_readings(
                create_empty_table(spark, SILVER_READINGS)
            )
        )
        self.table = UpsertTable(
            spark, f"{output_dir}/sessions", empty_df.schema, "start_week"
        )

    def add(self, bronze_df: DataFrame, batch_id: int) -> PartitionPairs:
        """Merge a batch idempotently, quarantine rows with invalid timestamps, and return affected partition pairs."""
        partition_pairs, _ = run_concurrently(
            bronze_df.sparkSession,
            lambda: self._merge(
                self._with_week(session_ops.preaggregate_bronze(bronze_df)), batch_id
            ),
            lambda: batches.append_batch(
                rejected_readings(bronze_df),
                f"{self.output_dir}/rejected_readings",
                batch_id,
            ),
        )
        return partition_pairs

    def read(self, start_weeks: Collection[str] | None = None) -> DataFrame:
        """Return the current sessions in the silver schema, optionally limited to ``start_weeks``."""
        return session_ops.finalize_session_aggregates(self.table.read(start_weeks))

    def _merge(self, partial_aggs: DataFrame, batch_id: int) -> PartitionPairs:
        with cached(partial_aggs):
            partition_pairs = _get_partition_pairs(partial_aggs)
            self.table.merge_into(
                {week for _, week in partition_pairs},
                partial_aggs,
                self._combine,
                batch_id,
            )
        return partition_pairs

    @staticmethod
    def _with_week(partial_aggs: DataFrame) -> DataFrame:
        return partial_aggs.withColumn("start_week", _start_week())

    @classmethod
    def _combine(cls, partial_aggs: DataFrame) -> DataFrame:
        return cls._with_week(session_ops.merge_partial_aggregates(partial_aggs))


class LogIngest(batches.StreamingJob):
    """Ingests each meter log exactly once as it arrives and updates the session table.

    Files must appear atomically, for example via a rename. ``output_dir`` contains the tables ``bronze``,
    ``sessions``, ``refused_files`` and ``rejected_readings``, plus ``seen_logs``, the file index that is streamed.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.sessions = LiveSessions(spark, output_dir)

    def watch(
        self, root: str, interval: str | None = None, max_files: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Poll ``root`` for new logs every ``interval``. If omitted, poll once and return the sessions."""
        index_dir = f"{self.output_dir}/seen_logs"
        session_logs.index_new_logs(self.spark, root, index_dir, max_files)
        query = self.start(session_logs.stream_listing(self.spark, index_dir), interval)
        poll_interval_s = (
            None if interval is None else batches.interval_seconds(self.spark, interval)
        )
        try:
            while query.awaitTermination(poll_interval_s) is False:
                session_logs.index_new_logs(self.spark, root, index_dir, max_files)
        finally:
            query.stop()
        return self.read()

    def handle_batch(self, listing: DataFrame, batch_id: int) -> None:
        """Ingest a batch of files and merge their readings into the session table."""
        with cached(bronze.read_chunks(listing)) as chunks:
            bronze_df = landing.bronze_rows(chunks)
            rejected_df = landing.refused_files(chunks)
            run_concurrently(
                listing.sparkSession,
                lambda: batches.append_batch(
                    bronze_df,
                    f"{self.output_dir}/bronze",
                    batch_id,
                    bronze.PARTITION_COLUMNS,
                ),
                lambda: batches.append_batch(
                    rejected_df, f"{self.output_dir}/refused_files", batch_id
                ),
                lambda: self.sessions.add(bronze_df, batch_id),
            )

    def read(self) -> DataFrame:
        """Return the sessions from all files ingested so far."""
        return self.sessions.read()


class LiveDailyMart(batches.StreamingJob):
    """Incrementally updates the daily mart to match a full rebuild, even if bronze rows arrive out of order.

    Each row stores the ``start_weeks`` of its sessions, so a batch reads only the session table
    partitions that contribute to the affected dates.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.sessions = LiveSessions(spark, output_dir)
        empty_df = self._daily_rows(create_empty_table(spark, SILVER_SESSIONS))
        self.table = UpsertTable(
            spark, f"{output_dir}/daily_site_energy", empty_df.schema, "month"
        )

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the sessions, then recompute every date they are or were assigned to.

        Daily rows are not additive: they contain rounded session metrics and a distinct count.
        """
        batch_pairs = self.sessions.add(batch_df, batch_id)
        all_pairs = batch_pairs | _get_partition_pairs(
            self.table.read().withColumn("start_week", explode("start_weeks"))
        )
        updated_weeks = {week for _, week in batch_pairs}
        affected_dates = {day for day, week in all_pairs if week in updated_weeks}
        start_weeks = {week for day, week in all_pairs if day in affected_dates}

        is_affected = in_partitions("session_dt", affected_dates)
        recomputed_df = self._daily_rows(
            self.sessions.read(start_weeks).filter(is_affected)
        )
        months = {f"{day[:-2]}01" for day in affected_dates}
        self.table.rewrite(
            months,
            lambda df: df.filter(~is_affected).unionByName(recomputed_df),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the daily mart as of the latest batch."""
        return self.table.read().select(*marts.DAILY_COLUMNS)

    @staticmethod
    def _daily_rows(sessions: DataFrame) -> DataFrame:
        start_weeks = collect_set(_start_week()).alias("start_weeks")
        daily_df = marts.daily_site_energy(marts.session_summary(sessions), start_weeks)
        return daily_df.withColumn("month", trunc("session_dt", "month"))


def _get_partition_pairs(df: DataFrame) -> PartitionPairs:
    pairs = df.select("session_dt", "start_week").distinct()
    return set(
        map(
            tuple,
            pairs.select(
                *(col(name).cast("string") for name in pairs.columns)
            ).collect(),
        )
    )


def _start_week() -> Column:
    return week_start(to_date("session_start_ts"))

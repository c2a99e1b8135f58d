"""Streaming upserts of back-office sessions from the change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargelake.operators import back_office
from chargelake.plans import incremental
from chargelake.streaming import batches


class CurrentSessions(batches.StreamingJob):
    """Maintains the latest version of each session, regardless of arrival delay.

    A cancelled session is excluded from :meth:`read` but retained in storage as a tombstone. Otherwise,
    a late-arriving older version would reinsert the session.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.table = incremental.get_fact_table(spark, f"{output_dir}/session_versions")

    def handle_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Insert, update or cancel the sessions in a batch."""
        self.table.merge(
            incremental.to_fact_rows(updates), back_office.newest_versions, batch_id
        )

    def read(self) -> DataFrame:
        """Return the sessions that have not been cancelled."""
        return back_office.drop_voided_sessions(self.table.read()).select(
            *back_office.FACT_COLUMNS
        )

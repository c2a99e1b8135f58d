"""Queries that run a streaming job over all available data in a feed and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargelake.schemas import FEEDS
from chargelake.sources.feeds import FILES_PER_BATCH, feed_path, stream_table
from chargelake.sources.scratch import create_scratch_folder
from chargelake.streaming.batches import StreamingJob
from chargelake.streaming.messages import (
    MessageLanding,
    StationBoard,
    TransactionPairing,
)
from chargelake.streaming.power import PowerWindows


def stream_site_power_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute power statistics per site over sliding one-hour event-time windows."""
    return _run_stream_catch_up(spark, data_dir, "meter_readings", PowerWindows)


def stream_message_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest charger messages, deduplicate redeliveries, and report hourly volume and lateness."""
    return _run_stream_catch_up(spark, data_dir, "charger_messages", MessageLanding)


def stream_transaction_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair start and stop messages into transactions, retaining unmatched messages."""
    return _run_stream_catch_up(spark, data_dir, "charger_messages", TransactionPairing)


def stream_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest status and whether it has stopped sending messages."""
    return _run_stream_catch_up(spark, data_dir, "charger_messages", StationBoard)


def _run_stream_catch_up(
    spark: SparkSession, data_dir: str, feed: str, job_type: type[StreamingJob]
) -> DataFrame:
    job = job_type(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(
        stream_table(spark, feed_path(data_dir, feed), FEEDS[feed], FILES_PER_BATCH)
    )

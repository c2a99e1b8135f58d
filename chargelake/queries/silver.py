"""Queries that parse the readings, aggregate them into sessions, and maintain the silver tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from chargelake.operators import landing, readings
from chargelake.operators.sessions import aggregate_sessions_from_readings
from chargelake.plans import silver, snapshots
from chargelake.queries import inputs
from chargelake.schemas import MEASURES
from chargelake.sources import parquet
from chargelake.sources.feeds import read_feed
from chargelake.sources.scratch import create_scratch_folder


def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that have valid timestamps, with session keys, parsed timestamps and numeric measures."""
    return inputs.readings(spark, data_dir)


def session_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and station ID of every bronze session, including those with invalid timestamps."""
    return (
        readings.add_session_key(inputs.load_bronze(spark, data_dir))
        .select("session_uid", "station_id")
        .distinct()
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timezone-naive session start and the reading timestamp for rows where both are valid."""
    return inputs.readings(spark, data_dir).select(
        "session_uid", "session_start_ts", "reading_ts"
    )


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze row's five measures cast to numbers (null if invalid), plus its charging state."""
    return readings.cast_measures(inputs.load_bronze(spark, data_dir)).select(
        *MEASURES, "charging_state"
    )


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of unrounded measures per charging session, without writing any tables."""
    return inputs.sessions(spark, data_dir)


def session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's duration in minutes, from its first reading to its last."""
    return inputs.sessions(spark, data_dir).select("session_uid", "duration_min")


def parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sessions to an unpartitioned Parquet table and read it back."""
    return parquet.replace_table(
        inputs.sessions(spark, data_dir), create_scratch_folder(spark, "sessions")
    )


def layer_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the readings and their derived sessions as views, and compute per-site totals with SQL."""
    readings_df = inputs.readings(spark, data_dir)
    silver.register_views(readings_df, aggregate_sessions_from_readings(readings_df))
    return spark.sql(
        f"SELECT site, count(*) AS sessions, sum(n_readings) AS readings FROM {silver.SESSIONS} GROUP BY site"
    )


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the meter readings and return the sessions table."""
    return silver.read_silver(
        spark, _build_silver_dir(spark, data_dir), silver.SESSIONS
    )


def silver_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, merge in the delivered files, and return every stored session with its merge outcome."""
    silver_dir = _build_silver_dir(spark, data_dir)
    outcomes_df = silver.refresh_silver(
        landing.bronze_rows(inputs.load_delivery_chunks(spark, data_dir)), silver_dir
    )
    sessions_df = silver.read_silver(spark, silver_dir, silver.SESSIONS)
    return sessions_df.join(outcomes_df, "session_uid", "left").fillna(
        {"outcome": "kept"}
    )


def silver_date_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty silver layer month by month, reprocess the first month, and return totals per date."""
    bronze_dir = inputs.bronze_path(spark, data_dir)
    silver_dir = create_scratch_folder(spark, "silver")
    month_ranges = silver.backfill_silver(
        spark, bronze_dir, silver_dir, date.min, date.max
    )
    if month_ranges:
        silver.backfill_silver(spark, bronze_dir, silver_dir, *min(month_ranges))

    readings_df = silver.read_silver(spark, silver_dir, silver.READINGS).select(
        "session_dt", lit(1).alias("reading")
    )
    sessions_df = silver.read_silver(spark, silver_dir, silver.SESSIONS).select(
        "session_dt", "energy_delivered_kwh"
    )
    return (
        readings_df.unionByName(sessions_df, allowMissingColumns=True)
        .groupBy("session_dt")
        .agg(
            count("reading").alias("n_readings"),
            count_if(col("reading").isNull()).alias("n_sessions"),
            F.sum("energy_delivered_kwh").alias("energy_kwh"),
        )
    )


def session_metadata_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the session metadata documents and return the typed table, with invalid documents flagged."""
    output_dir = create_scratch_folder(spark, "metadata")
    payloads_df = read_feed(spark, data_dir, "session_metadata")
    return snapshots.ingest_session_metadata(
        payloads_df, f"{output_dir}/bronze", f"{output_dir}/typed"
    )


def _build_silver_dir(spark: SparkSession, data_dir: str) -> str:
    silver_dir = create_scratch_folder(spark, "silver")
    silver.build_silver(spark, inputs.bronze_path(spark, data_dir), silver_dir)
    return silver_dir

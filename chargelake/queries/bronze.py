"""Queries on delivered files and on the bronze store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from chargelake.operators import landing, quality
from chargelake.plans import bronze
from chargelake.queries import inputs
from chargelake.schemas import LOG_COLUMNS


def session_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every delivered file with the identifiers parsed from its name and the reason it is accepted or rejected."""
    return landing.file_catalog(inputs.load_delivery_chunks(spark, data_dir))


def parse_session_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the station and raw start timestamp from each delivered file's name; null for a malformed name."""
    return session_file_catalog(spark, data_dir).select(
        "file_path", "session_id", "session_start_ts"
    )


def partition_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the bronze partition values from each delivered file's path."""
    return session_file_catalog(spark, data_dir).select(
        "file_path", *bronze.PARTITION_COLUMNS
    )


def land_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw columns of the accepted files, with the unnamed first column placed last as ``reading_ts_raw``."""
    return landing.raw_rows(inputs.load_delivery_chunks(spark, data_dir)).select(
        *LOG_COLUMNS.values(), "reading_ts_raw"
    )


def sample_limit(spark: SparkSession, data_dir: str, max_rows: int = 500) -> DataFrame:
    """Count the rows that would be ingested from a delivery, capped at ``max_rows`` for a quick check."""
    return (
        landing.bronze_rows(inputs.load_delivery_chunks(spark, data_dir))
        .limit(max_rows)
        .agg(count(lit(1)).alias("n_rows"))
    )


def drifted_file_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rows from files rejected for schema drift, matching their columns by name."""
    return landing.recover_drifted(inputs.load_delivery_chunks(spark, data_dir))


def scan_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the meter readings to bronze and read them back; site and date come from the partition paths."""
    bronze_dir = inputs.create_scratch_lake(spark).bronze_dir
    bronze.write_bronze(inputs.load_bronze(spark, data_dir), bronze_dir)
    return bronze.read_bronze(spark, bronze_dir)


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the meter readings to bronze and return the row count per partition."""
    return (
        scan_partitioned(spark, data_dir)
        .groupBy(*bronze.PARTITION_COLUMNS)
        .agg(count(lit(1)).alias("n_rows"))
    )


def site_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows per site."""
    return quality.count_rows_by_site(inputs.load_bronze(spark, data_dir))

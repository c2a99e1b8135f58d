"""Full-refresh tables built from their feeds. Each job overwrites its output and returns the written table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from chargelake import schemas
from chargelake.operators import costs, dates, metadata, solar
from chargelake.session import use_small_tasks
from chargelake.sources import feeds, filesystem, parquet


@dataclass(frozen=True)
class SolarBuildResult:
    """The stored solar readings, with input and output row counts."""

    readings: DataFrame
    rows_read: int
    rows_stored: int


def ingest_session_metadata(
    payloads: DataFrame, bronze_path: str, typed_path: str
) -> DataFrame:
    """Write all raw metadata documents to bronze, including malformed ones, and build the typed table from them."""
    raw_documents = parquet.replace_table(
        payloads.select(*schemas.SESSION_METADATA.names), bronze_path
    )
    return parquet.replace_table(metadata.parse_documents(raw_documents), typed_path)


def build_solar_silver(
    spark: SparkSession, telemetry_path: str, path: str
) -> SolarBuildResult:
    """Clean the solar telemetry and write it to a table partitioned by date."""
    telemetry = parquet.read_table(spark, telemetry_path, schemas.PV_READINGS)
    use_small_tasks(spark, filesystem.total_bytes(spark, telemetry_path))
    readings = parquet.rebalance_partitions(
        solar.clean_readings(parquet.in_slices(telemetry)), ["measured_dt"]
    )
    observation = Observation()
    parquet.overwrite_table(
        readings.observe(observation, count(lit(1)).alias("n_rows")),
        path,
        ["measured_dt"],
    )
    return SolarBuildResult(
        parquet.read_table(spark, path, schemas.SOLAR_READINGS),
        telemetry.count(),
        observation.get["n_rows"],
    )


def build_solar_production(readings: DataFrame, path: str) -> DataFrame:
    """Write the hourly production fact table from cleaned solar readings."""
    return parquet.replace_table(solar.hourly_production(readings), path)


def build_system_dimension(
    spark: SparkSession, sheet_path: str, telemetry: DataFrame, path: str
) -> DataFrame:
    """Write the solar system dimension. The metadata sheet is a ``.csv`` file or a Parquet table of string columns."""
    if sheet_path.lower().endswith((".csv", ".csv.gz")):
        system_metadata = feeds.read_pv_systems_csv(spark, sheet_path)
    else:
        system_metadata = parquet.read_table(spark, sheet_path, schemas.PV_SYSTEMS)
    return parquet.replace_table(
        solar.system_dimension(system_metadata, telemetry), path
    )


def build_date_dimension(
    charging: DataFrame, telemetry: DataFrame, path: str
) -> DataFrame:
    """Write the date dimension covering the charging and solar facts."""
    return parquet.replace_table(dates.date_dimension(charging, telemetry), path)


def build_prosumer_mart(
    hourly_demand: DataFrame,
    hourly_production: DataFrame,
    systems: DataFrame,
    sites: DataFrame,
    prices: DataFrame,
    path: str,
) -> DataFrame:
    """Write the mart that compares each site's hourly solar production with its charging demand."""
    return parquet.replace_table(
        costs.compute_prosumer_offset(
            hourly_demand, hourly_production, systems, sites, prices
        ),
        path,
    )

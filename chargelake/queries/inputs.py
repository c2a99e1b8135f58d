"""Derived tables shared by many queries. They are evaluated lazily, so each query computes only what it uses.

The data directory may also be a lake root. In that case its bronze table replaces the ``meter_readings`` feed,
and its silver tables are read directly from storage, so session reports never scan the readings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chargelake.operators import (
    back_office,
    costs,
    demand,
    landing,
    marts,
    metadata,
    solar,
)
from chargelake.operators.readings import typed_readings
from chargelake.operators.sessions import sessions_of_bronze
from chargelake.plans import silver
from chargelake.plans.bronze import read_bronze
from chargelake.plans.rebuild import Lake
from chargelake.session import use_small_tasks
from chargelake.sources import filesystem
from chargelake.sources.feeds import feed_path, read_feed
from chargelake.sources.parquet import in_slices
from chargelake.sources.scratch import create_scratch_folder


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in a scratch directory, with isolated catalog namespaces."""
    root = create_scratch_folder(spark, "lake")
    return Lake(spark, root, prefix=f"lake_{root[-12:]}")


def bronze_path(spark: SparkSession, data_dir: str) -> str:
    """Return the lake's bronze directory if it exists, otherwise the ``meter_readings`` feed path."""
    bronze_dir = Lake(spark, data_dir).bronze_dir
    return (
        bronze_dir
        if filesystem.exists(spark, bronze_dir)
        else feed_path(data_dir, "meter_readings")
    )


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bronze meter readings as raw strings."""
    return read_bronze(spark, bronze_path(spark, data_dir))


def load_delivery_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the chunks of the delivered files that have not been ingested yet."""
    return landing.build_chunks_from_texts(read_feed(spark, data_dir, "session_files"))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver readings."""
    return _load_silver_table(spark, data_dir, silver.READINGS, typed_readings)


def load_sliced_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver readings for queries that buffer most of a task's rows in memory. Triggers an eager count."""
    return _load_silver_table(
        spark, data_dir, silver.READINGS, typed_readings, sliced=True
    )


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver sessions."""
    return _load_silver_table(spark, data_dir, silver.SESSIONS, sessions_of_bronze)


def load_session_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the session mart from the silver sessions."""
    return marts.session_summary(sessions(spark, data_dir))


def load_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the daily mart from the session mart."""
    return marts.daily_site_energy(load_session_mart(spark, data_dir))


def load_hourly_energy_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the energy delivered per session and hour."""
    return demand.compute_hourly_energy_deltas(load_sliced_readings(spark, data_dir))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the session metadata documents and parse them into typed columns."""
    return metadata.parse_documents(read_feed(spark, data_dir, "session_metadata"))


def billed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current back-office record for each session."""
    return back_office.current_sessions(read_feed(spark, data_dir, "session_updates"))


def solar_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned solar readings. Triggers an eager count to size tasks, since cleaning sorts each task's rows."""
    telemetry_df = read_feed(spark, data_dir, "pv_readings")
    use_small_tasks(
        spark, filesystem.total_bytes(spark, feed_path(data_dir, "pv_readings"))
    )
    return solar.clean_readings(in_slices(telemetry_df))


def solar_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly solar production."""
    return solar.hourly_production(solar_readings(spark, data_dir))


def load_solar_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the solar system metadata and parse it into typed columns."""
    return solar.parse_systems(read_feed(spark, data_dir, "pv_systems"))


def load_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registered charging sites."""
    return read_feed(spark, data_dir, "charging_sites")


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest price for each node and hour."""
    return costs.latest_prices(read_feed(spark, data_dir, "grid_prices"))


def _load_silver_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    transform_bronze: Callable[[DataFrame], DataFrame],
    *,
    sliced: bool = False,
) -> DataFrame:
    silver_dir = Lake(spark, data_dir).silver_dir
    if silver.has_silver(spark, silver_dir, table):
        use_small_tasks(spark, filesystem.total_bytes(spark, f"{silver_dir}/{table}"))
        return silver.read_silver(spark, silver_dir, table, sliced=sliced)
    bronze_df = load_bronze(spark, data_dir)
    use_small_tasks(spark, filesystem.total_bytes(spark, bronze_path(spark, data_dir)))
    return transform_bronze(in_slices(bronze_df) if sliced else bronze_df)

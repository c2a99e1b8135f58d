"""The star schema: station, solar system and date dimensions, session and solar facts, and the prosumer mart."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from chargelake.operators import demand
from chargelake.plans import incremental, silver, snapshots
from chargelake.plans.rebuild import Lake
from chargelake.schemas import SOLAR_READINGS
from chargelake.session import run_concurrently
from chargelake.sources import filesystem, parquet
from chargelake.sources.feeds import feed_path, read_feed

STATION_DIMENSION = "dim_station"
SYSTEM_DIMENSION = "dim_solar_system"
DATE_DIMENSION = "dim_date"
SESSION_FACT = "fact_session"
SOLAR_FACT = "fact_solar_hour"
PRICE_FACT = "fact_grid_price"
PROSUMER_MART = "mart_prosumer_offset"


def refresh_star(lake: Lake, feeds_dir: str) -> dict[str, DataFrame]:
    """Refresh the tables under ``lake.star_dir`` from silver and the feeds, and return the written tables.

    Stations, session facts and prices load incrementally with no cutoff for late data, so their feeds may contain
    only new changes. The other tables are fully rebuilt. Rerunning on the same feeds is idempotent.
    """
    spark = lake.spark
    load_feed = partial(read_feed, spark, feeds_dir)
    readings = silver.read_silver(spark, lake.silver_dir, silver.READINGS)
    telemetry_path = feed_path(feeds_dir, "pv_readings")
    sheet_path = feed_path(feeds_dir, "pv_systems")
    solar_readings = snapshots.build_solar_silver(
        spark, telemetry_path, _solar_readings_path(lake)
    ).readings

    # Each job takes its output path as the last argument.
    jobs = {
        STATION_DIMENSION: partial(
            incremental.apply_station_changes, load_feed("station_changes")
        ),
        SYSTEM_DIMENSION: partial(
            snapshots.build_system_dimension, spark, sheet_path, solar_readings
        ),
        DATE_DIMENSION: partial(
            snapshots.build_date_dimension, readings, solar_readings
        ),
        SESSION_FACT: partial(
            incremental.merge_all_updates, load_feed("session_updates")
        ),
        SOLAR_FACT: partial(snapshots.build_solar_production, solar_readings),
        PRICE_FACT: partial(
            incremental.apply_price_revisions, load_feed("grid_prices")
        ),
    }
    results = run_concurrently(
        spark, *(partial(job, table_path(lake, table)) for table, job in jobs.items())
    )
    tables = dict(zip(jobs, results))

    tables[PROSUMER_MART] = snapshots.build_prosumer_mart(
        demand.aggregate_hourly_demand(demand.compute_hourly_energy_deltas(readings)),
        tables[SOLAR_FACT],
        tables[SYSTEM_DIMENSION],
        load_feed("charging_sites"),
        tables[PRICE_FACT],
        table_path(lake, PROSUMER_MART),
    )
    return tables


def table_path(lake: Lake, table: str) -> str:
    """Return the path of a star schema table."""
    return f"{lake.star_dir}/{table}"


def read_snapshot(lake: Lake, table: str) -> DataFrame:
    """Read a full-refresh table, raising an error if it is missing or its build is incomplete."""
    path = table_path(lake, table)
    filesystem.require_exists(
        lake.spark, f"{path}/{parquet.SUCCESS_MARKER}", f"table {table}"
    )
    return lake.spark.read.parquet(path)


def read_session_facts(lake: Lake) -> DataFrame:
    """Read the session facts, including cancelled sessions."""
    return incremental.read_session_facts(lake.spark, table_path(lake, SESSION_FACT))


def read_solar_readings(lake: Lake) -> DataFrame:
    """Read the cleaned solar readings from silver."""
    path = _solar_readings_path(lake)
    filesystem.require_exists(
        lake.spark, f"{path}/{parquet.SUCCESS_MARKER}", "solar readings"
    )
    return parquet.read_table(lake.spark, path, SOLAR_READINGS)


def _solar_readings_path(lake: Lake) -> str:
    return f"{lake.silver_dir}/solar_readings"

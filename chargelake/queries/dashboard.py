"""Queries for the dashboard's reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chargelake.operators import metadata, reports
from chargelake.plans import snapshots
from chargelake.queries import inputs
from chargelake.sources.feeds import read_feed
from chargelake.sources.scratch import create_scratch_folder


def fleet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of fleet KPIs: energy, sessions, stations and mean plug-in time."""
    return reports.fleet_kpis(inputs.load_daily_mart(spark, data_dir))


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return energy delivered and session count per site and day, ordered by date."""
    return reports.daily_series(inputs.load_daily_mart(spark, data_dir))


def station_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by energy delivered, including session count and mean plug-in time."""
    return reports.station_throughput(inputs.load_session_mart(spark, data_dir))


def recent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most recent sessions by start time."""
    return reports.recent_sessions(inputs.load_session_mart(spark, data_dir))


def headline_energy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the home page totals: energy delivered to vehicles and solar energy produced."""
    return reports.compute_energy_totals(
        inputs.load_daily_mart(spark, data_dir), inputs.solar_hours(spark, data_dir)
    )


def fleet_performance_slice(
    spark: SparkSession,
    data_dir: str,
    sites: Sequence[str] = ("heron_campus", "loom_office"),
    first: date = date(2024, 2, 1),
    last: date = date(2024, 2, 29),
) -> DataFrame:
    """Build a single daily series for the sites and date range selected on the fleet page."""
    return reports.build_fleet_daily_series(
        inputs.load_session_mart(spark, data_dir), sites, first, last
    )


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals by site and month, including all subtotals."""
    return reports.fleet_rollup(inputs.load_session_mart(spark, data_dir))


def session_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of plug-in durations per site in 30-minute bins."""
    return reports.build_duration_histogram(inputs.load_session_mart(spark, data_dir))


def daily_energy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily energy per site, with a 7-day moving average, prior-week value and running total."""
    return reports.build_daily_trend(inputs.load_daily_mart(spark, data_dir))


def request_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare energy delivered with energy requested by users, per site and month."""
    return metadata.request_fulfilment(
        inputs.sessions(spark, data_dir), inputs.documents(spark, data_dir)
    )


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the date dimension covering the charging and solar facts."""
    charging = inputs.load_bronze(spark, data_dir)
    telemetry = read_feed(spark, data_dir, "pv_readings")
    return snapshots.build_date_dimension(
        charging, telemetry, create_scratch_folder(spark, "dates")
    )

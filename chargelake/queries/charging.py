"""Queries on session timelines and aggregate charging demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargelake.operators import demand, profiles, timelines
from chargelake.queries import inputs


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than 30 minutes in each session's meter readings."""
    return timelines.reading_gaps(inputs.load_sliced_readings(spark, data_dir))


def charging_state_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each session's consecutive readings with the same charging state into intervals."""
    return timelines.build_state_intervals(inputs.load_sliced_readings(spark, data_dir))


def session_charging_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's charging time, idle time after charging, and time-weighted power."""
    return timelines.compute_charging_time(inputs.load_sliced_readings(spark, data_dir))


def power_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample session power to the 15-minute intervals used by solar and tariff data."""
    return timelines.resample_power(inputs.load_sliced_readings(spark, data_dir))


def site_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's monthly peak of total charging power, used to size its grid connection."""
    return demand.compute_monthly_peak_demand(power_resample(spark, data_dir))


def site_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions per site and day."""
    return demand.compute_daily_peak_concurrency(inputs.sessions(spark, data_dir))


def hourly_ev_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute charging energy per site and hour from the sessions' cumulative counters."""
    return demand.aggregate_hourly_demand(
        inputs.load_hourly_energy_deltas(spark, data_dir)
    )


def local_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate charging energy by weekday and hour in each site's local time zone."""
    return demand.local_load_profile(
        hourly_ev_demand(spark, data_dir), inputs.load_sites(spark, data_dir)
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of session duration and energy per site."""
    return profiles.estimate_session_quantiles(inputs.sessions(spark, data_dir))

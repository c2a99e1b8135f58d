"""Queries on solar production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargelake.operators import solar_yield
from chargelake.plans import snapshots
from chargelake.queries import inputs
from chargelake.sources.feeds import feed_path, read_feed
from chargelake.sources.scratch import create_scratch_folder


def pv_system_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the solar system dimension, with typed attributes and each system's reporting period."""
    systems_path = feed_path(data_dir, "pv_systems")
    telemetry_df = read_feed(spark, data_dir, "pv_readings")
    return snapshots.build_system_dimension(
        spark, systems_path, telemetry_df, create_scratch_folder(spark, "solar-systems")
    )


def solar_silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the solar readings with corrections applied and missing-value sentinels removed."""
    path = create_scratch_folder(spark, "solar-readings")
    return snapshots.build_solar_silver(
        spark, feed_path(data_dir, "pv_readings"), path
    ).readings


def solar_hourly_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each system's hourly energy production."""
    path = create_scratch_folder(spark, "solar-hours")
    return snapshots.build_solar_production(
        inputs.solar_readings(spark, data_dir), path
    )


def solar_capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each system's monthly energy and capacity factor."""
    return solar_yield.compute_capacity_factors(
        inputs.solar_hours(spark, data_dir), inputs.load_solar_systems(spark, data_dir)
    )


def solar_performance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each system's monthly ratio of actual to expected output, given its capacity and the irradiance."""
    return solar_yield.compute_performance_ratios(
        inputs.solar_readings(spark, data_dir),
        inputs.load_solar_systems(spark, data_dir),
    )


def solar_underperformers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heatmap data for systems that substantially underperform the fleet in at least one month."""
    return solar_yield.find_underperformers(solar_performance_ratio(spark, data_dir))


def solar_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a system produced no power despite sufficient irradiance."""
    return solar_yield.detect_outages(inputs.solar_readings(spark, data_dir))


def solar_peer_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each system's weather-normalized performance relative to its site."""
    return solar_yield.compute_peer_factors(
        inputs.solar_hours(spark, data_dir), inputs.load_solar_systems(spark, data_dir)
    )


def solar_expected_power_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares linear regression of power on irradiance for each system."""
    return solar_yield.fit_expected_power(inputs.solar_readings(spark, data_dir))

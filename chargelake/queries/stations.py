"""Queries on charging stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargelake.operators import profiles, stations
from chargelake.plans import incremental
from chargelake.queries import inputs
from chargelake.sources.feeds import read_feed
from chargelake.sources.scratch import create_scratch_folder


def station_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 station dimension: one version per change timestamp, with validity ranges."""
    changes_df = read_feed(spark, data_dir, "station_changes")
    return incremental.apply_station_changes(
        changes_df, create_scratch_folder(spark, "stations")
    )


def sessions_with_station_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each session to its station's configuration as of the session start."""
    history_df = stations.station_history(
        stations.get_version_starts(read_feed(spark, data_dir, "station_changes"))
    )
    return stations.join_versions_as_of(inputs.sessions(spark, data_dir), history_df)


def station_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each day that each station was occupied."""
    return stations.compute_daily_utilization(inputs.sessions(spark, data_dir))


def station_fault_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily downtime from its status messages."""
    return stations.compute_daily_downtime(
        read_feed(spark, data_dir, "charger_messages")
    )


def station_replacement_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each station through hardware replacements to its earliest predecessor, with their parking bay's energy."""
    return stations.trace_replacement_lineage(
        read_feed(spark, data_dir, "station_changes"), inputs.sessions(spark, data_dir)
    )


def voltage_baseline_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's baseline supply voltage, excluding sags and spikes."""
    return stations.compute_voltage_baseline(inputs.readings(spark, data_dir))


def approx_reading_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's operating range for voltage, current and power."""
    return profiles.estimate_operating_ranges(inputs.readings(spark, data_dir))

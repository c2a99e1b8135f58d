"""Queries that combine charging, solar production and grid prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargelake.operators import costs, demand
from chargelake.plans import incremental, snapshots
from chargelake.queries import inputs
from chargelake.sources.feeds import read_feed
from chargelake.sources.scratch import create_scratch_folder


def grid_price_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest published price for each node and hour."""
    return incremental.apply_price_revisions(
        read_feed(spark, data_dir, "grid_prices"),
        create_scratch_folder(spark, "prices"),
    )


def prosumer_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart comparing each site's hourly solar production and charging demand, with grid prices."""
    return snapshots.build_prosumer_mart(
        *_load_prosumer_inputs(spark, data_dir),
        create_scratch_folder(spark, "prosumer"),
    )


def site_self_sufficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's monthly share of charging covered by solar, and of solar production used for charging."""
    return costs.compute_self_sufficiency(
        costs.compute_prosumer_offset(*_load_prosumer_inputs(spark, data_dir))
    )


def solar_peak_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the potential savings per site and day from charging at the price of the peak solar hour."""
    return costs.solar_peak_savings(
        costs.compute_prosumer_offset(*_load_prosumer_inputs(spark, data_dir))
    )


def session_charging_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's cost at the hourly prices in effect while it drew energy."""
    energy_deltas = inputs.load_hourly_energy_deltas(spark, data_dir)
    return costs.compute_session_costs(
        energy_deltas,
        inputs.load_sites(spark, data_dir),
        inputs.load_prices(spark, data_dir),
    )


def flexible_charging_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each session's cost of charging immediately with charging in its cheapest hours."""
    sessions = inputs.sessions(spark, data_dir)
    return costs.flexible_charging_costs(
        sessions,
        inputs.load_sites(spark, data_dir),
        inputs.load_prices(spark, data_dir),
    )


def _load_prosumer_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    return (
        demand.aggregate_hourly_demand(
            inputs.load_hourly_energy_deltas(spark, data_dir)
        ),
        inputs.solar_hours(spark, data_dir),
        inputs.load_solar_systems(spark, data_dir),
        inputs.load_sites(spark, data_dir),
        inputs.load_prices(spark, data_dir),
    )

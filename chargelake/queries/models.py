"""Queries that fit a model and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chargelake.models import (
    curve_anomalies,
    demand_forecast,
    session_energy,
    usage_types,
)
from chargelake.operators.stacking import union_by_name
from chargelake.queries import inputs
from chargelake.sources.scratch import create_scratch_folder


def site_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each site's daily energy forecast on the last two weeks, training on earlier dates."""
    return demand_forecast.backtest(inputs.load_daily_mart(spark, data_dir)).rows


def site_demand_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each site's daily energy for the two weeks after the data ends."""
    return demand_forecast.forecast_from_full_history(
        inputs.load_daily_mart(spark, data_dir)
    )


def session_energy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict session energy at plug-in time for the last two weeks, training on earlier sessions."""
    return session_energy.backtest(
        inputs.billed_sessions(spark, data_dir),
        create_scratch_folder(spark, "energy-model"),
    ).rows


def model_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the holdout error of the demand forecast and the energy model against their baselines."""
    backtests = {
        "site_demand": demand_forecast.backtest(
            inputs.load_daily_mart(spark, data_dir)
        ),
        "session_energy": session_energy.backtest(
            inputs.billed_sessions(spark, data_dir),
            create_scratch_folder(spark, "energy-model"),
        ),
    }
    return union_by_name(
        result.report.select(lit(name).alias("model"), "*")
        for name, result in backtests.items()
    )


def session_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster charging sessions into four usage types by duration, energy and power."""
    return usage_types.cluster_sessions(inputs.sessions(spark, data_dir)).rows


def usage_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and centroid of each of the four usage clusters."""
    return usage_types.cluster_sessions(inputs.sessions(spark, data_dir)).report


def charging_curve_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank charging sessions by how far their power curves deviate from typical shapes."""
    return curve_anomalies.rank_sessions(
        curve_anomalies.build_power_curves(inputs.load_sliced_readings(spark, data_dir))
    )


def suspect_chargers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations for maintenance by the confidence that they produce anomalous power curves or report faults."""
    return curve_anomalies.rank_suspect_stations(
        charging_curve_anomalies(spark, data_dir)
    )

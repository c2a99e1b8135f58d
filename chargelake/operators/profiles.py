"""Single-pass profiling of the largest tables, with bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from chargelake.operators.quantiles import sketch_quantiles


def estimate_session_quantiles(
    sessions: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 of session duration and energy per site."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    profile = sketch_quantiles(
        sessions,
        ["site"],
        ["duration_min", "energy_delivered_kwh"],
        quantiles,
        rank_error,
    )
    return profile.drop("min_value", "max_value")


def estimate_operating_ranges(
    readings: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Return the min, max and approximate p01, p50 and p99 of voltage, current and power per station."""
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    measures = ["voltage_v", "charging_current_a", "power_kw"]
    return sketch_quantiles(
        readings, ["site", "station_id"], measures, quantiles, rank_error
    )


def heavy_stations(bronze: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the stations that account for at least ``min_share`` of all bronze rows.

    Bronze rows are clustered by session, so partial aggregation already leaves little to shuffle.
    A frequency sketch would save nothing, so ``est_rows`` is an exact count.
    """
    counts = bronze.groupBy("site", col("session_id").alias("station_id")).agg(
        count(lit(1)).alias("est_rows")
    )
    total = bronze.agg(count(lit(1))).scalar()
    return counts.withColumn("total_rows", total).filter(
        col("est_rows") / col("total_rows") >= min_share
    )

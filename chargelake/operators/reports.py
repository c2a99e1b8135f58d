"""Dashboard reports built from the session mart (``summary``) or the daily mart (``daily``), never from readings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_sub,
    desc,
    desc_nulls_last,
    explode,
    floor,
    grouping_id,
    lag,
    lead,
    least,
    lit,
    trunc,
    when,
    zeroifnull,
)

from chargelake.functions.clock import date_literal, dates_between
from chargelake.functions.rounding import exact_mean, exact_sum, to_fixed_point
from chargelake.operators.marts import session_count_aggs

_RECENT_COLUMNS = (
    "session_start_ts",
    "station_id",
    "duration_min",
    "energy_kwh",
    "peak_power_kw",
    "is_idle_session",
)


def fleet_kpis(daily: DataFrame) -> DataFrame:
    """Return a single row of fleet-wide KPIs.

    ``stations`` is the highest count of any site-day, and ``avg_session_min`` weights every site-day
    equally. See :func:`fleet_rollup` for the distinct count and the mean per session.
    """
    return daily.agg(
        exact_sum("total_energy_kwh", stored=2).alias("total_kwh"),
        F.sum("sessions").alias("total_sessions"),
        F.sum("charging_sessions").alias("charging_sessions"),
        F.max("active_stations").alias("stations"),
        exact_mean("avg_session_min", stored=1, decimals=0).alias("avg_session_min"),
    )


def daily_series(daily: DataFrame) -> DataFrame:
    """Return energy and session counts by date. Sites are not aggregated, so a date appears once per site."""
    return daily.select(
        "session_dt", "total_energy_kwh", "sessions", "charging_sessions"
    ).orderBy("session_dt")


def station_throughput(summary: DataFrame) -> DataFrame:
    """Rank station IDs by energy delivered. Stations with the same ID at different sites are grouped together."""
    totals = summary.groupBy("station_id").agg(
        F.count(lit(1)).alias("sessions"),
        exact_sum("energy_kwh", stored=3, decimals=1).alias("energy_kwh"),
        exact_mean("duration_min", stored=1, decimals=0).alias("avg_min"),
    )
    return totals.orderBy(desc_nulls_last("energy_kwh"), "station_id")


def recent_sessions(summary: DataFrame, count: int = 25) -> DataFrame:
    """Return the latest ``count`` sessions by descending start time, breaking ties by ascending ``session_uid``."""
    return (
        summary.orderBy(desc("session_start_ts"), "session_uid")
        .limit(count)
        .select(*_RECENT_COLUMNS)
    )


def compute_energy_totals(daily: DataFrame, hourly_production: DataFrame) -> DataFrame:
    """Return one row with the total energy delivered to vehicles and solar energy produced, defaulting to 0."""
    charging = daily.select("total_energy_kwh", "sessions")
    solar = hourly_production.groupBy("system_id").agg(
        F.sum("energy_kwh").alias("solar_kwh")
    )
    return charging.unionByName(solar, allowMissingColumns=True).agg(
        zeroifnull(exact_sum("total_energy_kwh", stored=2)).alias("delivered_kwh"),
        zeroifnull(F.sum("sessions")).alias("sessions"),
        zeroifnull(F.sum("solar_kwh") / 1000).alias("solar_mwh"),
        F.count("system_id").alias("pv_systems_reporting"),
    )


def build_fleet_daily_series(
    summary: DataFrame, sites: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Aggregate ``sites`` into one daily series, from ``start_date`` to ``end_date`` inclusive."""
    in_range = col("session_dt").between(
        date_literal(start_date), date_literal(end_date)
    )
    filtered = summary.filter(col("site").isin(list(sites)) & in_range)
    return filtered.groupBy("session_dt").agg(
        *session_count_aggs(),
        count_distinct("site", "station_id").alias("active_stations"),
        exact_sum("energy_kwh", stored=3).alias("energy_kwh"),
    )


def fleet_rollup(summary: DataFrame) -> DataFrame:
    """Aggregate by site and month with all subtotals. ``grain`` identifies each row's aggregation level."""
    # The cube replicates its input once per grouping set, so pre-aggregate sessions by station and month.
    station_months = summary.groupBy(
        "site", "station_id", trunc("session_dt", "month").alias("month_start")
    ).agg(
        *session_count_aggs(),
        exact_sum("energy_kwh", stored=3).alias("energy_kwh"),
        exact_sum("duration_min", stored=1).alias("duration_min"),
    )
    grain = lit(["site_month", "site", "month", "fleet"])[col("level").cast("int")]
    return (
        station_months.withColumn("station_site", col("site"))
        .cube("site", "month_start")
        .agg(
            grouping_id().alias("level"),
            F.sum("sessions").alias("sessions"),
            F.sum("charging_sessions").alias("charging_sessions"),
            count_distinct("station_site", "station_id").alias("stations"),
            exact_sum("energy_kwh", stored=3).alias("energy_kwh"),
            (exact_sum("duration_min", stored=1) / F.sum("sessions")).alias(
                "avg_session_min"
            ),
        )
        .select(grain.alias("grain"), "*")
        .drop("level")
    )


def build_duration_histogram(
    summary: DataFrame, bin_width_min: int = 30, last_bin_min: int = 1440
) -> DataFrame:
    """Count sessions per site and duration bin. The last bin has no upper bound."""
    bin_start = least(
        floor(col("duration_min") / bin_width_min) * bin_width_min, lit(last_bin_min)
    ).cast("int")
    bins = summary.groupBy("site", bin_start.alias("bin_start_min")).agg(
        F.count(lit(1)).alias("sessions"),
        count_if("is_idle_session").alias("idle_sessions"),
    )
    return bins.withColumn(
        "site_share",
        col("sessions") / F.sum("sessions").over(Window.partitionBy("site")),
    )


def build_daily_trend(daily: DataFrame) -> DataFrame:
    """Return each site's daily energy with date gaps zero-filled, plus a 7-day moving average and a running total."""
    date_window = Window.partitionBy("site").orderBy("session_dt")
    fill_end_date = coalesce(
        date_sub(lead("session_dt").over(date_window), 1), "session_dt"
    )
    is_gap_day = col("day") != col("session_dt")
    gap_filled = (
        daily.withColumn("until", fill_end_date)
        .withColumn("day", explode(dates_between("session_dt", "until")))
        .select(
            "site",
            col("day").alias("session_dt"),
            when(is_gap_day, 0).otherwise(col("sessions")).alias("sessions"),
            when(is_gap_day, 0.0)
            .otherwise(zeroifnull("total_energy_kwh"))
            .alias("energy_kwh"),
        )
    )
    fixed_point_energy = to_fixed_point("energy_kwh", stored=2)
    return gap_filled.withColumns(
        {
            "avg_7d_kwh": avg(fixed_point_energy).over(date_window.rowsBetween(-6, 0))
            / 100,
            "week_before_kwh": lag("energy_kwh", 7).over(date_window),
            "running_kwh": F.sum(fixed_point_energy).over(
                date_window.rowsBetween(Window.unboundedPreceding, 0)
            )
            / 100,
        }
    )

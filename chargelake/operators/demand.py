"""Charging demand over time: hourly energy, peak power and peak concurrent sessions."""

from __future__ import annotations

from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    greatest,
    hour,
    lit,
    min_by,
    split,
    struct,
    try_divide,
    try_make_timestamp,
)

from chargelake.functions.clock import (
    SECONDS_PER_HOUR,
    iso_weekday,
    to_local_time,
    time_bucket_start,
    utc_month,
)
from chargelake.operators.intervals import compute_daily_occupancy
from chargelake.operators.sessions import with_first_reading


def compute_hourly_energy_deltas(readings: DataFrame) -> DataFrame:
    """Compute ``gain_kwh``, the increase in the counter's running maximum, per session and UTC hour with a value.

    Duplicates and counter resets add nothing, so a session's deltas sum to its energy if that is positive.
    """
    hourly_counters = (
        readings.groupBy(
            "session_uid",
            "site",
            time_bucket_start("reading_ts", SECONDS_PER_HOUR).alias("hour_start"),
        )
        .agg(F.max("energy_delivered_kwh").alias("counter"))
        .filter(col("counter").isNotNull())
    )
    preceding_window = (
        Window.partitionBy("session_uid")
        .orderBy("hour_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_max = greatest(F.max("counter").over(preceding_window), lit(0.0))
    return hourly_counters.withColumn(
        "gain_kwh", greatest(col("counter") - previous_max, lit(0.0))
    ).drop("counter")


def aggregate_hourly_demand(energy_deltas: DataFrame) -> DataFrame:
    """Aggregate session count and charging energy per site and UTC hour."""
    return energy_deltas.groupBy("site", "hour_start").agg(
        count(lit(1)).alias("sessions"), F.sum("gain_kwh").alias("ev_kwh")
    )


def local_load_profile(demand: DataFrame, sites: DataFrame) -> DataFrame:
    """Aggregate hourly demand by site, local weekday and local hour. Sites without a valid time zone use UTC."""
    time_zone = col("time_zone")
    probe_ts_parts = [lit(part) for part in (2000, 1, 1, 0, 0, 0)]
    is_supported_by_spark = try_make_timestamp(*probe_ts_parts, time_zone).isNotNull()
    is_iana_name = array_contains(split(lit(_list_iana_time_zones()), " "), time_zone)
    valid_zones = sites.filter(is_iana_name & is_supported_by_spark).select(
        "site", time_zone
    )

    local_ts = to_local_time("hour_start", coalesce(time_zone, lit("UTC")))
    profile = (
        demand.join(valid_zones, "site", "left")
        .groupBy(
            "site",
            iso_weekday(local_ts).alias("iso_weekday"),
            hour(local_ts).alias("local_hour"),
        )
        .agg(count(lit(1)).alias("n_hours"), F.sum("ev_kwh").alias("ev_kwh"))
    )
    return profile.withColumn(
        "site_share",
        try_divide("ev_kwh", F.sum("ev_kwh").over(Window.partitionBy("site"))),
    )


def compute_monthly_peak_demand(resampled: DataFrame) -> DataFrame:
    """Compute peak total power per site and UTC month, breaking ties (at six decimals) by earliest timestamp."""
    site_loads = resampled.groupBy("site", "mark_ts").agg(
        F.sum("power_kw").alias("peak_kw"), count(lit(1)).alias("sessions_at_peak")
    )
    peak_fields = struct(col("mark_ts").alias("peak_at"), "peak_kw", "sessions_at_peak")
    peak = min_by(peak_fields, struct(-F.round("peak_kw", 6), "mark_ts"))
    monthly_peaks = site_loads.groupBy(
        "site", utc_month("mark_ts").alias("month_start")
    ).agg(peak.alias("peak"))
    return monthly_peaks.select("site", "month_start", "peak.*")


def compute_daily_peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Compute peak concurrent sessions per site and UTC date, and when that peak was first reached."""
    occupancy = compute_daily_occupancy(
        with_first_reading(sessions), ["site"], "first_reading_ts", "session_end_ts"
    )
    return occupancy.groupBy("site", "usage_dt").agg(
        F.max("n_open").alias("peak_sessions"),
        min_by("step_ts", struct(-col("n_open"), "step_ts")).alias("peak_at"),
    )


@cache
def _list_iana_time_zones() -> str:
    return " ".join(sorted(available_timezones()))

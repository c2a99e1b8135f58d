"""Data quality audits that identify unreliable session metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    max_by,
    struct,
    trim,
    when,
)

from chargelake.functions.clock import seconds_between
from chargelake.functions.nulls import non_finite_to_null
from chargelake.functions.parsing import parse_number
from chargelake.functions.rounding import ROUNDING_TOLERANCE
from chargelake.operators.ordered import with_preceding_aggregate, with_previous
from chargelake.operators.sessions import with_first_reading
from chargelake.operators.timelines import get_max_per_timestamp
from chargelake.schemas import MEASURES


def cast_losses(bronze: DataFrame) -> DataFrame:
    """Count missing, numeric and unparseable (null in silver) raw values per site and measure."""
    parsed = bronze.withColumns(
        {f"{name}_number": parse_number(name) for name in MEASURES}
    )
    measure_stats = []
    for name in MEASURES:
        parsed_value = col(f"{name}_number")
        n_non_blank = count_if(trim(name) != "")
        measure_stats.append(
            struct(
                lit(name).alias("measure_name"),
                (count(lit(1)) - n_non_blank).alias("n_missing"),
                count(parsed_value).alias("n_numeric"),
                (n_non_blank - count(parsed_value)).alias("n_junk"),
                F.min(parsed_value).alias("min_value"),
                F.max(parsed_value).alias("max_value"),
            )
        )
    return (
        parsed.groupBy("site")
        .agg(array(*measure_stats).alias("tallies"))
        .select("site", inline("tallies"))
    )


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Return sessions with duplicate timestamps, with counts of exact duplicates and conflicting timestamps."""
    distinct_readings = readings.groupBy(
        "session_uid", "reading_ts", *MEASURES, "charging_state"
    ).count()
    timestamp_counts = distinct_readings.groupBy("session_uid", "reading_ts").agg(
        F.sum("count").alias("n_rows"), count(lit(1)).alias("n_variants")
    )
    sessions = timestamp_counts.groupBy("session_uid").agg(
        F.sum("n_rows").alias("n_readings"),
        count(lit(1)).alias("n_instants"),
        F.sum(col("n_rows") - col("n_variants")).alias("exact_repeats"),
        count_if(col("n_variants") > 1).alias("conflicting_instants"),
    )
    return sessions.filter(col("n_readings") > col("n_instants"))


def counter_resets(readings: DataFrame) -> DataFrame:
    """Return sessions whose cumulative energy counter decreased.

    ``reported_kwh`` is the maximum that silver reports. ``recovered_kwh`` assumes that the counter
    restarted from 0 each time: it is the last value plus the value before each reset.
    """
    counter = col("energy_delivered_kwh")
    previous_counter = col("previous_energy_delivered_kwh")
    deduplicated = get_max_per_timestamp(readings, "energy_delivered_kwh")
    lagged = with_previous(
        deduplicated, ["session_uid"], "reading_ts", ["energy_delivered_kwh"]
    )
    is_reset = counter < previous_counter
    sessions = lagged.groupBy("session_uid").agg(
        count_if(is_reset).alias("n_resets"),
        F.min(when(is_reset, col("reading_ts"))).alias("first_reset_ts"),
        F.max(counter).alias("reported_kwh"),
        (max_by(counter, "reading_ts") + F.sum(when(is_reset, previous_counter))).alias(
            "recovered_kwh"
        ),
    )
    return sessions.filter(col("n_resets") > 0)


def pilot_violations(readings: DataFrame, tolerance_a: float = 1.0) -> DataFrame:
    """Return sessions whose charging current exceeded the station's pilot limit by more than ``tolerance_a``."""
    excess_current = col("charging_current_a") - col("actual_pilot_a")
    readings_with_excess = readings.withColumn("excess_a", excess_current)
    violation_ts = when(
        col("excess_a") > tolerance_a + ROUNDING_TOLERANCE, col("reading_ts")
    )
    sessions = readings_with_excess.groupBy("session_uid", "site", "station_id").agg(
        count("excess_a").alias("n_checked"),
        count(violation_ts).alias("n_violations"),
        F.max("excess_a").alias("max_excess_a"),
        F.min(violation_ts).alias("first_violation_ts"),
        F.max(violation_ts).alias("last_violation_ts"),
    )
    return sessions.filter(col("n_violations") > 0)


def overlapping_sessions(sessions: DataFrame) -> DataFrame:
    """Return sessions that start while their station is still occupied, a sign of shared IDs or clock errors.

    Uses a running maximum of the preceding end times to avoid a self-join.
    """
    start = col("first_reading_ts")
    end = col("session_end_ts")
    intervals = with_first_reading(sessions).select(
        "session_uid", "site", "station_id", start, end
    )
    with_busy_until = with_preceding_aggregate(
        intervals,
        "busy_until",
        F.max,
        end,
        keys=["site", "station_id"],
        order=["first_reading_ts", "session_uid"],
    )
    overlap = seconds_between(start, least("busy_until", end))
    return (
        with_busy_until.filter(start < col("busy_until"))
        .withColumn("overlap_s", overlap)
        .drop("session_end_ts")
    )


def reconcile_energy(
    sessions: DataFrame, billing_records: DataFrame, tolerance_kwh: float = 0.25
) -> DataFrame:
    """Reconcile each session's metered energy with its current back-office record."""
    metered = sessions.select(
        "session_uid", col("energy_delivered_kwh").alias("metered_kwh"), "n_readings"
    )
    billed = billing_records.select(
        "session_uid",
        non_finite_to_null(col("billed_kwh")).alias("billed_kwh"),
        "update_id",
    )
    difference = F.abs(col("metered_kwh") - col("billed_kwh"))
    outcome = (
        when(col("update_id").isNull(), "no_record")
        .when(col("n_readings").isNull(), "no_readings")
        .when(difference.isNull(), "unknown")
        .when(difference <= tolerance_kwh + ROUNDING_TOLERANCE, "match")
        .otherwise("mismatch")
    )
    joined = metered.join(billed, "session_uid", "full")
    return joined.select(
        "session_uid", "metered_kwh", "billed_kwh", outcome.alias("outcome")
    )

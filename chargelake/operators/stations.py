"""Station registry history, utilization and supply voltage. Stations are keyed by site and station ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    greatest,
    least,
    lit,
    nanvl,
    percentile_approx,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from chargelake.functions.clock import SECONDS_PER_DAY, time_bucket_start
from chargelake.operators.chains import resolve_chain_roots
from chargelake.operators.intervals import compute_daily_occupancy
from chargelake.operators.ordered import (
    get_latest_rows,
    with_next,
    with_preceding_aggregate,
)
from chargelake.operators.sessions import with_first_reading
from chargelake.sources.scratch import materialize

STATION_KEYS = ["site", "station_id"]
ATTRIBUTES = ("change_id", "max_current_a", "firmware", "station_status")

# The connector status of a station that cannot charge.
FAULTED = "Faulted"

# Tolerance added to the clipping distance, so that floating-point error cannot discard values that are all equal.
_CLIP_SLACK_V = 1e-6


def get_version_starts(changes: DataFrame) -> DataFrame:
    """Return the timestamped registry changes, with ``updated_at`` as each version's ``valid_from``."""
    timestamped = changes.filter(col("updated_at").isNotNull())
    return timestamped.select(
        *STATION_KEYS, col("updated_at").alias("valid_from"), *ATTRIBUTES
    )


def station_history(version_starts: DataFrame) -> DataFrame:
    """Build the SCD Type 2 station dimension: one version per station and change time, valid until the next.

    Changes with the same timestamp are deduplicated to the last to arrive. Arrival order is otherwise ignored, so a
    late-arriving change splits the version it falls into.
    """
    versions = with_next(
        get_latest_rows(version_starts, [*STATION_KEYS, "valid_from"], ["change_id"]),
        STATION_KEYS,
        "valid_from",
    )
    valid_to = col("next_valid_from")
    return versions.select(
        *STATION_KEYS,
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *ATTRIBUTES,
    )


def join_versions_as_of(sessions: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join each session to the station version in effect at its first reading.

    A range join would pair all sessions of a busy station with all its versions. Instead both are unioned into
    one timeline, where each session takes the latest version at or before it.
    """
    versions = history.select(
        *STATION_KEYS,
        col("valid_from").alias("at"),
        struct("valid_from", *ATTRIBUTES).alias("version"),
    )
    session_starts = with_first_reading(sessions).select(
        *STATION_KEYS,
        col("first_reading_ts").alias("at"),
        "session_uid",
        "peak_current_a",
    )
    timeline = with_preceding_aggregate(
        session_starts.unionByName(versions, allowMissingColumns=True),
        "version",
        F.max,
        col("version"),
        keys=STATION_KEYS,
        order=["at", asc_nulls_first("session_uid")],
    )
    return timeline.filter(col("session_uid").isNotNull()).select(
        "session_uid",
        *STATION_KEYS,
        col("at").alias("first_reading_ts"),
        "peak_current_a",
        *(f"version.{name}" for name in ATTRIBUTES),
        (col("peak_current_a") > col("version.max_current_a")).alias("over_rating"),
    )


def compute_daily_utilization(sessions: DataFrame) -> DataFrame:
    """Compute the fraction of each UTC date that a station was occupied. Overlapping time counts once."""
    occupancy = compute_daily_occupancy(
        with_first_reading(sessions), STATION_KEYS, "first_reading_ts", "session_end_ts"
    )
    daily = occupancy.groupBy(*STATION_KEYS, "usage_dt").agg(
        F.sum("n_opened").alias("sessions"),
        F.sum(when(col("n_open") > 0, col("step_s"))).alias("occupied_s"),
    )
    return daily.withColumn("utilization", col("occupied_s") / SECONDS_PER_DAY)


def is_status_message() -> Column:
    """Return a predicate for status notifications with a non-null event time and connector status."""
    is_complete = col("event_ts").isNotNull() & col("connector_status").isNotNull()
    return (col("message_type") == "StatusNotification") & is_complete


def compute_daily_downtime(messages: DataFrame) -> DataFrame:
    """Compute faulted seconds and ``uptime`` per station and UTC date, omitting dates without a fault.

    A status lasts until the station's next one; its final status lasts until the latest ``received_at`` in the
    whole feed. Statuses within the same second are deduplicated to the latest.
    """
    statuses = messages.filter(is_status_message()).select(
        *STATION_KEYS,
        time_bucket_start("event_ts", 1).alias("since"),
        "event_ts",
        "message_id",
        "connector_status",
    )
    intervals = with_next(
        get_latest_rows(statuses, [*STATION_KEYS, "since"], ["event_ts", "message_id"]),
        STATION_KEYS,
        "since",
    )
    interval_end = coalesce("next_since", messages.agg(F.max("received_at")).scalar())
    faults = intervals.filter(col("connector_status") == FAULTED).withColumn(
        "until", interval_end
    )
    fault_segments = compute_daily_occupancy(
        faults, STATION_KEYS, "since", "until"
    ).filter(col("n_open") > 0)
    daily = fault_segments.groupBy(
        *STATION_KEYS, col("usage_dt").alias("fault_dt")
    ).agg(F.sum("step_s").alias("faulted_s"))
    return daily.withColumn("uptime", 1 - col("faulted_s") / SECONDS_PER_DAY)


def trace_replacement_lineage(changes: DataFrame, sessions: DataFrame) -> DataFrame:
    """Trace each station through hardware replacements to the original station, and sum energy per lineage.

    A station whose predecessors form a cycle is flagged ``in_loop`` and has a null origin.
    """
    replacements = changes.select(
        *STATION_KEYS, "updated_at", "change_id", "replaces_station_id"
    )
    links = get_latest_rows(replacements, STATION_KEYS, ["updated_at", "change_id"])
    origins = resolve_chain_roots(links, "site", "station_id", "replaces_station_id")

    station_energy = sessions.groupBy(*STATION_KEYS).agg(
        F.sum("energy_delivered_kwh").alias("kwh")
    )
    lineage_energy = (
        origins.join(station_energy, STATION_KEYS, "left")
        .groupBy("site", "origin")
        .agg(zeroifnull(F.sum("kwh")).alias("lineage_kwh"))
    )
    return origins.join(lineage_energy, ["site", "origin"], "left").select(
        *STATION_KEYS,
        col("origin").alias("origin_station_id"),
        col("hops").cast("int").alias("generation"),
        "lineage_kwh",
        col("origin").isNull().alias("in_loop"),
    )


def compute_voltage_baseline(
    readings: DataFrame, n_sigma: float = 3.0, n_iterations: int = 5
) -> DataFrame:
    """Compute each station's baseline voltage, removing outliers by iterative sigma clipping.

    The readings are scanned once, into a voltage histogram per station. The remaining values always form a
    range, so each iteration only passes two bounds per station to the next. Once an iteration removes
    nothing, later ones leave the result unchanged.
    """
    voltage = col("voltage_v")
    count = col("count")
    histogram = (
        readings.groupBy(*STATION_KEYS, voltage)
        .agg(F.count(voltage).alias("count"))
        .filter(count > 0)
    )
    histogram = materialize(histogram, "voltages")

    # Compute moments about a central value, so that removing an extreme outlier does not lose precision.
    stats = histogram.groupBy(*STATION_KEYS).agg(
        F.sum(count).alias("n_values"),
        percentile_approx(voltage, 0.5, 100).alias("centre"),
        F.min(voltage).alias("floor"),
        F.max(voltage).alias("ceiling"),
    )
    offset = voltage - col("centre")
    mean_offset = F.sum(count * offset) / F.sum(count)
    variance = greatest(
        F.sum(count * offset * offset) / F.sum(count) - mean_offset * mean_offset,
        lit(0.0),
    )
    mean = col("centre") + mean_offset
    clip_distance = nanvl(n_sigma * sqrt(variance) + _CLIP_SLACK_V, lit(float("inf")))
    for _ in range(n_iterations + 1):
        inliers = histogram.join(stats, STATION_KEYS).filter(
            voltage.between(col("floor"), col("ceiling"))
        )
        stats = inliers.groupBy(*STATION_KEYS, "n_values", "centre").agg(
            (col("n_values") - F.sum(count)).alias("n_outliers"),
            mean.alias("baseline_v"),
            F.min(voltage).alias("low_v"),
            F.max(voltage).alias("high_v"),
            greatest(F.min(voltage), mean - clip_distance).alias("floor"),
            least(F.max(voltage), mean + clip_distance).alias("ceiling"),
        )
    return stats.drop("centre", "floor", "ceiling")

"""Time-series operators over the typed readings of each session.

Duplicate and conflicting samples are aggregated to one row per timestamp or time bucket before any
sort. The data per task is therefore bounded by a session's duration, not its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    trim,
    try_divide,
    unix_seconds,
    upper,
    when,
    zeroifnull,
)

from chargelake.functions.clock import (
    SECONDS_PER_QUARTER_HOUR,
    seconds_between,
    time_bucket_index,
)
from chargelake.operators.ordered import (
    with_seconds_to_next,
    collapse_runs,
    with_next,
    with_preceding_aggregate,
)

# At or below this power a vehicle is plugged in but not charging.
CHARGING_THRESHOLD_KW = 0.1


def get_max_per_timestamp(
    readings: DataFrame, measure: str, keys: Sequence[str] = ("session_uid",)
) -> DataFrame:
    """Return the maximum of ``measure`` per key and timestamp, dropping groups where it is always null."""
    max_values = readings.groupBy(*keys, "reading_ts").agg(
        F.max(measure).alias(measure)
    )
    return max_values.filter(col(measure).isNotNull())


def reading_gaps(readings: DataFrame, threshold_s: int = 1800) -> DataFrame:
    """Find gaps longer than ``threshold_s`` between consecutive readings of a session.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last readings are needed.
    """
    buckets = readings.groupBy(
        "session_uid",
        "site",
        "station_id",
        time_bucket_index("reading_ts", threshold_s),
    ).agg(F.min("reading_ts").alias("first_ts"), F.max("reading_ts").alias("last_ts"))
    gap_start = lag("last_ts").over(
        Window.partitionBy("session_uid").orderBy("first_ts")
    )
    gaps = buckets.select(
        "session_uid",
        gap_start.alias("gap_start"),
        col("first_ts").alias("gap_end"),
        seconds_between(gap_start, "first_ts").alias("gap_s"),
        "site",
        "station_id",
    )
    return gaps.filter(col("gap_s") > threshold_s)


def build_state_intervals(readings: DataFrame) -> DataFrame:
    """Collapse each session into numbered intervals of one charging state, ignoring case and surrounding spaces.

    Conflicting states at one timestamp resolve to the first alphabetically. Each interval ends when the next
    begins; the final one ends at its own last timestamp.
    """
    session_keys = ["session_uid"]
    states = (
        readings.filter(trim("charging_state") != "")
        .groupBy("reading_ts", *session_keys)
        .agg(F.min(upper(trim("charging_state"))).alias("charging_state"))
    )
    intervals = collapse_runs(states, session_keys, "reading_ts", "charging_state")
    intervals = with_preceding_aggregate(
        intervals, "n_earlier", F.sum, lit(1).cast("long"), session_keys, ["started_at"]
    )
    return with_next(intervals, session_keys, "started_at").select(
        "session_uid",
        (zeroifnull("n_earlier") + 1).cast("int").alias("spell_no"),
        "charging_state",
        "started_at",
        coalesce("next_started_at", "last_at").alias("ended_at"),
        col("n_rows").alias("n_instants"),
    )


def compute_charging_time(
    readings: DataFrame, threshold_kw: float = CHARGING_THRESHOLD_KW
) -> DataFrame:
    """Compute each session's charging time and the overstay after it. Power is held constant between readings."""
    power = col("power_kw")
    duration_s = col("held_s")
    epoch_s = unix_seconds("reading_ts")
    intervals = with_seconds_to_next(
        get_max_per_timestamp(readings, "power_kw"), ["session_uid"], "reading_ts"
    )
    is_charging = (power > threshold_kw) & (duration_s > 0)
    charging_end_s = coalesce(
        F.max(when(is_charging, epoch_s + duration_s)), F.min(epoch_s)
    )
    return intervals.groupBy("session_uid").agg(
        F.sum(duration_s).alias("observed_s"),
        F.sum(when(is_charging, duration_s).otherwise(0)).alias("charging_s"),
        (F.max(epoch_s) - charging_end_s).alias("overstay_s"),
        try_divide(
            F.sum(greatest(power, lit(0.0)) * duration_s), F.sum(duration_s)
        ).alias("weighted_power_kw"),
    )


def resample_power(
    readings: DataFrame, step_s: int = SECONDS_PER_QUARTER_HOUR, max_age_s: int = 1800
) -> DataFrame:
    """Forward-fill each session's power onto every multiple of ``step_s`` between its first and last reading.

    Grid points whose latest reading is more than ``max_age_s`` old are omitted. Only the latest reading at or
    before each grid point is needed, so the others are dropped before the shuffle.
    """
    epoch_s = unix_seconds("reading_ts")
    sample = when(
        col("power_kw").isNotNull(), struct(epoch_s.alias("second"), "power_kw")
    )
    latest_samples = (
        readings.groupBy(ceil(epoch_s / step_s).alias("mark"), "session_uid", "site")
        .agg(F.max(sample).alias("sample"))
        .filter(col("sample").isNotNull())
        .select("session_uid", "site", "mark", "sample.*")
    )
    # Fill forward until the next sample's grid point. A session's last sample is used only if it is exactly on the grid.
    next_grid_index = lead("mark").over(
        Window.partitionBy("session_uid").orderBy("mark")
    )
    last_grid_index = least(
        coalesce(next_grid_index - 1, floor(col("second") / step_s)),
        floor((col("second") + max_age_s) / step_s),
    )
    grid_epoch_s = col("served") * step_s
    return (
        latest_samples.withColumn("last_mark", last_grid_index)
        .filter(col("mark") <= col("last_mark"))
        .withColumn("served", explode(sequence("mark", "last_mark")))
        .select(
            "session_uid",
            timestamp_seconds(grid_epoch_s).alias("mark_ts"),
            "site",
            "power_kw",
            (grid_epoch_s - col("second")).alias("age_s"),
        )
    )

"""Aggregate meter readings into charging sessions.

Sessions are built from mergeable per-session *partial aggregates*. A full build, a backfill and a
streaming job therefore share one definition of a session, however its readings are split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    rint,
    timestamp_seconds,
    try_divide,
    unix_seconds,
)

from chargelake.functions.clock import seconds_between
from chargelake.operators import readings as reading_ops
from chargelake.schemas import SILVER_SESSIONS

# session_uid determines the other three columns. Grouping by all of them keeps the aggregation hash-based.
SESSION_KEYS = ("session_uid", "site", "station_id", "session_start_ts")

# Partial aggregate column: (source column, aggregate function for readings, merge function for partials).
_PARTIAL_AGGREGATES = {
    "session_dt": ("session_dt", F.min, F.min),
    "first_reading_ts": ("reading_ts", F.min, F.min),
    "session_end_ts": ("reading_ts", F.max, F.max),
    "n_readings": ("reading_ts", count, F.sum),
    "energy_delivered_kwh": ("energy_delivered_kwh", F.max, F.max),
    "peak_power_kw": ("power_kw", F.max, F.max),
    "power_sum": ("power_kw", F.sum, F.sum),
    "power_count": ("power_kw", count, F.sum),
    "peak_current_a": ("charging_current_a", F.max, F.max),
}


def aggregate_sessions_from_readings(readings: DataFrame) -> DataFrame:
    """Aggregate typed readings into silver sessions."""
    return finalize_session_aggregates(preaggregate_readings(readings))


def sessions_of_bronze(bronze: DataFrame) -> DataFrame:
    """Aggregate bronze rows directly into silver sessions, for when the typed readings are not needed."""
    return finalize_session_aggregates(preaggregate_bronze(bronze))


def preaggregate_readings(readings: DataFrame) -> DataFrame:
    """Compute one partial aggregate per session from typed readings."""
    return readings.groupBy(*SESSION_KEYS).agg(*_reading_aggs())


def preaggregate_bronze(bronze: DataFrame) -> DataFrame:
    """Pre-aggregate bronze rows by session. The key is built and the start time parsed per session, not per row."""
    parsed = reading_ops.cast_measures(reading_ops.parse_reading_time(bronze))
    partials = parsed.groupBy("site", "session_id", "session_start_ts").agg(
        *_reading_aggs()
    )
    return reading_ops.parse_session_start(
        reading_ops.add_session_key(partials)
    ).select(*SESSION_KEYS, *_PARTIAL_AGGREGATES)


def merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per session."""
    return partials.groupBy(*SESSION_KEYS).agg(
        *(
            merge_func(name).alias(name)
            for name, (_, _, merge_func) in _PARTIAL_AGGREGATES.items()
        )
    )


def finalize_session_aggregates(partials: DataFrame) -> DataFrame:
    """Convert each partial aggregate into a silver session row.

    Energy is the maximum counter value, even after a reset. Duration runs from the first reading to the
    last and ignores the start time in the file name. Mean power is averaged over rows, not time-weighted.
    """
    return partials.withColumns(
        {
            "duration_min": seconds_between("first_reading_ts", "session_end_ts")
            / 60.0,
            "avg_power_kw": try_divide("power_sum", "power_count"),
        }
    ).select(*SILVER_SESSIONS.names)


def with_first_reading(sessions: DataFrame) -> DataFrame:
    """Add ``first_reading_ts`` to silver sessions. Readings have whole-second precision, so the result is exact."""
    duration_s = rint(col("duration_min") * 60).cast("long")
    return sessions.withColumn(
        "first_reading_ts",
        timestamp_seconds(unix_seconds("session_end_ts") - duration_s),
    )


def _reading_aggs() -> list[Column]:
    return [
        agg_func(source_col).alias(name)
        for name, (source_col, agg_func, _) in _PARTIAL_AGGREGATES.items()
    ]

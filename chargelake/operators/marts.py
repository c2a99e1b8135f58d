"""The gold session and daily marts, and their extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from chargelake.errors import MissingInputError
from chargelake.functions.rounding import exact_mean, exact_sum, round_half_away

# Sessions that deliver at most this much energy are treated as idle or aborted.
IDLE_KWH = 0.01

SESSION_EXTRACT_COLUMNS = (
    "session_uid",
    "site",
    "station_id",
    "session_start_ts",
    "session_dt",
    "duration_min",
    "duration_hr",
    "energy_kwh",
    "peak_power_kw",
    "avg_power_kw",
    "is_idle_session",
)
DAILY_COLUMNS = (
    "site",
    "session_dt",
    "sessions",
    "charging_sessions",
    "active_stations",
    "total_energy_kwh",
    "avg_energy_kwh",
    "total_plugged_in_hr",
    "avg_session_min",
    "max_peak_power_kw",
)


def is_idle(energy_kwh: Column, idle_kwh: float = IDLE_KWH) -> Column:
    """Return whether the unrounded energy is null or at most ``idle_kwh``. The result is never null."""
    return energy_kwh.isNull() | (energy_kwh <= idle_kwh)


def session_count_aggs() -> list[Column]:
    """Return the ``sessions`` and ``charging_sessions`` aggregate expressions over the session mart."""
    return [
        count(lit(1)).alias("sessions"),
        count_if(~col("is_idle_session")).alias("charging_sessions"),
    ]


def session_summary(sessions: DataFrame, idle_kwh: float = IDLE_KWH) -> DataFrame:
    """Build the session mart from silver sessions, rounding the measures. Idle sessions are flagged, not dropped."""
    measures = {
        "duration_min": ("duration_min", 1),
        "duration_hr": ("duration_min / 60", 2),
        "energy_kwh": ("energy_delivered_kwh", 3),
        "peak_power_kw": ("peak_power_kw", 2),
        "avg_power_kw": ("avg_power_kw", 2),
        "peak_current_a": ("peak_current_a", 1),
    }
    return sessions.select(
        *(
            "session_uid",
            "site",
            "station_id",
            "session_start_ts",
            "session_end_ts",
            "session_dt",
            "n_readings",
        ),
        *(
            round_half_away(expr, decimals).alias(name)
            for name, (expr, decimals) in measures.items()
        ),
        is_idle(col("energy_delivered_kwh"), idle_kwh).alias("is_idle_session"),
    )


def daily_site_energy(summary: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build the daily mart: one row per site and date with sessions, from the session mart's rounded values.

    Each session is attributed entirely to its start date. Idle sessions are included in every metric except
    ``charging_sessions``. Any ``extra_aggs`` are appended after the standard columns.
    """
    return summary.groupBy("site", "session_dt").agg(
        *session_count_aggs(),
        count_distinct("station_id").alias("active_stations"),
        exact_sum("energy_kwh", stored=3, decimals=2).alias("total_energy_kwh"),
        exact_mean("energy_kwh", stored=3, decimals=3).alias("avg_energy_kwh"),
        exact_sum("duration_hr", stored=2).alias("total_plugged_in_hr"),
        exact_mean("duration_min", stored=1, decimals=1).alias("avg_session_min"),
        F.max("peak_power_kw").alias("max_peak_power_kw"),
        *extra_aggs,
    )


def find_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the site-days that were ``added``, ``removed`` or ``restated`` between two builds of the daily mart."""
    keys = list(DAILY_COLUMNS[:2])
    metrics = struct(*DAILY_COLUMNS[2:])
    old, new = col("before"), col("after")
    joined = before.select(*keys, metrics.alias("before")).join(
        after.select(*keys, metrics.alias("after")), keys, "full"
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        *keys,
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("restated")
        .alias("outcome"),
        old["sessions"].alias("sessions_before"),
        new["sessions"].alias("sessions_after"),
        old["total_energy_kwh"].alias("energy_before_kwh"),
        new["total_energy_kwh"].alias("energy_after_kwh"),
    )


def session_extract(summary: DataFrame) -> DataFrame:
    """Select the session mart columns shown on the dashboard."""
    return _select_required(summary, SESSION_EXTRACT_COLUMNS, "session mart")


def daily_extract(daily: DataFrame) -> DataFrame:
    """Return the daily mart sorted by date and site."""
    return _select_required(daily, DAILY_COLUMNS, "daily mart").orderBy(
        "session_dt", "site"
    )


def _select_required(
    mart: DataFrame, columns: Sequence[str], mart_name: str
) -> DataFrame:
    missing = [name for name in columns if name not in mart.columns]
    if missing:
        raise MissingInputError(f"the {mart_name} lacks {', '.join(missing)}")
    return mart.select(*columns)

"""Transformations and user metrics for the back-office change feed, which has one row per session version."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    month,
    unix_date,
    unix_micros,
    when,
    year,
    zeroifnull,
)

from chargelake.functions.clock import utc_date, utc_month
from chargelake.functions.nulls import non_finite_to_null
from chargelake.operators.ordered import get_latest_rows

# How far behind the watermark (the latest stored update) an incremental merge accepts late-arriving updates.
LOOKBACK = timedelta(hours=72)

FACT_COLUMNS = (
    "session_uid",
    "update_id",
    "site",
    "station_id",
    "user_id",
    "connected_at",
    "disconnected_at",
    "billed_kwh",
    "session_status",
    "updated_at",
)

# 2**14 registers give the user sketches a standard error of 0.8 percent.
_SKETCH_LOG2_REGISTERS = 14


def newest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest row per session by ``updated_at``, then ``update_id``. Rows with a null key are dropped."""
    keyed_updates = updates.filter(col("session_uid").isNotNull())
    return get_latest_rows(keyed_updates, ["session_uid"], ["updated_at", "update_id"])


def drop_voided_sessions(versions: DataFrame) -> DataFrame:
    """Drop voided sessions. Rows with a null status are kept."""
    return versions.filter(~col("session_status").eqNullSafe("void"))


def current_sessions(updates: DataFrame) -> DataFrame:
    """Return the latest row per session, excluding voided sessions."""
    return drop_voided_sessions(newest_versions(updates.select(*FACT_COLUMNS)))


def is_within_lookback(watermark_us: Column, lookback: timedelta) -> Column:
    """Return whether a merge accepts an update, given the watermark in epoch microseconds (null accepts all)."""
    cutoff = watermark_us - lookback // timedelta(microseconds=1)
    return cutoff.isNull() | (unix_micros("updated_at") >= cutoff)


def filter_accepted_updates(
    updates: DataFrame, lookback: timedelta, initial_watermark_us: Column
) -> DataFrame:
    """Return the updates that merging each load in order would accept, given the initial watermark.

    A load's latest update is always accepted unless a later one is already stored. The watermark before a
    load is therefore a running maximum over the preceding loads, which needs only one row per load date.
    """
    keyed_updates = updates.filter(col("session_uid").isNotNull())
    loads = keyed_updates.groupBy("load_dt").agg(
        F.max(unix_micros("updated_at")).alias("newest_us")
    )
    preceding_window = Window.orderBy("load_dt").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermark = greatest(
        initial_watermark_us, F.max("newest_us").over(preceding_window)
    )
    watermarks = loads.select("load_dt", watermark.alias("mark_us"))
    return (
        keyed_updates.join(watermarks, "load_dt")
        .filter(is_within_lookback(col("mark_us"), lookback))
        .drop("mark_us")
    )


def compute_merged_facts(
    updates: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Compute the result of merging each load in order into an empty fact table, without running the merges."""
    return newest_versions(
        filter_accepted_updates(updates, lookback, lit(None).cast("long")).select(
            *FACT_COLUMNS
        )
    )


def missed_updates(updates: DataFrame, facts: DataFrame) -> DataFrame:
    """Return sessions that are ``missing`` or ``stale`` in the fact table and need a full refresh."""
    latest = newest_versions(
        updates.select("session_uid", "update_id", "updated_at", "load_dt")
    )
    stored_id = col("stored_update_id")
    return (
        latest.join(
            facts.select("session_uid", col("update_id").alias("stored_update_id")),
            "session_uid",
            "left",
        )
        .filter(~stored_id.eqNullSafe(col("update_id")))
        .select(
            "session_uid",
            when(stored_id.isNull(), "missing").otherwise("stale").alias("problem"),
            *(
                col(name).alias(f"latest_{name}")
                for name in ("update_id", "updated_at", "load_dt")
            ),
            stored_id,
        )
    )


def user_cohorts(sessions: DataFrame) -> DataFrame:
    """Compute retention and energy from current sessions by cohort (a user's first UTC month) and months since."""
    user_months = (
        sessions.dropna(subset=["user_id", "connected_at"])
        .groupBy("user_id", utc_month("connected_at").alias("month"))
        .agg(
            count(lit(1)).alias("sessions"),
            F.sum(non_finite_to_null(col("billed_kwh"))).alias("billed_kwh"),
        )
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    months_since = (
        12 * (year("month") - year("cohort_month"))
        + month("month")
        - month("cohort_month")
    )
    cohort_activity = user_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(
        count(lit(1)).alias("active_users"),
        F.sum("sessions").alias("sessions"),
        zeroifnull(F.sum("billed_kwh")).alias("billed_kwh"),
    )
    # Every member of a cohort is active in its first month, so the maximum equals the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_users.alias("cohort_users"),
        "active_users",
        (col("active_users") / cohort_users).alias("retention"),
        "sessions",
        "billed_kwh",
    )


def estimate_active_users(sessions: DataFrame) -> DataFrame:
    """Estimate each site's distinct users per UTC date and over a trailing 28-day window.

    One HyperLogLog sketch is built per site and date; the rolling count merges sketches, not sessions.
    """
    daily_sketches = (
        sessions.dropna(subset=["site", "user_id", "connected_at"])
        .groupBy("site", utc_date("connected_at").alias("usage_dt"))
        .agg(
            count(lit(1)).alias("sessions"),
            hll_sketch_agg("user_id", _SKETCH_LOG2_REGISTERS).alias("users"),
        )
    )
    window_28d = (
        Window.partitionBy("site").orderBy(unix_date("usage_dt")).rangeBetween(-27, 0)
    )
    return daily_sketches.select(
        "site",
        "usage_dt",
        "sessions",
        hll_sketch_estimate("users").alias("users_1d"),
        hll_sketch_estimate(hll_union_agg("users").over(window_28d)).alias("users_28d"),
    )

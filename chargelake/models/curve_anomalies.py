"""Anomaly detection on session power curves to identify failing chargers.

A healthy charge holds a plateau and tapers off. Typical shapes are learnt by clustering, and each session is
scored by its distance from the nearest one, which exposes flicker, derating and dropouts. Pauses commanded by the
station are load management rather than failures, so they are excluded from the curve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    lag,
    least,
    lit,
    log1p,
    size,
    sqrt,
    stddev_pop,
    trim,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from chargelake.functions.clock import time_bucket_index
from chargelake.models.centres import Centre, fit_centres, nearest_centre
from chargelake.operators.ordered import with_preceding_aggregate
from chargelake.operators.timelines import CHARGING_THRESHOLD_KW
from chargelake.sources.scratch import materialize

CURVE_POINTS = 12

# A rise of more than this fraction of the session's peak power counts as a recovery from a dip.
RECOVERY_SHARE = 0.2

# Deviations below this fraction of peak power are never anomalies, however similar the other curves are.
MIN_ANOMALY_SCORE = 0.15

_SESSION_COLUMNS = ("session_uid", "site", "station_id")


def build_power_curves(readings: DataFrame) -> DataFrame:
    """Compute ``curve`` and ``n_recoveries`` for each session that drew power in more than one minute.

    The curve is the mean power in :data:`CURVE_POINTS` equal time buckets between the first and last such
    minute, normalised by peak power. It is independent of charger capacity and of idle time after charging.
    ``n_minutes`` counts the minutes used, and ``reported_fault`` flags sessions whose log contains a fault.
    """
    minute = col("minute")
    power = col("power_kw")
    state = upper(trim("charging_state"))
    is_fault = state.eqNullSafe("FAULT")
    is_commanded_pause = (
        (power <= CHARGING_THRESHOLD_KW)
        & ~is_fault
        & ((state == "PAUSED") | (col("actual_pilot_a") == 0))
    )
    minutes = (
        readings.groupBy(
            *_SESSION_COLUMNS, time_bucket_index("reading_ts", 60).alias("minute")
        )
        .agg(
            F.max(when(is_commanded_pause, None).otherwise(power)).alias("power_kw"),
            F.max(is_fault).alias("fault"),
        )
        .filter(power.isNotNull() | col("fault"))
    )
    ordered_window = Window.partitionBy(*_SESSION_COLUMNS).orderBy(minute)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    charging_minute = when(power > CHARGING_THRESHOLD_KW, minute)
    first_minute = F.min(charging_minute).over(full_window)
    last_minute = F.max(charging_minute).over(full_window)
    peak = F.max(power).over(full_window)
    normalised = minutes.select(
        *_SESSION_COLUMNS,
        try_divide(minute - first_minute, last_minute - first_minute).alias("progress"),
        try_divide(greatest(power, lit(0.0)), peak).alias("share"),
        (power - lag(power).over(ordered_window) > RECOVERY_SHARE * peak).alias(
            "rises"
        ),
        F.max("fault").over(full_window).alias("reported_fault"),
    ).filter(col("progress").between(0, 1))

    bucket = least(floor(col("progress") * CURVE_POINTS), lit(CURVE_POINTS - 1))
    bucket_means = [avg(when(bucket == i, col("share"))) for i in range(CURVE_POINTS)]
    # Forward-fill buckets that have no readings.
    curve = array(*(coalesce(*bucket_means[i::-1]) for i in range(CURVE_POINTS)))
    n_recoveries = count_if(col("rises") & (col("progress") > 0))
    return normalised.groupBy(*_SESSION_COLUMNS, "reported_fault").agg(
        curve.alias("curve"),
        count(lit(1)).alias("n_minutes"),
        n_recoveries.alias("n_recoveries"),
    )


def rank_sessions(
    curves: DataFrame, n_clusters: int = 12, min_share: float = 0.02
) -> DataFrame:
    """Score all curves and rank them by descending anomaly score.

    ``anomaly_score`` is the root-mean-square distance to the nearest typical shape, ``shape_no``, scaled down
    for a curve with fewer minutes than points. Clusters with less than ``min_share`` of the sessions are excluded,
    so a recurring fault is not treated as typical. ``is_anomaly`` flags scores that exceed
    :data:`MIN_ANOMALY_SCORE` and are more than three standard deviations above the mean.
    """
    # Fast flicker averages out within a bucket, so add the recovery count as an extra feature.
    features = col("features")
    feature_array = array_append("curve", log1p("n_recoveries"))
    points = materialize(
        curves.withColumn("features", feature_array).drop("curve"), "curves"
    )

    nearest = col("nearest")
    coverage = least(col("n_minutes") / CURVE_POINTS, lit(1.0))
    scored = points.withColumn(
        "nearest",
        nearest_centre(features, _fit_typical_shapes(points, n_clusters, min_share)),
    ).select(
        *_SESSION_COLUMNS,
        "n_minutes",
        "n_recoveries",
        "reported_fault",
        nearest["number"].alias("shape_no"),
        F.round(sqrt(coverage * nearest["distance"] / size(features)), 3).alias(
            "anomaly_score"
        ),
    )
    score = col("anomaly_score")
    ranked = with_preceding_aggregate(
        scored, "n_above", F.sum, lit(1).cast("long"), [], [score.desc(), "session_uid"]
    )
    threshold = scored.agg(
        greatest(avg(score) + 3 * stddev_pop(score), lit(MIN_ANOMALY_SCORE))
    ).scalar()
    rank = zeroifnull("n_above") + 1
    return ranked.withColumns(
        {"anomaly_rank": rank, "is_anomaly": score > threshold}
    ).drop("n_above")


def rank_suspect_stations(ranked_sessions: DataFrame) -> DataFrame:
    """Rank stations by the evidence that their sessions have anomalous curves or reported faults.

    ``suspicion`` is the lower bound of the 95% Wilson score interval for the proportion of such sessions,
    so one flagged session out of one ranks below ten out of twenty.
    """
    n_sessions = count(lit(1))
    n_flagged = count_if(col("is_anomaly") | col("reported_fault"))
    z = 1.96
    margin = z * sqrt(n_flagged * (1 - n_flagged / n_sessions) + z**2 / 4)
    lower_bound = (n_flagged + z**2 / 2 - margin) / (n_sessions + z**2)
    return (
        ranked_sessions.groupBy("site", "station_id")
        .agg(
            n_sessions.alias("sessions"),
            count_if("is_anomaly").alias("anomalies"),
            count_if("reported_fault").alias("reported_faults"),
            F.max("anomaly_score").alias("worst_score"),
            F.round(lower_bound, 6).alias("suspicion"),
        )
        .orderBy(desc("suspicion"), "site", "station_id")
    )


def _fit_typical_shapes(
    points: DataFrame, n_clusters: int, min_share: float
) -> list[Centre]:
    centres = fit_centres(points, "session_uid", col("features"), n_clusters)
    cluster_sizes = dict(
        points.groupBy(nearest_centre(col("features"), centres)["number"])
        .count()
        .collect()
    )
    return [
        centre
        for i, centre in enumerate(centres)
        if cluster_sizes.get(i, 0) >= min_share * sum(cluster_sizes.values())
    ]

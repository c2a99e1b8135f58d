"""Cluster charging sessions into usage types by duration, energy and power."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log1p, stddev_pop, struct

from chargelake.models.centres import fit_centres, nearest_centre
from chargelake.models.evaluation import ModelRun
from chargelake.operators.marts import IDLE_KWH
from chargelake.sources.scratch import materialize

FEATURES = ("z_duration", "z_energy", "z_power")


def cluster_sessions(sessions: DataFrame, k: int = 4) -> ModelRun:
    """Compute standardised features for each non-idle session and assign a ``cluster_no`` in ``[0, k)``.

    Duration and energy are log-transformed because they are long-tailed. Clusters are numbered by duration,
    and the report contains the size and centroid of each.
    """
    charging_sessions = sessions.filter(
        (col("energy_delivered_kwh") > IDLE_KWH) & col("peak_power_kw").isNotNull()
    )
    unscaled = charging_sessions.select(
        "session_uid",
        log1p("duration_min"),
        log1p("energy_delivered_kwh"),
        "peak_power_kw",
    )
    points = _standardise(
        materialize(unscaled.toDF("session_uid", *FEATURES), "usage-features")
    )
    features = array(*FEATURES)
    centroids = fit_centres(points, "session_uid", features, k)
    clustered = points.withColumn(
        "cluster_no", nearest_centre(features, centroids)["number"]
    )
    centroid_aggs = [avg(name).alias(name) for name in FEATURES]
    return ModelRun(
        clustered,
        clustered.groupBy("cluster_no").agg(
            count(lit(1)).alias("sessions"), *centroid_aggs
        ),
    )


def _standardise(points: DataFrame) -> DataFrame:
    feature_stats = points.agg(
        *(
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in FEATURES
        )
    ).first()
    return points.withColumns(
        {
            name: (
                (col(name) - mean) / stddev if has_variance and stddev > 0 else lit(0.0)
            )
            for name, (mean, stddev, has_variance) in zip(FEATURES, feature_stats)
        }
    )

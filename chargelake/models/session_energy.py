"""Predict a session's energy consumption at plug-in time.

The model is a global mean plus additive effects for user, site, station and hour of day. Each effect is
the mean residual after the preceding effects, shrunk towards 0 for groups with few sessions.
Effects are stored as tables and applied with joins, so there is no limit on the number of users or stations.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    pmod,
    unix_micros,
    zeroifnull,
)

from chargelake.functions.clock import SECONDS_PER_HOUR, time_bucket_index
from chargelake.functions.nulls import non_finite_to_null
from chargelake.models.evaluation import ModelRun, evaluate_holdout
from chargelake.sources import filesystem, parquet
from chargelake.sources.scratch import materialize

# Effect name: (join keys, shrinkage). Shrinkage is the session count at which the observed effect is halved.
EFFECTS = {
    "user": (["user_id"], 1.0),
    "site": (["site"], 50.0),
    "station": (["site", "station_id"], 10.0),
    "hour": (["utc_hour"], 50.0),
}


@dataclass(frozen=True)
class EnergyModel:
    """A fitted model: the mean energy, and a table of ``effect_kwh`` for each of :data:`EFFECTS`."""

    mean_kwh: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, sessions: DataFrame, path: str) -> EnergyModel:
        """Fit the model on sessions with a finite ``billed_kwh`` and save it under ``path``."""
        label = col("billed_kwh")
        (mean_kwh,) = sessions.agg(zeroifnull(avg(label))).first()
        effects = {}
        for name, (keys, shrinkage) in EFFECTS.items():
            effect = F.sum(label - col("estimate_kwh")) / (count(lit(1)) + shrinkage)
            estimates = cls(mean_kwh, effects)._estimate(sessions).dropna(subset=keys)
            effects[name] = parquet.replace_table(
                estimates.groupBy(*keys).agg(effect.alias("effect_kwh")),
                f"{path}/{name}",
            )
        filesystem.write_text(
            sessions.sparkSession,
            f"{path}/model.json",
            json.dumps({"mean_kwh": mean_kwh}),
        )
        return cls(mean_kwh, effects)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EnergyModel:
        """Load a model saved by :meth:`fit`."""
        filesystem.require_exists(spark, f"{path}/model.json", "model")
        mean_kwh = json.loads(filesystem.read_text(spark, f"{path}/model.json"))[
            "mean_kwh"
        ]
        return cls(
            mean_kwh, {name: spark.read.parquet(f"{path}/{name}") for name in EFFECTS}
        )

    def predict(self, sessions: DataFrame) -> DataFrame:
        """Add ``predicted_kwh`` from site, station, user and ``connected_at``. Unseen values have no effect."""
        prediction = F.round(greatest("estimate_kwh", lit(0.0)), 3)
        return self._estimate(sessions).select(
            *sessions.columns, prediction.alias("predicted_kwh")
        )

    def _estimate(self, sessions: DataFrame) -> DataFrame:
        utc_hour = pmod(time_bucket_index("connected_at", SECONDS_PER_HOUR), lit(24))
        estimates = sessions.withColumns(
            {"utc_hour": utc_hour, "estimate_kwh": lit(self.mean_kwh)}
        )
        for name, effect_table in self.effects.items():
            keys, _ = EFFECTS[name]
            updated_estimate = col("estimate_kwh") + zeroifnull("effect_kwh")
            estimates = (
                estimates.join(effect_table, keys, "left")
                .withColumn("estimate_kwh", updated_estimate)
                .drop("effect_kwh")
            )
        return estimates


def backtest(
    sessions: DataFrame, model_path: str, holdout_period: timedelta = timedelta(days=14)
) -> ModelRun:
    """Fit and evaluate with the latest labelled sessions as the holdout. ``baseline_kwh`` is the mean training label."""
    labelled = sessions.filter(
        col("connected_at").isNotNull()
        & non_finite_to_null(col("billed_kwh")).isNotNull()
    )
    labelled = materialize(
        labelled.select(
            "session_uid", "site", "station_id", "user_id", "connected_at", "billed_kwh"
        ),
        "labelled",
    )
    connected_us = unix_micros("connected_at")
    (latest_us,) = labelled.agg(zeroifnull(F.max(connected_us))).first()
    is_holdout = connected_us > latest_us - holdout_period // timedelta(microseconds=1)

    training = labelled.filter(~is_holdout)
    baseline = training.agg(avg("billed_kwh")).scalar()
    scored = EnergyModel.fit(training, model_path).predict(labelled.filter(is_holdout))
    scored = scored.select(
        "session_uid",
        col("billed_kwh").alias("actual_kwh"),
        baseline.alias("baseline_kwh"),
        "predicted_kwh",
    )
    return evaluate_holdout(
        scored.filter(col("baseline_kwh").isNotNull()), "predicted_kwh"
    )

"""Model run results and holdout evaluation."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide


class ModelRun(NamedTuple):
    """The scored ``rows`` and a summary ``report`` of model performance."""

    rows: DataFrame
    report: DataFrame


def evaluate_holdout(scored: DataFrame, prediction_col: str) -> ModelRun:
    """Report the mean absolute error of ``prediction_col`` and of ``baseline_kwh`` against ``actual_kwh``."""
    model_mae, baseline_mae = (
        avg(F.abs(col(name) - col("actual_kwh")))
        for name in (prediction_col, "baseline_kwh")
    )
    report = scored.agg(
        count(lit(1)).alias("n_rows"),
        model_mae.alias("model_mae_kwh"),
        baseline_mae.alias("baseline_mae_kwh"),
        try_divide(model_mae, baseline_mae).alias("error_ratio"),
    )
    return ModelRun(scored, report)

"""Daily charging energy forecasts per site.

Demand has weekly seasonality, so the forecast for a date is the site's exponentially weighted mean for that weekday.
Weekday means are noisy for small sites, so they are shrunk towards a prior: the site's overall level times the
fleet-wide weekday factor.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from chargelake.functions.clock import date_literal, dates_between, iso_weekday
from chargelake.functions.nulls import non_finite_to_null
from chargelake.models.evaluation import ModelRun, evaluate_holdout
from chargelake.sources.scratch import materialize

# Number of days over which an observation's weight halves.
HALF_LIFE_DAYS = 84
# Weight of the fleet-wide prior, in equivalent weeks of the site's own history.
PRIOR_WEEKS = 8.0

_PREDICTION_COLUMNS = ("baseline_kwh", "forecast_kwh")


def forecast(
    daily: DataFrame, train_start: date, train_end: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast the ``horizon_days`` after ``train_end`` for each site in the daily mart.

    Trains only on dates from ``train_start`` to ``train_end``, treating missing dates as 0.
    ``baseline_kwh`` is the site's unweighted mean over that period.
    """
    day = col("session_dt")
    last_train_day = date_literal(train_end)
    forecast_end = date_add(last_train_day, horizon_days)
    all_dates = dates_between(date_literal(train_start), forecast_end)
    calendar = (
        daily.select("site").distinct().withColumn("session_dt", explode(all_dates))
    )
    history = daily.filter(day <= last_train_day).select(
        "site", day, "total_energy_kwh"
    )

    energy = zeroifnull("total_energy_kwh")
    weight = when(
        day <= last_train_day,
        F.pow(0.5, datediff(last_train_day, day) / HALF_LIFE_DAYS),
    ).otherwise(0.0)
    site_window = Window.partitionBy("site")
    weekday_stats = (
        calendar.join(history, ["site", "session_dt"], "left")
        .groupBy("site", iso_weekday(day).alias("weekday"))
        .agg(
            F.sum(weight * energy).alias("weighted_kwh"),
            F.sum(weight).alias("weight"),
            F.sum(energy).alias("kwh"),
        )
        .withColumns(
            {
                "level_kwh": F.sum("weighted_kwh").over(site_window)
                / F.sum("weight").over(site_window),
                "baseline_kwh": F.sum("kwh").over(site_window)
                / ((train_end - train_start).days + 1),
            }
        )
    )
    fleet_factor = try_divide(
        F.sum("weighted_kwh"), F.sum(col("weight") * col("level_kwh"))
    )
    seasonality = weekday_stats.groupBy("weekday").agg(
        coalesce(fleet_factor, lit(1.0)).alias("factor")
    )

    prior = col("level_kwh") * col("factor")
    estimate = (col("weighted_kwh") + PRIOR_WEEKS * prior) / (
        col("weight") + PRIOR_WEEKS
    )
    forecast_dates = dates_between(date_add(last_train_day, 1), forecast_end)
    return weekday_stats.join(seasonality, "weekday").select(
        "site",
        explode(
            F.filter(forecast_dates, lambda dt: iso_weekday(dt) == col("weekday"))
        ).alias("session_dt"),
        "baseline_kwh",
        F.round(greatest(non_finite_to_null(estimate), lit(0.0)), 3).alias(
            "forecast_kwh"
        ),
    )


def forecast_from_full_history(daily: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Forecast the ``horizon_days`` after the mart's last date, training on its full history."""
    return _forecast_with_holdout(_materialize_daily_energy(daily), 0, horizon_days)


def backtest(daily: DataFrame, holdout_days: int = 14) -> ModelRun:
    """Forecast the mart's last ``holdout_days`` from earlier dates and evaluate against the actual energy."""
    daily = _materialize_daily_energy(daily)
    forecasts = _forecast_with_holdout(daily, holdout_days, holdout_days)
    actual = zeroifnull("total_energy_kwh").alias("actual_kwh")
    scored = forecasts.join(daily, ["site", "session_dt"], "left").select(
        "site", "session_dt", actual, *_PREDICTION_COLUMNS
    )
    return evaluate_holdout(scored, "forecast_kwh")


def _materialize_daily_energy(daily: DataFrame) -> DataFrame:
    return materialize(
        daily.select("site", "session_dt", "total_energy_kwh"), "daily-energy"
    )


def _forecast_with_holdout(
    daily: DataFrame, holdout_days: int, horizon_days: int
) -> DataFrame:
    """Forecast from all but the last ``holdout_days``. Return an empty DataFrame if no training data remains."""
    min_date, max_date = daily.agg(F.min("session_dt"), F.max("session_dt")).first()
    if min_date is None or (max_date - min_date).days < holdout_days:
        return daily.limit(0).select(
            "site",
            "session_dt",
            *(lit(0.0).alias(name) for name in _PREDICTION_COLUMNS),
        )
    return forecast(
        daily, min_date, max_date - timedelta(days=holdout_days), horizon_days
    )

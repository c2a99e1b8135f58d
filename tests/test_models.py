"""Model tests that evaluate on holdout data and injected faults."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import array_min, col

from chargelake.models import (
    curve_anomalies,
    demand_forecast,
    session_energy,
    usage_types,
)
from chargelake.operators.readings import typed_readings
from chargelake.queries import inputs
from chargelake.schemas import SESSION_UPDATES
from chargelake.sources.scratch import materialize
from tests.builders import at, make_bronze_df, make_reading, table
from tests.compare import assert_same_rows, collect_rows

DAILY_SCHEMA = "site string, session_dt date, total_energy_kwh double"
SESSION_SCHEMA = "session_uid string, duration_min double, energy_delivered_kwh double, peak_power_kw double"


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.1")


def error_ratio(run, prediction_col):
    actual, baseline, predicted = np.array(
        collect_rows(run.rows.select("actual_kwh", "baseline_kwh", prediction_col))
    ).T
    ratio = np.abs(predicted - actual).sum() / np.abs(baseline - actual).sum()
    assert run.report.first()["error_ratio"] == pytest.approx(ratio)
    return ratio


def test_forecast_beats_mean_baseline_on_holdout_days(spark, sample_dir):
    assert (
        error_ratio(
            demand_forecast.backtest(inputs.load_daily_mart(spark, sample_dir)),
            "forecast_kwh",
        )
        <= 0.8
    )


def test_forecast_learns_weekly_seasonality_without_holdout_leakage(spark):
    def run_backtest(holdout_scale):
        days = [
            (at(days=day).date(), holdout_scale if day >= 56 else 1)
            for day in range(70)
        ]
        rows = [
            ("office", day, 100.0 * scale)
            for day, scale in days
            if day.isoweekday() <= 5
        ]
        rows += [
            ("blank", days[3][0], None),
            ("new", days[-1][0], 5.0 * holdout_scale),
            ("odd", days[0][0], -9.0),
        ]
        return demand_forecast.backtest(table(spark, DAILY_SCHEMA, rows)).rows

    scored_df = run_backtest(1)
    assert_same_rows(scored_df.drop("actual_kwh"), run_backtest(50).drop("actual_kwh"))
    rows = collect_rows(scored_df)
    assert len(rows) == 4 * 14
    assert all(
        forecast == pytest.approx(actual, abs=2)
        for site, _, actual, _, forecast in rows
        if site == "office"
    )
    assert {forecast for site, *_, forecast in rows if site != "office"} == {0.0}


def test_forecast_extends_weekly_seasonality_past_last_date(spark):
    def get_daily_kwh(day):
        return 100.0 if day.isoweekday() <= 5 else 10.0

    days = [at(days=offset).date() for offset in range(70)]
    history_df = table(
        spark, DAILY_SCHEMA, [("office", day, get_daily_kwh(day)) for day in days[:56]]
    )
    forecasts = dict(
        collect_rows(
            demand_forecast.forecast_from_full_history(history_df).select(
                "session_dt", "forecast_kwh"
            )
        )
    )
    assert forecasts == pytest.approx(
        {day: get_daily_kwh(day) for day in days[56:]}, abs=0.01
    )


def test_backtest_is_empty_without_training_history(spark):
    daily_df = table(
        spark, DAILY_SCHEMA, [("office", at(days=day).date(), 1.0) for day in range(14)]
    )
    assert demand_forecast.backtest(daily_df).rows.count() == 0


def test_energy_model_beats_mean_baseline_on_holdout_sessions(
    spark, sample_dir, tmp_path
):
    run = session_energy.backtest(
        inputs.billed_sessions(spark, sample_dir), str(tmp_path)
    )
    assert error_ratio(run, "predicted_kwh") <= 0.9


def test_energy_model_fits_high_energy_sessions_without_clipping(spark, tmp_path):
    rows = [
        {"user_id": user, "connected_at": at(), "billed_kwh": kwh}
        for user, kwh in ((1, 400.0), (2, 10.0))
    ] * 200
    sessions_df = table(spark, SESSION_UPDATES, rows)
    predictions_df = session_energy.EnergyModel.fit(sessions_df, str(tmp_path)).predict(
        sessions_df
    )
    assert dict(
        collect_rows(predictions_df.select("user_id", "predicted_kwh"))
    ) == pytest.approx({1: 400, 2: 10}, abs=1)


def test_saved_energy_model_scores_known_and_unknown_users(spark, tmp_path):
    def make_session(key, user, day, kwh):
        return {
            "session_uid": key,
            "user_id": user,
            "connected_at": at(days=day),
            "billed_kwh": kwh,
        }

    rows = [
        make_session(f"{user}:{day}", user, day, 10.0 * user)
        for user in (1, 3)
        for day in range(30)
    ]
    rows += [
        make_session("junk", 1, 0, float("nan")),
        make_session("unlabelled", 1, 99, None),
    ]
    rows += [
        make_session(key, user, 43, 1000.0)
        for key, user in {"small": 1, "large": 3, "new": 9, "guest": None}.items()
    ]
    sessions_df = table(spark, SESSION_UPDATES, rows)
    scored_df = session_energy.backtest(
        sessions_df, str(tmp_path), timedelta(days=14)
    ).rows

    predictions = dict(collect_rows(scored_df.select("session_uid", "predicted_kwh")))
    assert predictions == pytest.approx(
        {"small": 10, "large": 30, "new": 20, "guest": 20}, abs=0.5
    )
    rescored_df = session_energy.EnergyModel.load(spark, str(tmp_path)).predict(
        sessions_df.filter("billed_kwh = 1000")
    )
    assert (
        dict(collect_rows(rescored_df.select("session_uid", "predicted_kwh")))
        == predictions
    )


def test_usage_clusters_are_compact_and_deterministic(spark, sample_dir):
    sessions_df = materialize(inputs.sessions(spark, sample_dir), "sessions")
    run = usage_types.cluster_sessions(sessions_df)
    rows = np.array(collect_rows(run.rows.drop("session_uid")))
    features = rows[:, :3]
    labels = rows[:, 3].astype(int)
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert features.mean(axis=0) == pytest.approx(0, abs=1e-9) and features.std(
        axis=0
    ) == pytest.approx(1)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.6 * (features**2).sum()
    )
    expected_report = [
        (label, int((labels == label).sum()), *map(float, centroids[label]))
        for label in range(4)
    ]
    assert_same_rows(run.report, expected_report)
    assert_same_rows(
        usage_types.cluster_sessions(sessions_df.repartition(5)).rows, run.rows
    )


def test_clustering_groups_identical_sessions_and_excludes_idle_sessions(spark):
    rows = [(f"s{i}", 60.0, 7.0, 3.3) for i in range(5)]
    rows += [("idle", 9.0, 0.01, 1.0), ("blank", 9.0, 5.0, None)]
    clustered_df = usage_types.cluster_sessions(table(spark, SESSION_SCHEMA, rows)).rows
    assert_same_rows(clustered_df, [(f"s{i}", 0.0, 0.0, 0.0, 0) for i in range(5)])


def test_power_curves_exclude_commanded_pauses_and_keep_dropouts(spark):
    dips = {
        "paused": {"charging_state": " paused "},
        "throttled": {"actual_pilot_a": 0},
        "dropout": {"actual_pilot_a": 32},
        "faulted": {"actual_pilot_a": 0, "charging_state": "FAULT"},
    }
    rows = [
        make_reading(
            station,
            at(),
            at(minutes=minute),
            **({"power_kw": 0, **dip} if 20 <= minute < 40 else {"power_kw": 7}),
        )
        for station, dip in dips.items()
        for minute in range(60)
    ]
    curves_df = curve_anomalies.build_power_curves(
        typed_readings(make_bronze_df(spark, rows))
    )
    assert_same_rows(
        curves_df.select(
            "station_id", array_min("curve"), "n_recoveries", "reported_fault"
        ),
        [
            ("paused", 1, 0, False),
            ("throttled", 1, 0, False),
            ("dropout", 0, 1, False),
            ("faulted", 0, 1, True),
        ],
    )


def test_healthy_fleet_has_no_anomalies(spark):
    rng = random.Random(12)
    rows = [
        make_reading(
            str(station),
            at(),
            at(minutes=5 * step),
            power_kw=7 * rng.uniform(0.97 if station else 0.9, 1),
        )
        for station in range(300)
        for step in range(24)
    ]
    ranked_df = curve_anomalies.rank_sessions(
        curve_anomalies.build_power_curves(typed_readings(make_bronze_df(spark, rows)))
    )
    assert set(
        collect_rows(
            curve_anomalies.rank_suspect_stations(ranked_df).select(
                "anomalies", "suspicion"
            )
        )
    ) == {(0, 0)}


def test_injected_faults_rank_first_and_flag_their_station(spark):
    rng = random.Random(11)

    def healthy_curve(progress):
        return min(1.0, 4 * (1.05 - progress))

    faulty_curves = [
        lambda progress: rng.choice([0.2, 1.0]),
        lambda progress: 1.0 if progress < 0.1 else 0.25,
        lambda progress: 0.05 + progress**4,
    ]
    curves = [(f"good-{i % 20}", healthy_curve) for i in range(300)] + [
        ("failing", curve) for curve in faulty_curves
    ]
    rows = [
        make_reading("idle", at(), at(minutes=minute), power_kw=power)
        for minute, power in enumerate([0, None, "n/a"])
    ]
    for i, (station, curve) in enumerate(curves):
        rated_kw, n_steps = rng.choice([3.3, 7.0, 11.0]), rng.randint(30, 60)
        powers = [
            rated_kw * curve(step / n_steps) * rng.uniform(0.98, 1.02)
            for step in range(n_steps + 1)
        ] + [0] * 9
        start = at(hours=i)
        rows += [
            make_reading(station, start, start + timedelta(minutes=5 * n), power_kw=kw)
            for n, kw in enumerate(powers)
        ]
    ranked_df = curve_anomalies.rank_sessions(
        curve_anomalies.build_power_curves(typed_readings(make_bronze_df(spark, rows)))
    )

    ranked_rows = collect_rows(
        ranked_df.orderBy("anomaly_rank").select(
            "anomaly_rank", "station_id", "is_anomaly"
        )
    )
    assert [rank for rank, *_ in ranked_rows] == list(range(1, len(curves) + 1))
    assert (
        [row[1:] for row in ranked_rows if row[2]]
        == [row[1:] for row in ranked_rows[:3]]
        == [("failing", True)] * 3
    )
    suspect_stations_df = curve_anomalies.rank_suspect_stations(ranked_df).filter(
        col("suspicion") > 0
    )
    assert collect_rows(suspect_stations_df.select("station_id", "anomalies")) == [
        ("failing", 3)
    ]

"""Tests of query edge cases on small inputs, checked against hand-calculated results."""

import json
from datetime import date, timedelta

import numpy as np
import pytest

from chargelake.queries.registry import discover_queries
from tests.awkward_feeds import write_empty_feeds
from tests.builders import at, make_reading, write_feed
from tests.compare import assert_same_rows, collect_rows

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on feeds containing only the given rows."""

    def run_query(query_name, **feeds):
        data_dir = write_empty_feeds(tmp_path / query_name)
        for feed, rows in feeds.items():
            write_feed(tmp_path / query_name / f"{feed}.parquet", feed, rows)
        return discover_queries()[query_name](spark, data_dir)

    return run_query


def key(station, start=at()):
    return f"depot:{station}:{start.isoformat(timespec='microseconds')}"


def make_session_readings(measure, *samples, station="1", start=at(), **overrides):
    """Build one session's readings from (seconds since session start, value) pairs."""
    return [
        make_reading(
            station,
            start,
            start + timedelta(seconds=s),
            **{measure: value},
            **overrides,
        )
        for s, value in samples
    ]


def make_charging_session(station, kwh, start=at(), seconds=0, **overrides):
    return make_session_readings(
        "energy_delivered_kwh",
        (0, kwh),
        (seconds, kwh),
        station=station,
        start=start,
        **overrides,
    )


def updates(*versions):
    return [
        {"update_id": n, "updated_at": at(), "load_dt": MARCH, **version}
        for n, version in enumerate(versions)
    ]


def sample(system_id, measured_at, kw, irradiance=None):
    return {
        "system_id": system_id,
        "measured_at": measured_at,
        "ac_power_kw": kw,
        "irradiance_w_m2": irradiance,
        "loaded_at": at(),
    }


def make_user_requests(*requests):
    documents = [
        {"sessionUid": key(station), "userInputs": [{"kwhRequested": kwh}]}
        for station, kwh in requests
    ]
    return list(enumerate(map(json.dumps, [*documents, {}, {}])))


def test_cast_audit_classifies_values_as_missing_numeric_or_invalid(ask):
    rows = [
        make_reading("1", at(), None, power_kw=value)
        for value in (None, "", "  ", " 2.5 ", "-1e1", "NaN", "3,5", "1d")
    ]
    audit_df = ask("measure_cast_audit", meter_readings=rows).filter(
        "measure_name IN ('power_kw', 'voltage_v')"
    )
    assert_same_rows(
        audit_df,
        [
            ("depot", "power_kw", 3, 2, 3, -10.0, 2.5),
            ("depot", "voltage_v", 8, 0, 0, None, None),
        ],
    )


def test_format_variants_are_duplicates_and_different_values_are_conflicts(ask):
    rows = make_session_readings(
        "power_kw", (0, "1"), (60, 1), (60, 2), (60, 2), (120, 3)
    )
    rows.append(make_reading("1", at(), "2024-02-29T16:00:00-08:00", power_kw="1.0"))
    assert collect_rows(ask("duplicate_reading_audit", meter_readings=rows)) == [
        (key("1"), 6, 3, 2, 1)
    ]


def test_each_counter_decrease_is_a_reset(ask):
    rows = make_session_readings(
        "energy_delivered_kwh",
        (0, 5),
        (1, 5),
        (1, 0),
        (2, 1),
        (3, 3),
        (4, "n/a"),
        (5, 2),
    ) + make_charging_session("2", 1)
    assert collect_rows(ask("counter_reset_audit", meter_readings=rows)) == [
        (key("1"), 2, at(seconds=2), 5.0, 10.0)
    ]


def test_exactly_one_ampere_over_pilot_is_not_a_violation(ask):
    rows = make_session_readings(
        "charging_current_a",
        (0, 16.1),
        (1, 16.11),
        (2, 18.1),
        (3, None),
        actual_pilot_a=15.1,
    )
    expected = (key("1"), "depot", "1", 3, 2, 3.0, at(seconds=1), at(seconds=2))
    assert_same_rows(ask("pilot_violations", meter_readings=rows), [expected])


def test_adjacent_sessions_do_not_overlap(ask):
    spans = [(0, 100), (100, 100), (120, 0), (150, 100)]
    rows = [
        row
        for start, seconds in spans
        for row in make_charging_session("1", 1, at(seconds=start), seconds)
    ]
    result_df = ask("overlapping_sessions", meter_readings=rows).select(
        "first_reading_ts", "busy_until", "overlap_s"
    )
    assert_same_rows(
        result_df,
        [(at(seconds=120), at(seconds=200), 0), (at(seconds=150), at(seconds=200), 50)],
    )


def test_reconciliation_tolerates_exactly_a_quarter_kwh(ask):
    metered = {"edge": 1.1, "over": 1.1, "junk": 1, "void": 1}
    billed = {
        "edge": 0.85,
        "over": 1.351,
        "junk": float("nan"),
        "void": 1.0,
        "absent": 1.0,
    }
    versions = [
        {"session_uid": key(station), "billed_kwh": kwh}
        for station, kwh in billed.items()
    ]
    result_df = ask(
        "energy_reconciliation",
        meter_readings=[
            row
            for station, kwh in metered.items()
            for row in make_charging_session(station, kwh)
        ],
        session_updates=updates(
            *versions, {"session_uid": key("void"), "session_status": "void"}
        ),
    )
    expected_outcomes = ["match", "mismatch", "unknown", "no_record", "no_readings"]
    assert_same_rows(
        result_df.select("session_uid", "outcome"),
        zip(map(key, billed), expected_outcomes),
    )


def test_interval_of_exactly_30_minutes_is_not_a_gap(ask):
    gaps_df = ask(
        "reading_gaps",
        meter_readings=make_session_readings(
            "power_kw", (0, 1), (1800, None), (3601, 1), (3601, 2)
        ),
    )
    assert collect_rows(gaps_df) == [
        (key("1"), at(seconds=1800), at(seconds=3601), 1801, "depot", "1")
    ]


def test_state_intervals_ignore_case_blanks_and_date_boundaries(ask):
    rows = make_session_readings(
        "charging_state",
        (0, " idle"),
        (60, ""),
        (90_000, "IDLE"),
        (90_060, "PAUSED"),
        (90_060, "charging"),
    )
    assert_same_rows(
        ask("charging_state_spells", meter_readings=rows).drop("session_uid"),
        [
            (1, "IDLE", at(), at(seconds=90_060), 2),
            (2, "CHARGING", at(seconds=90_060), at(seconds=90_060), 1),
        ],
    )


def test_power_is_forward_filled_for_30_minutes_and_peak_ties_use_earliest(ask):
    rows = make_session_readings(
        "power_kw", (0, 2), (0, 3), (3600, 5)
    ) + make_session_readings("power_kw", (899, 2), (901, 0), station="2")
    assert_same_rows(
        ask("power_resample", meter_readings=rows).select(
            "mark_ts", "power_kw", "age_s"
        ),
        [
            (at(), 3.0, 0),
            (at(minutes=15), 3.0, 900),
            (at(minutes=15), 2.0, 1),
            (at(minutes=30), 3.0, 1800),
            (at(minutes=60), 5.0, 0),
        ],
    )
    assert collect_rows(ask("site_peak_demand", meter_readings=rows)) == [
        ("depot", MARCH, at(minutes=15), 5.0, 2)
    ]


def test_local_load_profile_handles_daylight_saving_time(ask):
    rows = make_charging_session("1", 1, at(hours=7)) + make_charging_session(
        "1", 3, at(days=14, hours=7)
    )
    sites = [{"site": "depot", "time_zone": "America/Los_Angeles"}]
    expected = [("depot", 4, 23, 1, 1.0, 0.25), ("depot", 5, 0, 1, 3.0, 0.75)]
    assert_same_rows(
        ask("local_load_profile", meter_readings=rows, charging_sites=sites), expected
    )


def test_iterative_clipping_detects_small_voltage_sag_masked_by_large_one(ask):
    rows = make_session_readings("voltage_v", *enumerate([229, 231] * 10 + [220, 0]))
    result_df = ask("voltage_baseline_clipping", meter_readings=rows)
    assert_same_rows(result_df, [("depot", "1", 22, 2, 230.0, 229.0, 231.0)])


def test_solar_yield_is_normalized_by_capacity_and_peers(ask):
    feeds = {
        "pv_systems": [
            {"system_id": n, "site": "depot", "dc_capacity_kw": "10"} for n in (1, 2)
        ],
        "pv_readings": [
            sample(n, at(days=day), kw * day)
            for n, kw in ((1, 16), (2, 48), (3, 4))
            for day in (1, 5)
        ],
    }
    expected = [
        (1, MARCH, 2, 24.0, 0.05),
        (2, MARCH, 2, 72.0, 0.15),
        (3, MARCH, 2, 6.0, None),
    ]
    assert_same_rows(ask("solar_capacity_factor", **feeds), expected)
    assert_same_rows(
        ask("solar_peer_factors", **feeds), [(1, "depot", 2, 0.5), (2, "depot", 2, 1.5)]
    )


def test_rmse_is_numerically_stable_for_near_perfect_fit(ask):
    irradiance = np.linspace(100, 1000, 200)
    power = 5 * irradiance + np.random.default_rng(0).normal(0, 3e-4, len(irradiance))
    rows = [
        sample(1, at(minutes=n), *values)
        for n, values in enumerate(zip(power, irradiance))
    ]
    coefficients = np.polyfit(irradiance / 1000, power, 1)
    rmse = np.sqrt(np.mean((np.polyval(coefficients, irradiance / 1000) - power) ** 2))
    (fit,) = collect_rows(ask("solar_expected_power_fit", pv_readings=rows))
    assert fit == pytest.approx((1, 200, *coefficients, rmse), abs=1e-8)


def test_charging_is_repriced_at_the_earliest_solar_peak(ask):
    prices = {8: 100.0, 11: -20.0, 12: 50.0}
    result_df = ask(
        "solar_peak_savings",
        meter_readings=make_charging_session("1", 10, at(hours=8))
        + make_charging_session("unpriced", 5, at(hours=9)),
        pv_systems=[{"system_id": 1, "site": "depot"}],
        pv_readings=[sample(1, at(hours=11), 4.0), sample(1, at(hours=12), 4.0)],
        charging_sites=[{"site": "depot", "time_zone": "UTC", "price_node": "hub"}],
        grid_prices=[
            ("hub", at(hours=hour), price, at()) for hour, price in prices.items()
        ],
    )
    assert_same_rows(
        result_df, [("depot", MARCH, at(hours=11), -20.0, 10.0, 1.0, -0.2, 1.2)]
    )


def test_user_cohort_is_month_of_first_session(ask):
    sessions = [
        (1, 0, 2.0),
        (2, 30, float("inf")),
        (1, 31, 3.0),
        (1, 32, 4.0),
        (3, 31, None),
        (None, 0, 9.0),
    ]
    rows = [
        {
            "session_uid": str(index),
            "user_id": user_id,
            "connected_at": at(days=day),
            "billed_kwh": kwh,
        }
        for index, (user_id, day, kwh) in enumerate(sessions)
    ]
    expected = [
        (MARCH, 0, 2, 2, 1.0, 2, 2.0),
        (MARCH, 1, 2, 1, 0.5, 2, 7.0),
        (APRIL, 0, 1, 1, 1.0, 1, 0.0),
    ]
    assert_same_rows(ask("user_cohorts", session_updates=updates(*rows)), expected)


def test_rollup_subtotals_count_distinct_stations(ask):
    rows = (
        make_charging_session("1", 2, seconds=600)
        + make_charging_session("1", 4, at(days=31), 1200)
        + make_charging_session("1", None, site="yard")
    )
    assert_same_rows(
        ask("fleet_rollup", meter_readings=rows).filter("grain != 'site_month'"),
        [
            ("site", "depot", None, 2, 2, 1, 6.0, 15.0),
            ("site", "yard", None, 1, 0, 1, None, 0.0),
            ("month", None, MARCH, 2, 1, 2, 2.0, 5.0),
            ("month", None, APRIL, 1, 1, 1, 4.0, 20.0),
            ("fleet", None, None, 3, 2, 2, 6.0, 10.0),
        ],
    )


def test_energy_trend_fills_days_without_sessions(ask):
    trend = sorted(
        collect_rows(
            ask(
                "daily_energy_trend",
                meter_readings=make_charging_session("1", 14)
                + make_charging_session("1", 7, at(days=7)),
            )
        )
    )
    assert [row[2:] for row in trend[:2] + trend[6:]] == [
        (1, 14.0, 14.0, None, 14.0),
        (0, 0.0, 7.0, None, 14.0),
        (0, 0.0, 2.0, None, 14.0),
        (1, 7.0, 1.0, 14.0, 21.0),
    ]


def test_fulfilment_uses_latest_request_and_surplus_does_not_offset_shortfall(ask):
    rows = (
        make_charging_session("exact", 5)
        + make_charging_session("surplus", 9)
        + make_charging_session("blank", None)
        + make_charging_session("zero", 1)
    )
    documents = make_user_requests(
        ("exact", 50), ("exact", 5), ("surplus", 1), ("blank", 3), ("zero", 0)
    )
    result_df = ask(
        "request_fulfilment", meter_readings=rows, session_metadata=documents
    )
    assert collect_rows(result_df) == [("depot", MARCH, 3, 2, 9.0, 14.0, 3.0)]
    assert collect_rows(ask("check_unique", session_metadata=documents)) == [
        (key("exact"), 2)
    ]


def test_not_null_check_allows_empty_string_key(ask):
    violations_df = ask(
        "check_not_null",
        session_updates=updates({"session_uid": ""}, {"session_uid": None}),
    )
    assert collect_rows(violations_df.select("update_id")) == [(1,)]


def test_date_dimension_spans_both_fact_tables_across_year_boundary(ask):
    assert_same_rows(
        ask(
            "date_dimension",
            meter_readings=make_charging_session("1", 1, at(days=303)),
            pv_readings=[sample(1, at(days=306), 0)],
        ),
        [
            (date(2024, 12, 29), 2024, 4, 12, 29, 2024, 52, 7, True),
            (date(2024, 12, 30), 2024, 4, 12, 30, 2025, 1, 1, False),
            (date(2024, 12, 31), 2024, 4, 12, 31, 2025, 1, 2, False),
            (date(2025, 1, 1), 2025, 1, 1, 1, 2025, 1, 3, False),
        ],
    )


def test_row_counts_reconcile_across_layers(ask):
    rows = (
        make_charging_session("1", 1)
        + make_charging_session("2", 1)
        + make_charging_session("1", 1, at(days=1))
    )
    rows += [
        make_reading("1", at(), "never"),
        make_reading("1", at(), None, site="yard"),
    ]
    expected = [("depot", 7, 1, 6, 3, 6, 2, 3), ("yard", 1, 1, 0, 0, 0, 0, 0)]
    assert_same_rows(ask("layer_row_counts", meter_readings=rows), expected)


def test_transaction_and_session_match_only_if_mutually_nearest(ask):
    session_offsets = {
        "edge": [0],
        "late": [0],
        "tie": [100, 300],
        "rivals": [0],
        "chain": [0, 110],
    }
    transaction_offsets = [
        ("edge", -300),
        ("late", 300.5),
        ("tie", 200),
        ("rivals", 9),
        ("rivals", -9),
    ]
    transaction_offsets += [("chain", 100), ("chain", 115)]
    start_messages = [
        (
            transaction_id,
            "depot",
            station,
            "StartTransaction",
            transaction_id,
            at(seconds=offset),
            at(),
            None,
            None,
        )
        for transaction_id, (station, offset) in enumerate(transaction_offsets)
    ]
    rows = [
        row
        for station, offsets in session_offsets.items()
        for s in offsets
        for row in make_charging_session(station, 1, at(seconds=s))
    ]
    result_df = ask(
        "transaction_log_matching", meter_readings=rows, charger_messages=start_messages
    )
    assert_same_rows(
        result_df.select("transaction_id", "session_uid", "outcome"),
        [
            (0, key("edge"), "matched"),
            (2, key("tie", at(seconds=100)), "matched"),
            (3, key("rivals"), "matched"),
            (6, key("chain", at(seconds=110)), "matched"),
            *((transaction_id, None, "no_log") for transaction_id in (1, 4, 5)),
            *(
                (None, uid, "no_transaction")
                for uid in (key("late"), key("tie", at(seconds=300)), key("chain"))
            ),
        ],
    )

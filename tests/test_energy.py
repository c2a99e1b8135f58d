"""Tests for demand, cost, downtime and solar metrics, using inputs small enough to verify by hand."""

import random

from chargelake import schemas
from chargelake.operators import costs, demand, solar, solar_yield, stations, timelines
from chargelake.operators.readings import typed_readings
from chargelake.operators.sessions import aggregate_sessions_from_readings
from tests.builders import at, make_bronze_df, make_reading, table
from tests.compare import assert_same_rows

DAY = at().date()


def session(spark, measure, values, **constant_fields):
    """Build typed readings for one depot session from (minute, value) pairs of a single measure."""
    rows = [
        make_reading(
            "1", at(), at(minutes=minute), **{measure: value}, **constant_fields
        )
        for minute, value in values
    ]
    return typed_readings(make_bronze_df(spark, rows))


def make_tariff(spark, *usd_per_mwh):
    """Build the depot's site table and its node's hourly prices, starting at hour 0. ``None`` skips an hour."""
    price_rows = [
        ("hub", at(hours=hour), price, at()) for hour, price in enumerate(usd_per_mwh)
    ]
    sites_df = table(spark, schemas.CHARGING_SITES, [("depot", "UTC", "hub")])
    return sites_df, costs.latest_prices(table(spark, schemas.GRID_PRICES, price_rows))


def solar_readings(spark, samples):
    """Build cleaned solar readings from (system_id, minute, power, irradiance) tuples."""
    rows = [
        (system_id, at(minutes=minute), power, irradiance, None, at())
        for system_id, minute, power, irradiance in samples
    ]
    return solar.clean_readings(table(spark, schemas.PV_READINGS, rows))


def test_meter_reset_adds_no_energy_and_unpriced_hour_adds_no_cost(spark):
    deltas_df = demand.compute_hourly_energy_deltas(
        session(spark, "energy_delivered_kwh", [(10, 2), (70, 5), (130, 1), (250, 6)])
    )
    expected_deltas = [
        (at(), 2.0),
        (at(hours=1), 3.0),
        (at(hours=2), 0.0),
        (at(hours=4), 1.0),
    ]
    assert_same_rows(deltas_df.select("hour_start", "gain_kwh"), expected_deltas)

    costs_df = costs.compute_session_costs(
        deltas_df, *make_tariff(spark, 100.0, None, 50.0, 50.0, -20.0)
    )
    assert_same_rows(
        costs_df.select("energy_kwh", "priced_kwh", "cost_usd"), [(6.0, 3.0, 0.18)]
    )


def test_flexible_charging_uses_cheapest_hours_of_session(spark):
    sessions_df = aggregate_sessions_from_readings(
        session(spark, "energy_delivered_kwh", [(30, 0), (150, 10)], power_kw=10)
    )
    costs_df = costs.flexible_charging_costs(
        sessions_df, *make_tariff(spark, 100.0, 50.0, 10.0, 0.0)
    )
    assert_same_rows(
        costs_df.select("immediate_cost_usd", "cheapest_cost_usd"), [(0.75, 0.3)]
    )
    assert costs.flexible_charging_costs(
        sessions_df, *make_tariff(spark, 100.0, None, 10.0, 0.0)
    ).isEmpty()


def test_solar_offsets_charging_only_within_same_hour(spark):
    demand_df = demand.aggregate_hourly_demand(
        demand.compute_hourly_energy_deltas(
            session(spark, "energy_delivered_kwh", [(10, 1), (70, 4)])
        )
    )
    # The two samples in the first 15-minute interval are averaged, so the hour yields (12 + 8) / 4 kWh.
    production_df = solar.hourly_production(
        solar_readings(spark, [(1, 0, 8.0, 0.0), (1, 5, 16.0, 0.0), (1, 15, 8.0, 0.0)])
    )
    systems_df = table(spark, "system_id bigint, site string", [(1, "depot")])
    offset_df = costs.compute_prosumer_offset(
        demand_df, production_df, systems_df, *make_tariff(spark, 100.0, 50.0)
    )
    assert_same_rows(
        costs.compute_self_sufficiency(offset_df),
        [("depot", DAY, 4.0, 5.0, 1.0, 0.1, 0.25, 0.2)],
    )


def test_power_is_forward_filled_until_next_reading(spark):
    charging_time_df = timelines.compute_charging_time(
        session(spark, "power_kw", [(-30, 6), (-30, 2), (30, 0), (90, 9)])
    )
    assert_same_rows(charging_time_df.drop("session_uid"), [(7200, 3600, 3600, 3.0)])


def test_exact_linear_fit_has_zero_error_for_large_systems(spark):
    rng = random.Random(11)
    irradiance_samples = [
        (system_id, minute, rng.uniform(50, 1000))
        for system_id in range(12)
        for minute in range(200)
    ]
    samples = [
        (system_id, minute, 5 * irradiance + 3, irradiance)
        for system_id, minute, irradiance in irradiance_samples
    ]
    fits_df = solar_yield.fit_expected_power(solar_readings(spark, samples))
    assert_same_rows(
        fits_df, [(system_id, 200, 5000.0, 3.0, 0.0) for system_id in range(12)]
    )


def test_fault_lasts_until_next_status_or_end_of_feed(spark):
    statuses = [
        (23, "Faulted"),
        (23, "Faulted"),
        (26, "Available"),
        (45, "Faulted"),
        (46, None),
    ]
    messages = [
        (
            message_id,
            "depot",
            "1",
            "StatusNotification",
            None,
            at(hours=hour),
            at(hours=hour),
            None,
            status,
        )
        for message_id, (hour, status) in enumerate(statuses)
    ]
    assert_same_rows(
        stations.compute_daily_downtime(
            table(spark, schemas.CHARGER_MESSAGES, messages)
        ),
        [
            ("depot", "1", DAY, 3600, 23 / 24),
            ("depot", "1", at(days=1).date(), 10_800, 21 / 24),
        ],
    )


def test_as_of_join_treats_valid_from_as_inclusive(spark):
    sessions_df = aggregate_sessions_from_readings(
        session(spark, "charging_current_a", [(0, 20)])
    )
    changes = [
        {
            "change_id": change_id,
            "site": "depot",
            "station_id": "1",
            "updated_at": updated_at,
            "max_current_a": 16,
        }
        for change_id, updated_at in enumerate([at(days=-1), at(), at(microseconds=1)])
    ]
    history_df = stations.station_history(
        stations.get_version_starts(table(spark, schemas.STATION_CHANGES, changes))
    )
    assert_same_rows(
        stations.join_versions_as_of(sessions_df, history_df).select(
            "change_id", "over_rating"
        ),
        [(1, True)],
    )

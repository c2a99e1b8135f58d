"""Tests that sketch-based estimates stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from chargelake.operators import back_office, profiles
from tests.builders import at, table
from tests.compare import collect_rows


def skewed_groups(n_measures):
    """Generate groups of skewed sizes with ties, a long tail and nulls, including one all-null group."""
    rng = random.Random(9)

    def sample_value():
        return rng.choice(
            [None, 0.0, round(rng.lognormvariate(2, 1), 2), rng.gauss(208, 3)]
        )

    sizes = {"hot": 60_000, "usual": 700, "pair": 2}
    groups = {
        key: [[sample_value() for _ in range(n_measures)] for _ in range(size)]
        for key, size in sizes.items()
    }
    return groups | {"lone": [[1.0] * n_measures], "blank": [[None] * n_measures]}


def sorted_values(groups, measures):
    columns = {
        (key, name): column
        for key, rows in groups.items()
        for name, column in zip(measures, zip(*rows))
    }
    values = {
        key: sorted(value for value in column if value is not None)
        for key, column in columns.items()
    }
    return {key: column for key, column in values.items() if column}


def assert_close_in_rank(values, estimates, rank_error):
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = rank_error * len(values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
        )


def test_session_quantiles_are_within_rank_error(spark):
    groups = skewed_groups(2)
    measures = ["duration_min", "energy_delivered_kwh"]
    rows = [(site, *row) for site, site_rows in groups.items() for row in site_rows]
    sessions_df = table(
        spark, "site string, duration_min double, energy_delivered_kwh double", rows
    ).repartition(7)
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(profiles.estimate_session_quantiles(sessions_df))
    }

    expected = sorted_values(groups, measures)
    assert actual.keys() == expected.keys()
    for key, (n_values, *estimates) in actual.items():
        assert n_values == len(expected[key])
        assert_close_in_rank(
            expected[key], dict(zip((0.5, 0.9, 0.99), estimates)), rank_error=0.001
        )


def test_operating_ranges_are_within_rank_error(spark):
    groups = skewed_groups(3)
    measures = ["voltage_v", "charging_current_a", "power_kw"]
    rows = [
        ("depot", station, *row)
        for station, station_rows in groups.items()
        for row in station_rows
    ]
    schema = ", ".join(
        ["site string", "station_id string", *(f"{name} double" for name in measures)]
    )
    actual = {
        row[1:3]: row[3:]
        for row in collect_rows(
            profiles.estimate_operating_ranges(
                table(spark, schema, rows).repartition(7)
            )
        )
    }

    expected = sorted_values(groups, measures)
    assert actual.keys() == expected.keys()
    for key, (n_values, min_value, *estimates, max_value) in actual.items():
        assert (n_values, min_value, max_value) == (
            len(expected[key]),
            expected[key][0],
            expected[key][-1],
        )
        assert_close_in_rank(
            expected[key], dict(zip((0.01, 0.5, 0.99), estimates)), rank_error=0.0005
        )


def test_active_user_estimates_are_within_relative_error(spark):
    rng = random.Random(10)
    visits = [
        ("hot", rng.choice([1, rng.randrange(50_000)]), rng.randrange(40))
        for _ in range(90_000)
    ]
    visits += [("quiet", 1, 0), ("quiet", 1, 27), ("quiet", 2, 28), ("quiet", 2, 90)]
    rows = [(site, user, at(days=day, hours=23)) for site, user, day in visits]
    rows += [(None, 1, at()), ("quiet", None, at()), ("quiet", 3, None)]
    estimates_df = back_office.estimate_active_users(
        table(spark, "site string, user_id bigint, connected_at timestamp", rows)
    )

    daily_users = defaultdict(list)
    for site, user, day in visits:
        daily_users[site, day].append(user)
    estimates = {
        (site, (usage_dt - at().date()).days): counts
        for site, usage_dt, *counts in collect_rows(estimates_df)
    }
    assert estimates.keys() == daily_users.keys()
    for (site, day), (n_sessions, users_1d, users_28d) in estimates.items():
        window_users = {
            user
            for window_day in range(day - 27, day + 1)
            for user in daily_users.get((site, window_day), [])
        }
        assert n_sessions == len(daily_users[site, day])
        assert users_1d == pytest.approx(len(set(daily_users[site, day])), rel=0.03)
        assert users_28d == pytest.approx(len(window_users), rel=0.03)

"""Tests for the skew-resistant operators that split a hot key across tasks, against brute-force references."""

import random
import statistics
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from chargelake.functions.clock import SECONDS_PER_HOUR
from chargelake.operators import ordered
from chargelake.operators.chains import resolve_chain_roots
from chargelake.operators.intervals import compute_daily_occupancy
from chargelake.operators.quantiles import exact_median
from tests.builders import at, table
from tests.compare import assert_same_rows, collect_rows

SERIES_SCHEMA = "key string, ts timestamp, value bigint, label string"


@pytest.fixture(scope="module")
def series():
    """Return time-ordered rows by key: a hot key, a sparse key and a single-row key. Some values are null."""
    rng = random.Random(5)
    minutes_by_key = {
        "hot": rng.sample(range(-3000, 9000), 3000),
        "sparse": range(0, 40_000, 1440),
        "single": [7],
    }
    return {
        key: [
            (
                key,
                at(minutes=minute),
                rng.choice([None, *range(9)]),
                "b" if rng.random() < 0.1 else "a",
            )
            for minute in sorted(minutes)
        ]
        for key, minutes in minutes_by_key.items()
    }


@pytest.fixture(scope="module")
def shuffled(spark, series):
    rows = [row for key_rows in series.values() for row in key_rows]
    return table(spark, SERIES_SCHEMA, random.Random(6).sample(rows, len(rows)))


def test_lag_and_lead_match_brute_force(series, shuffled):
    expected_previous, expected_next = [], []
    for rows in series.values():
        neighbours = [(None, None), *(row[1:3] for row in rows), (None, None)]
        expected_previous += [
            row + neighbour for row, neighbour in zip(rows, neighbours)
        ]
        expected_next += [
            row + neighbour for row, neighbour in zip(rows, neighbours[2:])
        ]
    assert_same_rows(
        ordered.with_previous(shuffled, ["key"], "ts", ["value"]), expected_previous
    )
    assert_same_rows(
        ordered.with_next(shuffled, ["key"], "ts", ["value"]), expected_next
    )


@pytest.mark.usefixtures("many_tasks")
def test_preceding_sum_matches_brute_force_and_splits_hot_key(series, shuffled):
    def add_non_null(acc, row):
        return acc if row[2] is None else (acc or 0) + row[2]

    expected = []
    for rows in series.values():
        totals = [None, *accumulate(rows, add_non_null, initial=0)]
        has_value_flags = [
            False,
            *accumulate((row[2] is not None for row in rows), max),
        ]
        expected += [
            (*row, total if has_value else None)
            for row, total, has_value in zip(rows, totals[1:], has_value_flags)
        ]
    result_df = ordered.with_preceding_aggregate(
        shuffled, "before", F.sum, col("value"), ["key"], ["ts"]
    )
    assert_same_rows(result_df, expected)
    rows_per_partition = Counter(
        partition_id
        for partition_id, _ in collect_rows(
            result_df.select(spark_partition_id(), "before")
        )
    )
    assert max(rows_per_partition.values()) < len(series["hot"])


@pytest.mark.parametrize("max_gap_s", [None, 600, 86_400])
def test_collapse_runs_matches_brute_force(series, shuffled, max_gap_s):
    expected = []
    for key, rows in series.items():
        gaps = [
            0,
            *(
                (row[1] - previous_row[1]).total_seconds()
                for previous_row, row in zip(rows, rows[1:])
            ),
        ]
        island_ids = accumulate(
            max_gap_s is not None and gap > max_gap_s for gap in gaps
        )
        for (_, label), run in groupby(
            zip(island_ids, rows), key=lambda pair: (int(pair[0]), pair[1][3])
        ):
            timestamps = [row[1] for _, row in run]
            expected.append(
                (key, label, timestamps[0], timestamps[-1], len(timestamps))
            )
    assert_same_rows(
        ordered.collapse_runs(shuffled, ["key"], "ts", "label", max_gap_s), expected
    )


def test_occupancy_counts_open_intervals(spark):
    rng = random.Random(7)
    start_hours = [rng.randrange(-24, 72) for _ in range(60)]
    hour_ranges = [
        (start, start + rng.choice([0, 1, 5, 24, 60])) for start in start_hours
    ]
    intervals = [
        ("depot", at(hours=start), at(hours=end)) for start, end in hour_ranges
    ]
    occupancy_df = compute_daily_occupancy(
        table(spark, "site string, s timestamp, e timestamp", intervals),
        ["site"],
        "s",
        "e",
    )

    occupancy_by_hour = Counter()
    for step_ts, n_open, step_s in collect_rows(
        occupancy_df.filter("n_open > 0").select("step_ts", "n_open", "step_s")
    ):
        first_hour = (step_ts - at()).total_seconds() // SECONDS_PER_HOUR
        occupancy_by_hour.update(
            dict.fromkeys(
                range(int(first_hour), int(first_hour) + step_s // SECONDS_PER_HOUR),
                n_open,
            )
        )
    assert occupancy_by_hour == Counter(
        hour for start, end in hour_ranges for hour in range(start, end)
    )


def test_resolves_chain_roots_and_detects_cycles(spark):
    parents = {f"c{index}": f"c{index - 1}" for index in range(1, 70)}
    parents |= {
        "root": None,
        "leaf": "root",
        "self": "self",
        "x": "y",
        "y": "z",
        "z": "x",
        "tail": "x",
    }
    rows = [("depot", node, parent) for node, parent in parents.items()] + [
        ("yard", "c5", None)
    ]

    def find_root(node):
        for hops in range(len(parents) + 1):
            if parents.get(node) is None:
                return node, hops
            node = parents[node]
        return None, None

    result_df = resolve_chain_roots(
        table(spark, "site string, node string, link string", rows),
        "site",
        "node",
        "link",
    )
    assert_same_rows(
        result_df,
        [("depot", node, *find_root(node)) for node in parents]
        + [("yard", "c5", "c5", 0)],
    )


def test_median_is_exact_for_groups_of_any_size(spark):
    rng = random.Random(8)
    groups = {
        size: [rng.gauss(0, 1) for _ in range(size)]
        for size in (1, 2, 3, 4, 999, 60_000, 60_001)
    }
    groups[0] = [1.0] * 20_000 + [5.0] * 20_000
    rows = [(key, value) for key, values in groups.items() for value in [None, *values]]
    result_df = exact_median(
        table(spark, "key int, value double", rows).repartition(5), ["key"], "value"
    )
    assert dict(collect_rows(result_df)) == {
        key: statistics.median(values) for key, values in groups.items()
    }

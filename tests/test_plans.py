"""Tests for the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest

from chargelake.operators import quality
from chargelake.plans import bronze
from chargelake.queries import charging, dashboard, gold, inputs, silver
from chargelake.queries import quality as checks


@pytest.fixture
def plan(spark, data_root, capsys):
    def explain(query):
        df = query(spark, str(data_root / "sf0.001")) if callable(query) else query
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_nodes(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_typed_readings_uses_no_shuffle_or_python_udf(plan):
    assert set(parse_plan_nodes(plan(silver.typed_readings))) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
        "Generate",
        "Filter",
    }


def test_session_rollup_hash_aggregates_before_single_shuffle(plan):
    nodes = [
        node
        for node in parse_plan_nodes(plan(silver.session_rollup))
        if node.endswith(("Aggregate", "Exchange", "Sort"))
    ]
    assert nodes == ["HashAggregate", "Exchange", "HashAggregate"]


def test_reports_prune_unused_columns(plan):
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan(dashboard.station_throughput))
    assert "energy_delivered_kwh" in read_schema
    assert not re.search("voltage|pilot|current|power|state", read_schema)


def test_site_filter_is_pushed_down_to_scan(plan):
    assert re.search(
        r"PushedFilters: .*In\(site", plan(dashboard.fleet_performance_slice)
    )


def test_recent_sessions_avoids_full_sort(plan):
    nodes = parse_plan_nodes(plan(dashboard.recent_sessions))
    assert "TakeOrderedAndProject" in nodes and "Sort" not in nodes


def test_site_row_count_uses_partition_pruning(spark, plan, log_tree, lake):
    bronze.ingest_logs(spark, log_tree, lake.bronze_dir)
    counts_df = quality.count_rows_by_site(
        bronze.read_bronze(spark, lake.bronze_dir), ["campus"]
    )
    assert re.search(r"PartitionFilters: .*campus", plan(counts_df))


@pytest.mark.parametrize(
    "query",
    [
        charging.hourly_ev_demand,
        charging.power_resample,
        charging.reading_gaps,
        charging.session_charging_time,
        charging.site_peak_concurrency,
        checks.counter_reset_audit,
        checks.duplicate_reading_audit,
        gold.daily_site_energy,
        inputs.billed_sessions,
        inputs.solar_hours,
    ],
)
def test_raw_rows_are_aggregated_before_first_shuffle(plan, query):
    nodes = parse_plan_nodes(plan(query))
    assert nodes[nodes.index("Exchange") - 1].endswith("Aggregate")
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", " ".join(nodes))

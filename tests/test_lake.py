"""Tests that pages and queries read from stored tables in a lake that also contains source feeds."""

import json
import shutil

import pytest

from chargelake import cli
from chargelake.errors import MissingInputError
from chargelake.plans import bronze, gold, pages, publishing, silver, star
from chargelake.plans.rebuild import Lake
from chargelake.queries import charging, dashboard, quality
from chargelake.queries.sql import build_statement
from chargelake.schemas import FEEDS
from chargelake.sources.feeds import feed_path, read_feed
from tests.awkward_feeds import write_edge_case_feeds
from tests.compare import assert_matches_sql, run_sql

PAGE_STATEMENTS = {
    "home_totals": "headline_energy_totals",
    "fleet_totals": "fleet_rollup",
    "fleet_trend": "daily_energy_trend",
    "fleet_durations": "session_duration_histogram",
    "fleet_cohorts": "user_cohorts",
    "solar_capacity_factors": "solar_capacity_factor",
    "solar_performance_ratios": "solar_performance_ratio",
    "solar_underperformers": "solar_underperformers",
    "prosumer_self_sufficiency": "site_self_sufficiency",
    "prosumer_peak_savings": "solar_peak_savings",
}


@pytest.fixture(scope="module")
def feeds(data_root, tmp_path_factory):
    return write_edge_case_feeds(
        data_root / "sf0.001", tmp_path_factory.mktemp("feeds")
    )


@pytest.fixture(scope="module")
def built(spark, feeds, tmp_path_factory):
    """Build a lake through silver, with raw meter readings only in bronze and a copy of every other feed."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")), prefix="whole_lake")
    for feed in FEEDS.keys() - {"meter_readings"}:
        shutil.copy(feed_path(feeds, feed), lake.root)
    bronze.write_bronze(read_feed(spark, feeds, "meter_readings"), lake.bronze_dir)
    silver.build_silver(spark, lake.bronze_dir, lake.silver_dir)
    return lake


@pytest.mark.parametrize(
    ("query", "sql", "folder"),
    [
        (
            dashboard.station_throughput,
            "station_throughput",
            f"silver/{silver.SESSIONS}",
        ),
        (charging.hourly_ev_demand, "hourly_ev_demand", f"silver/{silver.READINGS}"),
        (quality.timestamp_check, "timestamp_problems", "bronze"),
    ],
)
def test_query_scans_only_smallest_sufficient_table(built, feeds, query, sql, folder):
    result_df = query(built.spark, built.root)
    assert result_df.inputFiles() and all(
        f"{built.root}/{folder}/" in path for path in result_df.inputFiles()
    )
    assert_matches_sql(result_df, build_statement(sql), feeds)


def test_data_quality_checks_use_bronze_readings(built, feeds, capsys, monkeypatch):
    monkeypatch.setattr(cli, "get_spark", lambda settings: built.spark)
    _, expected = run_sql(
        f"SELECT test_name, n_violations FROM ({build_statement('violation_counts')})",
        feeds,
    )
    assert (
        cli.main(["check", built.root, *(f"--allow={name}" for name, _ in expected)])
        == 0
    )
    assert json.loads(capsys.readouterr().out) == dict(expected)


def test_pages_require_star_schema_and_match_reference_sql(built, feeds):
    gold.load_silver(built.warehouse, built.silver_dir, [silver.SESSIONS])
    gold.build_marts(built.warehouse)
    with pytest.raises(MissingInputError, match=star.SOLAR_FACT):
        pages.publish_pages(built)

    star.refresh_star(built, built.root)
    assert pages.publish_pages(built).keys() == PAGE_STATEMENTS.keys()
    for name, sql in PAGE_STATEMENTS.items():
        assert_matches_sql(
            publishing.read_published(built.spark, built.pages_dir, name),
            build_statement(sql),
            feeds,
        )

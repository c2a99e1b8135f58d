"""Tests for the warehouse, marts, published reports and the end-to-end pipeline."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, when

from chargelake.errors import DataQualityError, MissingInputError
from chargelake.operators import marts
from chargelake.operators.sessions import sessions_of_bronze
from chargelake.plans import bronze, gold, publishing, silver
from chargelake.plans.rebuild import rebuild, count_table_rows
from chargelake.sources import parquet
from chargelake.sources.warehouse import CI, GOLD, RAW, Warehouse
from tests import sample_logs
from tests.builders import get_parquet_mtimes
from tests.compare import assert_same_rows, collect_rows
from tests.failures import crash_at

STAGE_COUNTS = {
    "bronze": {"campus": 2, "office": 10},
    "silver": {silver.READINGS: 12, silver.SESSIONS: 5, silver.REJECTED: 0},
    "warehouse": {silver.READINGS: 12, silver.SESSIONS: 5},
    "gold": {gold.SESSION_MART: 5, gold.DAILY_MART: 3},
    "reports": {
        "session_summary": 5,
        "daily_energy": 3,
        "headline": 1,
        "daily_series": 3,
        "station_throughput": 3,
        "recent_sessions": 5,
    },
}


@pytest.fixture
def sessions(spark, log_tree):
    return sessions_of_bronze(bronze.read_delivery(spark, log_tree))


@pytest.fixture
def warehouse(lake, sessions):
    """Return a warehouse with marts built from the sample logs."""
    lake.warehouse.replace(RAW, silver.SESSIONS, sessions)
    gold.build_marts(lake.warehouse)
    return lake.warehouse


def read_report(lake, name):
    return publishing.read_published(lake.spark, lake.reports_dir, name)


def test_pipeline_builds_expected_reports_from_logs(lake, log_tree):
    assert rebuild(lake, log_tree) == STAGE_COUNTS

    summary_df = lake.warehouse.read(GOLD, gold.SESSION_MART)
    assert set(
        collect_rows(summary_df.select("session_uid", *summary_df.columns[6:]))
    ) == set(sample_logs.EXPECTED_SESSION_MART)
    assert set(collect_rows(read_report(lake, "daily_energy"))) == set(
        sample_logs.EXPECTED_DAILY_MART
    )
    assert read_report(lake, "session_summary").columns == list(
        marts.SESSION_EXTRACT_COLUMNS
    )
    # A distinct count would give 3 stations, and a per-session mean would give 27 minutes.
    assert collect_rows(read_report(lake, "headline")) == [(6.22, 5, 2, 2, 24.0)]
    assert [row[0] for row in collect_rows(read_report(lake, "daily_series"))] == [
        date(2019, 3, day) for day in (25, 25, 26)
    ]
    assert collect_rows(read_report(lake, "station_throughput")) == [
        ("7-1-10", 3, 6.2, 42.0),
        ("7-1-12", 1, 0.0, 10.0),
        ("7-1-11", 1, None, 0.0),
    ]
    assert [row[2] for row in collect_rows(read_report(lake, "recent_sessions"))] == [
        10.0,
        5.1,
        0.0,
        30.0,
        90.0,
    ]


def test_failed_stage_stops_pipeline_and_restart_skips_completed_stages(
    spark, lake, log_tree
):
    with crash_at(
        Warehouse, "replace", lambda _, namespace, table, df: table == silver.SESSIONS
    ):
        rebuild(lake, log_tree, run_id="nightly")
    mtimes_before = get_parquet_mtimes(lake.bronze_dir), get_parquet_mtimes(
        lake.silver_dir
    )
    with pytest.raises(MissingInputError):
        read_report(lake, "headline")

    assert rebuild(lake, log_tree, run_id="nightly") == STAGE_COUNTS
    assert (
        get_parquet_mtimes(lake.bronze_dir),
        get_parquet_mtimes(lake.silver_dir),
    ) == mtimes_before
    assert_same_rows(read_report(lake, "daily_energy"), sample_logs.EXPECTED_DAILY_MART)

    # A new Spark application starts with an empty catalog and needs only the layer upstream of its first stage.
    restarted_lake = replace(lake, prefix=f"{lake.prefix}_later")
    assert rebuild(restarted_lake, "no logs are read", first="gold", last="gold") == {
        "gold": STAGE_COUNTS["gold"]
    }


def test_rebuild_rejects_invalid_stage_range(lake, log_tree):
    with pytest.raises(ValueError, match="the stages are"):
        rebuild(lake, log_tree, first="gold", last="silver")


def test_load_silver_is_idempotent_and_preserves_schema(spark, lake, log_tree):
    with pytest.raises(MissingInputError, match=silver.READINGS):
        gold.load_silver(lake.warehouse, lake.silver_dir)
    rebuild(lake, log_tree, last="warehouse")
    loaded_tables = gold.load_silver(lake.warehouse, lake.silver_dir)
    assert count_table_rows(loaded_tables) == STAGE_COUNTS["warehouse"]
    assert all(
        df.dtypes == parquet.create_empty_table(spark, silver.SCHEMAS[name]).dtypes
        for name, df in loaded_tables.items()
    )


@pytest.mark.parametrize("target", gold.TARGETS)
@pytest.mark.parametrize("key", ["same", None])
def test_duplicate_or_null_key_fails_build(warehouse, sessions, target, key):
    mtimes_before = get_parquet_mtimes(f"{warehouse.root}/{GOLD}")
    invalid_key_expr = when(col("station_id") == "7-1-10", lit(key)).otherwise(
        col("session_uid")
    )
    warehouse.replace(
        RAW, silver.SESSIONS, sessions.withColumn("session_uid", invalid_key_expr)
    )
    with pytest.raises(DataQualityError, match="null or repeated"):
        gold.build_marts(warehouse, target)
    assert get_parquet_mtimes(f"{warehouse.root}/{GOLD}") == mtimes_before


def test_warehouses_with_same_prefix_read_their_own_tables(lake, tmp_path):
    first = lake.warehouse
    second = Warehouse(lake.spark, str(tmp_path / "second lake"), lake.prefix)
    first.replace(RAW, "numbers", lake.spark.range(1))
    second.replace(RAW, "numbers", lake.spark.range(2))
    assert [
        warehouse.read(RAW, "numbers").count() for warehouse in (first, second)
    ] == [1, 2]


def test_ci_build_does_not_modify_gold(warehouse, sessions):
    mtimes_before = get_parquet_mtimes(f"{warehouse.root}/{GOLD}")
    warehouse.replace(RAW, silver.SESSIONS, sessions.filter("site = 'campus'"))
    gold.build_marts(warehouse, "ci")

    assert (
        collect_rows(warehouse.read(CI, gold.DAILY_MART))
        == sample_logs.EXPECTED_DAILY_MART[:1]
    )
    assert get_parquet_mtimes(f"{warehouse.root}/{GOLD}") == mtimes_before
    with pytest.raises(ValueError, match="unknown target"):
        gold.build_marts(warehouse, "prod")


def test_ci_build_diff_reports_added_removed_and_restated_rows(warehouse, sessions):
    ci_sessions_df = sessions.filter("station_id != '7-1-11'").replace(
        "campus", "annex", "site"
    )
    warehouse.replace(CI, silver.SESSIONS, ci_sessions_df)
    gold.build_marts(warehouse, "ci", source=CI)

    day = date(2019, 3, 25)
    assert_same_rows(
        gold.compare_trial_build(warehouse),
        [
            ("annex", day, "added", None, 1, None, None),
            ("campus", day, "removed", 1, None, None, None),
            ("office", day, "restated", 3, 2, 6.21, 6.21),
        ],
    )
    assert warehouse.read(RAW, silver.SESSIONS).count() == 5


def test_failed_publish_keeps_previous_release_current(lake, warehouse, sessions):
    publishing.publish_reports(warehouse, lake.reports_dir)
    warehouse.replace(RAW, silver.SESSIONS, sessions.limit(0))
    gold.build_marts(warehouse)

    with crash_at(
        parquet, "replace_table", lambda df, path: path.endswith("recent_sessions")
    ):
        publishing.publish_reports(warehouse, lake.reports_dir)
    assert collect_rows(read_report(lake, "headline")) == [(6.22, 5, 2, 2, 24.0)]

    publishing.publish_reports(warehouse, lake.reports_dir)
    assert collect_rows(read_report(lake, "headline")) == [(None,) * 5]


def test_export_overwrites_snapshot_and_requires_complete_mart(
    lake, warehouse, tmp_path
):
    def export(source):
        return publishing.export_extract(
            source, publishing.SESSION_EXTRACT, str(tmp_path / "extract")
        )

    export(warehouse)
    assert export(warehouse).count() == 5
    other_warehouse = Warehouse(
        lake.spark, str(tmp_path / "other"), f"{lake.prefix}_other"
    )
    with pytest.raises(MissingInputError, match=gold.SESSION_MART):
        export(other_warehouse)
    other_warehouse.replace(
        GOLD,
        gold.SESSION_MART,
        warehouse.read(GOLD, gold.SESSION_MART).drop("energy_kwh"),
    )
    with pytest.raises(MissingInputError, match="lacks energy_kwh"):
        export(other_warehouse)

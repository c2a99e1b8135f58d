"""Test every registered query against its reference SQL on sample, edge-case and empty feeds."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from chargelake.queries.registry import discover_queries
from chargelake.queries.sql import build_statement
from tests.awkward_feeds import write_edge_case_feeds, write_empty_feeds
from tests.compare import assert_matches_sql

# Approximate queries have no exact expected result; test_profiles.py and test_models.py check their error bounds.
APPROXIMATE_QUERIES = {
    "approx_active_users",
    "approx_reading_profile",
    "approx_session_quantiles",
    "charging_curve_anomalies",
    "model_error_report",
    "session_behaviour_clusters",
    "session_energy_model",
    "site_demand_forecast",
    "site_demand_outlook",
    "suspect_chargers",
    "usage_type_report",
}

# Maps query names to SQL statement names where the two differ.
STATEMENTS = {
    "approx_heavy_stations": "heavy_stations",
    "cast_measures": "typed_measures",
    "check_not_null": "keyless_updates",
    "check_timestamps": "invalid_time_count",
    "check_unique": "repeated_document_keys",
    "counter_reset_audit": "counter_resets",
    "daily_extract": "daily_site_energy",
    "data_test_summary": "violation_counts",
    "drifted_file_recovery": "recovered_rows",
    "duplicate_reading_audit": "duplicate_readings",
    "export_extracts": "extract_sizes",
    "flexible_charging_savings": "flexible_charging_costs",
    "gold_build": "daily_site_energy",
    "gold_ci_build": "mart_totals_by_target",
    "grid_price_load": "latest_prices",
    "idle_session_flag": "idle_flags",
    "land_raw_columns": "raw_rows_time_last",
    "layer_views": "site_session_totals",
    "load_table_replace": "silver_sessions",
    "materialize_mart": "session_summary",
    "measure_cast_audit": "cast_losses",
    "merge_missed_updates": "missed_updates",
    "parquet_roundtrip": "silver_sessions",
    "parse_session_filename": "file_identities",
    "parse_timestamps": "reading_times",
    "partition_columns": "file_partitions",
    "relationship_tests": "orphan_keys",
    "report_build": "fleet_kpis",
    "sample_limit": "capped_row_count",
    "scan_partitioned": "bronze_rows",
    "scan_table": "silver_sessions",
    "session_duration": "session_durations",
    "session_fact_merge": "session_facts",
    "session_key": "session_keys",
    "session_key_tests": "key_violations",
    "session_metadata_ingest": "metadata_documents",
    "session_plausibility_test": "implausible_sessions",
    "session_rollup": "silver_sessions",
    "silver_build": "silver_sessions",
    "silver_date_backfill": "silver_date_totals",
    "silver_incremental_refresh": "refreshed_sessions",
    "site_row_count": "site_sizes",
    "solar_silver_build": "solar_readings",
    "star_schema_build": "star_table_sizes",
    "station_dimension_history": "station_history",
    "stream_message_landing": "hourly_message_volume",
    "stream_site_power_windows": "site_power_windows",
    "stream_station_status": "station_board",
    "stream_transaction_pairing": "paired_transactions",
    "timestamp_check": "timestamp_problems",
    "transaction_log_matching": "matched_transactions",
    "voltage_baseline_clipping": "voltage_baselines",
    "warehouse_load": "loaded_table_sizes",
    "write_partitioned": "partition_sizes",
}


def check(spark, name, data_dir):
    result_df = discover_queries()[name](spark.newSession(), data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    ), "the plan will not scale"
    if name in APPROXIMATE_QUERIES:
        assert not any(
            value != value for row in result_df.collect() for value in row
        ), "an estimate is NaN"
    else:
        assert_matches_sql(
            result_df, build_statement(STATEMENTS.get(name, name)), data_dir
        )


@pytest.fixture(scope="module")
def checks(request, spark, data_root, tmp_path_factory):
    """Run the selected checks concurrently, since a single query on small data leaves most cores idle."""
    data_dirs = {
        "sample": str(data_root / "sf0.01"),
        "awkward": write_edge_case_feeds(
            data_root / "sf0.001", tmp_path_factory.mktemp("awkward")
        ),
        "empty": write_empty_feeds(tmp_path_factory.mktemp("empty")),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["name"], case["feeds"]): pool.submit(
                check, spark, case["name"], data_dirs[case["feeds"]]
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("feeds", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", discover_queries())
def test_query(checks, name, feeds):
    checks[name, feeds].result()

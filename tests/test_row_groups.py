"""Tests that the number of readings per task stays small regardless of file layout."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from chargelake.plans import bronze, silver
from chargelake.queries import inputs
from chargelake.queries.registry import discover_queries
from chargelake.sources import filesystem, parquet
from chargelake.sources.upsert import UpsertTable
from tests.builders import at, make_reading, write_feed
from tests.compare import assert_same_rows
from tests.failures import crash_at
from tests.test_task_sizes import get_max_shuffle_partitions, count_tasks_by_stage

_N_ROWS = 1320
_N_SLICES = 11


@pytest.fixture(scope="module")
def one_row_group(tmp_path_factory):
    """Write synthetic feeds of one row group each, with duplicate timestamps, counter resets and reloads."""
    data_dir = tmp_path_factory.mktemp("one_row_group")
    rng = np.random.default_rng(3)
    meter_rows = [
        make_reading(
            str(day % 6),
            at(days=day),
            at(days=day, hours=n // 30, minutes=n // 2),
            power_kw=kw,
            energy_delivered_kwh=n % 9,
            charging_state="CHARGING" if n > 9 else "IDLE",
        )
        for day in range(_N_ROWS // 40)
        for n, kw in enumerate(rng.uniform(1, 7, 40))
    ]
    solar_rows = [
        {
            "system_id": n // 440,
            "measured_at": at(hours=n % 440 // 2),
            "ac_power_kw": kw,
            "loaded_at": at(days=n % 2),
        }
        for n, kw in enumerate(rng.uniform(1, 5, _N_ROWS))
    ]
    system_rows = [
        {"system_id": system_id, "site": "depot", "dc_capacity_kw": "5"}
        for system_id in range(3)
    ]
    for feed, rows in (
        ("meter_readings", meter_rows),
        ("pv_readings", solar_rows),
        ("pv_systems", system_rows),
    ):
        write_feed(data_dir / f"{feed}.parquet", feed, rows)
    return str(data_dir)


def limit_tasks(monkeypatch, n_rows=_N_ROWS // _N_SLICES, run=3):
    monkeypatch.setattr(parquet, "_ROWS_PER_TASK", n_rows, raising=False)
    monkeypatch.setattr(parquet, "_ROWS_PER_RUN", run, raising=False)


def count_rows_per_partition(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize(
    "name",
    [
        "suspect_chargers",
        "charging_curve_anomalies",
        "duplicate_reading_audit",
        "charging_state_spells",
        "solar_capacity_factor",
        "solar_silver_build",
        "solar_peer_factors",
        "counter_reset_audit",
        "hourly_ev_demand",
        "session_charging_time",
        "power_resample",
        "reading_gaps",
    ],
)
def test_large_row_group_is_split_across_tasks_without_changing_result(
    spark, one_row_group, monkeypatch, name
):
    isolated_spark = spark.newSession()
    unsliced_df = discover_queries()[name](isolated_spark, one_row_group)
    limit_tasks(monkeypatch)
    assert _N_SLICES in count_tasks_by_stage(isolated_spark, name, one_row_group)
    assert_same_rows(
        discover_queries()[name](isolated_spark, one_row_group), unsliced_df
    )


def test_slices_have_equal_row_counts(spark, one_row_group, monkeypatch):
    limit_tasks(monkeypatch)
    assert (
        count_rows_per_partition(
            inputs.load_sliced_readings(spark.newSession(), one_row_group)
        )
        == [_N_ROWS // _N_SLICES] * _N_SLICES
    )


def test_small_row_groups_are_not_sliced(spark, one_row_group):
    bronze_df = inputs.load_bronze(spark, one_row_group)
    assert parquet.in_slices(bronze_df) is bronze_df


def test_slicing_preserves_all_rows_with_too_few_slices(
    spark, one_row_group, monkeypatch
):
    limit_tasks(monkeypatch, n_rows=1)
    bronze_df = inputs.load_bronze(spark, one_row_group)
    assert_same_rows(parquet.in_slices(bronze_df), bronze_df)


@pytest.mark.parametrize("layer", ["bronze", "silver"])
def test_partitioned_lake_tables_are_sliced(
    spark, log_tree, lake, tmp_path, monkeypatch, layer
):
    bronze.ingest_logs(spark, log_tree, lake.bronze_dir)
    if layer == "silver":
        silver.build_silver(spark, lake.bronze_dir, lake.silver_dir)
    limit_tasks(monkeypatch, n_rows=1, run=1)
    isolated_spark = spark.newSession()
    lake_root = str(tmp_path / "lake")
    unsliced_df = inputs.readings(isolated_spark, lake_root)
    sliced_df = inputs.load_sliced_readings(isolated_spark, lake_root)
    assert max(count_rows_per_partition(sliced_df)) < max(
        count_rows_per_partition(unsliced_df)
    )
    assert_same_rows(sliced_df, unsliced_df)


def test_sliced_read_returns_all_rows_after_interrupted_write(
    spark, tmp_path, monkeypatch
):
    isolated_spark = spark.newSession()
    df = isolated_spark.range(24).withColumn("part", (col("id") % 2).cast("int"))
    upsert_table = UpsertTable(
        isolated_spark, str(tmp_path / "rows"), df.schema, "part"
    )
    upsert_table.merge(df.filter("part = 0"), lambda combined_df: combined_df)
    with crash_at(filesystem, "move_all"):
        upsert_table.merge(df.filter("part = 1"), lambda combined_df: combined_df)
    limit_tasks(monkeypatch, n_rows=6)
    sliced_df = upsert_table.read(sliced=True)
    assert count_rows_per_partition(sliced_df) == [6] * 4
    assert_same_rows(sliced_df, df)


def test_shuffle_partitions_scale_with_row_count_of_highly_compressed_table(
    spark, tmp_path
):
    # Over a million synthetic readings, regular enough to compress to less than a byte each.
    row_ids = np.arange(1_200_000)
    timestamp_type = pa.timestamp("us", "UTC")
    telemetry = {
        "system_id": row_ids // 600_000,
        "measured_at": pa.array(row_ids % 600_000 * 1_000_000, timestamp_type),
        "ac_power_kw": 1.0 + 2 * (row_ids // 600_000),
        "loaded_at": pa.array(np.zeros_like(row_ids), timestamp_type),
    }
    pq.write_table(
        pa.table(telemetry),
        tmp_path / "pv_readings.parquet",
        use_dictionary=["system_id", "ac_power_kw", "loaded_at"],
        column_encoding={"measured_at": "DELTA_BINARY_PACKED"},
    )
    system_rows = [
        {"system_id": system_id, "site": "depot", "dc_capacity_kw": "5"}
        for system_id in range(2)
    ]
    write_feed(tmp_path / "pv_systems.parquet", "pv_systems", system_rows)
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.shuffle.partitions", "1")
    factors_df = discover_queries()["solar_peer_factors"](isolated_spark, str(tmp_path))
    assert_same_rows(factors_df, [(0, "depot", 7, 0.5), (1, "depot", 7, 1.5)])
    assert get_max_shuffle_partitions(isolated_spark) == 3

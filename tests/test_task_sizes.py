"""Tests that task count grows with input size while task size stays bounded, regardless of core count."""

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, xxhash64

from chargelake import session
from chargelake.queries.registry import discover_queries
from tests.awkward_feeds import write_empty_feeds
from tests.builders import START, at, make_reading, write_feed

_PARTITION_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_PARTITION_BYTES = 200
_N_FILES = 6


@pytest.fixture(scope="module")
def three_million_values(tmp_path_factory):
    path = str(tmp_path_factory.mktemp("values") / "values.parquet")
    pq.write_table(
        pa.table({"value": np.random.default_rng(1).random(3_000_000)}),
        path,
        row_group_size=100_000,
    )
    return path


@pytest.fixture
def one_core(spark):
    for conf_key in _PARTITION_SIZE_CONFS:
        spark.conf.unset(conf_key)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield spark
    for conf_key in (*_PARTITION_SIZE_CONFS, "spark.sql.files.minPartitionNum"):
        spark.conf.unset(conf_key)


def get_max_partition_rows(spark, path):
    return (
        spark.read.parquet(path)
        .groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_respects_configured_max_partition_bytes(
    one_core, three_million_values, tmp_path
):
    one_core.conf.set(_PARTITION_SIZE_CONFS[0], "64m")
    discover_queries()["power_resample"](
        one_core, str(write_empty_feeds(tmp_path / "feeds"))
    )
    assert get_max_partition_rows(one_core, three_million_values) == 3_000_000


@pytest.mark.parametrize(
    "name",
    [
        "power_resample",
        "site_peak_demand",
        "charging_curve_anomalies",
        "suspect_chargers",
        "duplicate_reading_audit",
        "solar_hourly_production",
        "headline_energy_totals",
        "solar_capacity_factor",
        "solar_peer_factors",
        "counter_reset_audit",
        "session_charging_time",
    ],
)
def test_scan_partition_size_is_bounded(one_core, three_million_values, tmp_path, name):
    discover_queries()[name](one_core, str(write_empty_feeds(tmp_path / "feeds")))
    assert get_max_partition_rows(one_core, three_million_values) <= 1_100_000


@pytest.fixture
def one_partition(spark, monkeypatch):
    """Yield a session with one shuffle partition that treats a file of a few kilobytes as a large table."""
    monkeypatch.setattr(
        session, "_FILE_BYTES_PER_PARTITION", _PARTITION_BYTES, raising=False
    )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield spark
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    spark.conf.unset(_INITIAL_PARTITIONS_CONF)


def get_max_shuffle_partitions(spark):
    """Return the maximum number of partitions Spark can use for a shuffle of any size."""
    with session.using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionNum": "1000"}
    ):
        shuffled_df = (
            spark.range(500_000).select(xxhash64("id").alias("key")).repartition("key")
        )
        return shuffled_df.groupBy(spark_partition_id()).agg(F.max("key")).count()


def test_smaller_table_does_not_reduce_shuffle_partitions(one_partition):
    for n_partitions, expected in ((3, 3), (7, 7), (2, 7)):
        session.use_small_tasks(one_partition, n_partitions * _PARTITION_BYTES)
        assert get_max_shuffle_partitions(one_partition) == expected


def test_respects_configured_initial_partition_count(one_partition):
    one_partition.conf.set(_INITIAL_PARTITIONS_CONF, "2")
    session.use_small_tasks(one_partition, 9 * _PARTITION_BYTES)
    assert get_max_shuffle_partitions(one_partition) == 2


@pytest.mark.parametrize(
    ("name", "feed"),
    [
        ("site_peak_demand", "meter_readings"),
        ("charging_curve_anomalies", "meter_readings"),
        ("suspect_chargers", "meter_readings"),
        ("duplicate_reading_audit", "meter_readings"),
        ("solar_hourly_production", "pv_readings"),
        ("solar_silver_build", "pv_readings"),
        ("headline_energy_totals", "meter_readings"),
        ("solar_capacity_factor", "pv_readings"),
        ("solar_peer_factors", "pv_readings"),
        ("counter_reset_audit", "meter_readings"),
        ("session_charging_time", "meter_readings"),
    ],
)
def test_shuffle_partitions_scale_with_table_size(one_partition, tmp_path, name, feed):
    discover_queries()[name](one_partition, str(write_empty_feeds(tmp_path / "feeds")))
    n_bytes = (tmp_path / "feeds" / f"{feed}.parquet").stat().st_size
    assert (
        get_max_shuffle_partitions(one_partition) == -(-n_bytes // _PARTITION_BYTES) > 1
    )


@pytest.fixture(scope="module")
def many_files(tmp_path_factory):
    """Write feeds with one file per station or solar system and return their directory."""
    data_dir = tmp_path_factory.mktemp("many_files")
    rng = np.random.default_rng(2)
    for file_index in range(_N_FILES):
        meter_rows = [
            make_reading(
                str(file_index),
                at(days=day),
                at(days=day, minutes=n // 2),
                power_kw=kw,
                energy_delivered_kwh=n % 9,
            )
            for day in range(5)
            for n, kw in enumerate(rng.uniform(1, 7, 40))
        ]
        pv_rows = [
            {
                "system_id": file_index,
                "measured_at": at(hours=n),
                "ac_power_kw": 1.0 + file_index,
                "loaded_at": START,
            }
            for n in range(40)
        ]
        system_rows = [
            {"system_id": file_index, "site": "depot", "dc_capacity_kw": "5"}
        ]
        for feed, rows in (
            ("meter_readings", meter_rows),
            ("pv_readings", pv_rows),
            ("pv_systems", system_rows),
        ):
            write_feed(
                data_dir / f"{feed}.parquet" / f"{file_index}.parquet", feed, rows
            )
    return str(data_dir)


@pytest.fixture
def large_tasks(spark, monkeypatch):
    """Return a session configured with large partitions that treats a file of a few kilobytes as a large table."""
    for attr_name in ("_FILE_BYTES_PER_PARTITION", "_FILE_BYTES_PER_SCAN_TASK"):
        monkeypatch.setattr(session, attr_name, 1000, raising=False)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    configured_spark = spark.newSession()
    configured_spark.conf.set(_PARTITION_SIZE_CONFS[0], "128m")
    configured_spark.conf.set(_PARTITION_SIZE_CONFS[1], "64m")
    configured_spark.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    configured_spark.conf.set(
        "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"
    )
    return configured_spark


def count_tasks_by_stage(spark, query_name, data_dir):
    """Run a query and return the task count of each stage, in the order the stages started."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert discover_queries()[query_name](spark, data_dir).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = sorted(
        max(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(job_group)
    )
    return [tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids]


@pytest.mark.parametrize(
    "name",
    [
        "charging_curve_anomalies",
        "suspect_chargers",
        "duplicate_reading_audit",
        "counter_reset_audit",
        "session_charging_time",
    ],
)
def test_large_max_partition_bytes_does_not_collapse_scan_to_one_task(
    large_tasks, many_files, name
):
    assert count_tasks_by_stage(large_tasks, name, many_files)[0] == _N_FILES
    assert large_tasks.conf.get(_PARTITION_SIZE_CONFS[0]) == "128m"


def test_respects_configured_min_scan_partitions(large_tasks, many_files):
    large_tasks.conf.set("spark.sql.files.minPartitionNum", "1")
    assert (
        count_tasks_by_stage(large_tasks, "duplicate_reading_audit", many_files)[0] == 1
    )


@pytest.mark.parametrize("name", ["solar_capacity_factor", "solar_peer_factors"])
def test_large_advisory_size_does_not_coalesce_shuffle_to_one_task(
    large_tasks, many_files, name
):
    large_tasks.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    assert max(count_tasks_by_stage(large_tasks, name, many_files)) > _N_FILES
    assert large_tasks.conf.get(_PARTITION_SIZE_CONFS[1]) == "64m"

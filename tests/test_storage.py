"""Tests for crash-safe upserts and scratch storage that tolerates executor loss."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StructType

from chargelake.errors import MissingInputError
from chargelake.plans import snapshots
from chargelake.schemas import PV_READINGS
from chargelake.sources import filesystem, layered, parquet, scratch
from chargelake.sources.upsert import UpsertTable
from tests.builders import at, get_parquet_mtimes, table, write_feed
from tests.compare import assert_same_rows, collect_rows
from tests.failures import InjectedFailure, crash_at

SCHEMA = "part int, total bigint"


@pytest.fixture
def totals(spark, tmp_path):
    """Return a table that sums on merge, so applying a batch twice is detectable."""
    upsert_table = UpsertTable(
        spark, str(tmp_path / "totals"), StructType.fromDDL(SCHEMA), "part"
    )
    add(upsert_table, [(1, 10), (2, 20)], batch_id=0)
    return upsert_table


def add_up(rows):
    return rows.groupBy("part").agg(F.sum("total").alias("total"))


def add(upsert_table, rows, batch_id):
    return upsert_table.merge(table(upsert_table.spark, SCHEMA, rows), add_up, batch_id)


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(totals):
    untouched_mtimes = {
        item
        for item in get_parquet_mtimes(totals.path).items()
        if item[0].startswith("part=1/")
    }
    for _ in range(2):
        assert sorted(add(totals, [(2, 1), (3, 3)], batch_id=1)) == ["2", "3"]

    assert untouched_mtimes <= get_parquet_mtimes(totals.path).items()
    assert_same_rows(
        totals.spark.read.parquet(totals.path).select("part", "total"),
        [(1, 10), (2, 21), (3, 3)],
    )


@pytest.mark.parametrize(
    ("owner", "step", "when", "is_visible"),
    [
        (
            filesystem,
            "rename",
            lambda spark, source, target: target.endswith("/pending"),
            False,
        ),
        (filesystem, "move_all", lambda *_: True, True),
        (
            filesystem,
            "rename",
            lambda spark, source, target: "/applied/" in target,
            True,
        ),
    ],
    ids=["while staging", "before the swap", "after the swap"],
)
def test_merge_is_atomic_on_crash_and_completes_on_retry(
    totals, owner, step, when, is_visible
):
    before = [(1, 10), (2, 20)]
    after = [(1, 10), (2, 21), (3, 3)]
    with crash_at(owner, step, when):
        add(totals, [(2, 1), (3, 3)], batch_id=1)
    assert_same_rows(totals.read(), after if is_visible else before)

    add(totals, [(2, 1), (3, 3)], batch_id=1)
    assert_same_rows(totals.read(), after)


@pytest.mark.parametrize("n_moves", [1, 2, 3])
def test_interrupted_partition_swap_reads_consistently_and_is_recoverable(
    totals, monkeypatch, n_moves
):
    original_move_all = filesystem.move_all
    expected = [(2, 5), (3, 6)]

    def fail_after_partial_move(spark, directory, moves):
        original_move_all(spark, directory, moves[:n_moves])
        raise InjectedFailure

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(filesystem, "move_all", fail_after_partial_move)
        totals.rewrite(["1", "2", "3"], lambda _: table(totals.spark, SCHEMA, expected))
    assert_same_rows(totals.read(), expected)
    totals.settle()
    assert_same_rows(
        totals.spark.read.parquet(totals.path).select("part", "total"), expected
    )


def test_layers_are_idempotent_and_compacted_into_new_generations(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layered, "LAYERS_PER_GENERATION", 2)
    layered_table = layered.LayeredTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), add_up
    )
    (tmp_path / "00000001" / "0000000002-unfinished").mkdir(parents=True)
    for batch_id in (0, 0, 1, 2, 2, 3):
        layered_table.add(table(spark, SCHEMA, [(9, 1), (batch_id, 5)]), batch_id)

    assert_same_rows(layered_table.read(), [(9, 4), (0, 5), (1, 5), (2, 5), (3, 5)])
    assert all("/00000001/" in path for path in layered_table.read().inputFiles())


def test_workspace_deletes_its_tables_on_exit(spark):
    with scratch.workspace(spark, "steps") as materialize:
        files = [
            Path(path.removeprefix("file:"))
            for path in materialize(spark.range(3)).inputFiles()
        ]
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)


def test_rewrite_can_empty_a_partition(totals):
    totals.rewrite(["1", "2"], lambda existing_df: existing_df.filter("part = 2"))
    assert collect_rows(totals.read()) == [(2, 20)]


@pytest.mark.usefixtures("many_tasks")
def test_salted_rebalance_splits_only_the_skewed_partition(spark):
    skewed_df = spark.range(9000).withColumn(
        "part", F.when(col("id") >= 3000, col("id") % 40)
    )
    rebalanced_df = parquet.rebalance_with_salt(skewed_df, ["part"], salt=col("id"))

    assert_same_rows(rebalanced_df, skewed_df)
    task_counts = Counter(
        part
        for part, _ in set(
            collect_rows(rebalanced_df.select("part", spark_partition_id()))
        )
    )
    assert task_counts == {None: 8, **dict.fromkeys(range(40), 1)}


def test_listing_preserves_special_characters_and_skips_hidden_entries(spark, tmp_path):
    names = ["day=1", "day=a%2Fb", "row 2", "two\nlines"]
    for name in [*names, "_SUCCESS", ".staging"]:
        (tmp_path / name).mkdir()
    assert filesystem.list_children(spark, str(tmp_path)) == names
    assert parquet.list_partition_values(spark, str(tmp_path), "day") == ["1", "a%2Fb"]
    assert filesystem.list_children(spark, str(tmp_path / "day=1")) == []


def test_scratch_tables_are_written_to_checkpoint_dir(spark, tmp_path):
    # Stub a cluster session, since the setting cannot be changed on a running session.
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///work"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_cluster_session({}))

    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert_same_rows(materialized_df, [(0,), (1,), (2,)])
    assert all(
        scratch.get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_builds_solar_system_dimension_from_csv(spark, tmp_path):
    csv_path = tmp_path / "systems.csv"
    csv_path.write_text(
        "system_id,system_name,site,dc_capacity_kw,tilt_deg,installed_on,remarks\n"
        '1," Roof, ""east"" ", DEPOT ,12.5,flat,2023-02-28,"two\nlines"\n'
        "2,,,-3,20,2023-02,\n"
    )
    telemetry_df = table(
        spark, PV_READINGS, [{"system_id": 1, "measured_at": at(), "loaded_at": at()}]
    )
    assert_same_rows(
        snapshots.build_system_dimension(
            spark, str(csv_path), telemetry_df, str(tmp_path / "systems")
        ),
        [
            (1, 'Roof, "east"', "depot", 12.5, None, at(days=-367).date(), at(), at()),
            (2, None, None, None, 20.0, None, None, None),
        ],
    )


def test_solar_reload_overwrites_values_even_with_nulls(spark, tmp_path):
    def make_pv_row(measured_day, loaded_day, power, irradiance):
        timestamps = {
            "measured_at": at(days=measured_day),
            "loaded_at": at(days=loaded_day),
        }
        return {
            "system_id": 1,
            "ac_power_kw": power,
            "irradiance_w_m2": irradiance,
            **timestamps,
        }

    rows = [
        make_pv_row(0, 5, 9.0, 900.0),
        make_pv_row(0, 6, 1.0, -9999.0),
        make_pv_row(0, 6, 2.0, None),
        make_pv_row(1, 5, -0.1, 0.0),
    ]
    write_feed(tmp_path / "telemetry.parquet", "pv_readings", rows)
    for _ in range(2):
        result = snapshots.build_solar_silver(
            spark, str(tmp_path / "telemetry.parquet"), str(tmp_path / "solar")
        )

    assert (result.rows_read, result.rows_stored) == (4, 2)
    assert_same_rows(
        result.readings.select("ac_power_kw", "irradiance_w_m2"),
        [(2.0, None), (-0.1, 0.0)],
    )
    assert {
        Path(path).parent.name for path in get_parquet_mtimes(tmp_path / "solar")
    } == {
        "measured_dt=2024-03-01",
        "measured_dt=2024-03-02",
    }

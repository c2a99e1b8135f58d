"""Tests for jobs that update stored data: late deliveries, schema drift, compaction and solar ingestion."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chargelake.errors import DataQualityError, MissingInputError
from chargelake.plans import bronze, compaction, delivery, gold, publishing, silver
from chargelake.plans.rebuild import rebuild
from chargelake.schemas import LOG_HEADER, PV_READINGS
from chargelake.sources import filesystem
from chargelake.sources.swap import PartitionSwap
from chargelake.sources.warehouse import GOLD, RAW
from chargelake.streaming.solar_lake import SolarLakeIngest
from tests.builders import at, make_bronze_df, get_parquet_mtimes, make_reading, table
from tests.compare import assert_same_rows, collect_rows
from tests.failures import crash_at
from tests.sample_logs import make_log, write_tree

FIRST, SECOND, THIRD = (date(2024, 3, day) for day in (1, 2, 3))
SPECIAL_CHARS_SITE = "é #1=[a]%"


def make_log_path(station, site="depot"):
    return f"{site}/{station}-2024-03-01T00-00-00-000000.csv.gz"


def make_log_line(kwh):
    return f"2024-03-01T01:00:00Z,,,,,{kwh},"


def collect_all_layers(lake):
    tables = [
        bronze.read_bronze(lake.spark, lake.bronze_dir),
        lake.warehouse.read(GOLD, gold.DAILY_MART),
    ]
    tables += [
        silver.read_silver(lake.spark, lake.silver_dir, name) for name in silver.SCHEMAS
    ]
    tables += [
        lake.warehouse.read(RAW, name).select(*silver.SCHEMAS[name].names)
        for name in gold.RAW_TABLES
    ]
    return [sorted(collect_rows(df), key=repr) for df in tables]


def test_delivery_updates_all_layers_and_matches_rebuild(spark, lake, tmp_path):
    existing_rows = [
        make_reading("resent", at(), at(), energy_delivered_kwh=1),
        make_reading(
            "resent", at(), at(hours=25), energy_delivered_kwh=2, session_dt=SECOND
        ),
        make_reading("resent", at(), "no time", session_dt=SECOND),
        make_reading("good", at(), at(), energy_delivered_kwh=4),
        make_reading("neighbour", at(), at(), energy_delivered_kwh=8),
        make_reading("elsewhere", at(days=2), at(days=2), energy_delivered_kwh=16),
    ]
    bronze.write_bronze(make_bronze_df(spark, existing_rows), lake.bronze_dir)
    rebuild(lake, "", first="silver")
    unaffected_mtimes = {
        item
        for item in get_parquet_mtimes(lake.root).items()
        if "2024-03-03" in item[0]
    }
    # Synthetic logs: a valid resend, a resend without a valid timestamp, a new session and a truncated file.
    logs = {
        "resent": make_log(make_log_line(32), make_log_line(32)),
        "good": make_log(",,,,,99,"),
        "new": make_log(make_log_line(64)),
        "torn": make_log("x,1"),
    }
    delivery_dir = write_tree(
        tmp_path / "late",
        {make_log_path(station): text for station, text in logs.items()},
    )

    with crash_at(filesystem, "move_all"):
        delivery.publish_delivery(lake, delivery_dir)
    with pytest.raises(MissingInputError, match="half-way"):
        bronze.read_bronze(spark, lake.bronze_dir)
    with crash_at(gold, "build_marts"):
        delivery.publish_delivery(lake, delivery_dir)
    assert spark.table(silver.SESSIONS).count() == 5
    assert (
        publishing.read_published(
            spark, lake.reports_dir, publishing.SESSION_EXTRACT
        ).count()
        == 4
    )

    write_tree(
        Path(delivery_dir),
        {make_log_path("far", SPECIAL_CHARS_SITE): make_log(make_log_line(128))},
    )
    counts = delivery.publish_delivery(lake, delivery_dir)
    assert counts["bronze"] == {
        "accepted_rows": 4,
        "rows_set_aside": 1,
        "refused_files": 1,
    }
    assert unaffected_mtimes <= get_parquet_mtimes(lake.root).items()
    assert_same_rows(
        delivery.compute_layer_totals(lake),
        [
            ("depot", FIRST, 5, 5, 4, 4, 108.0),
            ("depot", THIRD, 1, 1, 1, 1, 16.0),
            (SPECIAL_CHARS_SITE, FIRST, 1, 1, 1, 1, 128.0),
        ],
    )
    layers_before_rebuild = collect_all_layers(lake)
    rebuild(lake, "", first="silver", last="gold")
    assert collect_all_layers(lake) == layers_before_rebuild


def test_logs_with_schema_drift_reach_marts_only_if_allowed(spark, lake, tmp_path):
    logs = {
        "standard": make_log(make_log_line(1)),
        "added": make_log(
            make_log_line(2) + ",L1;x=y,",
            make_log_line(2) + ",,21",
            header=LOG_HEADER + ",Phase,Temperature",
        ),
        "reordered": make_log(
            "2024-03-01T01:00:00Z,7,4", header=",Power (kW),Energy Delivered (kWh)"
        ),
        "missing": make_log("2024-03-01T01:00:00Z,7", header=",Power (kW)"),
        "timeless": make_log("7", header="Power (kW)"),
    }
    log_dir = write_tree(
        tmp_path / "logs",
        {make_log_path(station): text for station, text in logs.items()},
    )
    assert bronze.ingest_logs(spark, log_dir, lake.bronze_dir).stored_rows == {
        "depot": 1
    }
    rejected_df = bronze.ingest_logs(
        spark, log_dir, lake.bronze_dir, allow_drift=True
    ).refused
    assert collect_rows(rejected_df.select("session_id", "file_status")) == [
        ("timeless", "bad_header")
    ]

    rebuild(lake, log_dir, last="gold", allow_drift=True)
    daily_df = lake.warehouse.read(GOLD, gold.DAILY_MART)
    assert collect_rows(
        daily_df.select("sessions", "charging_sessions", "total_energy_kwh")
    ) == [(4, 3, 7.0)]

    bronze.merge_logs(
        spark,
        write_tree(
            tmp_path / "late", {make_log_path("standard"): make_log(make_log_line(3))}
        ),
        lake.bronze_dir,
    )
    assert collect_rows(bronze.count_schema_drift(spark, lake.bronze_dir)) == [
        ("depot", FIRST, 4, 2)
    ]
    extra_fields = [
        row.extra_fields for row in spark.read.parquet(lake.bronze_dir).collect()
    ]
    assert {"Phase": "L1;x=y", "Temperature": ""} in extra_fields


@pytest.fixture
def scattered(spark, lake):
    """Write bronze data with three partitions fragmented into four files each, and return all written rows."""
    batch = [
        make_reading("1", at(), " padded ", site=site)
        for site in ("007", "", SPECIAL_CHARS_SITE)
    ] * 20
    single_file_rows = [make_reading("2", at(days=1), None, site="007")]
    for rows in (batch, batch, batch, batch + single_file_rows):
        make_bronze_df(spark, rows).coalesce(1).write.parquet(
            lake.bronze_dir, "append", bronze.PARTITION_COLUMNS
        )
    return make_bronze_df(spark, batch * 4 + single_file_rows)


def test_compaction_preserves_rows_and_recovers_from_crash(
    spark, lake, scattered, monkeypatch
):
    monkeypatch.setattr(compaction, "PARTITIONS_PER_STEP", 2)
    unaffected_mtimes = {
        item
        for item in get_parquet_mtimes(lake.bronze_dir).items()
        if "2024-03-02" in item[0]
    }
    target_file_bytes = 3 * max(
        Path(lake.bronze_dir, name).stat().st_size
        for name in get_parquet_mtimes(lake.bronze_dir)
    )
    report_df = compaction.compact_bronze(spark, lake.bronze_dir, target_file_bytes)
    file_counts = collect_rows(report_df.select("files_before", "files_after"))
    assert sorted(before for before, _ in file_counts) == [1, 4, 4, 4] and all(
        after <= 2 for _, after in file_counts
    )

    scattered.filter("site = ''").write.parquet(
        lake.bronze_dir, "append", bronze.PARTITION_COLUMNS
    )
    with crash_at(filesystem, "move_all"):
        compaction.compact_bronze(spark, lake.bronze_dir)
    compaction.compact_bronze(spark, lake.bronze_dir)
    assert (
        len(get_parquet_mtimes(lake.bronze_dir)) == 4
        and unaffected_mtimes <= get_parquet_mtimes(lake.bronze_dir).items()
    )
    assert_same_rows(
        bronze.read_bronze(spark, lake.bronze_dir),
        scattered.union(scattered.filter("site = ''")),
    )


def test_compaction_keeps_original_files_on_row_count_mismatch(
    spark, lake, scattered, monkeypatch
):
    original_stage = PartitionSwap.stage
    mtimes_before = get_parquet_mtimes(lake.bronze_dir)
    monkeypatch.setattr(
        PartitionSwap, "stage", lambda swap, df: original_stage(swap, df.distinct())
    )
    with pytest.raises(DataQualityError, match="3 compacted partitions"):
        compaction.compact_bronze(spark, lake.bronze_dir)
    assert get_parquet_mtimes(lake.bronze_dir) == mtimes_before


def test_solar_ingest_upserts_readings_exactly_once(spark, tmp_path):
    lake_dir = tmp_path / "lake"
    job = SolarLakeIngest(spark, str(tmp_path / "store"))

    def write_delivery(load_day, day, *samples):
        rows = [
            (7, at(days=day, minutes=minute), kw, None, None, at(days=load_day))
            for minute, kw in samples
        ]
        partition_dir = lake_dir / f"system_id=7/year=2024/month=3/day={day + 1}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table(spark, PV_READINGS, rows).drop("system_id").toArrow(),
            partition_dir / f"{load_day}.parquet",
        )

    write_delivery(5, 0, (0, 4.0), (0, 4.0), (15, 8.0), (30, -9999.0))
    write_delivery(5, 1, (0, None))
    job.ingest(str(lake_dir))
    unaffected_mtimes = {
        item
        for item in get_parquet_mtimes(job.output_dir).items()
        if "2024-03-02" in item[0]
    }

    write_delivery(35, 0, (0, 4.0), (15, -9999.0), (30, None), (45, 16.0))
    with crash_at(
        filesystem,
        "move_all",
        lambda spark, path, moves: path.endswith("hourly_production"),
    ):
        job.ingest(str(lake_dir))
    expected = [
        (FIRST, FIRST, 4, 3, 0, 3.0),
        (FIRST, SECOND, 1, 1, 0, 0.0),
        (date(2024, 4, 1), FIRST, 4, 1, 1, 5.0),
    ]
    assert_same_rows(job.ingest(str(lake_dir)), expected)
    assert collect_rows(job.hours.read()) == [(7, at(), 2, 5.0, 16.0, FIRST)]

    mtimes_before = get_parquet_mtimes(job.output_dir)
    job.ingest(str(lake_dir))
    assert (
        get_parquet_mtimes(job.output_dir) == mtimes_before
        and unaffected_mtimes <= mtimes_before.items()
    )

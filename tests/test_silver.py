"""Tests for silver full builds, date-range backfills and incremental refreshes."""

import os
from datetime import date
from pathlib import Path

import pytest

from chargelake.errors import DataQualityError, MissingInputError
from chargelake.operators.readings import rejected_readings, typed_readings
from chargelake.operators.sessions import (
    sessions_of_bronze,
    aggregate_sessions_from_readings,
)
from chargelake.plans import bronze, silver
from chargelake.sources import filesystem, parquet
from tests.builders import at, make_bronze_df, get_parquet_mtimes, make_reading
from tests.compare import assert_same_rows, collect_rows
from tests.failures import crash_at

FEBRUARY = at(days=-1)
MARCH = at(days=4)
APRIL = at(days=40)

VALID_ROWS = [
    make_reading(
        "1", FEBRUARY, at(days=-1, hours=1), energy_delivered_kwh=1, power_kw=2
    ),
    # The same session, stored in a date partition in the next month.
    make_reading(
        "1",
        FEBRUARY,
        at(hours=1),
        energy_delivered_kwh=5,
        power_kw="n/a",
        session_dt=date(2024, 3, 1),
    ),
    make_reading("2", MARCH, MARCH, energy_delivered_kwh=3),
    make_reading("2", MARCH, MARCH, energy_delivered_kwh=3),
    make_reading("3", MARCH, MARCH, site="", energy_delivered_kwh=4),
    make_reading("4", APRIL, APRIL),
]
INVALID_ROWS = {
    "bad_start": make_reading(
        "2", MARCH, None, session_start_ts="2024-03-05T25:00:00.0"
    ),
    "missing_time": make_reading("2", MARCH, ""),
    "no_offset": make_reading("2", MARCH, "2024-03-05T00:00:00"),
    "bad_time": make_reading("5", APRIL, "yesterday"),
}
ALL_ROWS = [*VALID_ROWS, *INVALID_ROWS.values()]


@pytest.fixture
def landed(spark, lake):
    bronze.write_bronze(make_bronze_df(spark, ALL_ROWS), lake.bronze_dir)
    return lake


def run_build(lake, **options):
    return silver.build_silver(lake.spark, lake.bronze_dir, lake.silver_dir, **options)


def run_backfill(lake, start_date=date.min, end_date=date.max, **options):
    return silver.backfill_silver(
        lake.spark, lake.bronze_dir, lake.silver_dir, start_date, end_date, **options
    )


def read_silver_table(lake, table):
    return silver.read_silver(lake.spark, lake.silver_dir, table)


def assert_silver_matches(lake, rows):
    bronze_df = make_bronze_df(lake.spark, rows)
    assert_same_rows(
        read_silver_table(lake, silver.READINGS), typed_readings(bronze_df)
    )
    assert_same_rows(
        read_silver_table(lake, silver.SESSIONS), sessions_of_bronze(bronze_df)
    )


def corrupt_files(directory, path_substring):
    """Overwrite matching Parquet files with zeros so that any job that reads them fails."""
    for name in get_parquet_mtimes(directory):
        if path_substring in name:
            path = Path(directory, name)
            original_stat = path.stat()
            path.write_bytes(bytes(original_stat.st_size))
            os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_each_row_is_either_parsed_or_rejected_with_reason(spark):
    bronze_df = make_bronze_df(spark, ALL_ROWS)
    assert typed_readings(bronze_df).count() == len(VALID_ROWS)
    assert collect_rows(rejected_readings(bronze_df).select("problem")) == list(
        zip(INVALID_ROWS)
    )


def test_session_aggregates_readings_across_date_partitions(spark):
    bronze_df = make_bronze_df(spark, VALID_ROWS[:2])
    session_uid = "depot:1:2024-02-29T00:00:00.000000"
    expected = [
        (
            session_uid,
            "depot",
            "1",
            FEBRUARY,
            date(2024, 2, 29),
            at(hours=1),
            1440.0,
            2,
            5.0,
            2.0,
            2.0,
            None,
        )
    ]
    assert (
        collect_rows(sessions_of_bronze(bronze_df))
        == collect_rows(aggregate_sessions_from_readings(typed_readings(bronze_df)))
        == expected
    )


def test_build_writes_counts_and_registers_tables(spark, landed):
    for _ in range(2):
        assert run_build(landed) == {
            silver.READINGS: 6,
            silver.SESSIONS: 4,
            silver.REJECTED: 4,
        }
    assert_silver_matches(landed, ALL_ROWS)
    assert_same_rows(
        read_silver_table(landed, silver.REJECTED),
        rejected_readings(make_bronze_df(spark, ALL_ROWS)),
    )
    join_sql = f"SELECT count(*) FROM {silver.READINGS} JOIN {silver.SESSIONS} USING (session_uid)"
    assert collect_rows(spark.sql(join_sql)) == [(6,)]


def test_build_reads_bronze_once(landed, monkeypatch):
    original_write = parquet.overwrite_table

    def write_then_corrupt_bronze(*args, **kwargs):
        original_write(*args, **kwargs)
        corrupt_files(landed.bronze_dir, "site=")

    monkeypatch.setattr(parquet, "overwrite_table", write_then_corrupt_bronze)
    assert run_build(landed) == {
        silver.READINGS: 6,
        silver.SESSIONS: 4,
        silver.REJECTED: 4,
    }


def test_strict_build_fails_and_preserves_existing_output(spark, lake):
    bronze.write_bronze(make_bronze_df(spark, VALID_ROWS), lake.bronze_dir)
    run_build(lake, strict=True)
    mtimes_before = get_parquet_mtimes(lake.silver_dir)

    bronze.write_bronze(make_bronze_df(spark, ALL_ROWS), lake.bronze_dir)
    with pytest.raises(DataQualityError, match="4 readings have an invalid time"):
        run_build(lake, strict=True)
    assert get_parquet_mtimes(lake.silver_dir) == mtimes_before


def test_missing_layers_raise_missing_input_error(lake):
    with pytest.raises(MissingInputError):
        run_build(lake)
    with pytest.raises(MissingInputError):
        read_silver_table(lake, silver.SESSIONS)


def test_out_of_order_backfills_match_full_build(landed):
    run_backfill(landed, date(2024, 3, 1), date(2024, 3, 4))
    mtimes_before = get_parquet_mtimes(landed.silver_dir)
    run_backfill(landed, date(2024, 3, 5), date.max)
    run_backfill(landed, date.min, date(2024, 2, 29))

    assert mtimes_before.items() <= get_parquet_mtimes(landed.silver_dir).items()
    assert_silver_matches(landed, ALL_ROWS)
    assert read_silver_table(landed, silver.REJECTED).count() == len(INVALID_ROWS)


def test_backfill_does_not_read_unrelated_partitions(spark, landed):
    run_backfill(landed, date(2024, 3, 1), date.max)
    corrupt_files(landed.bronze_dir, "2024-03-05")
    corrupt_files(landed.bronze_dir, "2024-04")
    run_backfill(landed, date.min, date(2024, 2, 29))
    assert_silver_matches(landed, ALL_ROWS)
    assert spark.table(silver.SESSIONS).count() == 4


def test_backfill_clears_partition_with_no_remaining_valid_rows(spark, landed):
    run_build(landed)
    bronze.write_bronze(
        make_bronze_df(spark, [INVALID_ROWS["bad_time"]]), landed.bronze_dir
    )
    run_backfill(landed, APRIL.date(), APRIL.date())
    assert_silver_matches(landed, VALID_ROWS[:-1])


def test_interrupted_backfill_resumes_from_incomplete_month(landed):
    with crash_at(
        parquet, "set_partitions", lambda df, path, column, dates: "2024-03-05" in dates
    ):
        run_backfill(landed, run_id="spring")
    february_mtimes = {
        item
        for item in get_parquet_mtimes(landed.silver_dir).items()
        if "2024-02" in item[0]
    }

    assert len(run_backfill(landed, run_id="spring")) == 3
    assert (
        february_mtimes
        and february_mtimes <= get_parquet_mtimes(landed.silver_dir).items()
    )
    assert_silver_matches(landed, ALL_ROWS)


DELIVERY_ROWS = [
    make_reading("1", FEBRUARY, FEBRUARY, energy_delivered_kwh=9),
    make_reading("6", MARCH, MARCH, energy_delivered_kwh=6),
    make_reading("2", MARCH, "a session without a valid reading replaces nothing"),
]
REFRESHED_ROWS = [*VALID_ROWS[2:], *DELIVERY_ROWS]


def test_refresh_upserts_sessions_and_rewrites_only_affected_partitions(spark, landed):
    run_build(landed)
    april_mtimes = {
        item
        for item in get_parquet_mtimes(landed.silver_dir).items()
        if "2024-04" in item[0]
    }

    outcomes_df = silver.refresh_silver(
        make_bronze_df(spark, DELIVERY_ROWS), landed.silver_dir
    )

    assert {
        key.split(":")[1]: outcome for key, outcome in collect_rows(outcomes_df)
    } == {"1": "replaced", "6": "inserted"}
    assert april_mtimes <= get_parquet_mtimes(landed.silver_dir).items()
    assert_silver_matches(landed, REFRESHED_ROWS)
    rejected_rows = [
        INVALID_ROWS["bad_start"],
        INVALID_ROWS["bad_time"],
        DELIVERY_ROWS[-1],
    ]
    assert_same_rows(
        read_silver_table(landed, silver.REJECTED).drop("problem"),
        make_bronze_df(spark, rejected_rows),
    )


@pytest.mark.parametrize("table", [silver.READINGS, silver.SESSIONS])
def test_refresh_can_be_retried_after_crash(spark, landed, table):
    run_build(landed)
    with crash_at(
        filesystem, "move_all", lambda spark, path, moves: path.endswith(table)
    ):
        silver.refresh_silver(make_bronze_df(spark, DELIVERY_ROWS), landed.silver_dir)
    silver.refresh_silver(make_bronze_df(spark, DELIVERY_ROWS), landed.silver_dir)
    assert_silver_matches(landed, REFRESHED_ROWS)

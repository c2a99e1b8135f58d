"""Tests that streaming jobs match batch results regardless of micro-batch boundaries and crashes."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chargelake.operators.sessions import sessions_of_bronze
from chargelake.plans import bronze
from chargelake.queries.sql import build_statement
from chargelake.schemas import FEEDS
from chargelake.sources import filesystem
from chargelake.sources.feeds import stream_table
from chargelake.streaming.messages import (
    MessageLanding,
    StationBoard,
    TransactionPairing,
)
from chargelake.streaming.power import PowerWindows
from chargelake.streaming.sessions import LiveDailyMart, LogIngest
from chargelake.streaming.updates import CurrentSessions
from tests.awkward_feeds import write_edge_case_feeds
from tests.builders import at, get_parquet_mtimes, make_reading, write_feed
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.failures import InjectedFailure, crash_at
from tests.sample_logs import FILES, make_log, write_tree


@pytest.fixture(scope="module")
def feeds(data_root, tmp_path_factory):
    return write_edge_case_feeds(
        data_root / "sf0.001", tmp_path_factory.mktemp("feeds")
    )


@pytest.mark.parametrize(
    ("job_type", "feed", "sql"),
    [
        (LiveDailyMart, "meter_readings", "daily_site_energy"),
        (PowerWindows, "meter_readings", "site_power_windows"),
        (CurrentSessions, "session_updates", "current_sessions"),
        (MessageLanding, "charger_messages", "hourly_message_volume"),
        (TransactionPairing, "charger_messages", "paired_transactions"),
        (StationBoard, "charger_messages", "station_board"),
    ],
)
def test_out_of_order_and_replayed_batches_match_batch_query(
    spark, feeds, tmp_path, job_type, feed, sql
):
    rows = pq.read_table(f"{feeds}/{feed}.parquet").to_pylist()
    input_dir = tmp_path / "inbox"

    def run_job(job_class):
        return job_class(spark, str(tmp_path / "job")).catch_up(
            stream_table(spark, str(input_dir), FEEDS[feed])
        )

    class CrashAfterWriteJob(job_type):
        def handle_batch(self, batch_df, batch_id):
            super().handle_batch(batch_df, batch_id)
            raise InjectedFailure("the batch is stored but not committed")

    write_feed(input_dir / "0.parquet", feed, rows[0::2])
    with pytest.raises(StreamingQueryException, match="not committed"):
        run_job(CrashAfterWriteJob)
    # The second file must be processed even though its mtime is decades older than the first file's.
    write_feed(input_dir / "1.parquet", feed, rows[1::2])
    os.utime(input_dir / "1.parquet", (0, 0))
    assert_matches_sql(run_job(job_type), build_statement(sql), feeds)


def test_late_reading_can_mark_session_as_charging_and_change_its_date(spark, tmp_path):
    job = LiveDailyMart(spark, str(tmp_path / "job"))

    def ingest_batch(name, *rows):
        write_feed(tmp_path / "inbox" / f"{name}.parquet", "meter_readings", rows)
        daily_df = job.catch_up(
            stream_table(spark, str(tmp_path / "inbox"), FEEDS["meter_readings"])
        )
        return sorted(
            collect_rows(daily_df.select("session_dt", "sessions", "charging_sessions"))
        )

    leap_day = date(2024, 2, 29)
    initial_readings = make_reading(
        "1", at(), at(), energy_delivered_kwh=0
    ), make_reading("2", at(days=-1), at(), energy_delivered_kwh=2)
    assert ingest_batch("first", *initial_readings) == [
        (leap_day, 1, 1),
        (at().date(), 1, 0),
    ]
    late_reading = make_reading(
        "1", at(), at(hours=1), energy_delivered_kwh=1, session_dt=leap_day
    )
    assert ingest_batch("late", late_reading) == [(leap_day, 2, 2)]
    assert ingest_batch("other", make_reading("3", at(days=-1), at())) == [
        (leap_day, 3, 2)
    ]


def test_logs_are_ingested_exactly_once_across_deliveries_and_a_crash(spark, tmp_path):
    log_dir = tmp_path / "logs"
    output_dir = tmp_path / "job"

    def run_job():
        return LogIngest(spark, str(output_dir)).watch(str(log_dir))

    write_tree(log_dir, FILES)
    with crash_at(filesystem, "rename"):
        run_job()
    # Synthetic late data: more readings for an existing session (one without a timestamp) and a truncated file.
    late_files = {
        "office/_resent/7-1-11-2019-03-25T18-00-00-500000.csv.gz": make_log(
            "2019-03-25T19:00:05Z,,,,,4,", ",,,,,,"
        ),
        "office/7-1-14-2019-03-25T18-00-00-5.csv.gz": make_log(
            "2019-03-25T19:00:05Z,1"
        ),
    }
    write_tree(log_dir, late_files)
    sessions_df = run_job()

    delivered_df = bronze.read_delivery(spark, str(log_dir))
    assert delivered_df.count() == 14
    assert_same_rows(sessions_df, sessions_of_bronze(delivered_df))
    assert_same_rows(
        bronze.read_bronze(spark, str(output_dir / "bronze")), delivered_df
    )
    assert collect_rows(
        spark.read.parquet(str(output_dir / "refused_files")).select("file_status")
    ) == [("bad_rows",)]
    assert collect_rows(
        spark.read.parquet(str(output_dir / "rejected_readings")).select("problem")
    ) == [("missing_time",)]

    mtimes_before = get_parquet_mtimes(output_dir)
    run_job()
    assert get_parquet_mtimes(output_dir) == mtimes_before


def test_running_watch_discovers_new_log_files(spark, tmp_path):
    log_dir = write_tree(tmp_path / "logs", FILES)

    class StopAfterLateLogJob(LogIngest):
        def handle_batch(self, listing_df, batch_id):
            super().handle_batch(listing_df, batch_id)
            if batch_id:
                raise InjectedFailure("the late log has landed")
            write_tree(
                tmp_path / "new",
                {
                    "_1-2019-04-01T00-00-00-0.csv.gz": make_log(
                        "2019-04-01T00:00:00Z,,,,,1,"
                    )
                },
            )
            (tmp_path / "new").rename(f"{log_dir}/.yard")

    job = StopAfterLateLogJob(spark, str(tmp_path / "job"))
    with pytest.raises(StreamingQueryException, match="has landed"):
        job.watch(log_dir, interval="1 second")
    assert job.read().count() == 6

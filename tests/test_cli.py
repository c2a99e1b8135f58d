"""Tests for the command-line interface."""

import json

import pytest

from chargelake import cli
from tests.awkward_feeds import write_empty_feeds
from tests.builders import at, write_feed
from tests.sample_logs import make_log, write_tree


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Provide a CLI runner that uses the test SparkSession and returns the exit code and stdout (stderr on failure)."""
    monkeypatch.setattr(cli, "get_spark", lambda settings: spark)

    def run_command(*args):
        exit_code = cli.main(list(map(str, args)))
        captured = capsys.readouterr()
        return exit_code, captured.err if exit_code else captured.out

    return run_command


def test_builds_each_layer_with_individual_commands(run, lake, log_tree, tmp_path):
    def run_and_parse(*args):
        exit_code, output = run(*args, "--lake", lake.root, "--prefix", lake.prefix)
        assert exit_code == 0
        return json.loads(output)

    assert run_and_parse("land", log_tree, "--site", "office", "--sample", 3)[
        "stored_rows"
    ] == {"office": 3}
    assert run_and_parse("land", log_tree, "--strict")["stored_rows"] == {
        "campus": 2,
        "office": 10,
    }
    assert run_and_parse("silver", "--strict")["charging_sessions"] == 5
    assert (
        run_and_parse("backfill", "2019-03-26", "2019-03-31")[
            "2019-03-26 to 2019-03-26"
        ]["charging_meter_readings"]
        == 3
    )
    delivery_dir = write_tree(
        tmp_path / "new",
        {
            "yard/1-2019-04-01T00-00-00-0.csv.gz": make_log(
                "2019-04-01T00:00:00Z,,,,,1,"
            )
        },
    )
    assert run_and_parse("refresh", delivery_dir)["silver"] == {"inserted": 1}
    assert run_and_parse("silver")["charging_sessions"] == 6
    assert run_and_parse("compact") == {"files_before": 4, "files_after": 4}
    assert run_and_parse("load")["charging_sessions"] == 6
    assert run_and_parse("load", "--table", "charging_sessions") == {
        "charging_sessions": 6
    }
    assert run_and_parse("gold")["mart_daily_site_energy"] == 4
    assert run_and_parse("gold", "--target", "ci")["mart_session_summary"] == 6
    assert run_and_parse("compare") == {}
    assert run_and_parse("publish")["recent_sessions"] == 6
    assert list(run_and_parse("rebuild", log_tree, "--first", "reports")) == ["reports"]
    assert run_and_parse("deliver", delivery_dir, "--allow-drift")["silver"] == {
        "replaced": 1
    }
    assert run_and_parse("star", write_empty_feeds(tmp_path / "feeds"))["dim_date"] == 8
    assert run_and_parse("pages")["fleet_trend"] == 4


def test_merge_interprets_lookback_as_hours(run, lake, tmp_path):
    updates = [
        {
            "update_id": 1,
            "session_uid": "on time",
            "updated_at": at(hours=5),
            "load_dt": at().date(),
        },
        {
            "update_id": 2,
            "session_uid": "five hours late",
            "updated_at": at(),
            "load_dt": at(days=1).date(),
        },
    ]
    write_feed(tmp_path / "updates.parquet", "session_updates", updates)
    for lookback_hours, n_facts in ((4.5, 1), (5, 2)):
        _, output = run(
            "merge",
            tmp_path / "updates.parquet",
            "--lake",
            lake.root,
            "--lookback",
            lookback_hours,
        )
        assert json.loads(output) == {"fact_session": n_facts}


def test_recover_and_metadata_commands_report_row_counts(run, lake, tmp_path):
    drifted_logs = {
        "yard/1-2019-04-01T00-00-00-0.csv.gz": make_log(
            "t1,7", "t2,8", header=",Power (kW)"
        )
    }
    _, output = run(
        "recover", write_tree(tmp_path / "logs", drifted_logs), tmp_path / "recovered"
    )
    assert json.loads(output) == {"recovered_rows": 2}

    documents = [
        {"doc_id": doc_id, "payload": payload}
        for doc_id, payload in enumerate(["{}", "{}", "{"])
    ]
    write_feed(tmp_path / "session_metadata.parquet", "session_metadata", documents)
    _, output = run("metadata", tmp_path, "--lake", lake.root)
    assert json.loads(output) == {"valid": 2, "broken": 1}


def test_failed_job_exits_with_error_message(run, lake):
    exit_code, message = run("silver", "--lake", lake.root)
    assert exit_code == 1 and "not found" in message


def test_data_quality_violations_fail_check_unless_allowed(run, tmp_path):
    feeds_dir = write_empty_feeds(tmp_path)
    write_feed(
        tmp_path / "session_metadata.parquet",
        "session_metadata",
        [{"doc_id": 1, "payload": "{}"}],
    )

    assert run("check", feeds_dir) == (
        1,
        "chargelake: violations in session_metadata_key_not_null (1)\n",
    )
    exit_code, output = run(
        "check", feeds_dir, "--allow", "session_metadata_key_not_null"
    )
    assert exit_code == 0 and sum(json.loads(output).values()) == 1


def test_lists_queries_and_writes_query_results(run, spark, data_root, tmp_path):
    assert "recent_sessions" in run("queries")[1]
    assert (
        run(
            "query",
            "recent_sessions",
            data_root / "sf0.001",
            "--output",
            tmp_path / "recent",
        )[0]
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "recent")).count() == 25


def test_stream_processes_available_data_and_exits(run, log_tree, tmp_path):
    exit_code, output = run("stream", "logs", log_tree, tmp_path / "live")
    assert exit_code == 0 and "office:7-1-12:2019-03-26T08:00:00.000000" in output

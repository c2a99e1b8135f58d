"""Tests for ingesting meter logs into the bronze layer."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from chargelake.errors import DataQualityError, MissingInputError
from chargelake.operators import landing
from chargelake.plans import bronze
from chargelake.schemas import LOG_HEADER
from chargelake.sources import parquet, session_logs, tree_tasks
from tests.builders import get_parquet_mtimes, table
from tests.compare import assert_same_rows, collect_rows
from tests.sample_logs import FILES, make_log, write_tree

LOG_LINE = "2024-01-05T16:02:19Z,1,2,3,IDLE,4,5"
REORDERED_HEADER = ",Power (kW),Phase,Voltage (V),Note"

# Synthetic malformed logs: station -> (text, expected status, number of data lines).
MALFORMED_LOGS = {
    "crlf": (make_log(LOG_LINE, "", LOG_LINE).replace("\n", "\r\n"), "ok", 2),
    "unended": (f"{LOG_HEADER}\n{LOG_LINE}", "ok", 1),
    "quoted": (make_log(' x,"1,2", ,,é\r,5'), "ok", 1),
    "torn": (make_log(LOG_LINE, LOG_LINE[:25]), "bad_rows", 2),
    "short-and-long": (make_log(LOG_LINE + ",6", LOG_LINE[:-2]), "bad_rows", 2),
    "empty": ("", "bad_header", 0),
    "late-header": ("\n" + make_log(LOG_LINE), "bad_header", 2),
    "reordered": (
        make_log("t1,7,L1,230,", "", "t2,,L2,231,x", header=REORDERED_HEADER),
        "bad_header",
        2,
    ),
    "reordered-torn": (make_log("t1,7,L1", header=REORDERED_HEADER), "bad_header", 1),
    "repeated-name": (
        make_log("t1,1,2", header=",Power (kW),Power (kW)"),
        "bad_header",
        1,
    ),
}


def make_log_path(station):
    return f"yard/{station}-2024-01-05T16-02-11-4.csv.gz"


@pytest.fixture
def damaged_tree(tmp_path):
    files = {
        make_log_path(station): text for station, (text, _, _) in MALFORMED_LOGS.items()
    }
    return write_tree(
        tmp_path / "damaged",
        files | {"yard/no-fraction-2024-01-05T16-02-11.csv.gz": make_log(LOG_LINE)},
    )


def read_log_chunks(spark, log_dir):
    return bronze.read_chunks(session_logs.list_logs(spark, log_dir))


def test_ingests_every_line_verbatim(spark, log_tree, lake):
    result = bronze.ingest_logs(spark, log_tree, lake.bronze_dir)

    assert result.stored_rows == {"campus": 2, "office": 10}
    assert result.refused.count() == 0
    rows = collect_rows(bronze.read_bronze(spark, lake.bronze_dir))
    lines = [
        line
        for path, text in FILES.items()
        if path.endswith(".gz")
        for line in text.splitlines()[1:]
    ]
    assert Counter(
        ",".join(field or "" for field in row[4:]) for row in rows
    ) == Counter(lines)
    assert ("office", "7-1-11", "2019-03-25T18:00:00.500000", date(2019, 3, 25)) in {
        row[:4] for row in rows
    }
    assert {
        path.rpartition("/")[0] for path in get_parquet_mtimes(lake.bronze_dir)
    } == {
        "site=campus/session_dt=2019-03-25",
        "site=office/session_dt=2019-03-25",
        "site=office/session_dt=2019-03-26",
    }


def test_raw_rows_include_source_file_path(spark, log_tree):
    row_counts_by_path = Counter(
        path
        for (path,) in collect_rows(
            landing.raw_rows(read_log_chunks(spark, log_tree)).select("file_path")
        )
    )
    assert row_counts_by_path == +Counter(
        {path: len(text.splitlines()) - 1 for path, text in FILES.items()}
    )


def test_ingest_is_idempotent_and_preserves_other_sites(spark, log_tree, lake):
    bronze.ingest_logs(spark, log_tree, lake.bronze_dir, "campus")
    campus_mtimes = get_parquet_mtimes(lake.bronze_dir)
    for _ in range(2):
        assert bronze.ingest_logs(
            spark, log_tree, lake.bronze_dir, ["office"]
        ).stored_rows == {"office": 10}
    assert campus_mtimes.items() <= get_parquet_mtimes(lake.bronze_dir).items()


def test_missing_site_raises_error(spark, log_tree, lake):
    with pytest.raises(MissingInputError, match="harbour"):
        bronze.ingest_logs(spark, log_tree, lake.bronze_dir, ["office", "harbour"])


def test_rejected_files_are_skipped_and_reported(spark, damaged_tree, lake):
    result = bronze.ingest_logs(spark, damaged_tree, lake.bronze_dir)

    expected_rejected = {
        make_log_path(station): status
        for station, (_, status, _) in MALFORMED_LOGS.items()
        if status != "ok"
    }
    expected_rejected["yard/no-fraction-2024-01-05T16-02-11.csv.gz"] = "bad_name"
    assert (
        dict(collect_rows(result.refused.select("file_path", "file_status")))
        == expected_rejected
    )
    assert result.stored_rows == {"yard": 4}
    quoted_df = (
        bronze.read_bronze(spark, lake.bronze_dir)
        .filter("session_id = 'quoted'")
        .select(*landing.RAW_FIELDS)
    )
    assert collect_rows(quoted_df) == [(" x", '"1', '2"', " ", None, "é\r", "5")]


def test_listing_rejected_files_does_not_reread_accepted_files(
    spark, damaged_tree, lake, monkeypatch
):
    original_overwrite = parquet.overwrite_partitions

    def write_then_corrupt_accepted_log(*args):
        original_overwrite(*args)
        Path(damaged_tree, make_log_path("crlf")).write_text(
            "no longer gzip, so opening it would fail the job"
        )

    monkeypatch.setattr(
        parquet, "overwrite_partitions", write_then_corrupt_accepted_log
    )
    assert bronze.ingest_logs(spark, damaged_tree, lake.bronze_dir).refused.count() == 8


def test_directory_without_logs_ingests_no_rows(spark, lake, tmp_path):
    result = bronze.ingest_logs(
        spark,
        write_tree(tmp_path / "quiet", {"yard/notes.txt": "none"}),
        lake.bronze_dir,
    )
    assert (result.stored_rows, result.refused.count()) == ({"yard": 0}, 0)


def test_strict_ingest_fails_before_writing(spark, damaged_tree, lake):
    with pytest.raises(DataQualityError, match="8 files cannot land"):
        bronze.ingest_logs(spark, damaged_tree, lake.bronze_dir, strict=True)
    assert get_parquet_mtimes(lake.bronze_dir) == {}


def test_catalog_counts_lines_and_ignores_other_files(spark):
    files = [
        (make_log_path(station), text)
        for station, (text, _, _) in MALFORMED_LOGS.items()
    ]
    files += [
        ("yard/notes.txt", "a\nb"),
        (make_log_path("no-site").removeprefix("yard/"), make_log(LOG_LINE)),
    ]
    catalog_df = landing.file_catalog(
        landing.build_chunks_from_texts(
            table(spark, "file_path string, file_text string", files)
        )
    )
    expected = [(status, n_lines) for _, status, n_lines in MALFORMED_LOGS.values()] + [
        ("ignored", 1)
    ] * 2
    assert collect_rows(catalog_df.select("file_status", "n_lines")) == expected


def test_drifted_columns_are_matched_by_name(spark, damaged_tree, tmp_path):
    recovered_df = bronze.recover_drifted_logs(
        spark, damaged_tree, str(tmp_path / "recovered")
    )
    assert_same_rows(
        recovered_df,
        [
            (
                make_log_path("reordered"),
                1,
                "t1",
                None,
                None,
                "230",
                None,
                None,
                "7",
                "Phase=L1;Note=",
            ),
            (
                make_log_path("reordered"),
                2,
                "t2",
                None,
                None,
                "231",
                None,
                None,
                None,
                "Phase=L2;Note=x",
            ),
        ],
    )


@pytest.mark.parametrize("piece_bytes", [50, tree_tasks.PIECE_BYTES])
def test_chunked_reads_match_whole_text_parsing(
    spark, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr(tree_tasks, "PIECE_BYTES", piece_bytes)
    lines = [f"t{i},1,2,3,IDLE,4,5" if i % 7 else "" for i in range(2000)]
    files = {
        make_log_path(station): text for station, (text, _, _) in MALFORMED_LOGS.items()
    }
    files[make_log_path("long")] = (
        make_log(*lines).replace("\n", "\r\n") + "t,1,2,3,IDLE,4,5\r"
    )
    files[make_log_path("long-torn")] = make_log(*lines, "t,1")
    files[make_log_path("long-marked")] = "\ufeff" + make_log(*lines)
    files[make_log_path("long-reordered")] = make_log(
        *(line[:-4] for line in lines), header=REORDERED_HEADER
    )
    file_chunks_df = read_log_chunks(spark, write_tree(tmp_path, files))

    text_chunks_df = landing.build_chunks_from_texts(
        table(spark, "file_path string, file_text string", files.items())
    )
    for transform in (landing.file_catalog, landing.raw_rows, landing.recover_drifted):
        assert_same_rows(transform(file_chunks_df), transform(text_chunks_df))
    assert ("long-marked", "bad_header") in collect_rows(
        landing.file_catalog(file_chunks_df).select("session_id", "file_status")
    )
    assert collect_rows(
        landing.raw_rows(file_chunks_df)
        .filter("reading_ts_raw = 't'")
        .select("power_kw")
    ) == [("5\r",)]


@pytest.mark.parametrize("folders_per_walk", [1, tree_tasks.FOLDERS_PER_WALK])
def test_ingests_paths_with_dot_or_underscore_prefix(
    spark, tmp_path, lake, monkeypatch, folders_per_walk
):
    monkeypatch.setattr(tree_tasks, "FOLDERS_PER_WALK", folders_per_walk)
    prefixes = ["s/A", "s/_B", "s/_late/C", "_t/D", "s/.x/.y/E", ".u/a:b/.F"]
    files = {
        f"{prefix}-2024-01-05T16-02-11-4.csv.gz": make_log(*[LOG_LINE] * 2**n)
        for n, prefix in enumerate(prefixes)
    }
    result = bronze.ingest_logs(
        spark, write_tree(tmp_path / "_logs", files), lake.bronze_dir, strict=True
    )

    texts_df = table(spark, "file_path string, file_text string", files.items())
    catalog_df = landing.file_catalog(landing.build_chunks_from_texts(texts_df))
    catalog_counts = dict(
        collect_rows(
            catalog_df.filter("file_status = 'ok'").groupBy("site").sum("n_lines")
        )
    )
    assert result.stored_rows == catalog_counts == {"s": 23, "_t": 8, ".u": 32}


def test_sample_uses_single_scan_regardless_of_site_count(spark, tmp_path):
    for n_sites in (2, 200):
        files = {
            f"{site}/{make_log_path(station)}": make_log(LOG_LINE, LOG_LINE)
            for site in range(n_sites)
            for station in "abc"
        }
        sample_df = bronze.sample_rows(
            read_log_chunks(spark, write_tree(tmp_path / str(n_sites), files)), 3
        )
        plan = sample_df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("MapInArrow") == 1 and "WindowGroupLimit" in plan
        assert sample_df.count() == 3 * n_sites


@pytest.mark.parametrize(
    ("cap", "expected"),
    [(3, {"campus": 2, "office": 3}), (0, {"campus": 0, "office": 0})],
)
def test_sample_is_capped_per_site_and_stored_separately(
    spark, log_tree, lake, cap, expected
):
    result = bronze.ingest_logs(spark, log_tree, lake.bronze_dir, max_rows=cap)

    assert result.stored_rows == expected
    assert get_parquet_mtimes(lake.bronze_dir) == {}
    sample_df = bronze.read_bronze(spark, result.path)
    full_df = bronze.read_delivery(spark, log_tree)
    assert Counter(collect_rows(sample_df)) <= Counter(collect_rows(full_df))


def test_reload_overwrites_only_delivered_partitions(spark, log_tree, lake, tmp_path):
    bronze.ingest_logs(spark, log_tree, lake.bronze_dir)
    unaffected_mtimes = {
        item
        for item in get_parquet_mtimes(lake.bronze_dir).items()
        if "office/session_dt=2019-03-25" not in item[0]
    }
    delivery_files = {
        "office/7-1-10-2019-03-25T01-00-00-0.csv.gz": make_log(LOG_LINE),
        "office/7-1-10-2019-03-26T01-00-00-0.csv.gz": make_log(),
        "campus/7-1-10-2019-03-28T01-00-00-0.csv.gz": make_log(LOG_LINE, LOG_LINE),
    }
    report_df = bronze.reload_partitions(
        spark, write_tree(tmp_path / "delivery", delivery_files), lake.bronze_dir
    )

    assert_same_rows(
        report_df,
        [
            ("campus", date(2019, 3, 25), 2, 2, "kept"),
            ("campus", date(2019, 3, 28), 0, 2, "added"),
            ("office", date(2019, 3, 25), 7, 1, "replaced"),
            ("office", date(2019, 3, 26), 3, 3, "kept"),
        ],
    )
    assert unaffected_mtimes <= get_parquet_mtimes(lake.bronze_dir).items()

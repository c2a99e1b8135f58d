"""Tests that bronze writes avoid sorting readings by long string keys."""

from chargelake.plans import bronze, compaction
from chargelake.sources.swap import PartitionSwap
from tests.builders import at, make_bronze_df, make_reading
from tests.compare import assert_same_rows


def three_sessions(spark):
    return make_bronze_df(
        spark,
        [
            make_reading(station, at(), at(minutes=minute))
            for minute in (2, 1)
            for station in "abc"
        ],
    )


def test_compaction_sorts_by_numeric_session_key_then_timestamp(
    spark, lake, monkeypatch, capsys
):
    readings_df = three_sessions(spark)
    original_stage = PartitionSwap.stage
    for _ in range(2):
        readings_df.write.parquet(lake.bronze_dir, "append", bronze.PARTITION_COLUMNS)
    monkeypatch.setattr(
        PartitionSwap,
        "stage",
        lambda swap, df: df.explain() or original_stage(swap, df),
    )
    compaction.compact_bronze(spark, lake.bronze_dir)

    assert "Sort [_session#" in capsys.readouterr().out
    stored_rows = (
        bronze.read_bronze(spark, lake.bronze_dir)
        .select("session_id", "reading_ts_raw")
        .collect()
    )
    session_ids = [session_id for session_id, _ in stored_rows]
    assert len(stored_rows) == 12 and stored_rows == sorted(
        stored_rows, key=lambda row: (session_ids.index(row[0]), row[1])
    )


def test_write_bronze_enables_concurrent_writers_to_avoid_sort(spark, lake):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    readings_df = three_sessions(spark)
    spark.conf.unset(conf_key)
    bronze.write_bronze(readings_df, lake.bronze_dir)
    assert int(spark.conf.get(conf_key)) > 1
    assert_same_rows(bronze.read_bronze(spark, lake.bronze_dir), readings_df)

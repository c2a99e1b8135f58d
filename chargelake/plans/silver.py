"""Build silver from bronze: a full rebuild, a date-range backfill, or an incremental refresh from one delivery.

The silver directory holds three tables, all partitioned by ``session_dt``: the typed readings, the sessions,
and the bronze rows quarantined for an invalid timestamp.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from chargelake.functions.clock import date_literal
from chargelake.functions.identity import session_uid
from chargelake.operators import quality
from chargelake.operators import sessions as session_ops
from chargelake.operators.readings import (
    rejected_readings,
    parse_or_wrap_readings,
    typed_readings,
    unwrap_rejected_rows,
)
from chargelake.plans.bronze import (
    load_partition_index,
    is_partitioned,
    recover_and_open_store,
    read_bronze,
)
from chargelake.schemas import BRONZE_READINGS, SILVER_READINGS, SILVER_SESSIONS
from chargelake.session import run_concurrently
from chargelake.sources import filesystem, parquet
from chargelake.sources.filing import PartitionIndex
from chargelake.sources.progress import RunProgress, RowCounts
from chargelake.sources.scratch import materialize
from chargelake.sources.upsert import UpsertTable, in_partitions, get_partition_values

READINGS = "charging_meter_readings"
SESSIONS = "charging_sessions"
REJECTED = "rejected_readings"

SCHEMAS = {
    READINGS: SILVER_READINGS,
    SESSIONS: SILVER_SESSIONS,
    REJECTED: StructType([*BRONZE_READINGS, StructField("problem", StringType())]),
}

_DATE_COLUMN = "session_dt"


def has_silver(spark: SparkSession, silver_dir: str, table: str) -> bool:
    """Return whether a silver table has the success marker of a completed build."""
    return filesystem.exists(spark, f"{silver_dir}/{table}/{parquet.SUCCESS_MARKER}")


def read_silver(
    spark: SparkSession, silver_dir: str, table: str, *, sliced: bool = False
) -> DataFrame:
    """Read a silver table, raising an error if it is missing or its build is incomplete."""
    filesystem.require_exists(
        spark, f"{silver_dir}/{table}/{parquet.SUCCESS_MARKER}", f"silver table {table}"
    )
    return _get_table(spark, silver_dir, table).read(sliced=sliced)


def register_views(readings: DataFrame, sessions: DataFrame) -> None:
    """Register readings and sessions as temporary views named after the silver tables."""
    readings.createOrReplaceTempView(READINGS)
    sessions.createOrReplaceTempView(SESSIONS)


def build_silver(
    spark: SparkSession, bronze_dir: str, silver_dir: str, *, strict: bool = False
) -> RowCounts:
    """Rebuild all of silver, register its SQL views, and return the row count of each table.

    Bronze is read once. With ``strict``, any invalid timestamp fails the run before existing output is modified.
    """
    recover_and_open_store(spark, bronze_dir)
    bronze = read_bronze(spark, bronze_dir)
    readings_path = f"{silver_dir}/{READINGS}"
    if strict:
        quality.timestamp_problems(bronze, gate=True)

    # The same write puts invalid rows in the null partition, which is moved out before the success marker is written.
    parquet.overwrite_table(
        parse_or_wrap_readings(_ensure_grouped_by_date(bronze, bronze_dir)),
        readings_path,
        [_DATE_COLUMN],
        mark=False,
    )
    with filesystem.working_folder(spark, silver_dir, "invalid-rows") as staging_dir:
        for partition_name in filesystem.filter_existing(
            spark, readings_path, [f"{_DATE_COLUMN}={parquet.NULL_PARTITION}"]
        ):
            filesystem.rename(
                spark,
                f"{readings_path}/{partition_name}",
                f"{staging_dir}/{partition_name}",
            )
        filesystem.write_text(spark, f"{readings_path}/{parquet.SUCCESS_MARKER}")

        readings = read_silver(spark, silver_dir, READINGS)
        rejected_rows = rejected_readings(
            unwrap_rejected_rows(
                parquet.read_table(spark, staging_dir, SILVER_READINGS)
            )
        )
        reading_metrics = {READINGS: zeroifnull(F.sum("n_readings"))}
        valid_counts, rejected_counts = run_concurrently(
            spark,
            lambda: _write_table(
                session_ops.aggregate_sessions_from_readings(readings),
                silver_dir,
                SESSIONS,
                **reading_metrics,
            ),
            lambda: _write_table(rejected_rows, silver_dir, REJECTED),
        )
    register_views(readings, read_silver(spark, silver_dir, SESSIONS))
    return valid_counts | rejected_counts


def _write_table(
    df: DataFrame, silver_dir: str, table: str, **extra_metrics: Column
) -> RowCounts:
    """Overwrite a silver table, and return its row count and ``extra_metrics``, all observed during the write."""
    observation = Observation()
    metrics = extra_metrics | {table: count(lit(1))}
    observed_df = _rebalance_by_date(df).observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    parquet.overwrite_table(observed_df, f"{silver_dir}/{table}", [_DATE_COLUMN])
    return observation.get


def backfill_silver(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    first: date,
    last: date,
    *,
    run_id: str | None = None,
) -> dict[tuple[date, date], RowCounts]:
    """Rebuild only the date partitions from ``first`` to ``last`` inclusive, one month at a time.

    The output matches a full build regardless of the ranges and their order. Restarting with the same
    ``run_id`` skips completed months. Returns the row counts for each month, keyed by its first and
    last date with data.
    """
    if first > last:
        raise ValueError(f"the range {first} to {last} is empty")
    recover_and_open_store(spark, bronze_dir)
    bronze = read_bronze(spark, bronze_dir)
    partition_index = load_partition_index(spark, bronze_dir, silver_dir)
    days = set(partition_index.start_days)
    for table in SCHEMAS:
        _get_table(spark, silver_dir, table).settle()
        if not filesystem.exists(spark, f"{silver_dir}/{table}"):
            filesystem.write_text(
                spark, f"{silver_dir}/{table}/{parquet.SUCCESS_MARKER}"
            )
        days.update(
            parquet.list_partition_values(spark, f"{silver_dir}/{table}", _DATE_COLUMN)
        )
    days = {day for day in days if first.isoformat() <= day <= last.isoformat()}

    progress = RunProgress(spark, silver_dir, run_id)
    counts = {}
    for _, month_days in groupby(sorted(days), key=lambda day: day[: len("yyyy-MM")]):
        dates = list(month_days)
        rebuild_month = partial(
            _rebuild_dates, bronze, partition_index, bronze_dir, silver_dir, dates
        )
        date_range = date.fromisoformat(dates[0]), date.fromisoformat(dates[-1])
        counts[date_range] = progress.once(f"{dates[0]}_{dates[-1]}", rebuild_month)
    _register_stored_views(spark, silver_dir)
    return counts


def _rebuild_dates(
    bronze: DataFrame,
    filing: PartitionIndex,
    bronze_dir: str,
    silver_dir: str,
    dates: list[str],
) -> RowCounts:
    spark = bronze.sparkSession
    in_range = col(_DATE_COLUMN).between(
        date_literal(min(dates)), date_literal(max(dates))
    )

    def overwrite_partitions(table: str, df: DataFrame) -> int:
        return parquet.set_partitions(df, f"{silver_dir}/{table}", _DATE_COLUMN, dates)

    def build_readings_and_sessions() -> RowCounts:
        n_readings = overwrite_partitions(
            READINGS,
            typed_readings(
                _ensure_grouped_by_date(bronze.filter(in_range), bronze_dir)
            ),
        )
        # A session may also have rows in partitions outside the range, but only in those that contain its start day.
        out_of_range_dates = filing.dates_with(filing.days_in(dates)).difference(dates)
        out_of_range_aggregates = session_ops.preaggregate_bronze(
            bronze.filter(in_partitions(_DATE_COLUMN, out_of_range_dates))
        )
        partial_aggregates = session_ops.preaggregate_readings(
            _get_table(spark, silver_dir, READINGS).read(dates)
        ).unionByName(out_of_range_aggregates)
        sessions = session_ops.finalize_session_aggregates(
            session_ops.merge_partial_aggregates(partial_aggregates)
        ).filter(in_range)
        return {
            READINGS: n_readings,
            SESSIONS: overwrite_partitions(SESSIONS, _rebalance_by_date(sessions)),
        }

    rejected_rows = rejected_readings(bronze.filter(in_range))
    counts, n_rejected = run_concurrently(
        spark,
        build_readings_and_sessions,
        lambda: overwrite_partitions(REJECTED, _rebalance_by_date(rejected_rows)),
    )
    return counts | {REJECTED: n_rejected}


def refresh_silver(delivery: DataFrame, silver_dir: str) -> DataFrame:
    """Upsert a delivery of bronze rows into silver, rewriting only the affected date partitions.

    A session with a valid reading in the delivery is fully replaced by the delivered rows. Returns the
    ``outcome`` of each such session, ``inserted`` or ``replaced``. Rows with an invalid timestamp are quarantined, as
    in a full build. After a failure, reapply the delivery. A delivery survives the next full build only if it is
    also in bronze; :func:`chargelake.plans.delivery.ingest_delivery` writes to both layers.
    """
    spark = delivery.sparkSession
    readings_table = _get_table(spark, silver_dir, READINGS)
    sessions_table = _get_table(spark, silver_dir, SESSIONS)
    delivery = materialize(delivery.select(*BRONZE_READINGS.names), "delivered-rows")
    sessions = materialize(
        session_ops.sessions_of_bronze(delivery), "delivered-sessions"
    )
    session_keys = sessions.select("session_uid")
    superseded_sessions = materialize(
        sessions_table.read().join(session_keys, "session_uid", "left_semi"),
        "superseded-sessions",
    )

    def upsert_by_session(
        table: UpsertTable, new_rows: DataFrame, existing_dates: Collection[str]
    ) -> None:
        dates = {*existing_dates, *get_partition_values(new_rows, _DATE_COLUMN)}
        table.rewrite(
            dates,
            lambda existing_rows: existing_rows.join(
                session_keys, "session_uid", "left_anti"
            ).unionByName(new_rows),
        )

    run_concurrently(
        spark,
        lambda: upsert_by_session(
            readings_table,
            typed_readings(delivery),
            _find_session_dates(sessions, readings_table),
        ),
        lambda: _quarantine_invalid_rows(
            delivery, _get_table(spark, silver_dir, REJECTED)
        ),
    )
    upsert_by_session(
        sessions_table,
        sessions,
        get_partition_values(superseded_sessions, _DATE_COLUMN),
    )
    _register_stored_views(spark, silver_dir)
    outcome = when(col("n_readings").isNull(), "inserted").otherwise("replaced")
    return session_keys.join(superseded_sessions, "session_uid", "left").select(
        "session_uid", outcome.alias("outcome")
    )


def _quarantine_invalid_rows(delivery: DataFrame, rejected_table: UpsertTable) -> None:
    """Quarantine a delivery's invalid rows, replacing any previously rejected rows for its sessions."""
    session_key = session_uid("site", "session_id", "session_start_ts")
    delivered_keys = delivery.select(session_key.alias("delivered_uid")).distinct()
    join_condition = session_key == col("delivered_uid")
    rejected_rows = rejected_readings(delivery)
    superseded_rows = rejected_table.read().join(
        delivered_keys, join_condition, "left_semi"
    )
    rejected_table.rewrite(
        get_partition_values(rejected_rows.unionByName(superseded_rows), _DATE_COLUMN),
        lambda existing_rows: existing_rows.join(
            delivered_keys, join_condition, "left_anti"
        ).unionByName(rejected_rows),
    )


def _find_session_dates(sessions: DataFrame, table: UpsertTable) -> list[str]:
    """Return the date partitions with readings for ``sessions``, searching only those that contain their start days."""
    table.settle()
    if not filesystem.exists(table.spark, table.path):
        return []
    partition_index = PartitionIndex.of_table(
        table.read(), table.path, f"{table.path}/_filing.json"
    )
    candidate_readings = table.read(
        partition_index.dates_with(PartitionIndex.scan(sessions).days_in())
    )
    return get_partition_values(
        candidate_readings.join(sessions, "session_uid", "left_semi"), _DATE_COLUMN
    )


def _register_stored_views(spark: SparkSession, silver_dir: str) -> None:
    register_views(
        *(_get_table(spark, silver_dir, table).read() for table in (READINGS, SESSIONS))
    )


def _get_table(spark: SparkSession, silver_dir: str, table: str) -> UpsertTable:
    return UpsertTable(spark, f"{silver_dir}/{table}", SCHEMAS[table], _DATE_COLUMN)


def _rebalance_by_date(df: DataFrame) -> DataFrame:
    return parquet.rebalance_partitions(df, [_DATE_COLUMN])


def _ensure_grouped_by_date(bronze: DataFrame, bronze_dir: str) -> DataFrame:
    """Repartition unpartitioned bronze by date. A partitioned store has one date per file, so it needs no shuffle."""
    if is_partitioned(bronze.sparkSession, bronze_dir):
        return bronze
    # Scan order is deterministic, so row position is a safe salt, and it also spreads duplicate rows across partitions.
    return parquet.rebalance_with_salt(
        bronze, [_DATE_COLUMN], salt=monotonically_increasing_id()
    )

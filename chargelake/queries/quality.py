"""Data quality tests and audits."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from chargelake.operators import audits, profiles, quality, transactions
from chargelake.operators.readings import rejected_readings
from chargelake.plans import gold, silver
from chargelake.queries import inputs
from chargelake.sources.feeds import read_feed
from chargelake.sources.scratch import materialize
from chargelake.sources.warehouse import RAW


def timestamp_check(
    spark: SparkSession, data_dir: str, gate: bool = False
) -> DataFrame:
    """Count bronze rows with invalid timestamps by session and cause. With ``gate``, raise if any are found."""
    return quality.timestamp_problems(inputs.load_bronze(spark, data_dir), gate)


def check_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows that would fail a strict silver build."""
    return rejected_readings(inputs.load_bronze(spark, data_dir)).agg(
        count(lit(1)).alias("n_bad")
    )


def session_key_tests(
    spark: SparkSession, data_dir: str, gate: Collection[str] = ()
) -> DataFrame:
    """Find null and duplicate session keys in the sessions and metadata. ``gate`` lists the tables that must pass."""
    return quality.key_violations(
        _load_keyed_tables(inputs.sessions(spark, data_dir), data_dir),
        "session_uid",
        gate,
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with more than one metadata document."""
    return quality.find_duplicate_keys(inputs.documents(spark, data_dir), "session_uid")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find back-office updates with a null session key."""
    return quality.find_null_keys(
        read_feed(spark, data_dir, "session_updates"), "session_uid"
    )


def relationship_tests(
    spark: SparkSession, data_dir: str, gate: Collection[str] = ()
) -> DataFrame:
    """Find orphan foreign keys in the fact sources. ``gate`` lists the tests that must pass."""
    return quality.find_relationship_violations(
        _build_relationships(inputs.sessions(spark, data_dir), data_dir), gate
    )


def session_plausibility_test(
    spark: SparkSession, data_dir: str, gate: bool = False
) -> DataFrame:
    """Find sessions that report over 200 kWh within four hours. With ``gate``, raise if any are found."""
    return quality.implausible_sessions(inputs.sessions(spark, data_dir), gate=gate)


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = datetime(2024, 4, 9, tzinfo=timezone.utc),
    warn_after_hr: float = 24,
    error_after_hr: float = 168,
) -> DataFrame:
    """Report the age of each source's latest record as of ``clock``."""
    timestamp_cols = {
        "session_files": "modified_at",
        "session_updates": "updated_at",
        "pv_readings": "measured_at",
        "grid_prices": "published_at",
    }
    sources = {"meter_readings": (inputs.readings(spark, data_dir), "reading_ts")}
    sources |= {
        name: (read_feed(spark, data_dir, name), column)
        for name, column in timestamp_cols.items()
    }
    return quality.check_source_freshness(sources, clock, warn_after_hr, error_after_hr)


def data_test_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all timestamp, key, relationship and plausibility tests, and count the violations per test."""
    sessions_df = materialize(inputs.sessions(spark, data_dir), "sessions")
    violations = {
        "valid_times": rejected_readings(inputs.load_bronze(spark, data_dir)),
        "plausible_energy": quality.implausible_sessions(sessions_df),
    }
    for name, df in _load_keyed_tables(sessions_df, data_dir).items():
        violations[f"{name}_key_unique"] = quality.find_duplicate_keys(
            df, "session_uid"
        )
        violations[f"{name}_key_not_null"] = quality.find_null_keys(df, "session_uid")
    violations |= {
        name: quality.orphan_keys(*relationship)
        for name, relationship in _build_relationships(sessions_df, data_dir).items()
    }
    return quality.violation_counts(violations)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, then count the rows per site in each layer."""
    lake = inputs.create_scratch_lake(spark)
    silver.build_silver(spark, inputs.bronze_path(spark, data_dir), lake.silver_dir)
    read_table = partial(silver.read_silver, spark, lake.silver_dir)
    rejected_df = read_table(silver.REJECTED)
    readings_df = read_table(silver.READINGS)
    sessions_df = read_table(silver.SESSIONS)
    lake.warehouse.replace(RAW, silver.SESSIONS, sessions_df)
    marts = gold.build_marts(lake.warehouse)
    summary_df = marts[gold.SESSION_MART]
    daily_df = marts[gold.DAILY_MART]
    return quality.layer_row_counts(
        inputs.load_bronze(spark, data_dir),
        rejected_df,
        readings_df,
        sessions_df,
        summary_df,
        daily_df,
    )


def measure_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that silver casts to null, by site and measure."""
    return audits.cast_losses(inputs.load_bronze(spark, data_dir))


def duplicate_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions whose counts and mean power are inflated by duplicate or conflicting readings."""
    return audits.duplicate_readings(inputs.load_sliced_readings(spark, data_dir))


def counter_reset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with an energy counter reset, and report the energy that the counter's maximum omits."""
    return audits.counter_resets(inputs.load_sliced_readings(spark, data_dir))


def pilot_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions in which the vehicle drew more current than the station allowed."""
    return audits.pilot_violations(inputs.readings(spark, data_dir))


def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that start before an earlier session at the same station has ended."""
    return audits.overlapping_sessions(inputs.sessions(spark, data_dir))


def energy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile metered and billed energy for every session in either source."""
    return audits.reconcile_energy(
        inputs.sessions(spark, data_dir), inputs.billed_sessions(spark, data_dir)
    )


def transaction_log_matching(
    spark: SparkSession, data_dir: str, max_gap_s: float = transactions.MAX_START_GAP_S
) -> DataFrame:
    """Match live transactions to logged sessions by start time. Return one row per charge, including unmatched ones."""
    events_df = transactions.get_earliest_events(
        transactions.extract_transaction_events(
            read_feed(spark, data_dir, "charger_messages")
        )
    )
    return transactions.match_sessions(
        transactions.build_transactions(events_df),
        inputs.sessions(spark, data_dir),
        max_gap_s,
    )


def approx_heavy_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations that account for a disproportionate share of the bronze readings."""
    return profiles.heavy_stations(inputs.load_bronze(spark, data_dir))


def _load_keyed_tables(sessions_df: DataFrame, data_dir: str) -> dict[str, DataFrame]:
    documents_df = inputs.documents(sessions_df.sparkSession, data_dir)
    return {
        "charging_sessions": sessions_df,
        "session_metadata": documents_df.filter("is_valid"),
    }


def _build_relationships(
    sessions_df: DataFrame, data_dir: str
) -> dict[str, quality.Relationship]:
    load_feed = partial(read_feed, sessions_df.sparkSession, data_dir)
    bronze_df = inputs.load_bronze(
        sessions_df.sparkSession, data_dir
    ).withColumnRenamed("session_id", "station_id")
    return {
        "reading_site": (bronze_df, load_feed("charging_sites"), ["site"]),
        "reading_station": (
            bronze_df,
            load_feed("station_changes"),
            ["site", "station_id"],
        ),
        "update_session": (load_feed("session_updates"), sessions_df, ["session_uid"]),
        "solar_system": (
            load_feed("pv_readings"),
            load_feed("pv_systems"),
            ["system_id"],
        ),
    }

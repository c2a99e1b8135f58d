"""Queries that load the warehouse, build the marts and publish them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from chargelake.functions.rounding import exact_sum
from chargelake.operators import landing, marts, quality
from chargelake.operators.sessions import sessions_of_bronze
from chargelake.operators.stacking import union_by_name
from chargelake.plans import gold, publishing, silver, star
from chargelake.plans.rebuild import Lake
from chargelake.queries import inputs
from chargelake.sources import parquet
from chargelake.sources.scratch import materialize
from chargelake.sources.warehouse import CI, GOLD, RAW


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session mart, with rounded measures and an idle flag for each session."""
    return inputs.load_session_mart(spark, data_dir)


def idle_session_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's unrounded energy and the idle flag derived from it."""
    energy = col("energy_delivered_kwh")
    is_idle = marts.is_idle(energy).alias("is_idle_session")
    return inputs.sessions(spark, data_dir).select("session_uid", energy, is_idle)


def daily_site_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy and usage by site and date directly from bronze, without writing any tables."""
    return inputs.load_daily_mart(spark, data_dir).orderBy("site", "session_dt")


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver into the raw namespace, retry the load, and report the size of each loaded table."""
    lake = _build_lake_with_silver(spark, data_dir)
    gold.load_silver(lake.warehouse, lake.silver_dir)
    return quality.get_table_sizes(gold.load_silver(lake.warehouse, lake.silver_dir))


def load_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver into the raw namespace and return the loaded sessions."""
    lake = _build_lake_with_silver(spark, data_dir)
    return gold.load_silver(lake.warehouse, lake.silver_dir)[silver.SESSIONS]


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sessions into the raw namespace and read them from the catalog by table name."""
    return _build_lake_with_sessions(spark, data_dir).warehouse.read(
        RAW, silver.SESSIONS
    )


def materialize_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the marts as tables and return the session mart."""
    return _build_lake_with_marts(spark, data_dir).warehouse.read(
        GOLD, gold.SESSION_MART
    )


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the loaded sessions, materialize the marts as tables and return the daily mart."""
    return _build_lake_with_marts(spark, data_dir).warehouse.read(GOLD, gold.DAILY_MART)


def gold_ci_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, run a CI build from the delivered files, and report row and energy totals per target and table."""
    warehouse = _build_lake_with_marts(spark, data_dir).warehouse
    warehouse.replace(CI, silver.SESSIONS, _load_delivered_sessions(spark, data_dir))
    gold.build_marts(warehouse, "ci", source=CI)
    totals = [
        warehouse.read(namespace, table).agg(
            lit(target).alias("target"),
            lit(table).alias("table_name"),
            count(lit(1)).alias("n_rows"),
            exact_sum(energy_col, stored=3).alias("energy_kwh"),
        )
        for target, namespace in gold.TARGETS.items()
        for table, energy_col in (
            (gold.SESSION_MART, "energy_kwh"),
            (gold.DAILY_MART, "total_energy_kwh"),
        )
    ]
    return union_by_name(totals)


def delivery_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mart rows that merging the delivered files would add, remove or restate."""
    existing_df = materialize(
        inputs.load_session_mart(spark, data_dir), "stored-sessions"
    )
    incoming_df = materialize(
        marts.session_summary(_load_delivered_sessions(spark, data_dir)),
        "delivered-sessions",
    )
    merged_df = existing_df.join(incoming_df, "session_uid", "left_anti").unionByName(
        incoming_df
    )
    return marts.find_restatements(
        marts.daily_site_energy(existing_df), marts.daily_site_energy(merged_df)
    )


def session_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the session mart columns used by the dashboard as static files and read them back."""
    lake = _build_lake_with_marts(spark, data_dir)
    return publishing.export_extract(
        lake.warehouse, publishing.SESSION_EXTRACT, lake.reports_dir
    )


def daily_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard extract of the daily mart, sorted by date."""
    return marts.daily_extract(inputs.load_daily_mart(spark, data_dir))


def export_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both extracts as static files and report their sizes."""
    lake = _build_lake_with_marts(spark, data_dir)
    return quality.get_table_sizes(
        publishing.export_extracts(lake.warehouse, lake.reports_dir)
    )


def report_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the extracts and the four dashboard reports, and return the headline metrics."""
    lake = _build_lake_with_marts(spark, data_dir)
    return publishing.publish_reports(lake.warehouse, lake.reports_dir)["headline"]


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, then all dimension and fact tables and the prosumer mart, and report their sizes."""
    return quality.get_table_sizes(
        star.refresh_star(_build_lake_with_silver(spark, data_dir), data_dir)
    )


def _load_delivered_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions_of_bronze(
        landing.bronze_rows(inputs.load_delivery_chunks(spark, data_dir))
    )


def _build_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    lake = inputs.create_scratch_lake(spark)
    silver.build_silver(spark, inputs.bronze_path(spark, data_dir), lake.silver_dir)
    return lake


def _build_lake_with_sessions(spark: SparkSession, data_dir: str) -> Lake:
    lake = inputs.create_scratch_lake(spark)
    parquet.overwrite_table(
        inputs.sessions(spark, data_dir), f"{lake.silver_dir}/{silver.SESSIONS}"
    )
    gold.load_silver(lake.warehouse, lake.silver_dir, [silver.SESSIONS])
    return lake


def _build_lake_with_marts(spark: SparkSession, data_dir: str) -> Lake:
    lake = _build_lake_with_sessions(spark, data_dir)
    gold.build_marts(lake.warehouse)
    return lake

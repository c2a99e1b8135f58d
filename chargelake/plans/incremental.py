"""Incremental loads from change feeds: session facts, station history and grid prices.

Each job is idempotent and writes only the data affected by a batch.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, unix_micros

from chargelake import schemas
from chargelake.functions.clock import date_literal, utc_month
from chargelake.functions.identity import start_week_from_uid
from chargelake.operators import back_office, costs, stations
from chargelake.operators.ordered import get_latest_rows
from chargelake.sources.layered import LAYER_COLUMN, LayeredTable
from chargelake.sources.parquet import create_empty_table
from chargelake.sources.scratch import materialize
from chargelake.sources.upsert import UpsertTable


def to_fact_rows(updates: DataFrame, *extra_columns: str) -> DataFrame:
    """Project session updates to the fact table schema, deriving the week partition from the session key."""
    return updates.select(
        *back_office.FACT_COLUMNS,
        start_week_from_uid("session_uid").alias("start_week"),
        *extra_columns,
    )


def get_fact_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the fact table at ``path``, which holds the latest known version of each session."""
    return UpsertTable(
        spark,
        path,
        to_fact_rows(create_empty_table(spark, schemas.SESSION_UPDATES)).schema,
        "start_week",
    )


def read_session_facts(spark: SparkSession, path: str) -> DataFrame:
    """Read the session facts, including cancelled sessions."""
    return get_fact_table(spark, path).read().select(*back_office.FACT_COLUMNS)


def merge_session_facts(
    batch: DataFrame, path: str, lookback: timedelta = back_office.LOOKBACK
) -> None:
    """Upsert one batch of session updates into the fact table.

    Updates more than ``lookback`` behind the table's high watermark are skipped.
    :func:`chargelake.operators.back_office.missed_updates` finds the sessions left missing or stale, and
    :func:`merge_all_updates` repairs them.
    """
    table = get_fact_table(batch.sparkSession, path)
    accepted_updates = batch.filter(
        back_office.is_within_lookback(_get_high_watermark_us(table), lookback)
    )
    table.merge(to_fact_rows(accepted_updates), back_office.newest_versions)


def merge_session_loads(
    updates: DataFrame, path: str, lookback: timedelta = back_office.LOOKBACK
) -> DataFrame:
    """Upsert each load in ``updates`` in ``load_dt`` order, and return the fact table.

    The table is written after each load, as if :func:`merge_session_facts` had been called for it. The lookback
    filter is evaluated for all loads at once, so the existing table is scanned only once.
    """
    table = get_fact_table(updates.sparkSession, path)
    accepted_updates = back_office.filter_accepted_updates(
        updates, lookback, _get_high_watermark_us(table)
    )
    loads = materialize(
        to_fact_rows(accepted_updates, "load_dt"),
        "accepted-updates",
        partition_by=["load_dt"],
    )
    weeks_by_load = loads.groupBy(col("load_dt").cast("string")).agg(
        collect_set("start_week")
    )
    for load_dt, weeks in sorted(weeks_by_load.collect()):
        batch = loads.filter(col("load_dt") == date_literal(load_dt)).drop("load_dt")
        table.merge_into(weeks, batch, back_office.newest_versions)
    return read_session_facts(updates.sparkSession, path)


def merge_all_updates(updates: DataFrame, path: str) -> DataFrame:
    """Upsert updates with no lookback limit, and return the fact table.

    Only week partitions with an update missing from the table are rewritten, so ``updates`` may be the full feed.
    """
    table = get_fact_table(updates.sparkSession, path)
    new_updates = back_office.newest_versions(to_fact_rows(updates)).join(
        table.read(), ["session_uid", "update_id"], "left_anti"
    )
    table.merge(materialize(new_updates, "new-updates"), back_office.newest_versions)
    return read_session_facts(updates.sparkSession, path)


def apply_station_changes(changes: DataFrame, path: str) -> DataFrame:
    """Apply registry changes to the station history (SCD Type 2), closing or splitting versions, and return it.

    Only versions of the changed stations are written. Each replaces the existing version with the same ``valid_from``.
    """
    version_starts = stations.get_version_starts(changes)
    schema = stations.station_history(version_starts).schema
    key_columns = [*stations.STATION_KEYS, "valid_from"]
    table = LayeredTable(
        changes.sparkSession,
        path,
        schema,
        lambda df: get_latest_rows(df, key_columns, [LAYER_COLUMN]),
    )
    existing_versions = table.read().join(
        version_starts.select(*stations.STATION_KEYS).distinct(),
        stations.STATION_KEYS,
        "left_semi",
    )
    table.add(
        stations.station_history(
            existing_versions.select(*version_starts.columns).unionByName(
                version_starts
            )
        )
    )
    return table.read()


def apply_price_revisions(published: DataFrame, path: str) -> DataFrame:
    """Upsert published prices and return the price table. A revision replaces the existing row for its hour."""
    prices = costs.latest_prices(published).withColumn(
        "price_month", utc_month("hour_start")
    )
    table = UpsertTable(published.sparkSession, path, prices.schema, "price_month")
    table.merge(prices, costs.latest_prices)
    return table.read().drop("price_month")


def _get_high_watermark_us(fact_table: UpsertTable) -> Column:
    (max_updated_at_us,) = (
        fact_table.read().agg(unix_micros(F.max("updated_at"))).first()
    )
    return lit(max_updated_at_us).cast("long")

"""Propagate a late-arriving delivery through every layer, so that later rebuilds include it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, zeroifnull

from chargelake.plans import bronze, gold, publishing, silver
from chargelake.plans.rebuild import Lake, count_table_rows
from chargelake.sources.progress import RowCounts


def ingest_delivery(
    lake: Lake, source_dir: str, *, allow_drift: bool = False
) -> dict[str, RowCounts]:
    """Merge new, late and re-sent logs into bronze and then silver, and return the counts of both steps.

    Bronze is written first because it is the source for every rebuild. After a failure, rerun with the same delivery.
    """
    merge_result = bronze.merge_logs(
        lake.spark, source_dir, lake.bronze_dir, allow_drift=allow_drift
    )
    outcomes = silver.refresh_silver(merge_result.accepted, lake.silver_dir)
    bronze_outputs = {
        "accepted_rows": merge_result.accepted,
        "rows_set_aside": merge_result.set_aside,
        "refused_files": merge_result.refused,
    }
    return {
        "bronze": count_table_rows(bronze_outputs),
        "silver": dict(outcomes.groupBy("outcome").count().collect()),
    }


def publish_delivery(
    lake: Lake, source_dir: str, *, allow_drift: bool = False
) -> dict[str, RowCounts]:
    """Ingest a delivery, then refresh the raw tables, the marts and the published reports.

    Readings are rewritten only for the affected dates. If a stage fails, downstream stages do not run and
    the reports are left unchanged.
    """
    counts = ingest_delivery(lake, source_dir, allow_drift=allow_drift)
    counts["warehouse"] = count_table_rows(
        gold.load_silver(lake.warehouse, lake.silver_dir, only_changes=True)
    )
    counts["gold"] = count_table_rows(gold.build_marts(lake.warehouse))
    counts["reports"] = count_table_rows(
        publishing.publish_reports(lake.warehouse, lake.reports_dir)
    )
    return counts


def compute_layer_totals(lake: Lake) -> DataFrame:
    """Compute totals from bronze, silver and the published daily extract for each site and date in bronze."""

    def count_by_partition(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*bronze.PARTITION_COLUMNS).agg(count(lit(1)).alias(name))

    silver_counts = count_by_partition(
        silver.read_silver(lake.spark, lake.silver_dir, silver.READINGS),
        "silver_readings",
    )
    daily = publishing.read_published(
        lake.spark, lake.reports_dir, publishing.DAILY_EXTRACT
    )
    count_columns = [
        zeroifnull(name).alias(name)
        for name in ("silver_readings", "sessions", "charging_sessions")
    ]
    return (
        count_by_partition(
            bronze.read_bronze(lake.spark, lake.bronze_dir), "bronze_rows"
        )
        .join(silver_counts, bronze.PARTITION_COLUMNS, "left")
        .join(daily, bronze.PARTITION_COLUMNS, "left")
        .select(
            *bronze.PARTITION_COLUMNS, "bronze_rows", *count_columns, "total_energy_kwh"
        )
    )

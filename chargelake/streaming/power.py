"""Streaming power statistics per site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from chargelake.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_QUARTER_HOUR,
    time_bucket_start,
    utc_date,
    week_start,
)
from chargelake.operators.readings import typed_readings
from chargelake.operators.timelines import CHARGING_THRESHOLD_KW
from chargelake.schemas import SILVER_READINGS
from chargelake.sources.parquet import create_empty_table
from chargelake.sources.upsert import UpsertTable
from chargelake.streaming import batches


class PowerWindows(batches.StreamingJob):
    """Aggregates power over one-hour event-time windows that slide every 15 minutes, including late readings."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        empty_df = _compute_window_totals(create_empty_table(spark, SILVER_READINGS))
        self.table = UpsertTable(
            spark, f"{output_dir}/power_windows", empty_df.schema, "week"
        )

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch's totals into the affected windows."""
        self.table.merge(
            _compute_window_totals(typed_readings(batch_df)),
            _merge_window_totals,
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return one row per site and window with at least one reading."""
        return self.table.read().select(
            "site",
            "window_start",
            "n_readings",
            "n_drawing",
            try_divide("power_sum", "power_count").alias("avg_power_kw"),
            "max_power_kw",
        )


def _compute_window_totals(readings: DataFrame) -> DataFrame:
    # Pre-aggregate into 15-minute buckets so that only totals, not readings, are replicated across four windows.
    power = col("power_kw")
    bucket_totals = readings.groupBy(
        "site",
        time_bucket_start("reading_ts", SECONDS_PER_QUARTER_HOUR).alias("quarter"),
    ).agg(
        count(lit(1)).alias("n_readings"),
        count_if(power > CHARGING_THRESHOLD_KW).alias("n_drawing"),
        F.sum(power).alias("power_sum"),
        count(power).alias("power_count"),
        F.max(power).alias("max_power_kw"),
    )
    window = F.window(
        "quarter", f"{SECONDS_PER_HOUR} seconds", f"{SECONDS_PER_QUARTER_HOUR} seconds"
    )
    return _merge_window_totals(
        bucket_totals.withColumn("window_start", window["start"])
    )


def _merge_window_totals(totals: DataFrame) -> DataFrame:
    window_totals = totals.groupBy("site", "window_start").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_readings", "n_drawing", "power_sum", "power_count")
        ),
        F.max("max_power_kw").alias("max_power_kw"),
    )
    return window_totals.withColumn("week", week_start(utc_date("window_start")))

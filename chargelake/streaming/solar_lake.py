"""Incremental ingestion of the solar vendor's Parquet data lake, partitioned by ``system_id=/year=/month=/day=``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

from chargelake.errors import MissingInputError
from chargelake.functions.clock import utc_date, utc_month
from chargelake.operators import solar
from chargelake.schemas import PV_READINGS, SOLAR_READINGS
from chargelake.session import run_concurrently
from chargelake.sources import filesystem, parquet, small_files
from chargelake.sources.upsert import UpsertTable, cached, get_partition_values
from chargelake.streaming import batches

_DATE_COLUMN = "measured_dt"
_READING_KEY = ["system_id", "measured_at"]


class SolarLakeIngest(batches.StreamingJob):
    """Ingests each file exactly once and propagates new and corrected readings to silver and the hourly fact table.

    ``output_dir`` contains the tables ``bronze`` (all raw rows), ``readings``, ``hourly_production``
    and ``deliveries``, plus ``seen_files``, the file index that is streamed. Each load overwrites only the date
    partitions it has rows for.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        bronze_df = _add_date_column(parquet.create_empty_table(spark, PV_READINGS))
        readings = parquet.create_empty_table(spark, SOLAR_READINGS)
        self._bronze_schema = bronze_df.schema
        self.readings = UpsertTable(
            spark, f"{output_dir}/readings", SOLAR_READINGS, _DATE_COLUMN
        )
        self.hours = UpsertTable(
            spark,
            f"{output_dir}/hourly_production",
            _build_hourly_fact(readings).schema,
            _DATE_COLUMN,
        )
        report = _build_load_report(bronze_df, readings, readings)
        self.deliveries = UpsertTable(
            spark, f"{output_dir}/deliveries", report.schema, "load_month"
        )

    def ingest(self, lake_dir: str) -> DataFrame:
        """Ingest all files added since the last call as a single load and return :meth:`read`."""
        spark = self.spark
        index_dir = f"{self.output_dir}/seen_files"
        if filesystem.filter_existing(
            spark, self.output_dir, ["checkpoint", "seen_files"]
        ) == ["checkpoint"]:
            raise MissingInputError(
                f"without {index_dir}, files would land twice; ingest the lake into a new folder"
            )
        small_files.index_new_data_files(spark, lake_dir, index_dir)
        return self.catch_up(
            small_files.stream_rows(spark, index_dir, PV_READINGS, "system_id")
        )

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch to bronze and recompute the affected dates from all of their bronze rows."""
        spark = batch_df.sparkSession
        bronze_dir = f"{self.output_dir}/bronze"
        with cached(_add_date_column(batch_df)) as incoming_df:
            dates = get_partition_values(incoming_df, _DATE_COLUMN)
            batches.append_batch(incoming_df, bronze_dir, batch_id, [_DATE_COLUMN])
            bronze_df = parquet.read_partitions(
                spark, bronze_dir, self._bronze_schema, _DATE_COLUMN, dates
            )
            with cached(solar.clean_readings(bronze_df)) as readings:
                # Write the report first: it needs silver's pre-update state, and a replay skips committed writes.
                self.deliveries.merge(
                    _build_load_report(
                        incoming_df, self.readings.read(dates), readings
                    ),
                    lambda df: df,
                    batch_id,
                )
                run_concurrently(
                    spark,
                    lambda: self.readings.rewrite(dates, lambda _: readings, batch_id),
                    lambda: self.hours.rewrite(
                        dates, lambda _: _build_hourly_fact(readings), batch_id
                    ),
                )

    def read(self) -> DataFrame:
        """Return rows ingested, readings added and corrected, and the resulting energy total per load and date."""
        return self.deliveries.read()


def _add_date_column(df: DataFrame) -> DataFrame:
    return df.withColumn(_DATE_COLUMN, utc_date("measured_at"))


def _build_hourly_fact(readings: DataFrame) -> DataFrame:
    return solar.hourly_production(readings).withColumn(
        _DATE_COLUMN, utc_date("hour_start")
    )


def _build_load_report(
    incoming_df: DataFrame, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    old_measures, new_measures = (
        readings.select(
            _DATE_COLUMN, *_READING_KEY, struct(*solar.SOLAR_MEASURES).alias(name)
        )
        for name, readings in (("old", before_df), ("new", after_df))
    )
    change_counts = (
        new_measures.join(old_measures, [_DATE_COLUMN, *_READING_KEY], "left")
        .groupBy(_DATE_COLUMN)
        .agg(
            expr("count_if(old IS NULL) readings_added"),
            expr("count_if(old != new) readings_corrected"),
        )
    )
    daily_energy = (
        _build_hourly_fact(after_df)
        .groupBy(_DATE_COLUMN)
        .agg(F.sum("energy_kwh").alias("energy_kwh"))
    )
    return (
        incoming_df.groupBy(_DATE_COLUMN)
        .agg(
            F.max(utc_month("loaded_at")).alias("load_month"),
            count(lit(1)).alias("rows_landed"),
        )
        .join(change_counts, _DATE_COLUMN)
        .join(daily_energy, _DATE_COLUMN, "left")
        .fillna({"energy_kwh": 0.0})
        .select(
            "load_month",
            _DATE_COLUMN,
            "rows_landed",
            "readings_added",
            "readings_corrected",
            "energy_kwh",
        )
    )

"""Find which date partitions of a readings table can contain a session, without rescanning the table.

Nearly every session is stored in the partition for its start day, but this is not guaranteed. A small sidecar index
lists the start days in each partition. It also stores file fingerprints, so only changed partitions are rescanned.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    regexp_extract,
    substring,
    when,
    xxhash64,
)

from chargelake.sources import filesystem, parquet
from chargelake.sources.upsert import in_partitions

_DATE_COLUMN = "session_dt"


@dataclass(frozen=True)
class PartitionIndex:
    """Mapping from each partition date to the start days of its sessions, all formatted as ``yyyy-MM-dd``."""

    start_days: dict[str, list[str]]

    @classmethod
    def scan(cls, df: DataFrame) -> PartitionIndex:
        """Build the index by scanning a bronze or silver DataFrame."""
        starts_df = df.groupBy(_DATE_COLUMN, "session_start_ts").count()
        return cls(
            dict(
                starts_df.groupBy(col(_DATE_COLUMN).cast("string"))
                .agg(collect_set(_start_day()))
                .collect()
            )
        )

    @classmethod
    def of_table(cls, df: DataFrame, path: str, index_path: str) -> PartitionIndex:
        """Index ``df``, the partitioned table at ``path``, incrementally updating the cache at ``index_path``."""
        spark = df.sparkSession
        fingerprints = get_partition_fingerprints(spark, path)
        cached_index = read_cached_metadata(spark, index_path)
        start_days = {
            date: days
            for date, (fingerprint, days) in cached_index.items()
            if fingerprints.get(date) == fingerprint
        }
        if stale_dates := fingerprints.keys() - start_days.keys():
            start_days |= (
                dict.fromkeys(stale_dates, [])
                | cls.scan(
                    df.filter(in_partitions(_DATE_COLUMN, stale_dates))
                ).start_days
            )
            index = {
                date: (fingerprint, start_days[date])
                for date, fingerprint in fingerprints.items()
            }
            filesystem.write_text(spark, index_path, json.dumps(index))
        return cls(start_days)

    def days_in(self, dates: Collection[str] | None = None) -> set[str]:
        """Return the session start days in the partitions for ``dates``, or in all partitions if omitted."""
        return {
            day
            for date, days in self.start_days.items()
            if dates is None or date in dates
            for day in days
        }

    def dates_with(self, start_days: set[str]) -> set[str]:
        """Return the dates of partitions containing a session that started on any of ``start_days``."""
        return {
            date
            for date, days in self.start_days.items()
            if not start_days.isdisjoint(days)
        }


def get_partition_fingerprints(spark: SparkSession, path: str) -> dict[str, int]:
    """Hash the file metadata of each date partition for change detection, without opening any files."""
    files_df = parquet.list_data_files(spark, path)
    partition_date = regexp_extract("path", rf".*/{_DATE_COLUMN}=([^/]*)/", 1)
    return dict(
        files_df.groupBy(partition_date)
        .agg(bit_xor(xxhash64("path", "length", "modificationTime")))
        .collect()
    )


def read_cached_metadata(spark: SparkSession, path: str) -> dict:
    """Read a JSON cache file. The cache is only an optimization, so a missing or corrupt file is treated as empty."""
    if filesystem.exists(spark, path):
        with suppress(json.JSONDecodeError):
            return json.loads(filesystem.read_text(spark, path))
    return {}


def _start_day() -> Column:
    """Extract the session start day, mapping all invalid dates to an empty string to bound the index size."""
    day = substring(col("session_start_ts").cast("string"), 1, len("yyyy-MM-dd"))
    return when(day.try_cast("date").isNotNull(), day).otherwise("")

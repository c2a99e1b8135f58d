"""Publish the dashboard's static files: two mart extracts and four reports derived from them.

Each run writes a new numbered directory under ``releases``, then commits it with a marker under ``published``.
Readers use the highest published number, so a release is atomic: they see all six of its files or none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chargelake.errors import MissingInputError
from chargelake.operators import marts, reports
from chargelake.plans.gold import DAILY_MART, SESSION_MART
from chargelake.session import run_concurrently
from chargelake.sources import filesystem, parquet
from chargelake.sources.warehouse import GOLD, Warehouse

SESSION_EXTRACT = "session_summary"
DAILY_EXTRACT = "daily_energy"

# Maps each output name to (source table, transformation).
TableSpecs = dict[str, tuple[str, Callable[[DataFrame], DataFrame]]]
EXTRACTS: TableSpecs = {
    SESSION_EXTRACT: (SESSION_MART, marts.session_extract),
    DAILY_EXTRACT: (DAILY_MART, marts.daily_extract),
}
REPORTS: TableSpecs = {
    "headline": (DAILY_EXTRACT, reports.fleet_kpis),
    "daily_series": (DAILY_EXTRACT, reports.daily_series),
    "station_throughput": (SESSION_EXTRACT, reports.station_throughput),
    "recent_sessions": (SESSION_EXTRACT, reports.recent_sessions),
}


def export_extract(warehouse: Warehouse, name: str, path: str) -> DataFrame:
    """Write one of :data:`EXTRACTS` to ``path``, overwriting the previous snapshot, and return it."""
    mart, transform = EXTRACTS[name]
    return parquet.replace_table(transform(warehouse.read(GOLD, mart)), path)


def export_extracts(warehouse: Warehouse, output_dir: str) -> dict[str, DataFrame]:
    """Write both extracts concurrently to ``<output_dir>/<name>`` and return them."""
    export_jobs = [
        partial(export_extract, warehouse, name, f"{output_dir}/{name}")
        for name in EXTRACTS
    ]
    return dict(zip(EXTRACTS, run_concurrently(warehouse.spark, *export_jobs)))


def publish_reports(warehouse: Warehouse, reports_dir: str) -> dict[str, DataFrame]:
    """Publish a new release and return its extracts and reports. On failure, the previous release stays current."""
    with new_release(warehouse.spark, reports_dir) as release_dir:
        extracts = export_extracts(warehouse, release_dir)
        report_tables = {
            name: build_report(extracts[extract_name])
            for name, (extract_name, build_report) in REPORTS.items()
        }
        return extracts | write_tables(warehouse.spark, report_tables, release_dir)


@contextmanager
def new_release(spark: SparkSession, reports_dir: str) -> Iterator[str]:
    """Yield the next release directory, and commit it as the current release if the block succeeds."""
    last_release_number = max(
        map(int, filesystem.list_children(spark, f"{reports_dir}/releases")), default=0
    )
    release_id = f"{last_release_number + 1:08d}"
    yield f"{reports_dir}/releases/{release_id}"
    filesystem.write_text(spark, f"{reports_dir}/published/{release_id}")


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write ``tables`` concurrently to ``<output_dir>/<name>`` and return the written tables."""
    write_jobs = [
        partial(parquet.replace_table, df, f"{output_dir}/{name}")
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_jobs)))


def read_published(spark: SparkSession, reports_dir: str, name: str) -> DataFrame:
    """Read an extract or report from the current release."""
    releases = filesystem.list_children(spark, f"{reports_dir}/published")
    if not releases:
        raise MissingInputError(f"nothing has been published in {reports_dir}")
    return spark.read.parquet(f"{reports_dir}/releases/{releases[-1]}/{name}")

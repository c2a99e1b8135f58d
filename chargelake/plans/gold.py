"""Load silver into the warehouse and build the marts."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from chargelake.operators import marts, quality
from chargelake.plans import silver
from chargelake.session import run_concurrently
from chargelake.sources import filesystem, parquet
from chargelake.sources.filing import get_partition_fingerprints, read_cached_metadata
from chargelake.sources.upsert import in_partitions
from chargelake.sources.warehouse import CI, GOLD, RAW, Warehouse

SESSION_MART = "mart_session_summary"
DAILY_MART = "mart_daily_site_energy"

RAW_TABLES = (silver.READINGS, silver.SESSIONS)

# The namespace that each build target writes to. A CI build never modifies the published marts.
TARGETS = {"dev": GOLD, "ci": CI}

_DATE_COLUMN = "session_dt"


def load_silver(
    warehouse: Warehouse,
    silver_dir: str,
    tables: Sequence[str] = RAW_TABLES,
    *,
    only_changes: bool = False,
) -> dict[str, DataFrame]:
    """Overwrite the raw ``tables`` from silver, and return the loaded tables.

    Column types come from the files. Each table is fully overwritten, so retries are idempotent and a rerun
    completes a partial load. If a silver table is missing, nothing is loaded. The marts need only the
    sessions, so frequent runs can skip the much larger readings, or load them incrementally with
    ``only_changes``, which reloads only the date partitions whose files changed since the last incremental load.
    """
    spark = warehouse.spark
    tables = list(dict.fromkeys(tables))
    for table in tables:
        filesystem.require_exists(
            spark,
            f"{silver_dir}/{table}/{parquet.SUCCESS_MARKER}",
            f"silver table {table}",
        )

    def load_table(table: str) -> DataFrame:
        path = f"{silver_dir}/{table}"
        schema = silver.SCHEMAS[table]
        df = (
            spark.read.parquet(path)
            if filesystem.list_children(spark, path)
            else parquet.create_empty_table(spark, schema)
        )
        if only_changes and table == silver.READINGS:
            return _load_changed_dates(warehouse, table, df.select(*schema.names), path)
        return warehouse.replace(RAW, table, df.select(*schema.names))

    warehouse.create_namespace(RAW)
    return dict(
        zip(
            tables,
            run_concurrently(spark, *(partial(load_table, table) for table in tables)),
        )
    )


def _load_changed_dates(
    warehouse: Warehouse, table: str, df: DataFrame, source_path: str
) -> DataFrame:
    """Load the changed date partitions. The manifest is stored inside the raw table, so a full load clears it."""
    spark = warehouse.spark
    manifest_path = f"{warehouse.path(RAW, table)}/_loaded.json"
    source_fingerprints = get_partition_fingerprints(spark, source_path)
    loaded_fingerprints = read_cached_metadata(spark, manifest_path)
    if loaded_fingerprints and loaded_fingerprints == source_fingerprints:
        return warehouse.read(RAW, table)
    if loaded_fingerprints:
        changed_dates = {
            day for day, _ in source_fingerprints.items() ^ loaded_fingerprints.items()
        }
        stored = warehouse.replace_partitions(
            RAW,
            table,
            df.filter(in_partitions(_DATE_COLUMN, changed_dates)),
            _DATE_COLUMN,
            changed_dates,
        )
    else:
        stored = warehouse.replace(RAW, table, df, partition_by=_DATE_COLUMN)
    filesystem.write_text(spark, manifest_path, json.dumps(source_fingerprints))
    return stored


def build_marts(
    warehouse: Warehouse, target: str = "dev", source: str = RAW
) -> dict[str, DataFrame]:
    """Rebuild both marts from the sessions in namespace ``source``, and return the stored tables.

    A null or duplicate ``session_uid`` fails the build before the existing marts are overwritten.
    """
    if target not in TARGETS:
        raise ValueError(f"unknown target {target!r}; choose from {', '.join(TARGETS)}")
    sessions = warehouse.read(source, silver.SESSIONS)
    quality.key_violations(
        {silver.SESSIONS: sessions}, "session_uid", gate=[silver.SESSIONS]
    )
    summary = warehouse.replace(
        TARGETS[target], SESSION_MART, marts.session_summary(sessions)
    )
    daily = warehouse.replace(
        TARGETS[target], DAILY_MART, marts.daily_site_energy(summary)
    )
    return {SESSION_MART: summary, DAILY_MART: daily}


def compare_trial_build(warehouse: Warehouse) -> DataFrame:
    """Return the site-days where the latest CI build differs from the published daily mart."""
    return marts.find_restatements(
        warehouse.read(GOLD, DAILY_MART), warehouse.read(CI, DAILY_MART)
    )

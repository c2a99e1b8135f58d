"""Helpers for building small test DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chargelake import schemas

START = datetime(2024, 3, 1)


def at(**offset: float) -> datetime:
    """Return a naive datetime offset from :data:`START`. Timezone-aware columns interpret it as UTC."""
    return START + timedelta(**offset)


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Missing keys become nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow(schema, rows), schema)


def write_feed(path: Path, feed: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a Parquet file using the schema of ``feed``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(schemas.FEEDS[feed], rows), path)


def make_reading(
    station: str,
    start: datetime,
    time: datetime | str | None,
    site: str = "depot",
    **fields: object,
) -> dict[str, object]:
    """Build a bronze row. Measures may be numbers or raw strings."""
    return {
        "site": site,
        "session_id": station,
        "session_start_ts": start.isoformat(timespec="microseconds"),
        "session_dt": start.date(),
        "reading_ts_raw": (
            time.replace(tzinfo=timezone.utc).isoformat()
            if isinstance(time, datetime)
            else time
        ),
        **{
            name: value if value is None or isinstance(value, date) else str(value)
            for name, value in fields.items()
        },
    }


def make_bronze_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a bronze DataFrame from rows built by :func:`make_reading`."""
    return table(spark, schemas.BRONZE_READINGS, rows)


def get_parquet_mtimes(table_dir: str | Path) -> dict[str, int]:
    """Return the modification time of each Parquet data file, keyed by its path relative to ``table_dir``."""
    files = (path.relative_to(table_dir) for path in Path(table_dir).rglob("*.parquet"))
    data_files = (
        path for path in files if not any(part.startswith("_") for part in path.parts)
    )
    return {str(path): Path(table_dir, path).stat().st_mtime_ns for path in data_files}


def _to_arrow(schema: StructType, rows: Iterable[tuple | Mapping]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))

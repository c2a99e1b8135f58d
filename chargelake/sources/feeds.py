"""Readers for the source feeds, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from chargelake import schemas
from chargelake.sources import filesystem
from chargelake.sources.parquet import read_table

# Cap the batch size so that a failure does not force an entire backlog to be reprocessed.
FILES_PER_BATCH = 10_000

# By default a file stream silently skips files that are a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "365000d"


def feed_path(data_dir: str, name: str) -> str:
    """Return the path of feed ``name`` in ``data_dir``, which may be a Parquet file or a folder of them."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of :data:`chargelake.schemas.FEEDS` from a data folder."""
    return read_table(spark, feed_path(data_dir, name), schemas.FEEDS[name])


def read_pv_systems_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the PV system metadata CSV, a spreadsheet export with quoted fields and multiline remarks."""
    return spark.read.csv(
        path,
        schema=schemas.PV_SYSTEMS,
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        mode="FAILFAST",
    )


def create_file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Create a stream reader that reads new files regardless of age, up to ``max_files`` per micro-batch."""
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    )


def stream_table(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream."""
    filesystem.require_exists(spark, path, "stream source")
    if not filesystem.is_folder(spark, path):
        # The file source accepts a folder or a glob pattern, but not a plain file path.
        path = f"{filesystem.escape_glob(path[:-1])}[{path[-1]}]"
    return (
        create_file_stream_reader(spark, max_files)
        .schema(schema)
        .parquet(path)
        .select(*schema.names)
    )

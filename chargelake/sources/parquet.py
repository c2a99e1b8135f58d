"""Read and write partitioned and unpartitioned Parquet tables."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    floor,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from chargelake.session import use_small_tasks
from chargelake.sources import filesystem

SUCCESS_MARKER = "_SUCCESS"

# The folder name for a null or empty partition value, and the characters that are escaped in folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED_CHARS = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

# A partition with more than this share of the rows being written is salted into this many buckets.
_HOT_PARTITION_SHARE = 0.05
_HOT_SALT_BUCKETS = 64

# This many readings take up about 400 MB in a hash table.
_ROWS_PER_TASK = 1 << 21

# Keep adjacent rows together so that partial aggregation before a shuffle stays effective.
_ROWS_PER_RUN = 1024

# Every slice decodes the whole table, so beyond this many slices it is cheaper to let tasks spill.
_MAX_SALT_BUCKETS = 32


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer knows to be empty."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned or unpartitioned table, with its columns in schema order."""
    filesystem.require_exists(spark, path, "table")
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def in_slices(stored: DataFrame) -> DataFrame:
    """Split the scan of a table from :func:`read_table` into tasks small enough for aggregation or sorting.

    Spark assigns each row group to a single task, and a typical 128 MB row group holds tens of millions of readings.
    Rows per task are counted first, which reads no columns. If there are too many, several tasks read the same row
    group and each keeps one slice. A shuffle would not help, because the shuffle writer also buffers the task's rows.
    The count also sizes the session's shuffles, since sizing by bytes gives too few tasks for a well-compressed table.
    """
    task_counts_df = stored.groupBy(spark_partition_id()).count()
    n_rows, max_task_rows = task_counts_df.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    use_small_tasks(stored.sparkSession, n_rows=n_rows)
    n_slices = min(-(-max_task_rows // _ROWS_PER_TASK), _MAX_SALT_BUCKETS)
    if n_slices <= 1:
        return stored
    slice_no = floor(col("_metadata.row_index") / _ROWS_PER_RUN) % n_slices
    return reduce(
        DataFrame.union, (stored.filter(slice_no == i) for i in range(n_slices))
    )


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite an entire table and return a DataFrame that reads it back."""
    overwrite_table(
        rebalance_partitions(rows, partition_by) if partition_by else rows,
        path,
        partition_by,
    )
    return read_table(rows.sparkSession, path, rows.schema)


def overwrite_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), *, mark: bool = True
) -> None:
    """Overwrite an entire table without repartitioning ``rows``. Write a success marker if ``mark`` is true."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": mark,
    }
    rows.write.mode("overwrite").options(**options).partitionBy(*partition_by).parquet(
        path
    )


def rebalance_partitions(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance ``rows`` by the partition columns so that a write produces a few well-sized files.

    Rebalancing splits large partitions across tasks and coalesces small ones.
    """
    return rows.hint("rebalance", *partition_by)


def rebalance_with_salt(
    rows: DataFrame, partition_by: Sequence[str], salt: Column
) -> DataFrame:
    """Rebalance like :func:`rebalance_partitions`, but first count rows and split hot partitions by ``salt``.

    Rebalancing uses compressed size, so it underestimates skew from many similar rows. Counting detects that skew
    directly, and is cheap when ``rows`` is a plain table scan. ``salt`` must be deterministic across task retries.
    """
    partition_hash = xxhash64(*partition_by)
    is_hot = col("count") > _HOT_PARTITION_SHARE * rows.agg(count(lit(1))).scalar()
    hot_keys = [
        key for key, _ in rows.groupBy(partition_hash).count().filter(is_hot).collect()
    ]
    salted_df = rows.withColumn(
        "_slice",
        when(partition_hash.isin(hot_keys), pmod(salt, lit(_HOT_SALT_BUCKETS))),
    )
    return salted_df.hint("rebalance", *partition_by, "_slice").drop("_slice")


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Dynamically overwrite the partitions present in ``rows``, leaving all others untouched."""
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*partition_by).parquet(path)
    filesystem.write_text(rows.sparkSession, f"{path}/{SUCCESS_MARKER}")


def set_partitions(
    rows: DataFrame, path: str, column: str, partitions: Collection[str]
) -> int:
    """Overwrite ``partitions`` with ``rows``, truncating any that receive no rows. Return the written row count."""
    spark = rows.sparkSession
    observation = Observation()
    metrics = count(lit(1)).alias("n_rows"), collect_set(column).cast(
        "array<string>"
    ).alias("partitions")
    overwrite_partitions(rows.observe(observation, *metrics), path, [column])

    unwritten_partitions = set(partitions) - set(observation.get["partitions"])
    if unwritten_partitions:
        empty_df = create_empty_table(spark, rows.schema).drop(column)
        for value in unwritten_partitions.intersection(
            list_partition_values(spark, path, column)
        ):
            empty_df.write.mode("overwrite").parquet(f"{path}/{column}={value}")
    return observation.get["n_rows"]


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the values of a table's first partition column, exactly as they appear in the folder names."""
    return [
        name.removeprefix(f"{column}=")
        for name in filesystem.list_children(spark, path, f"{column}=*")
    ]


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    column: str,
    partitions: Collection[str],
) -> DataFrame:
    """Read the given partitions of a table without listing the files in other partitions."""
    existing_partitions = sorted(
        set(partitions).intersection(list_partition_values(spark, path, column))
    )
    if not existing_partitions:
        return create_empty_table(spark, schema)
    folders = [f"{path}/{column}={value}" for value in existing_partitions]
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*folders)
        .select(*schema.names)
    )


def get_partition_folders(rows: DataFrame, partition_by: Sequence[str]) -> list[str]:
    """Return the partition folders that ``rows`` would be written to, relative to the table root."""

    def format_folder_name(column: str, value: str | None) -> str:
        return f"{column}=" + _ESCAPED_CHARS.sub(
            lambda match: f"%{ord(match[0]):02X}", value or NULL_PARTITION
        )

    partitions = (
        rows.select(*(col(column).cast("string") for column in partition_by))
        .distinct()
        .collect()
    )
    return sorted(
        "/".join(map(format_folder_name, partition_by, values)) for values in partitions
    )


def list_data_files(
    spark: SparkSession, path: str, *partition_columns: str
) -> DataFrame:
    """List the ``path``, ``modificationTime`` and ``length`` of each file in a table, without opening any files.

    ``partition_columns`` takes DDL definitions, such as ``"site string"``, for columns that must skip type inference.
    """
    filesystem.require_exists(spark, path, "table")
    schema_ddl = ", ".join(
        [
            "path string, modificationTime timestamp, length long, content binary",
            *partition_columns,
        ]
    )
    if not filesystem.list_children(spark, path):
        return create_empty_table(spark, StructType.fromDDL(schema_ddl)).drop("content")
    return spark.read.load(path, "binaryFile", schema_ddl).drop("content")

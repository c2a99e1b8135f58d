"""Stream a partitioned Parquet lake that consists of a large number of small files.

Spark's file stream source keeps every file name in driver memory and spends milliseconds opening each file. Instead,
the executors list the lake, an anti join against a stored index finds new files, and tasks read them through Arrow.
"""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, regexp_extract, url_decode, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chargelake.sources import tree_tasks
from chargelake.sources.feeds import create_file_stream_reader
from chargelake.sources.parquet import NULL_PARTITION
from chargelake.sources.scratch import workspace
from chargelake.sources.session_logs import LISTING_SCHEMA, list_files, index_new_files

# Matches marker files, checksums and in-progress writes.
_HIDDEN_NAME_PATTERN = re.compile(r"^\.|^_[^=]*$|\._COPYING_$")


def index_new_data_files(spark: SparkSession, lake_dir: str, index_dir: str) -> None:
    """Append newly discovered, non-empty data files to the file index in ``index_dir``."""
    with workspace(spark, "listing") as store:
        index_new_files(
            list_files(spark, lake_dir, [""], "", store, _HIDDEN_NAME_PATTERN).where(
                "n_bytes > 0"
            ),
            index_dir,
            store,
        )


def stream_rows(
    spark: SparkSession, index_dir: str, schema: StructType, partition_column: str
) -> DataFrame:
    """Stream each file indexed by :func:`index_new_data_files` once, parsing ``partition_column`` from its path."""
    raw_value = url_decode(
        regexp_extract("file_path", rf"(?:^|/){partition_column}=([^/]*)/", 1)
    )
    files_df = (
        create_file_stream_reader(spark)
        .schema(LISTING_SCHEMA)
        .parquet(index_dir)
        .select("root", "file_path", raw_value.alias("label"))
    )
    repartitioned_df = files_df.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "file_path"
    )
    read_files = partial(tree_tasks.read_tables, to_arrow_schema(schema))
    df = repartitioned_df.mapInArrow(
        read_files, schema.toNullable().add("label", "string")
    )

    parsed_value = nullif("label", lit(NULL_PARTITION)).cast(
        schema[partition_column].dataType
    )
    partition_value = when(col("label") != "", parsed_value).otherwise(
        col(partition_column)
    )
    return df.withColumn(partition_column, partition_value).drop("label")

"""Scratch space on the cluster's shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chargelake.errors import MissingInputError
from chargelake.session import using_settings
from chargelake.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

# A step's shuffle files are no longer needed once its result is materialized.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    folder = f"{get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    filesystem.make_temporary_folder(spark, folder)
    return folder


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage of a result that is read several times, and gives the optimizer its actual size.
    Any ``partition_by`` columns come last in the returned schema.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes an intermediate result as a temporary table and returns that table.

    The tables are deleted when the context exits, so use :func:`materialize` for results that must outlive it.
    """
    with filesystem.working_folder(
        spark, get_checkpoint_dir(spark), label
    ) as folder, using_settings(spark, _STEP_SETTINGS):

        def materialize_step(rows: DataFrame) -> DataFrame:
            path = f"{folder}/{uuid.uuid4().hex}"
            rows.write.parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        yield materialize_step


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that setting out."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise MissingInputError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chargelake-"))
    return sc.getCheckpointDir()

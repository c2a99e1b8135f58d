"""List and read meter logs stored as ``<root>/<site>/<any folders>/<session>.csv.gz``.

Spark's file sources skip names that begin with ``_`` or ``.``, and its text reader alters byte-order marks and line
endings. Station names can have those prefixes, and bronze must preserve the raw text. The executors therefore list
and decompress the logs through Arrow's file systems, and neither file names nor contents pass through the driver.

Only the file listing is shuffled. Each task then holds whole site-date groups and can write without another shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, explode, lit, pmod, xxhash64
from pyspark.sql.types import LongType, StringType, StructType

from chargelake.functions.identity import LOG_SUFFIX, parse_log_path
from chargelake.operators.stacking import union_by_name
from chargelake.sources import filesystem, tree_tasks
from chargelake.sources.feeds import FILES_PER_BATCH, create_file_stream_reader
from chargelake.sources.scratch import Materializer, materialize, workspace

LISTING_SCHEMA = (
    StructType()
    .add("root", StringType())
    .add("file_path", StringType())
    .add("n_bytes", LongType())
)

# Target compressed bytes per task for one site and date, and the estimated cost in bytes of opening a file.
SLICE_BYTES = 16 * 1024 * 1024
_OPEN_COST_BYTES = 16 * 1024


def list_sites(spark: SparkSession, root: str) -> list[str]:
    """List the site folders under ``root``."""
    filesystem.require_exists(spark, root, "source folder")
    return filesystem.list_subfolders(spark, root)


def list_logs(
    spark: SparkSession,
    root: str,
    sites: Sequence[str] | None = None,
    store: Materializer | None = None,
) -> DataFrame:
    """List the logs for ``sites``, or all logs if omitted, as :data:`LISTING_SCHEMA` rows. See :func:`list_files`."""
    return list_files(
        spark,
        root,
        [""] if sites is None else list(dict.fromkeys(sites)),
        LOG_SUFFIX,
        store,
    )


def list_files(
    spark: SparkSession,
    root: str,
    folders: list[str],
    suffix: str,
    store: Materializer | None = None,
    hidden: re.Pattern | None = None,
) -> DataFrame:
    """Recursively list files under ``folders`` as :data:`LISTING_SCHEMA` rows, skipping names that match ``hidden``.

    Each folder is listed once. A task walks a bounded number of folders, and the next pass redistributes the rest.
    ``store`` materializes the listing, by default until the application exits. A missing folder raises an error.
    """
    for folder in folders:
        filesystem.require_exists(spark, f"{root}/{folder}", "source folder")
    root_uri = re.sub(r"^s3[an]:", "s3:", filesystem.to_uri(spark, root))
    walk = partial(tree_tasks.walk, root_uri, suffix, hidden=hidden)
    store = store or partial(materialize, label="listing")

    listing_dfs = []
    pending_df = spark.range(0, 1, 1, 1).select(
        explode(lit(folders).cast("array<string>")).alias("file_path")
    )
    is_folder = col("n_bytes").isNull()
    while True:
        observation = Observation()
        entries_df = pending_df.mapInArrow(walk, "file_path string, n_bytes long")
        entries_df = store(
            entries_df.observe(observation, count_if(is_folder).alias("n_folders"))
        )
        listing_dfs.append(entries_df.filter(~is_folder))
        if not observation.get["n_folders"]:
            return union_by_name(listing_dfs).select(lit(root_uri).alias("root"), "*")
        n_tasks = min(observation.get["n_folders"], _get_shuffle_partitions(spark))
        pending_df = (
            entries_df.filter(is_folder).select("file_path").repartition(n_tasks)
        )


def read_logs(listing_df: DataFrame) -> DataFrame:
    """Decompress the listed logs into *pieces*, chunks of bounded size, regardless of how large each log is.

    Each piece has ``file_path``, its data lines in ``text``, the line offset ``lines_before`` and an ``is_first``
    flag, plus the file-level metadata ``header``, ``n_lines`` and ``is_rectangular``.
    """
    path_fields = parse_log_path("file_path")
    keyed_df = listing_df.withColumn(
        "site_date", xxhash64(path_fields["site"], path_fields["session_dt"])
    )
    n_slices = ceil(F.sum(col("n_bytes") + _OPEN_COST_BYTES) / SLICE_BYTES).alias(
        "n_slices"
    )
    repartitioned_df = keyed_df.join(
        keyed_df.groupBy("site_date").agg(n_slices), "site_date"
    ).repartition(
        _get_shuffle_partitions(listing_df.sparkSession),
        "site_date",
        pmod(xxhash64("file_path"), "n_slices"),
    )
    pieces_df = repartitioned_df.select("root", "file_path").mapInArrow(
        tree_tasks.unpack, tree_tasks.PIECE_COLUMNS
    )
    return pieces_df.withColumns(
        {name: col(name).cast("string") for name in ("header", "text")}
    )


def index_new_logs(
    spark: SparkSession, root: str, index_dir: str, max_files: int = FILES_PER_BATCH
) -> None:
    """Append newly discovered logs to the file index in ``index_dir``, up to ``max_files`` per batch."""
    with workspace(spark, "listing") as store:
        index_new_files(
            list_logs(spark, root, store=store), index_dir, store, max_files
        )


def index_new_files(
    listing_df: DataFrame, index_dir: str, store: Materializer, max_files: int = 0
) -> None:
    """Append unindexed rows of ``listing_df`` to ``index_dir``, up to ``max_files`` per index file (0 for no limit)."""
    spark = listing_df.sparkSession
    if filesystem.exists(spark, index_dir):
        listing_df = store(
            listing_df.join(
                spark.read.schema(LISTING_SCHEMA).parquet(index_dir),
                "file_path",
                "left_anti",
            )
        )
        if listing_df.isEmpty():
            return
    listing_df.hint("rebalance").write.mode("append").option(
        "maxRecordsPerFile", max_files
    ).parquet(index_dir)


def stream_listing(spark: SparkSession, index_dir: str) -> DataFrame:
    """Stream the file index written by :func:`index_new_logs`, emitting each entry once."""
    return (
        create_file_stream_reader(spark, max_files=1)
        .schema(LISTING_SCHEMA)
        .parquet(index_dir)
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

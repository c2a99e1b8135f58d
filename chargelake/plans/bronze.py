"""Ingest meter logs into bronze as raw text, partitioned by site and session date."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    lit,
    map_values,
    row_number,
    size,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from chargelake.errors import DataQualityError, MissingInputError
from chargelake.operators import landing, quality
from chargelake.operators.readings import has_valid_times
from chargelake.schemas import BRONZE_READINGS
from chargelake.session import use_unsorted_writes, using_settings
from chargelake.sources import filesystem, parquet, session_logs
from chargelake.sources.filing import PartitionIndex
from chargelake.sources.scratch import materialize
from chargelake.sources.swap import PartitionSwap
from chargelake.sources.upsert import in_partitions

PARTITION_COLUMNS = ["site", "session_dt"]
SESSION_KEYS = ["site", "session_id", "session_start_ts"]

# Track rejected files by hash bucket, not by name, so the observed metric stays small however many there are.
_FILE_BUCKET = "pmod(hash(file_path), 65536)"


@dataclass(frozen=True)
class IngestResult:
    """Result of an ingestion: the output path, the stored row count per site, and the rejected files."""

    path: str
    stored_rows: dict[str, int]
    refused: DataFrame


@dataclass(frozen=True)
class MergeResult:
    """Result of merging a delivery: the accepted rows, the quarantined rows, and the rejected files."""

    accepted: DataFrame
    set_aside: DataFrame
    refused: DataFrame


def is_partitioned(spark: SparkSession, bronze_dir: str) -> bool:
    """Return whether ``bronze_dir`` has this module's partitioned layout, rather than being a flat table."""
    return bool(parquet.list_partition_values(spark, bronze_dir, "site"))


def recover_and_open_store(spark: SparkSession, bronze_dir: str) -> PartitionSwap:
    """Complete any interrupted merge or compaction, and return a ``PartitionSwap`` for the next write."""
    use_unsorted_writes(spark)
    swap = PartitionSwap(spark, bronze_dir, PARTITION_COLUMNS)
    swap.settle()
    return swap


def read_bronze(
    spark: SparkSession, bronze_dir: str, schema: StructType = BRONZE_READINGS
) -> DataFrame:
    """Read the full bronze table."""
    if PartitionSwap(spark, bronze_dir, PARTITION_COLUMNS).pending():
        raise MissingInputError(
            f"a write to {bronze_dir} stopped half-way; run its job again"
        )
    df = parquet.read_table(spark, bronze_dir, schema)
    return (
        df.withColumn("site", site_from_partition())
        if is_partitioned(spark, bronze_dir)
        else df
    )


def read_folders(
    spark: SparkSession, bronze_dir: str, folders: Collection[str]
) -> DataFrame:
    """Read the given partition folders, merging the schemas of their files."""
    paths = [
        filesystem.escape_glob(f"{bronze_dir}/{name}")
        for name in filesystem.filter_existing(spark, bronze_dir, folders)
    ]
    if not paths:
        return parquet.create_empty_table(spark, BRONZE_READINGS)
    file_schema = (
        spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        .parquet(*paths)
        .schema
    )
    reader = spark.read.schema(
        StructType(
            [*file_schema, *(BRONZE_READINGS[name] for name in PARTITION_COLUMNS)]
        )
    )
    return (
        reader.option("basePath", bronze_dir)
        .parquet(*paths)
        .withColumn("site", site_from_partition())
    )


def site_from_partition() -> Column:
    """Return ``site`` with null mapped to empty. Partition paths cannot distinguish the two, and a site is never null."""
    return coalesce("site", lit(""))


def load_partition_index(
    spark: SparkSession, bronze_dir: str, index_dir: str
) -> PartitionIndex:
    """Load the index from session start day to bronze dates. For a partitioned table it is cached in ``index_dir``."""
    df = read_bronze(spark, bronze_dir)
    if not is_partitioned(spark, bronze_dir):
        return PartitionIndex.scan(df)
    return PartitionIndex.of_table(df, bronze_dir, f"{index_dir}/_bronze_filing.json")


def read_chunks(listing: DataFrame) -> DataFrame:
    """Read the listed logs as chunks tagged with their file's validation status."""
    return landing.build_chunks_from_pieces(session_logs.read_logs(listing))


def read_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the meter logs under ``source_dir`` into bronze rows without writing them."""
    return landing.bronze_rows(read_chunks(session_logs.list_logs(spark, source_dir)))


def write_bronze(df: DataFrame, bronze_dir: str) -> None:
    """Write bronze rows, overwriting only the site and date partitions present in ``df``."""
    recover_and_open_store(df.sparkSession, bronze_dir)
    rebalanced = parquet.rebalance_with_salt(
        df, PARTITION_COLUMNS, salt=xxhash64(*BRONZE_READINGS.names)
    )
    parquet.overwrite_partitions(rebalanced, bronze_dir, PARTITION_COLUMNS)


def ingest_logs(
    spark: SparkSession,
    source_dir: str,
    bronze_dir: str,
    sites: str | Sequence[str] | None = None,
    *,
    strict: bool = False,
    allow_drift: bool = False,
    max_rows: int | None = None,
) -> IngestResult:
    """Recursively ingest every ``*.csv.gz`` under the folders of ``sites`` (all sites by default).

    A file with an invalid name, header or line is rejected whole and listed with its reason; with ``strict``
    it fails the run before any row is written. ``allow_drift`` also accepts files with added, reordered or missing
    columns. ``max_rows`` makes the run a smoke test: it writes at most that many rows per site to
    ``<bronze_dir>_sample``, where they cannot overwrite a full partition.
    """
    sites = [sites] if isinstance(sites, str) else sites
    listing = session_logs.list_logs(spark, source_dir, sites)
    sites = (
        session_logs.list_sites(spark, source_dir)
        if sites is None
        else list(dict.fromkeys(sites))
    )
    if strict:
        _require_all_accepted(landing.refused_files(read_chunks(listing), allow_drift))

    if max_rows is None:
        path = bronze_dir
        rejected_files = _ingest_files(listing, path, allow_drift)
    else:
        path = f"{bronze_dir.rstrip('/')}_sample"
        chunks = read_chunks(listing)
        with using_settings(
            spark,
            {"spark.sql.optimizer.windowGroupLimitThreshold": str(max(max_rows, 0))},
        ):
            parquet.replace_table(
                sample_rows(chunks, max_rows, allow_drift), path, PARTITION_COLUMNS
            )
        rejected_files = landing.refused_files(chunks, allow_drift)
    return IngestResult(path, stored_rows(spark, path, sites), rejected_files)


def sample_rows(
    chunks: DataFrame, max_rows: int, allow_drift: bool = False
) -> DataFrame:
    """Return at most ``max_rows`` bronze rows per site, in one scan regardless of the number of sites.

    A site needs at most ``max_rows`` chunks and ``max_rows`` lines per chunk, so tasks drop the rest before the shuffle.
    """
    if max_rows < 0:
        raise ValueError("max_rows cannot be negative")
    site_window = Window.partitionBy("site").orderBy("file_path", "lines_before")
    eligible = chunks.filter(
        landing.is_file_accepted(allow_drift)
        & (size("lines") > 0)
        & (col("lines_before") < max_rows)
    )
    ranked = eligible.withColumn("lines", F.slice("lines", 1, max_rows)).withColumn(
        "rank", row_number().over(site_window)
    )
    remaining_quota = max_rows - F.sum(size("lines")).over(site_window) + size("lines")
    within_limit = (
        ranked.filter(col("rank") <= max_rows)
        .withColumn("room", remaining_quota)
        .filter("room > 0")
    )
    return landing.bronze_rows(
        within_limit.withColumn("lines", F.slice("lines", 1, col("room").cast("int"))),
        allow_drift,
    )


def stored_rows(
    spark: SparkSession, bronze_dir: str, sites: Sequence[str]
) -> dict[str, int]:
    """Count the stored rows for each of ``sites``, including those from earlier runs."""
    folders = [
        name
        for name in parquet.list_partition_values(spark, bronze_dir, "site")
        if unquote(name) in sites
    ]
    counts = quality.count_rows_by_site(
        parquet.read_partitions(spark, bronze_dir, BRONZE_READINGS, "site", folders)
    )
    return dict.fromkeys(sites, 0) | dict(counts.collect())


def reload_partitions(
    spark: SparkSession, source_dir: str, bronze_dir: str
) -> DataFrame:
    """Ingest a delivery into an existing table, and report each partition's row count before and after.

    ``outcome`` is ``added``, ``replaced`` or ``kept``. A replaced partition may shrink: the delivery is
    treated as a full snapshot of each site and date it contains.
    """

    # Every write generates new file names, so a partition is untouched if and only if its file names are unchanged.
    def get_partition_stats(suffix: str) -> DataFrame:
        fingerprint = F.max(xxhash64("_metadata.file_name")).alias(f"stamp_{suffix}")
        return (
            read_bronze(spark, bronze_dir)
            .groupBy(*PARTITION_COLUMNS)
            .agg(F.count(lit(1)).alias(f"rows_{suffix}"), fingerprint)
        )

    stats_before = materialize(get_partition_stats("before"), "partitions")
    _ingest_files(
        session_logs.list_logs(spark, source_dir), bronze_dir, allow_drift=False
    )
    is_untouched = col("stamp_before") == col("stamp_after")
    outcome = (
        when(col("rows_before").isNull(), "added")
        .when(is_untouched, "kept")
        .otherwise("replaced")
    )
    return (
        get_partition_stats("after")
        .join(stats_before, PARTITION_COLUMNS, "left")
        .select(
            *PARTITION_COLUMNS,
            zeroifnull("rows_before").alias("rows_before"),
            "rows_after",
            outcome.alias("outcome"),
        )
    )


def merge_logs(
    spark: SparkSession, source_dir: str, bronze_dir: str, *, allow_drift: bool = False
) -> MergeResult:
    """Upsert new, late and re-sent logs into an existing table by session key.

    An incoming session replaces all its existing rows, across all date partitions. If only the existing rows have a
    reading with valid times, they are kept and the incoming rows are quarantined under ``_set_aside``. Other sessions
    and the files of unaffected partitions are preserved. Merging the same delivery again changes no rows.
    """
    swap = recover_and_open_store(spark, bronze_dir)
    partition_index = load_partition_index(spark, bronze_dir, bronze_dir)
    chunks = materialize(
        read_chunks(session_logs.list_logs(spark, source_dir)), "delivered-logs"
    )
    incoming_rows = landing.bronze_rows(chunks, allow_drift)
    incoming_sessions = materialize(
        _group_sessions_by_date(incoming_rows), "delivered-sessions"
    )

    partition_filter = in_partitions(
        "session_dt",
        partition_index.dates_with(PartitionIndex.scan(incoming_sessions).days_in()),
    )
    existing_sessions = _group_sessions_by_date(
        read_bronze(spark, bronze_dir)
        .filter(partition_filter)
        .join(incoming_sessions, SESSION_KEYS, "left_semi")
    )
    existing_sessions = materialize(existing_sessions, "held-sessions")
    protected_sessions = existing_sessions.filter("is_valid").join(
        incoming_sessions.filter("is_valid"), SESSION_KEYS, "left_anti"
    )
    upsert_sessions, accepted_rows = (
        df.join(protected_sessions, SESSION_KEYS, "left_anti")
        for df in (incoming_sessions, incoming_rows)
    )

    affected_sessions = upsert_sessions.unionByName(
        existing_sessions.join(protected_sessions, SESSION_KEYS, "left_anti")
    )
    if folders := parquet.get_partition_folders(affected_sessions, PARTITION_COLUMNS):
        unchanged_rows = read_folders(spark, bronze_dir, folders).join(
            upsert_sessions, SESSION_KEYS, "left_anti"
        )
        merged = accepted_rows.unionByName(unchanged_rows, allowMissingColumns=True)
        swap.commit(
            swap.stage(parquet.rebalance_partitions(merged, PARTITION_COLUMNS)),
            cleared=folders,
        )
    quarantined_rows = _write_audit_table(
        incoming_rows.join(protected_sessions, SESSION_KEYS, "left_semi"),
        f"{bronze_dir}/_set_aside",
    )
    return MergeResult(
        accepted_rows,
        quarantined_rows,
        _write_audit_table(
            landing.refused_files(chunks, allow_drift), f"{bronze_dir}/_refused"
        ),
    )


def recover_drifted_logs(
    spark: SparkSession, source_dir: str, recovered_dir: str
) -> DataFrame:
    """Write the rows of files rejected for schema drift to ``recovered_dir``, mapping columns by name."""
    chunks = read_chunks(session_logs.list_logs(spark, source_dir))
    return parquet.replace_table(landing.recover_drifted(chunks), recovered_dir)


def count_schema_drift(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count the rows from logs with schema drift, and their values in unknown columns, per site and date."""
    schema = StructType(
        [*BRONZE_READINGS, *StructType.fromDDL("extra_fields map<string, string>")]
    )
    n_values = array_size(array_remove(map_values("extra_fields"), ""))
    counts = F.count("extra_fields").alias("recovered_rows"), zeroifnull(
        F.sum(n_values)
    ).alias("extra_values")
    return (
        read_bronze(spark, bronze_dir, schema).groupBy(*PARTITION_COLUMNS).agg(*counts)
    )


def _ingest_files(listing: DataFrame, bronze_dir: str, allow_drift: bool) -> DataFrame:
    """Write the accepted rows, and return the rejected files, which are recorded under ``_refused``.

    The write observes the hash buckets of rejected files, so listing them rereads only the files in those buckets.
    """
    recover_and_open_store(listing.sparkSession, bronze_dir)
    observation = Observation()
    rejected_buckets = collect_set(
        when(~landing.is_file_accepted(allow_drift), expr(_FILE_BUCKET))
    ).alias("buckets")
    chunks = read_chunks(listing).observe(observation, rejected_buckets)
    parquet.overwrite_partitions(
        landing.bronze_rows(chunks, allow_drift), bronze_dir, PARTITION_COLUMNS
    )

    buckets_sql = ", ".join(map(str, observation.get["buckets"]))
    candidate_files = listing.filter(
        f"{_FILE_BUCKET} IN ({buckets_sql})" if buckets_sql else "false"
    )
    return _write_audit_table(
        landing.refused_files(read_chunks(candidate_files), allow_drift),
        f"{bronze_dir}/_refused",
    )


def _write_audit_table(df: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return parquet.replace_table(df.hint("rebalance"), path)


def _group_sessions_by_date(df: DataFrame) -> DataFrame:
    return df.groupBy(*SESSION_KEYS, "session_dt").agg(
        F.max(has_valid_times()).alias("is_valid")
    )


def _require_all_accepted(rejected_files: DataFrame) -> None:
    count, example = rejected_files.agg(
        F.count(lit(1)), F.min(concat_ws(": ", "file_path", "file_status"))
    ).first()
    if count:
        raise DataQualityError(
            f"{count:,} files cannot land, the first being {example}"
        )

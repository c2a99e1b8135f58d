"""Parse raw meter logs into bronze rows.

Logs are first split into *chunks*: rows that hold consecutive data ``lines`` of a file together with
file-level metadata. All later steps process each chunk independently, without a shuffle.

Lines end with LF or CRLF. The first line is the header, and the data lines are the non-empty lines after
it. Every comma is a field delimiter, and nothing is trimmed or unquoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    col,
    concat_ws,
    explode,
    get,
    lit,
    map_entries,
    map_from_arrays,
    octet_length,
    posexplode,
    replace,
    size,
    split,
    transform,
    when,
)

from chargelake.functions.identity import LOG_SUFFIX, parse_log_path
from chargelake.functions.nulls import empty_to_null
from chargelake.schemas import LOG_COLUMNS, LOG_HEADER

IDENTITY_COLUMNS = ("site", "session_id", "session_start_ts", "session_dt")
RAW_FIELDS = ("reading_ts_raw", *LOG_COLUMNS.values())


def build_chunks_from_texts(files: DataFrame, text_col: str = "file_text") -> DataFrame:
    """Build one chunk per row from ``file_path`` and the full file contents in ``text_col``."""
    all_lines = split(replace(col(text_col), lit("\r\n"), lit("\n")), "\n")
    chunks = files.select("file_path", all_lines.alias("all_lines")).select(
        "file_path",
        col("all_lines")[0].alias("header"),
        array_remove(F.slice("all_lines", 2, size("all_lines")), "").alias("lines"),
    )
    comma_counts = array_append(
        transform("lines", _count_commas), _count_commas(col("header"))
    )
    file_metadata = {
        "is_first": lit(True),
        "lines_before": lit(0).cast("long"),
        "n_lines": size("lines").cast("long"),
        "is_rectangular": size(array_distinct(comma_counts)) == 1,
    }
    return _with_file_status(chunks.withColumns(file_metadata))


def build_chunks_from_pieces(file_splits: DataFrame) -> DataFrame:
    """Build one chunk per file split read by :mod:`chargelake.sources.session_logs`."""
    return _with_file_status(
        file_splits.withColumn("lines", array_remove(split("text", "\n"), "")).drop(
            "text"
        )
    )


def is_file_accepted(allow_drift: bool = False) -> Column:
    """Return whether a chunk's file is accepted. ``allow_drift`` also accepts files :func:`recover_drifted` can parse."""
    is_ok = col("file_status") == "ok"
    return is_ok | _is_recoverable() if allow_drift else is_ok


def file_catalog(chunks: DataFrame) -> DataFrame:
    """Return one row per file, with the identifiers parsed from its path, its data line count and ``file_status``.

    The status is the first that applies: ``ignored`` (outside a site, or not a log), ``bad_name``,
    ``bad_header``, ``bad_rows`` (a line with too few or too many fields) or ``ok``.
    """
    return chunks.filter("is_first").select(
        "file_path", *IDENTITY_COLUMNS, "n_lines", "file_status"
    )


def refused_files(chunks: DataFrame, allow_drift: bool = False) -> DataFrame:
    """Return the catalog rows of files that cannot be ingested."""
    return file_catalog(chunks.filter(~is_file_accepted(allow_drift)))


def raw_rows(chunks: DataFrame) -> DataFrame:
    """Return one row per data line of each accepted file, with its path, identity columns and raw fields."""
    lines = chunks.select(
        "file_path",
        *IDENTITY_COLUMNS,
        explode(when(is_file_accepted(), col("lines"))).alias("line"),
    )
    fields = [
        _get_field(lit(position)).alias(name)
        for position, name in enumerate(RAW_FIELDS)
    ]
    return lines.withColumn("fields", split("line", ",")).select(
        "file_path", *IDENTITY_COLUMNS, *fields
    )


def bronze_rows(chunks: DataFrame, allow_drift: bool = False) -> DataFrame:
    """Parse accepted files into bronze rows. Values remain raw strings, and duplicates are kept.

    ``allow_drift`` includes files with schema drift and adds ``extra_fields``, a map of a recovered row's unknown
    column names to values. It is null if and only if the row's file has the standard header.
    """
    if not allow_drift:
        return raw_rows(chunks).drop("file_path")
    return _extract_fields_by_name(chunks, is_file_accepted(allow_drift)).select(
        *IDENTITY_COLUMNS, *RAW_FIELDS, "extra_fields"
    )


def recover_drifted(chunks: DataFrame) -> DataFrame:
    """Recover files rejected for a non-standard header by matching columns by name.

    This is safe when the first column is still the unnamed timestamp, column names are unique and every
    line has the header's field count. Missing columns are null, and unknown ones are kept in ``extra_fields`` as
    ``name=value`` pairs. ``line_no`` is the 1-based index of the data line within its file.
    """
    pairs = transform(
        map_entries("extra_fields"),
        lambda entry: concat_ws("=", entry["key"], entry["value"]),
    )
    extra_fields = empty_to_null(array_join(pairs, ";")).alias("extra_fields")
    return _extract_fields_by_name(chunks, _is_recoverable()).select(
        "file_path", "line_no", *RAW_FIELDS, extra_fields
    )


def _is_recoverable() -> Column:
    header_names = split("header", ",")
    has_usable_header = (header_names[0] == "") & (
        size(array_distinct(header_names)) == size(header_names)
    )
    return (
        (col("file_status") == "bad_header") & col("is_rectangular") & has_usable_header
    )


def _extract_fields_by_name(chunks: DataFrame, file_filter: Column) -> DataFrame:
    header_names = split("header", ",")
    known_names = lit(["", *LOG_COLUMNS])

    def get_positions(names: Column) -> Column:
        return transform(
            names, lambda name: array_position(header_names, name).cast("int") - 1
        )

    unknown_names = array_except(header_names, known_names)
    lines = chunks.select(
        "file_path",
        *IDENTITY_COLUMNS,
        "lines_before",
        get_positions(known_names).alias("known_at"),
        get_positions(unknown_names).alias("unknown_at"),
        when(col("header") != LOG_HEADER, unknown_names).alias("unknown"),
        when(file_filter, col("lines")).alias("lines"),
    ).select("*", posexplode("lines").alias("position", "line"))
    return lines.withColumn("fields", split("line", ",")).select(
        "file_path",
        *IDENTITY_COLUMNS,
        (col("lines_before") + col("position") + 1).alias("line_no"),
        *(
            _get_field(col("known_at")[index]).alias(name)
            for index, name in enumerate(RAW_FIELDS)
        ),
        map_from_arrays(
            "unknown", transform("unknown_at", lambda pos: get("fields", pos))
        ).alias("extra_fields"),
    )


def _get_field(position: Column) -> Column:
    return empty_to_null(get("fields", position))


def _count_commas(line: Column) -> Column:
    return octet_length(line) - octet_length(replace(line, lit(",")))


def _with_file_status(chunks: DataFrame) -> DataFrame:
    status = (
        when(col("site").isNull() | ~col("file_path").endswith(LOG_SUFFIX), "ignored")
        .when(col("session_dt").isNull(), "bad_name")
        .when(col("header") != LOG_HEADER, "bad_header")
        .when(~col("is_rectangular"), "bad_rows")
        .otherwise("ok")
    )
    return chunks.withColumns(parse_log_path("file_path")).withColumn(
        "file_status", status
    )

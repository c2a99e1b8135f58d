"""Parse raw bronze rows into typed meter readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, from_json, to_json, when

from chargelake.functions.identity import session_uid
from chargelake.functions.parsing import (
    parse_instant,
    parse_number,
    parse_timestamp_ntz,
)
from chargelake.schemas import BRONZE_READINGS, MEASURES, SILVER_READINGS


def typed_readings(bronze: DataFrame) -> DataFrame:
    """Build keyed, typed silver readings from bronze rows where both timestamps are valid. Duplicates are kept."""
    return cast_measures(
        parse_session_start(parse_reading_time(add_session_key(bronze)))
    ).select(*SILVER_READINGS.names)


def add_session_key(bronze: DataFrame) -> DataFrame:
    """Add ``session_uid`` and rename ``session_id`` to ``station_id``. Requires the unparsed ``session_start_ts``."""
    key = session_uid("site", "session_id", "session_start_ts")
    return bronze.withColumn("session_uid", key).withColumnRenamed(
        "session_id", "station_id"
    )


def parse_reading_time(df: DataFrame) -> DataFrame:
    """Parse ``reading_ts_raw`` into the timestamp ``reading_ts``, dropping rows that fail to parse."""
    return _keep_parsed(df, "reading_ts", parse_instant("reading_ts_raw"))


def parse_session_start(df: DataFrame) -> DataFrame:
    """Parse ``session_start_ts`` as a timestamp without time zone, dropping rows that fail to parse."""
    return _keep_parsed(df, "session_start_ts", parse_timestamp_ntz("session_start_ts"))


def cast_measures(df: DataFrame) -> DataFrame:
    """Cast the five measures to numbers. Invalid values become null and the row is kept."""
    return df.withColumns({name: parse_number(name) for name in MEASURES})


def has_valid_times() -> Column:
    """Return a predicate that is true when both timestamps of a bronze row are valid."""
    return (
        parse_timestamp_ntz("session_start_ts").isNotNull()
        & parse_instant("reading_ts_raw").isNotNull()
    )


def parse_or_wrap_readings(bronze: DataFrame) -> DataFrame:
    """Return the output of :func:`typed_readings` together with the rejected rows, so one write can store both.

    Only rejected rows have a null ``session_dt``. Each is serialized as JSON into its ``session_uid``.
    """
    parsed = bronze
    for name, timestamp in (
        ("start", parse_timestamp_ntz("session_start_ts")),
        ("reading_ts", parse_instant("reading_ts_raw")),
    ):
        parsed = parsed.withColumn(name, explode(array(timestamp)))
    is_valid = col("start").isNotNull() & col("reading_ts").isNotNull()
    row_json = to_json(
        array(*(col(name).cast("string") for name in BRONZE_READINGS.names))
    )
    columns = {
        "session_uid": when(
            is_valid, session_uid("site", "session_id", "session_start_ts")
        ).otherwise(row_json),
        "station_id": col("session_id"),
        "session_start_ts": when(is_valid, col("start")),
        "reading_ts": when(is_valid, col("reading_ts")),
        "session_dt": when(is_valid, col("session_dt")),
    }
    return cast_measures(parsed.withColumns(columns)).select(*SILVER_READINGS.names)


def unwrap_rejected_rows(df: DataFrame) -> DataFrame:
    """Restore the rejected bronze rows that :func:`parse_or_wrap_readings` serialized as JSON."""
    raw_values = df.select(from_json("session_uid", "array<string>").alias("texts"))
    return raw_values.select(
        *(
            col("texts")[i].cast(field.dataType).alias(field.name)
            for i, field in enumerate(BRONZE_READINGS)
        )
    )


def rejected_readings(bronze: DataFrame) -> DataFrame:
    """Return the bronze rows that :func:`typed_readings` rejects, with the first matching reason in ``problem``."""
    raw_ts = col("reading_ts_raw")
    has_invalid_start = parse_timestamp_ntz("session_start_ts").isNull()
    reason = (
        when(has_invalid_start, "bad_start")
        .when(raw_ts.isNull() | (raw_ts == ""), "missing_time")
        .when(parse_instant("concat(reading_ts_raw, 'Z')").isNotNull(), "no_offset")
        .otherwise("bad_time")
    )
    return bronze.filter(
        has_invalid_start | parse_instant("reading_ts_raw").isNull()
    ).withColumn("problem", reason)


def _keep_parsed(df: DataFrame, output_col: str, parse_expr: Column) -> DataFrame:
    # Predicate pushdown would inline the parse expression into the filter and evaluate it twice per row. The
    # optimizer does not push this filter past a generator, and exploding a single value has negligible cost.
    return df.withColumn(output_col, explode(array(parse_expr))).filter(
        col(output_col).isNotNull()
    )

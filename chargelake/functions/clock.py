"""UTC date and time arithmetic, computed on epoch seconds to be independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_from_unix_date,
    expr,
    lit,
    sequence,
    transform,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
)

SECONDS_PER_QUARTER_HOUR = 900
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def time_bucket_index(instant: str, bucket_seconds: int) -> Column:
    """Return the epoch-based index of the ``bucket_seconds``-wide time bucket containing ``instant``."""
    return expr(_time_bucket_sql(instant, bucket_seconds))


def time_bucket_start(instant: str, bucket_seconds: int) -> Column:
    """Truncate ``instant`` to the start of its time bucket."""
    return expr(
        f"timestamp_seconds({_time_bucket_sql(instant, bucket_seconds)} * {bucket_seconds})"
    )


def utc_date(instant: str) -> Column:
    """Return the UTC date of ``instant``."""
    return expr(
        f"date_from_unix_date(int({_time_bucket_sql(instant, SECONDS_PER_DAY)}))"
    )


def utc_month(instant: str) -> Column:
    """Return the first day of the UTC month containing ``instant``."""
    return trunc(utc_date(instant), "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``."""
    return unix_seconds(end) - unix_seconds(start)


def fractional_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def to_local_time(instant: str, time_zone: Column) -> Column:
    """Convert ``instant`` to local time in ``time_zone``, as a ``TIMESTAMP_NTZ``."""
    utc_time = expr(f"timestampadd(SECOND, unix_seconds({instant}), {EPOCH_NTZ})")
    return convert_timezone(lit("UTC"), time_zone, utc_time)


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def date_literal(day: date | str) -> Column:
    """Build a date literal from a date or a ``yyyy-MM-dd`` string. Unlike ``lit``, this works for every year."""
    return lit(str(day)).cast("date")


def dates_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Return an array of the dates from ``start_date`` to ``end_date`` inclusive."""
    return transform(
        sequence(unix_date(start_date), unix_date(end_date)),
        lambda day: date_from_unix_date(day),
    )


def _time_bucket_sql(instant: str, bucket_seconds: int) -> str:
    return f"floor(unix_seconds({instant}) / {bucket_seconds:d})"

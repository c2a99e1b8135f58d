"""Session identifiers for files and rows. A meter log identifies its session only through its file path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    contains,
    expr,
    lit,
    regexp_extract,
    substring_index,
    when,
)

from chargelake.functions.clock import week_start
from chargelake.functions.parsing import parse_date

# A meter log is named STATION-yyyy-MM-ddTHH-mm-ss-FRACTION.csv.gz. The capture groups are the station,
# date, time of day and fractional seconds.
LOG_SUFFIX = ".csv.gz"
LOG_NAME_PATTERN = (
    r"([A-Za-z0-9_-]+)-(\d{4}-\d\d-\d\d)T(\d\d-\d\d-\d\d)-(\d+)\.csv\.gz\z"
)


def parse_log_path(file_path: str) -> dict[str, Column]:
    """Derive bronze columns from a log's relative path.

    ``site`` is the top-level directory, if any. The other columns are null unless the file name is well formed
    and its date is valid. The time of day is passed through unchecked and is validated in silver.
    """
    station_sql, date_sql, time_sql, fraction_sql = (
        f"regexp_extract({file_path}, r'{LOG_NAME_PATTERN}', {group})"
        for group in (1, 2, 3, 4)
    )
    session_dt = parse_date(date_sql)
    session_start = expr(
        f"{date_sql} || 'T' || replace({time_sql}, '-', ':') || '.' || {fraction_sql}"
    )
    return {
        "site": when(contains(file_path, lit("/")), substring_index(file_path, "/", 1)),
        "session_id": when(session_dt.isNotNull(), expr(station_sql)),
        "session_start_ts": when(session_dt.isNotNull(), session_start),
        "session_dt": session_dt,
    }


def session_uid(
    site: Column | str, station_id: Column | str, start_text: Column | str
) -> Column:
    """Build the session key. It uses the raw start time string, so ``.5`` and ``.500`` produce different keys."""
    return concat_ws(":", site, station_id, start_text)


def start_week_from_uid(uid: Column | str) -> Column:
    """Return the week start (Monday) of the date in a session key as a string, or ``undated`` if it has no valid date.

    The value never changes on update, so it is a safe partition column for tables keyed by session.
    """
    start_date = regexp_extract(uid, r":(\d{4}-\d\d-\d\d)T", 1).try_cast("date")
    return coalesce(week_start(start_date).cast("string"), lit("undated"))

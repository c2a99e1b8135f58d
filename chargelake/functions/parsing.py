"""Strict parsers for string fields in meter logs. Invalid input returns null.

Spark's casts are fast but lenient: they accept ``1d`` as a number and ``2024-1-5`` as a timestamp. Each
parser therefore validates the format first and leaves conversion and calendar checks to the cast. These
expressions run for every reading, so they reference each expensive subexpression once and keep regexes short.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from chargelake.functions.clock import EPOCH_NTZ

_DECIMAL_CHARACTERS = r"[0-9.+\-eE ]+"
_DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIMESTAMP_NTZ = _DATE + r"T\d\d:\d\d:\d\d\.\d{1,6}"
_OFFSET_UP_TO_18_HOURS = r"[+-](?:(?:0\d|1[0-7])(?::?[0-5]\d)?|18(?::?00)?)"

_DATETIME_LENGTH = len("yyyy-MM-ddTHH:mm:ss")


def parse_number(text: str) -> Column:
    """Parse a finite number with optional sign, decimal point, exponent and surrounding spaces."""
    # Modulo infinity leaves finite numbers unchanged and turns an overflow such as 1e999 into NaN.
    number_sql = f"nanvl(try_cast({text} AS DOUBLE) % double('Infinity'), NULL)"
    return expr(f"if({_matches(text, _DECIMAL_CHARACTERS)}, {number_sql}, NULL)")


def parse_date(text: str) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return expr(f"if({_matches(text, _DATE)}, try_cast({text} AS DATE), NULL)")


def parse_timestamp_ntz(text: str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with one to six fractional digits as a ``TIMESTAMP_NTZ``."""
    return expr(
        f"if({_matches(text, _TIMESTAMP_NTZ)}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"
    )


def parse_instant(text: str) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ss`` timestamp followed by ``Z`` or a signed ``HH``, ``HHMM`` or ``HH:MM`` offset.

    The offset is subtracted arithmetically, and UTC timestamps skip the regex entirely. This is twice as fast
    as a regex match followed by a cast that looks up the time zone.
    """
    # The cast accepts a fraction only directly after the seconds, and at most two digits per field after the
    # year. So if it accepts 19 characters with a four-digit year and '.0' appended, every field is fully padded.
    has_year_and_time = (
        f"{text} >= '0001' AND instr({text}, '-') = 5 AND contains({text}, 'T')"
    )
    local_ts = (
        f"try_cast(substr({text}, 1, {_DATETIME_LENGTH}) || '.0' AS TIMESTAMP_NTZ)"
    )
    local_seconds = f"bigint(CAST({local_ts} - {EPOCH_NTZ} AS INTERVAL SECOND))"
    instant = f"timestamp_seconds({local_seconds} - {_offset_seconds_sql(text)})"
    return expr(f"if({has_year_and_time}, {instant}, NULL)")


def _offset_seconds_sql(text: str) -> str:
    tz_suffix = f"substr({text}, {_DATETIME_LENGTH + 1})"
    is_utc = f"(octet_length({text}) = {_DATETIME_LENGTH + 6} AND endswith({text}, '+00:00')) OR {tz_suffix} = 'Z'"
    sign = f"if(startswith({tz_suffix}, '-'), -1, 1)"
    hours = f"try_cast(substr({tz_suffix}, 2, 2) AS INT)"
    minutes = (
        f"if(length({tz_suffix}) > 3, try_cast(substr({tz_suffix}, -2) AS INT), 0)"
    )
    offset = f"{sign} * ({hours} * 3600 + {minutes} * 60)"
    return f"CASE WHEN {is_utc} THEN 0 WHEN {_matches(tz_suffix, _OFFSET_UP_TO_18_HOURS)} THEN {offset} END"


def _matches(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"

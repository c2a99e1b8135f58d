"""Synthetic meter logs with one edge case per file, and the manually computed mart rows expected from them."""

from __future__ import annotations

import gzip
from collections.abc import Mapping
from datetime import date
from pathlib import Path

from chargelake.schemas import LOG_HEADER


def make_log(*lines: str, header: str = LOG_HEADER) -> str:
    """Return the CSV text of a meter log with the given header and lines."""
    return "\n".join([header, *lines, ""])


FILES = {
    # An energy counter reset, with one non-numeric and one blank measurement.
    "office/7-1-10-2019-03-25T16-21-07-250913.csv.gz": make_log(
        "2019-03-25T16:24:50+00:00,0,32,208,IDLE,0,0",
        "2019-03-25T16:54:50+00:00,30.04,32,208,CHARGING,3.1,6.25",
        "2019-03-25T17:24:50+00:00,n/a,32,208,CHARGING,6.2004,",
        "2019-03-25T17:54:50+00:00,10,32,208,CHARGING,0.5,2",
    ),
    # Nested directories, a session spanning midnight, a non-UTC offset, energy exactly at the idle threshold,
    # and a duration in hours that is a rounding tie (0.085).
    "office/lot 2/east+%20/7-1-10-2019-03-25T23-58-00-000001.csv.gz": make_log(
        "2019-03-25T23:58:00+00:00,0,0,208,IDLE,0,0",
        "2019-03-25T17:03:06-07:00,0,0,208,IDLE,0.01,0",
    ),
    # A single blank reading.
    "office/7-1-11-2019-03-25T18-00-00-500000.csv.gz": make_log(
        "2019-03-25T18:00:05+00:00,,,,,,"
    ),
    # A duplicate row, and energy that exceeds the idle threshold but rounds down to it.
    "office/7-1-12-2019-03-26T08-00-00-000000.csv.gz": make_log(
        "2019-03-26T08:00:00+00:00,1,8,208,CHARGING,0,0.2",
        "2019-03-26T08:10:00+00:00,1,8,208,CHARGING,0.0104,0.2",
        "2019-03-26T08:10:00+00:00,1,8,208,CHARGING,0.0104,0.2",
    ),
    # Same file name as the first log at a different site, with power but no energy readings.
    "campus/7-1-10-2019-03-25T16-21-07-250913.csv.gz": make_log(
        "2019-03-25T16:25:00+00:00,16,16,208,CHARGING,,3.3",
        "2019-03-25T16:55:00+00:00,16,16,208,CHARGING,,3.3",
    ),
    "campus/7-1-13-2019-03-27T09-00-00-000000.csv.gz": make_log(),
    "office/notes.txt": "not a log",
}

# Key, n_readings, duration_min, duration_hr, energy_kwh, peak_power_kw, avg_power_kw, peak_current_a, is_idle_session.
EXPECTED_SESSION_MART = [
    (
        "office:7-1-10:2019-03-25T16:21:07.250913",
        4,
        90.0,
        1.5,
        6.2,
        6.25,
        2.75,
        30.0,
        False,
    ),
    (
        "office:7-1-10:2019-03-25T23:58:00.000001",
        2,
        5.1,
        0.09,
        0.01,
        0.0,
        0.0,
        0.0,
        True,
    ),
    (
        "office:7-1-11:2019-03-25T18:00:00.500000",
        1,
        0.0,
        0.0,
        None,
        None,
        None,
        None,
        True,
    ),
    (
        "office:7-1-12:2019-03-26T08:00:00.000000",
        3,
        10.0,
        0.17,
        0.01,
        0.2,
        0.2,
        1.0,
        False,
    ),
    (
        "campus:7-1-10:2019-03-25T16:21:07.250913",
        2,
        30.0,
        0.5,
        None,
        3.3,
        3.3,
        16.0,
        True,
    ),
]

EXPECTED_DAILY_MART = [
    ("campus", date(2019, 3, 25), 1, 0, 1, None, None, 0.5, 30.0, 3.3),
    ("office", date(2019, 3, 25), 3, 1, 2, 6.21, 3.105, 1.59, 31.7, 6.25),
    ("office", date(2019, 3, 26), 1, 1, 1, 0.01, 0.01, 0.17, 10.0, 0.2),
]


def write_tree(root: Path, files: Mapping[str, str]) -> str:
    """Write ``files`` under ``root``, gzip-compressing those whose names end in ``.gz``."""
    for name, text in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(root)

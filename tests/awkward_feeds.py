"""Shuffled sample feeds with injected nulls, duplicates, edge-case values and a hot key.

All anomalies are synthetic. Only each feed's data contract is preserved: certain columns are non-null,
certain IDs are unique, and rows with the same update or message ID are exact duplicates.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from chargelake.schemas import FEEDS, MEASURES
from tests.builders import write_feed
from tests.sample_logs import make_log

NAN, INFINITY = float("nan"), float("inf")
NOON = datetime(2024, 2, 5, 12, tzinfo=timezone.utc)
HOT_KEY_START_TS = "2024-02-05T12:00:00.5"

NON_NULL_COLUMNS = {
    "meter_readings": {"site", "session_id", "session_start_ts", "session_dt"},
    "session_files": {"file_path", "file_text", "modified_at"},
    "session_metadata": {"doc_id", "payload"},
    "session_updates": {"update_id", "updated_at", "load_dt"},
    "station_changes": {"change_id", "site", "station_id"},
    "charger_messages": {
        "message_id",
        "message_type",
        "received_at",
        "site",
        "station_id",
    },
    "pv_readings": {"system_id", "measured_at", "loaded_at"},
    "pv_systems": {"system_id"},
    "grid_prices": {"price_node", "hour_start", "published_at"},
    "charging_sites": {"site", "time_zone"},
}
FEEDS_ALLOWING_DUPLICATES = {
    "meter_readings",
    "session_updates",
    "charger_messages",
    "pv_readings",
    "grid_prices",
}

# Key values assigned to about a third of each feed's rows to simulate skew.
HOT_KEYS = {
    "meter_readings": {
        "site": "heron_campus",
        "session_id": "0-0-0-0",
        "session_start_ts": HOT_KEY_START_TS,
    },
    "session_updates": {
        "session_uid": f"heron_campus:0-0-0-0:{HOT_KEY_START_TS}",
        "user_id": 1,
    },
    "station_changes": {"site": "heron_campus", "station_id": "0-0-0-0"},
    "charger_messages": {"transaction_id": 1},
    "pv_readings": {"system_id": 1},
}

# Values injected into a small fraction of each feed's rows.
EDGE_CASE_VALUES = {
    "meter_readings": {
        "site": ["Heron_Campus", " heron_campus", "a/b=c%", ""],
        "session_id": ["", "é", "0-0-0-0 "],
        "session_start_ts": ["2024-02-05T12:00:00.500", "2024-02-05T12:00:00", ""],
        "session_dt": [date(2023, 12, 31), date(2024, 2, 5)],
        "reading_ts_raw": [
            "2024-02-05T12:00:00Z",
            "2024-02-05T17:30:00+0530",
            "2024-02-06T00:00:00+00",
            "",
        ],
        "charging_state": ["", "  ", " charging ", "Ärger", "zzz"],
        **dict.fromkeys(
            MEASURES,
            ["-3.5", "0", "-0.0", "2.5e2", "0.0105", "1e999", "NaN", "7d", " 12 "],
        ),
    },
    "session_metadata": {
        "payload": [
            "",
            "null",
            "[{}]",
            "{} {}",
            '{"sessionUid": 7, "userInputs": [{}, 3]}',
        ]
    },
    "session_updates": {
        "session_uid": ["", "no key"],
        "billed_kwh": [NAN, INFINITY, -1.0],
        "session_status": ["void", "VOID"],
        "updated_at": [NOON],
    },
    "station_changes": {"updated_at": [NOON], "replaces_station_id": ["0-0-0-0", ""]},
    "charger_messages": {
        "event_ts": [NOON],
        "message_type": ["starttransaction", "StopTransaction"],
        "meter_wh": [-5],
    },
    "pv_readings": {
        "measured_at": [NOON, NOON + timedelta(microseconds=1)],
        **dict.fromkeys(
            ["ac_power_kw", "irradiance_w_m2"],
            [NAN, INFINITY, -INFINITY, -9999.0, 0.0, 200.0],
        ),
    },
    "grid_prices": {
        "usd_per_mwh": [NAN, -INFINITY, -20.0],
        "hour_start": [NOON + timedelta(minutes=59)],
    },
}

_LOG_LINE = "2024-02-05T12:00:00Z,1,2,3,IDLE,4,5"
EXTRA_ROWS = {
    "session_files": [
        {"file_path": path, "file_text": text, "modified_at": NOON}
        for path, text in {
            "heron_campus/0-0-0-0-2024-02-05T12-00-00-5.csv.gz": make_log(
                _LOG_LINE, "", "late,,,,,,"
            ),
            "heron_campus/again/0-0-0-0-2024-02-05T12-00-00-5.csv.gz": make_log(
                _LOG_LINE
            ).replace("\n", "\r\n"),
            "new site/9-2024-02-05T25-00-00-5.csv.gz": make_log(_LOG_LINE),
            "new site/9-2024-02-06T12-00-00-5.csv.gz": make_log(
                "t,1,x", header=",Power (kW),Phase"
            ),
            "new site/9-2024-02-07T12-00-00-5.csv.gz": make_log(_LOG_LINE, "t,1"),
            "new site/9-2024-02-08T12-00-00-5.csv.gz": "",
            "9-2024-02-05T12-00-00-5.csv.gz": make_log(_LOG_LINE),
        }.items()
    ],
    "pv_systems": [
        {
            "system_id": -1,
            "site": " HERON_CAMPUS ",
            "dc_capacity_kw": "0",
            "installed_on": "2023-02-29",
        }
    ],
    "charging_sites": [
        {"site": "Heron_Campus", "time_zone": "PST", "price_node": "north_hub"}
    ],
}


def write_edge_case_feeds(sample_dir: Path, output_dir: Path) -> str:
    """Write a copy of the feeds in ``sample_dir`` to ``output_dir`` with edge cases injected."""
    rng = random.Random(3)
    for feed in FEEDS:
        # Deduplicate before mutating rows and add duplicates afterwards, so that duplicates remain identical.
        sample = pq.read_table(sample_dir / f"{feed}.parquet").to_pylist()
        rows = list({repr(row): row for row in sample}.values())
        for row in rows:
            if rng.random() < 1 / 3:
                row.update(HOT_KEYS.get(feed, {}))
            for column in row:
                random_value = rng.random()
                if random_value < 0.03 and column in EDGE_CASE_VALUES.get(feed, {}):
                    row[column] = rng.choice(EDGE_CASE_VALUES[feed][column])
                elif random_value > 0.97 and column not in NON_NULL_COLUMNS[feed]:
                    row[column] = None
        if feed in FEEDS_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rows += EXTRA_ROWS.get(feed, [])
        rng.shuffle(rows)
        write_feed(output_dir / f"{feed}.parquet", feed, rows)
    return str(output_dir)


def write_empty_feeds(output_dir: Path) -> str:
    """Write an empty Parquet file for every feed."""
    for feed in FEEDS:
        write_feed(output_dir / f"{feed}.parquet", feed, [])
    return str(output_dir)

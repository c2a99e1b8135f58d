"""Tests for data quality gates and session metadata parsing."""

from datetime import datetime, timezone

import pytest

from chargelake.errors import DataQualityError
from chargelake.operators import quality
from chargelake.operators.metadata import parse_documents
from chargelake.operators.sessions import sessions_of_bronze
from chargelake.plans import snapshots
from chargelake.schemas import SESSION_METADATA
from tests.builders import at, make_bronze_df, make_reading, table
from tests.compare import assert_same_rows, collect_rows


def keys(spark, *values):
    return table(spark, "key string", zip(values))


def test_key_checks_use_exact_match_and_fail_only_for_gated_tables(spark):
    tables = {
        "good": keys(spark, "a", "A", "a ", ""),
        "bad": keys(spark, "a", "a", "b", None, None),
    }
    violations_df = quality.key_violations(tables, "key", gate=["good"])

    assert_same_rows(
        violations_df, [("bad", "unique", "a", 2), ("bad", "not_null", None, 2)]
    )
    with pytest.raises(DataQualityError, match="2 key values"):
        quality.key_violations(tables, "key", gate=["bad"])
    with pytest.raises(ValueError, match="cannot gate on typo"):
        quality.key_violations(tables, "key", gate=["typo"])


def test_relationship_checks_allow_null_keys_and_fail_only_when_gated(spark):
    child_df = keys(spark, "a", "b", "b", None)
    relationships = {
        "whole": (child_df, keys(spark, "a", "b", "b"), ["key"]),
        "part": (child_df, keys(spark, "a"), ["key"]),
    }

    assert collect_rows(
        quality.find_relationship_violations(relationships, gate=["whole"])
    ) == [("part", "b", 2)]
    with pytest.raises(DataQualityError, match="no parent row in part"):
        quality.find_relationship_violations(relationships, gate=["part"])


def test_plausibility_thresholds_are_200_kwh_and_four_rounded_hours(spark):
    session_specs = {
        "exact": (200, 60),
        "fast": (200.001, 14_417),
        "slow": (300, 14_418),
        "blank": (None, 60),
    }
    rows = [
        make_reading(station, at(), at(seconds=offset_s), energy_delivered_kwh=kwh)
        for station, (kwh, duration_s) in session_specs.items()
        for offset_s in (0, duration_s)
    ]
    sessions_df = sessions_of_bronze(make_bronze_df(spark, rows))

    assert collect_rows(
        quality.implausible_sessions(sessions_df).select("station_id")
    ) == [("fast",)]
    with pytest.raises(DataQualityError, match="1 sessions claim over 200 kWh"):
        quality.implausible_sessions(sessions_df, gate=True)


def test_timestamp_gate_reports_total_invalid_count(spark):
    valid_rows = [make_reading("1", at(), at())]
    assert (
        quality.timestamp_problems(make_bronze_df(spark, valid_rows), gate=True).count()
        == 0
    )
    with pytest.raises(DataQualityError, match="3 readings"):
        quality.timestamp_problems(
            make_bronze_df(spark, valid_rows + [make_reading("1", at(), None)] * 3),
            gate=True,
        )


def test_freshness_thresholds_are_inclusive(spark):
    ages = {
        "future": -1,
        "day": 24,
        "over a day": 24.5,
        "week": 168,
        "over a week": 168.5,
    }
    sources = {
        name: (table(spark, "ts timestamp", [(at(hours=-age),), (None,)]), "ts")
        for name, age in ages.items()
    }
    sources["nothing"] = table(spark, "ts timestamp", []), "ts"
    freshness_df = quality.check_source_freshness(
        sources, at().replace(tzinfo=timezone.utc)
    ).select("age_hours", "freshness")

    assert collect_rows(freshness_df) == list(
        zip([*ages.values(), None], ["pass", "pass", "warn", "warn", "error", "error"])
    )
    with pytest.raises(ValueError, match="time zone"):
        quality.check_source_freshness(sources, at())


# Synthetic payloads, none of which is a single valid JSON object.
MALFORMED_DOCUMENTS = [
    *(
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        '[{"sessionUid": "a"}]',
        '{"sessionUid": "a"',
        "{} {}",
        "{},{}",
        "{}x",
    ),
    *(
        "{'sessionUid': 'a'}",
        '{"note": NaN}',
        '{"note": 1,}',
        "{}]}",
        '{"note": 01}',
        '{"note": "a\nb"}',
    ),
]


def test_malformed_documents_are_retained_and_flagged(spark, tmp_path):
    payloads_df = table(spark, SESSION_METADATA, enumerate(MALFORMED_DOCUMENTS))
    parsed_df = snapshots.ingest_session_metadata(
        payloads_df, str(tmp_path / "bronze"), str(tmp_path / "typed")
    )

    assert_same_rows(spark.read.parquet(str(tmp_path / "bronze")), payloads_df)
    assert_same_rows(
        parsed_df,
        [(doc_id, False, *[None] * 8) for doc_id in range(len(MALFORMED_DOCUMENTS))],
    )


def test_invalid_field_does_not_affect_other_fields(spark):
    # Maps each payload to (session_uid, connected_at, n_inputs, kwh_requested).
    expected = {
        " {} ": (None, None, 0, None),
        '{"sessionUid": 7, "connectionTime": "2024-03-01T01:00:00+01"}': (
            None,
            datetime(2024, 3, 1),
            0,
            None,
        ),
        '{"sessionUid": " é", "connectionTime": {"at": 1}, "userInputs": "none"}': (
            " é",
            None,
            0,
            None,
        ),
        '{"SESSIONUID": "a", "userInputs": [{"kwhRequested": 1}, {"kwhRequested": " 2.5"}]}': (
            None,
            None,
            2,
            2.5,
        ),
        '{"sessionUid": "", "userInputs": [{"kwhRequested": 1}, null]}': (
            "",
            None,
            2,
            None,
        ),
        '{"userInputs": [7, {"kwhRequested": true}]}': (None, None, 2, None),
        '{"userInputs": [{"kwhRequested": 1e1, "note": [[]]}], "damage": 1}': (
            None,
            None,
            1,
            10.0,
        ),
        '{"sessionUid": "a", "userInputs": [{"kwhRequested": 1, "note": 1, "note": 2}]}': (
            "a",
            None,
            1,
            1.0,
        ),
        '{"sessionUid": {"a": 1, "a": 2}, "userInputs": "[1]"}': (None, None, 0, None),
        r'{"session\u0055id": "$\"7\\", "userInputs": ["{\"kwhRequested\": 1}"]}': (
            '$"7\\',
            None,
            1,
            None,
        ),
    }
    parsed_df = parse_documents(
        table(spark, SESSION_METADATA, enumerate(expected))
    ).filter("is_valid")
    assert collect_rows(
        parsed_df.select("session_uid", "connected_at", "n_inputs", "kwh_requested")
    ) == list(expected.values())

"""Tests for column expressions against pure-Python reference implementations."""

import math
import random
import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql.functions import lit, unix_seconds

from chargelake.functions import clock, identity, parsing, rounding
from tests.builders import table
from tests.compare import collect_rows

TIMESTAMP_PATTERN = r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})"
MUTATION_CHARS = "0123456789-+:.,TtZzeEdfxp \t\n\0٣é"


def slow_number(text):
    if re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    ) and math.isfinite(float(text)):
        return float(text)
    return None


def datetime_or_none(fields):
    try:
        return datetime(*map(int, fields))
    except ValueError:
        return None


def slow_wall_time(text):
    match = re.fullmatch(TIMESTAMP_PATTERN + r"\.([0-9]{1,6})", text)
    return match and datetime_or_none([*match.groups()[:6], match[7].ljust(6, "0")])


def slow_epoch_seconds(text):
    match = re.fullmatch(
        TIMESTAMP_PATTERN + r"(?:Z|([+-])([0-9]{2})(?::?([0-5][0-9]))?)", text
    )
    local_time = match and datetime_or_none(match.groups()[:6])
    offset_minutes = local_time and int(match[8] or 0) * 60 + int(match[9] or 0)
    if local_time is None or offset_minutes > 18 * 60:
        return None
    return (local_time - datetime(1970, 1, 1)) // timedelta(seconds=1) - (
        -60 if match[7] == "-" else 60
    ) * offset_minutes


def generate_mutations(*texts):
    """Generate fuzz inputs: each string, all its single-character edits, and random sequences of up to four edits."""
    rng = random.Random(1)
    mutations = set(texts)
    for text in texts:
        for position, replacement, width in product(
            range(len(text) + 1), ["", *MUTATION_CHARS], (0, 1)
        ):
            mutations.add(text[:position] + replacement + text[position + width :])
        for _ in range(3000):
            mutated = text
            for _ in range(rng.randint(2, 4)):
                position = rng.randint(0, len(mutated))
                replacement = rng.choice(["", rng.choice(MUTATION_CHARS)])
                mutated = (
                    mutated[:position]
                    + replacement
                    + mutated[position + rng.randint(0, 1) :]
                )
            mutations.add(mutated)
    return sorted(mutations)


def assert_matches_reference_parser(spark, parse_expr, reference_parser, texts):
    rows = collect_rows(
        table(spark, "text string", [(None,), *zip(texts)]).select("text", parse_expr)
    )
    assert [
        row
        for row in rows
        if row[1] != (None if row[0] is None else reference_parser(row[0]))
    ] == []


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.usefixtures("any_ansi_mode")
class TestParsers:
    def test_numbers(self, spark):
        texts = generate_mutations(
            "12.5", " -1E3 ", ".5", "5.", "1e308", "0x1p3", "NaN", "Infinity", "1_000"
        )
        assert_matches_reference_parser(
            spark,
            parsing.parse_number("text"),
            slow_number,
            [*texts, "9" * 308, "9" * 309],
        )

    def test_naive_timestamps(self, spark):
        texts = generate_mutations(
            "2024-02-29T23:59:59.408146",
            "0001-01-01T00:00:00.5",
            "2023-11-05T01:02:03.1+01",
        )
        assert_matches_reference_parser(
            spark, parsing.parse_timestamp_ntz("text"), slow_wall_time, texts
        )

    def test_instants(self, spark):
        offsets = ["Z", "+00:00", "-08:00", "+0530", "-18", "+18:00"]
        timestamps = [
            "2024-02-29T23:59:59",
            "0001-01-01T01:02:03",
            "2024-09-29T02:50:00",
            "9999-12-31T20:00:00",
        ]
        texts = generate_mutations(
            *map("".join, zip(timestamps * 2, offsets)),
            "2024-01-05T01:02:3Z+00:00",
            "+2024-1-05T01:02:03Z",
        )
        assert_matches_reference_parser(
            spark,
            unix_seconds(parsing.parse_instant("text")),
            slow_epoch_seconds,
            texts,
        )

    def test_instants_with_short_fields_padded_to_full_length(self, spark):
        # Synthetic timestamps that Spark's built-in cast would accept, plus near misses.
        prefixes = [
            "2024-1-5T1:2:3",
            "2024-01-05T01:02",
            "02024-1-05T01:02:03",
            "2024-01-05T01:02:3",
            "2024-1-5 1:2:3",
        ]
        suffixes = [
            "Z",
            " ",
            ".",
            ":",
            ".1",
            ":1",
            " 1",
            "+1",
            "+01",
            " UTC",
            "UT",
            "GMT+1",
            "\t",
        ]
        texts = [
            (prefix + suffix).ljust(19, pad)[:19] + "Z"
            for prefix, suffix, pad in product(prefixes, suffixes, "0 ")
        ]
        assert_matches_reference_parser(
            spark,
            unix_seconds(parsing.parse_instant("text")),
            slow_epoch_seconds,
            texts,
        )

    def test_dates(self, spark):
        def reference_parse_date(text):
            match = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", text)
            parsed = match and datetime_or_none(match.groups())
            return parsed and parsed.date()

        assert_matches_reference_parser(
            spark,
            parsing.parse_date("text"),
            reference_parse_date,
            generate_mutations("2024-02-29", "0001-12-31"),
        )


def test_rounds_half_away_from_zero(spark):
    hours_df = spark.range(-20_000, 20_000).select(
        "id", rounding.round_half_away("id / 60D / 60", 2)
    )
    for seconds, rounded in collect_rows(hours_df):
        assert rounded == float(
            (Decimal(seconds) / 3600).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


def test_sums_and_means_of_rounded_values_are_exact(spark):
    rng = random.Random(2)
    groups = {
        key: [Decimal(rng.randint(-9_000, 90_000)) / 1000 for _ in range(4)]
        for key in range(500)
    }
    rows = [
        (key, float(value)) for key, values in groups.items() for value in values
    ] + [(0, None), (-1, None)]
    grouped = table(spark, "key int, kwh double", rows).groupBy("key")
    actual = collect_rows(
        grouped.agg(rounding.exact_sum("kwh", 3, 2), rounding.exact_mean("kwh", 3, 3))
    )

    def round_half_up(value, step):
        return float(value.quantize(Decimal(step), ROUND_HALF_UP))

    expected = {
        (key, round_half_up(sum(kwh), "0.01"), round_half_up(sum(kwh) / 4, "0.001"))
        for key, kwh in groups.items()
    }
    assert set(actual) == expected | {(-1, None, None)}


def test_time_buckets_and_dates_use_utc(spark):
    timestamps = datetime(2024, 2, 29, 23, 59, 59, 999_999), datetime(1969, 12, 31, 1)
    timestamps_df = table(spark, "ts timestamp", zip(timestamps))
    actual_df = timestamps_df.select(
        clock.time_bucket_start("ts", clock.SECONDS_PER_HOUR),
        clock.utc_date("ts"),
        clock.utc_month("ts"),
    )
    assert collect_rows(actual_df) == [
        (datetime(2024, 2, 29, 23), date(2024, 2, 29), date(2024, 2, 1)),
        (datetime(1969, 12, 31, 1), date(1969, 12, 31), date(1969, 12, 1)),
    ]


def test_local_time_handles_dst_transition(spark):
    timestamps_df = table(
        spark,
        "ts timestamp",
        [(datetime(2024, 3, 10, 9, 59),), (datetime(2024, 3, 10, 10),)],
    )
    actual_df = timestamps_df.select(
        clock.to_local_time("ts", lit("America/Los_Angeles"))
    )
    assert collect_rows(actual_df) == [
        (datetime(2024, 3, 10, 1, 59),),
        (datetime(2024, 3, 10, 3),),
    ]


def test_parse_log_path_extracts_session_identifiers(spark):
    day = date(2024, 1, 5)
    expected = {
        "a/b c/7-1_x-2024-01-05T16-02-11-4024.csv.gz": (
            "a",
            "7-1_x",
            "2024-01-05T16:02:11.4024",
            day,
        ),
        "a/copy of 7-2024-01-05T99-02-11-4.csv.gz": (
            "a",
            "7",
            "2024-01-05T99:02:11.4",
            day,
        ),
        "7-2024-01-05T16-02-11-4.csv.gz": (None, "7", "2024-01-05T16:02:11.4", day),
        "a/7-2024-02-30T16-02-11-4.csv.gz": ("a", None, None, None),
        "a/7-2024-01-05T16-02-11.csv.gz": ("a", None, None, None),
        "a/7-2024-01-05T16-02-11-4.csv.gz\n": ("a", None, None, None),
    }
    actual_df = table(spark, "path string", zip(expected)).select(
        "path", *identity.parse_log_path("path").values()
    )
    assert {
        path: tuple(columns) for path, *columns in collect_rows(actual_df)
    } == expected

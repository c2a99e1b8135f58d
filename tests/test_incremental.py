"""Tests for tables updated incrementally from change feeds."""

import random
from datetime import timedelta

import pytest

from chargelake import schemas
from chargelake.operators import back_office
from chargelake.plans import incremental
from chargelake.sources import filesystem
from tests.builders import at, get_parquet_mtimes, table
from tests.compare import assert_same_rows, collect_rows
from tests.failures import crash_at


def random_updates():
    rng = random.Random(4)
    keys = [
        None,
        "",
        "no date",
        *(f"depot:1:2024-03-0{day}T00:00:00.{n}" for day in (1, 2) for n in range(12)),
    ]
    updates = [
        {
            "update_id": update_id,
            "session_uid": rng.choice(keys),
            "updated_at": at(days=3 * (update_id // 15) - rng.randint(0, 8)),
            "load_dt": at(days=3 * (update_id // 15)).date(),
        }
        for update_id in range(60)
    ]
    return updates + rng.choices(updates, k=10)


def reference_merge(updates, lookback):
    facts = {}
    for load_dt in sorted({update["load_dt"] for update in updates}):
        watermark = max(facts.values(), default=None)
        for update in updates:
            key, version = update["session_uid"], (
                update["updated_at"],
                update["update_id"],
            )
            if (
                update["load_dt"] == load_dt
                and key is not None
                and (not watermark or version[0] >= watermark[0] - lookback)
            ):
                facts[key] = max(version, facts.get(key, version))
    return [(key, update_id) for key, (_, update_id) in facts.items()]


@pytest.mark.parametrize("lookback", [timedelta(0), timedelta(hours=72)])
def test_merged_facts_match_reference_merge(spark, tmp_path, lookback):
    rows = random_updates()
    updates_df = table(spark, schemas.SESSION_UPDATES, rows)
    expected = reference_merge(rows, lookback)
    facts_df = incremental.merge_session_loads(updates_df, str(tmp_path), lookback)

    assert_same_rows(facts_df.select("session_uid", "update_id"), expected)
    assert_same_rows(back_office.compute_merged_facts(updates_df, lookback), facts_df)
    missed_updates = collect_rows(
        back_office.missed_updates(updates_df, facts_df).select(
            "session_uid", "latest_update_id"
        )
    )
    assert missed_updates and set(missed_updates) == set(
        reference_merge(rows, timedelta(days=99))
    ) - set(expected)

    repaired_df = incremental.merge_all_updates(updates_df, str(tmp_path))
    assert_same_rows(
        repaired_df.select("session_uid", "update_id"),
        reference_merge(rows, timedelta(days=99)),
    )
    mtimes_before = get_parquet_mtimes(tmp_path)
    incremental.merge_all_updates(updates_df, str(tmp_path))
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_later_loads_apply_lookback_from_stored_watermark(spark, tmp_path):
    def make_update(update_id, key, day, load_day):
        time_fields = {"updated_at": at(days=day), "load_dt": at(days=load_day).date()}
        return {"update_id": update_id, "session_uid": key, **time_fields}

    incremental.merge_session_facts(
        table(spark, schemas.SESSION_UPDATES, [make_update(1, "a", 10, 10)]),
        str(tmp_path),
    )
    later_updates = [
        make_update(2, "too late", 6, 11),
        make_update(3, "b", 7, 11),
        make_update(4, "c", 20, 20),
        make_update(5, "a", 16, 21),
    ]
    facts_df = incremental.merge_session_loads(
        table(spark, schemas.SESSION_UPDATES, later_updates), str(tmp_path)
    )
    assert_same_rows(
        facts_df.select("session_uid", "update_id"), [("a", 1), ("b", 3), ("c", 4)]
    )


def test_merge_retry_after_crash_is_idempotent(spark, tmp_path):
    rows = random_updates()[:30]
    first_batch_df, second_batch_df = (
        table(spark, schemas.SESSION_UPDATES, batch) for batch in (rows[:15], rows[15:])
    )
    incremental.merge_session_facts(first_batch_df, str(tmp_path))
    with crash_at(filesystem, "move_all"):
        incremental.merge_session_facts(second_batch_df, str(tmp_path))
    for _ in range(2):
        incremental.merge_session_facts(second_batch_df, str(tmp_path))

    facts_df = incremental.read_session_facts(spark, str(tmp_path)).select(
        "session_uid", "update_id"
    )
    assert_same_rows(facts_df, reference_merge(rows, back_office.LOOKBACK))


def test_station_changes_close_and_split_scd2_versions(spark, tmp_path):
    def apply_changes(*changes):
        rows = [
            dict(zip(("change_id", "station_id", "updated_at"), change), site="depot")
            for change in changes
        ]
        history_df = incremental.apply_station_changes(
            table(spark, schemas.STATION_CHANGES, rows), str(tmp_path)
        )
        return history_df.select(
            "station_id", "change_id", "valid_from", "valid_to", "is_current"
        )

    apply_changes((1, "a", at()), (2, "a", at(days=10)), (3, "b", at()))
    later_changes = (
        (4, "a", at(days=5)),
        (5, "a", at(days=10)),
        (6, "a", at(days=20)),
        (7, "a", None),
    )
    for _ in range(2):
        assert_same_rows(
            apply_changes(*later_changes),
            [
                ("a", 1, at(), at(days=5), False),
                ("a", 4, at(days=5), at(days=10), False),
                ("a", 5, at(days=10), at(days=20), False),
                ("a", 6, at(days=20), None, True),
                ("b", 3, at(), None, True),
            ],
        )


def test_station_changes_do_not_rewrite_files_of_other_stations(spark, tmp_path):
    def apply_changes(station_ids, day):
        rows = [
            {
                "change_id": day,
                "site": "depot",
                "station_id": str(n),
                "updated_at": at(days=day),
            }
            for n in station_ids
        ]
        return incremental.apply_station_changes(
            table(spark, schemas.STATION_CHANGES, rows), str(tmp_path)
        )

    apply_changes(range(1000), day=0)
    mtimes_before = get_parquet_mtimes(tmp_path)
    assert apply_changes(range(100), day=1).count() == 1100
    changed_files = get_parquet_mtimes(tmp_path).items() ^ mtimes_before.items()
    assert (
        spark.read.parquet(*(str(tmp_path / name) for name, _ in changed_files)).count()
        == 200
    )


def test_revisions_replace_prices_without_adding_rows(spark, tmp_path):
    def apply_revisions(*prices):
        prices_df = table(
            spark, schemas.GRID_PRICES, [("hub", *price) for price in prices]
        )
        return incremental.apply_price_revisions(prices_df, str(tmp_path)).select(
            "hour_start", "usd_per_mwh"
        )

    apply_revisions(
        (at(), 30.0, at(hours=1)),
        (at(hours=1), 40.0, at(hours=1)),
        (at(hours=-1), 50.0, at()),
    )
    revised_df = apply_revisions(
        (at(minutes=30), -5.0, at(hours=2)),
        (at(hours=1), 99.0, at()),
        (at(hours=-1), None, at(days=1)),
    )
    assert_same_rows(
        revised_df, [(at(), -5.0), (at(hours=1), 40.0), (at(hours=-1), 50.0)]
    )

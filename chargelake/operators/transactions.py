"""Build charging transactions from live start and stop messages, and match them to logged sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    last,
    least,
    lit,
    sequence,
    stack,
    struct,
    try_subtract,
    unix_micros,
    when,
)

from chargelake.functions.clock import SECONDS_PER_DAY
from chargelake.operators.sessions import with_first_reading
from chargelake.operators.stations import STATION_KEYS
from chargelake.sources.scratch import materialize

MAX_START_GAP_S = 300


def extract_transaction_events(messages: DataFrame) -> DataFrame:
    """Return each timestamped start or stop message as a ``transaction_id`` with a ``start`` or ``stop`` struct."""
    message_type = col("message_type")
    event = struct("event_ts", "message_id", *STATION_KEYS, "meter_wh")
    valid_messages = messages.dropna(subset=["transaction_id", "event_ts"])
    return valid_messages.filter(
        message_type.isin("StartTransaction", "StopTransaction")
    ).select(
        "transaction_id",
        when(message_type == "StartTransaction", event).alias("start"),
        when(message_type == "StopTransaction", event).alias("stop"),
    )


def get_earliest_events(events: DataFrame) -> DataFrame:
    """Return the earliest start and the earliest stop of each transaction."""
    return events.groupBy("transaction_id").agg(
        F.min("start").alias("start"), F.min("stop").alias("stop")
    )


def build_transactions(events: DataFrame) -> DataFrame:
    """Build transactions from :func:`get_earliest_events`. Energy is null if a meter value is missing or decreased."""
    start, stop = col("start"), col("stop")
    outcome = (
        when(stop.isNull(), "no_stop")
        .when(start.isNull(), "no_start")
        .otherwise("complete")
    )
    energy_wh = try_subtract(stop["meter_wh"], start["meter_wh"])
    return events.select(
        "transaction_id",
        *(coalesce(start, stop)[name].alias(name) for name in STATION_KEYS),
        start["event_ts"].alias("started_at"),
        stop["event_ts"].alias("stopped_at"),
        outcome.alias("outcome"),
        when(energy_wh >= 0, energy_wh / 1000).alias("energy_kwh"),
    )


def match_sessions(
    transactions: DataFrame, sessions: DataFrame, max_gap_s: float = MAX_START_GAP_S
) -> DataFrame:
    """Match transactions to logged sessions without a shared join key, so that each charge is counted once.

    Each record's candidate is the other source's nearest start at the same station within ``max_gap_s``, with ties
    broken by the smaller key. Mutual nearest neighbors are ``matched``; the rest are ``no_log`` or ``no_transaction``.
    """
    live = transactions.select(
        "transaction_id",
        *STATION_KEYS,
        "started_at",
        col("energy_kwh").alias("live_kwh"),
    )
    logged = with_first_reading(sessions).selectExpr(
        "session_uid",
        *STATION_KEYS,
        "first_reading_ts AS started_at",
        "energy_delivered_kwh AS logged_kwh",
    )
    charges = materialize(live.unionByName(logged, allowMissingColumns=True), "charges")
    is_live = col("transaction_id").isNotNull()
    live = charges.filter(is_live).select(*live.columns)
    logged = charges.filter(~is_live).select(*logged.columns)

    matches = materialize(
        _find_mutual_nearest_matches(charges, round(max_gap_s * 1_000_000)), "matches"
    )
    matched_sessions = matches.join(
        logged.select("session_uid", "logged_kwh"), "session_uid"
    )
    unmatched_sessions = logged.join(matches, "session_uid", "left_anti")
    outcome = (
        when(~is_live, "no_transaction")
        .when(col("session_uid").isNull(), "no_log")
        .otherwise("matched")
    )
    return (
        live.join(matched_sessions, "transaction_id", "left")
        .unionByName(unmatched_sessions, allowMissingColumns=True)
        .withColumn("outcome", outcome)
        .select(
            "transaction_id",
            "session_uid",
            *STATION_KEYS,
            "outcome",
            "started_at",
            "live_kwh",
            "logged_kwh",
        )
    )


def _find_mutual_nearest_matches(charges: DataFrame, max_gap_us: int) -> DataFrame:
    """Find mutually nearest starts, windowing by station and time bucket to avoid skew and join explosion."""
    keys = ("transaction_id", "session_uid")
    start_us = col("at")
    timestamped = charges.filter(col("started_at").isNotNull())
    starts = timestamped.groupBy(
        *STATION_KEYS, unix_micros("started_at").alias("at")
    ).agg(*(F.min(k).alias(k) for k in keys))

    def get_bucket(offset_us: int) -> Column:
        return expr(
            f"(at + {offset_us}) DIV {max(SECONDS_PER_DAY * 1_000_000, max_gap_us)}"
        )

    def find_nearest(key: str) -> Column:
        candidates = []
        for order in (start_us.asc(), start_us.desc()):
            window = (
                Window.partitionBy(*STATION_KEYS, "block")
                .orderBy(order)
                .rowsBetween(Window.unboundedPreceding, 0)
            )
            neighbor = last(
                when(col(key).isNotNull(), struct("at", key)), ignorenulls=True
            ).over(window)
            gap = F.abs(neighbor["at"] - start_us)
            candidates.append(
                when(
                    gap <= max_gap_us,
                    struct(gap.alias("gap"), neighbor[key].alias(key)),
                )
            )
        return least(*candidates)[key]

    bucketed = starts.withColumn(
        "block", explode(sequence(get_bucket(-max_gap_us), get_bucket(max_gap_us)))
    )
    with_nearest = bucketed.withColumns(
        {f"nearest_{key}": find_nearest(key) for key in keys}
    ).filter(col("block") == get_bucket(0))
    candidate_pairs = stack(
        lit(2),
        "transaction_id",
        "nearest_session_uid",
        "nearest_transaction_id",
        "session_uid",
    )
    return (
        with_nearest.select(candidate_pairs.alias(*keys))
        .dropna()
        .groupBy(*keys)
        .count()
        .filter("count = 2")
        .drop("count")
    )

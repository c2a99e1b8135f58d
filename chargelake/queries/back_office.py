"""Queries on the back office's change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargelake.operators import back_office
from chargelake.plans import incremental
from chargelake.queries import inputs
from chargelake.sources.feeds import read_feed
from chargelake.sources.scratch import create_scratch_folder


def session_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each load in order into an empty fact table with a 72-hour lookback, and return the table."""
    updates = read_feed(spark, data_dir, "session_updates")
    return incremental.merge_session_loads(
        updates, create_scratch_folder(spark, "session-facts")
    )


def merge_missed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sessions that a 72-hour lookback leaves missing or stale in the fact table."""
    updates = read_feed(spark, data_dir, "session_updates")
    return back_office.missed_updates(
        updates, back_office.compute_merged_facts(updates)
    )


def user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user retention and charging volume per cohort for each month since the first charge."""
    return back_office.user_cohorts(inputs.billed_sessions(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 28-day active users per site."""
    return back_office.estimate_active_users(inputs.billed_sessions(spark, data_dir))

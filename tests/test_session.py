"""Tests for SparkSession settings and concurrent job execution."""

import time

import pytest

from chargelake.session import RECOMMENDED_SETTINGS, get_spark, run_concurrently
from tests.failures import InjectedFailure


def test_recommended_settings_do_not_override_existing_config(spark):
    time_zone = spark.conf.get("spark.sql.session.timeZone")
    assert time_zone != RECOMMENDED_SETTINGS["spark.sql.session.timeZone"]

    conf = get_spark(spark.sparkContext.appName).conf
    assert {name: conf.get(name) for name in RECOMMENDED_SETTINGS} == {
        **RECOMMENDED_SETTINGS,
        "spark.sql.session.timeZone": time_zone,
    }


def test_run_concurrently_raises_only_after_all_jobs_finish(spark):
    completed_jobs = []

    def failing_job():
        raise InjectedFailure("the quick job")

    def slow_job():
        time.sleep(0.5)
        completed_jobs.append("the slow job")

    with pytest.raises(InjectedFailure):
        run_concurrently(spark, failing_job, slow_job)
    assert completed_jobs == ["the slow job"]

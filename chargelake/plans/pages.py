"""Publish the data for the dashboard's home, fleet, solar and prosumer pages.

All tables are derived from the stored marts and the dimensional model, without rescanning meter readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chargelake.operators import back_office, costs, reports, solar_yield
from chargelake.plans import publishing, star
from chargelake.plans.gold import DAILY_MART, SESSION_MART
from chargelake.plans.rebuild import Lake
from chargelake.sources.scratch import materialize
from chargelake.sources.warehouse import GOLD


def publish_pages(lake: Lake) -> dict[str, DataFrame]:
    """Publish a new release under ``lake.pages_dir`` and return its tables, each prefixed with its page name.

    On failure, the previous release stays current. Read it with :func:`chargelake.plans.publishing.read_published`.
    """
    session_mart = lake.warehouse.read(GOLD, SESSION_MART)
    daily_mart = lake.warehouse.read(GOLD, DAILY_MART)
    hourly_production = star.read_snapshot(lake, star.SOLAR_FACT)
    systems = star.read_snapshot(lake, star.SYSTEM_DIMENSION)
    prosumer_mart = star.read_snapshot(lake, star.PROSUMER_MART)
    performance_ratios = materialize(
        solar_yield.compute_performance_ratios(star.read_solar_readings(lake), systems),
        "ratios",
    )
    tables = {
        "home_totals": reports.compute_energy_totals(daily_mart, hourly_production),
        "fleet_totals": reports.fleet_rollup(session_mart),
        "fleet_trend": reports.build_daily_trend(daily_mart),
        "fleet_durations": reports.build_duration_histogram(session_mart),
        "fleet_cohorts": back_office.user_cohorts(
            back_office.drop_voided_sessions(star.read_session_facts(lake))
        ),
        "solar_capacity_factors": solar_yield.compute_capacity_factors(
            hourly_production, systems
        ),
        "solar_performance_ratios": performance_ratios,
        "solar_underperformers": solar_yield.find_underperformers(performance_ratios),
        "prosumer_self_sufficiency": costs.compute_self_sufficiency(prosumer_mart),
        "prosumer_peak_savings": costs.solar_peak_savings(prosumer_mart),
    }
    with publishing.new_release(lake.spark, lake.pages_dir) as release_dir:
        return publishing.write_tables(lake.spark, tables, release_dir)

"""Solar telemetry: cleaned readings, the system dimension and the hourly production fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lower, struct, trim, when, zeroifnull

from chargelake.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_QUARTER_HOUR,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from chargelake.functions.nulls import empty_to_null
from chargelake.functions.parsing import parse_date, parse_number

SOLAR_MEASURES = ("ac_power_kw", "irradiance_w_m2", "module_temp_c")

# Data loggers write this value, or anything lower, for a missing measurement.
MISSING_VALUE_SENTINEL = -9999.0


def clean_readings(telemetry: DataFrame) -> DataFrame:
    """Deduplicate telemetry to one row per system and timestamp, keeping the latest load for each.

    A reload overwrites earlier values, even with nulls. Within a load, each measure takes its maximum valid value.
    """

    def get_latest_value(name: str) -> Column:
        value = col(name)
        valid_value = when(
            (value > MISSING_VALUE_SENTINEL) & (value < float("inf")), value
        )
        return F.max(struct("loaded_at", valid_value.alias("value")))["value"].alias(
            name
        )

    readings = telemetry.groupBy("system_id", "measured_at").agg(
        *map(get_latest_value, SOLAR_MEASURES)
    )
    return readings.select(
        "system_id",
        "measured_at",
        utc_date("measured_at").alias("measured_dt"),
        *SOLAR_MEASURES,
    )


def produced_kw() -> Column:
    """Return AC power with negative values (the inverter's night-time draw) clamped to 0. Nulls are preserved."""
    power = col("ac_power_kw")
    return when(power < 0, 0.0).otherwise(power)


def hourly_production(readings: DataFrame) -> DataFrame:
    """Compute energy per system and UTC hour as the sum of each reported quarter-hour's mean power times 0.25 h.

    A higher sampling rate does not inflate the energy, and missing quarter-hours are not imputed.
    """
    quarters_per_hour = SECONDS_PER_HOUR // SECONDS_PER_QUARTER_HOUR
    quarter = time_bucket_index(
        "measured_at", SECONDS_PER_QUARTER_HOUR
    ) - quarters_per_hour * time_bucket_index("measured_at", SECONDS_PER_HOUR)
    quarter_means = [
        avg(when(quarter == i, produced_kw())) for i in range(quarters_per_hour)
    ]
    hourly_groups = readings.filter(col("ac_power_kw").isNotNull()).groupBy(
        "system_id",
        time_bucket_start("measured_at", SECONDS_PER_HOUR).alias("hour_start"),
    )
    return hourly_groups.agg(
        sum(mean.isNotNull().cast("int") for mean in quarter_means).alias("n_quarters"),
        (sum(zeroifnull(mean) for mean in quarter_means) / quarters_per_hour).alias(
            "energy_kwh"
        ),
        F.max(produced_kw()).alias("peak_power_kw"),
    )


def parse_systems(raw_systems: DataFrame) -> DataFrame:
    """Parse system metadata into typed columns. Blank or unparseable values and non-positive capacities become null."""

    def trim_to_null(name: str) -> Column:
        return empty_to_null(trim(name))

    capacity = parse_number("dc_capacity_kw")
    return raw_systems.select(
        "system_id",
        trim_to_null("system_name").alias("system_name"),
        lower(trim_to_null("site")).alias("site"),
        when(capacity > 0, capacity).alias("dc_capacity_kw"),
        parse_number("tilt_deg").alias("tilt_deg"),
        parse_date("trim(installed_on)").alias("installed_on"),
    )


def system_dimension(raw_systems: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Build the system dimension from parsed metadata and each system's first and last measurement times."""
    reporting_periods = telemetry.groupBy("system_id").agg(
        F.min("measured_at").alias("first_measured_at"),
        F.max("measured_at").alias("last_measured_at"),
    )
    return parse_systems(raw_systems).join(reporting_periods, "system_id", "left")

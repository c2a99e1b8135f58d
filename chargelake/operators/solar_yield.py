"""Solar performance metrics computed from cleaned ``readings``, ``hourly_production`` and parsed ``systems``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    lit,
    sqrt,
    trunc,
    try_divide,
    var_pop,
)

from chargelake.functions.clock import SECONDS_PER_HOUR, utc_date, utc_month
from chargelake.operators.ordered import collapse_runs
from chargelake.operators.quantiles import exact_median
from chargelake.operators.solar import produced_kw
from chargelake.sources.scratch import materialize

# The irradiance at which a panel produces its rated power.
RATED_IRRADIANCE_W_M2 = 1000.0

# Number of fitting iterations that run as one job before the result is materialized to truncate the query plan.
_PASSES_PER_CHECKPOINT = 5


def compute_capacity_factors(
    hourly_production: DataFrame, systems: DataFrame
) -> DataFrame:
    """Compute monthly energy as a fraction of the energy at rated power, counting only days the system reported."""
    day_bitmask = bit_or(expr("shiftleft(1L, day(day))"))
    monthly = (
        hourly_production.withColumn("day", utc_date("hour_start"))
        .groupBy("system_id", trunc("day", "month").alias("month_start"))
        .agg(
            bit_count(day_bitmask).alias("days_reported"),
            F.sum("energy_kwh").alias("energy_kwh"),
        )
    )
    rated_kwh = col("dc_capacity_kw") * 24 * col("days_reported")
    return (
        monthly.join(systems.select("system_id", "dc_capacity_kw"), "system_id", "left")
        .withColumn("capacity_factor", col("energy_kwh") / rated_kwh)
        .drop("dc_capacity_kw")
    )


def compute_performance_ratios(readings: DataFrame, systems: DataFrame) -> DataFrame:
    """Compute the monthly ratio of mean power to the power expected from rated capacity and measured irradiance."""
    monthly = (
        readings.filter(col("ac_power_kw").isNotNull() & (col("irradiance_w_m2") > 0))
        .groupBy("system_id", utc_month("measured_at").alias("month_start"))
        .agg(
            count(lit(1)).alias("n_readings"),
            avg(produced_kw()).alias("actual_kw"),
            avg("irradiance_w_m2").alias("irradiance_w_m2"),
        )
    )
    expected_kw = col("dc_capacity_kw") * col("irradiance_w_m2") / RATED_IRRADIANCE_W_M2
    return monthly.join(
        systems.filter(col("dc_capacity_kw").isNotNull()), "system_id"
    ).select(
        "system_id",
        "month_start",
        "n_readings",
        "actual_kw",
        expected_kw.alias("expected_kw"),
        try_divide("actual_kw", expected_kw).alias("performance_ratio"),
    )


def find_underperformers(ratios: DataFrame, share_of_median: float = 0.8) -> DataFrame:
    """Return all monthly rows for systems whose ratio is below ``share_of_median`` of the fleet median in any month."""
    ratios = materialize(
        ratios.select("system_id", "month_start", "performance_ratio"), "ratios"
    )
    medians = exact_median(ratios, ["month_start"], "performance_ratio")
    is_underperforming = coalesce(
        col("performance_ratio") < share_of_median * col("median"), lit(False)
    )
    monthly = ratios.join(medians, "month_start").select(
        *ratios.columns,
        col("median").alias("fleet_median"),
        is_underperforming.alias("is_under"),
        count_if(is_underperforming)
        .over(Window.partitionBy("system_id"))
        .cast("int")
        .alias("months_under"),
    )
    return monthly.filter(col("months_under") > 0)


def detect_outages(
    readings: DataFrame,
    min_irradiance_w_m2: float = 200.0,
    max_gap_s: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Find runs of consecutive readings in which a system produced no power despite sufficient irradiance.

    Readings with low irradiance or null power neither end nor extend a run.
    """
    power = col("ac_power_kw")
    daylight_readings = readings.filter(
        power.isNotNull() & (col("irradiance_w_m2") >= min_irradiance_w_m2)
    )
    runs = collapse_runs(
        daylight_readings.withColumn("is_down", power <= 0),
        ["system_id"],
        "measured_at",
        "is_down",
        max_gap_s,
        ["irradiance_w_m2"],
    )
    return runs.filter("is_down").select(
        "system_id",
        "started_at",
        col("last_at").alias("ended_at"),
        col("n_rows").alias("n_readings"),
        (col("irradiance_w_m2") / col("n_rows")).alias("avg_irradiance_w_m2"),
    )


def fit_expected_power(
    readings: DataFrame, min_irradiance_w_m2: float = 50.0, min_readings: int = 10
) -> DataFrame:
    """Fit a least-squares regression of power on irradiance per system, excluding nights and outages.

    ``slope_kw`` is the power gain per 1000 W/m2, which serves as a proxy for capacity where that is unknown.
    """
    power = col("ac_power_kw")
    irradiance = col("irradiance_w_m2")
    normalized_irradiance = irradiance / RATED_IRRADIANCE_W_M2
    slope = try_divide(
        covar_pop(power, normalized_irradiance), var_pop(normalized_irradiance)
    )
    samples = materialize(
        readings.filter((power > 0) & (irradiance >= min_irradiance_w_m2)).select(
            "system_id", power, irradiance
        ),
        "lit",
    )
    coefficients = (
        samples.groupBy("system_id")
        .agg(
            count(lit(1)).alias("n_readings"),
            slope.alias("slope_kw"),
            (avg(power) - slope * avg(normalized_irradiance)).alias("intercept_kw"),
            (F.min(irradiance) < F.max(irradiance)).alias("light_varies"),
        )
        .filter(col("light_varies") & (col("n_readings") >= min_readings))
        .drop("light_varies")
    )
    # Compute RMSE from the residuals. Deriving it from the variances is numerically unstable for a close fit.
    residual = power - col("intercept_kw") - col("slope_kw") * normalized_irradiance
    return (
        samples.join(coefficients, "system_id")
        .groupBy(*coefficients.columns)
        .agg(sqrt(avg(residual * residual)).alias("rmse_kw"))
    )


def compute_peer_factors(
    hourly_production: DataFrame, systems: DataFrame, n_iterations: int = 10
) -> DataFrame:
    """Compute each system's weather-adjusted performance relative to the other systems at its site.

    Daily yield (energy per rated kW) is modelled as a system factor times a site-day weather factor,
    and the two are fitted alternately. No irradiance sensor is needed, and a system that reported only
    in overcast weeks is not penalized.
    """
    daily_energy = hourly_production.groupBy(
        "system_id", utc_date("hour_start").alias("day")
    ).agg(F.sum("energy_kwh").alias("kwh"))
    yields = daily_energy.join(
        systems.dropna(subset=["site", "dc_capacity_kw"]), "system_id"
    ).select(
        "system_id", "site", "day", (col("kwh") / col("dc_capacity_kw")).alias("yield")
    )
    yields = materialize(yields.filter(col("yield") > 0), "yields")

    yields_with_factor = yields.withColumn("factor", lit(1.0))
    for iteration in range(1, n_iterations + 1):
        weather_factors = yields_with_factor.groupBy("site", "day").agg(
            (F.sum("yield") / F.sum("factor")).alias("weather")
        )
        system_factors = (
            yields.join(weather_factors, ["site", "day"])
            .groupBy("system_id", "site")
            .agg(
                (F.sum("yield") / F.sum("weather")).alias("factor"),
                count(lit(1)).cast("int").alias("n_days"),
            )
        )
        if iteration % _PASSES_PER_CHECKPOINT == 0 or iteration == n_iterations:
            system_factors = materialize(system_factors, "factors")
        yields_with_factor = yields.join(
            system_factors.select("system_id", "factor"), "system_id"
        )

    site_means = system_factors.groupBy("site").agg(avg("factor").alias("site_mean"))
    peer_factor = col("factor") / col("site_mean")
    return system_factors.join(site_means, "site").select(
        "system_id", "site", "n_days", peer_factor.alias("peer_factor")
    )

"""Grid prices, and the actual and hypothetical charging costs derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from chargelake.functions.clock import (
    SECONDS_PER_HOUR,
    time_bucket_start,
    utc_date,
    utc_month,
)
from chargelake.functions.nulls import non_finite_to_null
from chargelake.operators.marts import IDLE_KWH
from chargelake.operators.ordered import get_latest_rows
from chargelake.operators.sessions import with_first_reading


def latest_prices(published: DataFrame) -> DataFrame:
    """Return the latest published finite price per node and UTC hour, breaking ties by highest price."""
    valid_prices = published.filter(non_finite_to_null(col("usd_per_mwh")).isNotNull())
    hourly_prices = valid_prices.withColumn(
        "hour_start", time_bucket_start("hour_start", SECONDS_PER_HOUR)
    )
    return get_latest_rows(
        hourly_prices, ["price_node", "hour_start"], ["published_at", "usd_per_mwh"]
    )


def with_price(site_hours: DataFrame, sites: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``usd_per_mwh`` to rows with a site and an ``hour_start``; null if site, node or hour is unknown."""
    return (
        site_hours.join(sites.select("site", "price_node"), "site", "left")
        .join(
            prices.select("price_node", "hour_start", "usd_per_mwh"),
            ["price_node", "hour_start"],
            "left",
        )
        .select(*site_hours.columns, "usd_per_mwh")
    )


def compute_prosumer_offset(
    demand: DataFrame,
    solar_hours: DataFrame,
    systems: DataFrame,
    sites: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Compute the charging energy offset by on-site solar, and its value, per site and hour."""
    supply = solar_hours.join(
        systems.filter(col("site").isNotNull()), "system_id"
    ).select("site", "hour_start", col("energy_kwh").alias("solar_kwh"))
    hourly_totals = (
        demand.select("site", "hour_start", "ev_kwh")
        .unionByName(supply, allowMissingColumns=True)
        .groupBy("site", "hour_start")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in ("ev_kwh", "solar_kwh")))
    )
    offset = least("ev_kwh", "solar_kwh")
    energy_flows = hourly_totals.withColumns(
        {
            "offset_kwh": offset,
            "import_kwh": col("ev_kwh") - offset,
            "export_kwh": col("solar_kwh") - offset,
        }
    )
    return with_price(energy_flows, sites, prices).withColumn(
        "offset_value_usd", _cost_usd(col("offset_kwh"))
    )


def compute_self_sufficiency(hourly_offset: DataFrame) -> DataFrame:
    """Compute solar self-sufficiency and self-consumption per site and UTC month from hourly offsets.

    ``self_sufficiency`` is the share of charging covered by solar, and ``self_consumption`` the share of solar
    energy used for charging. Each is null when its denominator is zero.
    """
    sum_aggs = [
        F.sum(name).alias(name)
        for name in ("ev_kwh", "solar_kwh", "offset_kwh", "offset_value_usd")
    ]
    monthly_totals = hourly_offset.groupBy(
        "site", utc_month("hour_start").alias("month_start")
    ).agg(*sum_aggs)
    return monthly_totals.withColumns(
        {
            "self_sufficiency": try_divide("offset_kwh", "ev_kwh"),
            "self_consumption": try_divide("offset_kwh", "solar_kwh"),
        }
    )


def compute_session_costs(
    energy_deltas: DataFrame, sites: DataFrame, prices: DataFrame
) -> DataFrame:
    """Price each session's hourly energy deltas. Unpriced hours are excluded from the cost, not imputed."""
    delta_kwh = col("gain_kwh")
    return (
        with_price(energy_deltas, sites, prices)
        .groupBy("session_uid", "site")
        .agg(
            F.sum(delta_kwh).alias("energy_kwh"),
            F.sum(when(col("usd_per_mwh").isNotNull(), delta_kwh).otherwise(0.0)).alias(
                "priced_kwh"
            ),
            F.sum(_cost_usd(delta_kwh)).alias("cost_usd"),
        )
    )


def solar_peak_savings(hourly_offset: DataFrame) -> DataFrame:
    """Compute the savings per site and UTC date if all charging were priced at the peak solar hour's rate."""
    hour_price = struct(
        col("hour_start").alias("peak_hour"),
        col("usd_per_mwh").alias("peak_usd_per_mwh"),
    )
    daily_costs = (
        hourly_offset.filter(col("usd_per_mwh").isNotNull())
        .groupBy("site", utc_date("hour_start").alias("energy_dt"))
        .agg(
            min_by(hour_price, struct(-F.round("solar_kwh", 6), "hour_start")).alias(
                "peak"
            ),
            F.sum("ev_kwh").alias("ev_kwh"),
            F.sum(_cost_usd(col("ev_kwh"))).alias("actual_cost_usd"),
            F.max("solar_kwh").alias("solar_kwh"),
        )
        .filter((col("solar_kwh") > 0) & (col("ev_kwh") > 0))
        .select("site", "energy_dt", "peak.*", "ev_kwh", "actual_cost_usd")
    )
    peak_cost = _cost_usd(col("ev_kwh"), "peak_usd_per_mwh")
    return daily_costs.withColumns(
        {"peak_cost_usd": peak_cost, "saving_usd": col("actual_cost_usd") - peak_cost}
    )


def flexible_charging_costs(
    sessions: DataFrame, sites: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute each session's cost for immediate charging and for charging in its cheapest plugged-in hours.

    Both schedules fill hours at ``rate_kw`` until the energy is delivered, one in time order and one in
    price order. Only sessions with a price for every hour are compared.
    """
    start_s = unix_seconds("first_reading_ts")
    end_s = unix_seconds("session_end_ts")
    energy = col("energy_delivered_kwh")
    rate = col("rate_kw")
    first_hour = floor(start_s / SECONDS_PER_HOUR)
    last_hour = floor((end_s - 1) / SECONDS_PER_HOUR)
    charging_sessions = (
        with_first_reading(sessions)
        .filter((energy > IDLE_KWH) & (col("duration_min") > 0))
        .withColumns(
            {
                "rate_kw": greatest(
                    "peak_power_kw", energy / ((end_s - start_s) / SECONDS_PER_HOUR)
                ),
                "n_hours": last_hour - first_hour + 1,
            }
        )
    )

    # Sessions longer than their node's price history cannot be priced; drop them to avoid exploding bad timestamps.
    price_counts = prices.groupBy("price_node").agg(count(lit(1)).alias("n_prices"))
    hour_start_s = col("hour") * SECONDS_PER_HOUR
    session_hours = (
        charging_sessions.join(sites.select("site", "price_node"), "site")
        .join(price_counts, "price_node")
        .filter(col("n_hours") <= col("n_prices"))
        .withColumn("hour", explode(sequence(first_hour, last_hour)))
        .withColumns(
            {
                "hour_start": timestamp_seconds(hour_start_s),
                "overlap_s": least(end_s, hour_start_s + SECONDS_PER_HOUR)
                - greatest(start_s, hour_start_s),
            }
        )
        .join(prices, ["price_node", "hour_start"])
    )

    def compute_hourly_cost(*order_cols: str) -> Column:
        preceding_window = (
            Window.partitionBy("session_uid")
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        remaining_kwh = (
            energy
            - rate
            * zeroifnull(F.sum("overlap_s").over(preceding_window))
            / SECONDS_PER_HOUR
        )
        return _cost_usd(
            least(
                greatest(remaining_kwh, lit(0.0)),
                rate * col("overlap_s") / SECONDS_PER_HOUR,
            )
        )

    schedule_costs = {
        "immediate": compute_hourly_cost("hour"),
        "cheapest": compute_hourly_cost("usd_per_mwh", "hour"),
    }
    return (
        session_hours.withColumns(schedule_costs)
        .groupBy("session_uid", "site", energy.alias("energy_kwh"), rate)
        .agg(
            F.sum("immediate").alias("immediate_cost_usd"),
            least(F.sum("cheapest"), F.sum("immediate")).alias("cheapest_cost_usd"),
            (count(lit(1)) == F.max("n_hours")).alias("is_fully_priced"),
        )
        .filter("is_fully_priced")
        .drop("is_fully_priced")
    )


def _cost_usd(kwh: Column, price_col: str = "usd_per_mwh") -> Column:
    return kwh * col(price_col) / 1000

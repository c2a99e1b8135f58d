"""The date dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    explode,
    extract,
    lit,
    month,
    quarter,
    weekofyear,
    year,
)

from chargelake.functions.clock import dates_between, iso_weekday, utc_date


def date_dimension(charging: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Build one row per date from the earliest to the latest ``session_dt`` or solar ``measured_at``."""
    dates = charging.select(col("session_dt").alias("day")).union(
        telemetry.select(utc_date("measured_at"))
    )
    date_range = dates.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    day = col("date_day")
    return date_range.select(
        explode(dates_between("first", "last")).alias("date_day")
    ).withColumns(
        {
            "year_no": year(day),
            "quarter_no": quarter(day),
            "month_no": month(day),
            "day_no": dayofmonth(day),
            "iso_year": extract(lit("YEAROFWEEK"), day),
            "iso_week": weekofyear(day),
            "iso_weekday": iso_weekday(day),
            "is_weekend": iso_weekday(day) >= 6,
        }
    )

"""Count concurrent intervals with a sweep line, avoiding a self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from chargelake.functions.clock import SECONDS_PER_DAY


def compute_daily_occupancy(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Convert half-open intervals of whole seconds into a step function per key and UTC date.

    Returns one row for each second at which intervals start or end: ``usage_dt``, ``step_ts``,
    ``n_opened`` (including those carried over at midnight), ``n_open`` from then on, and ``step_s``, the
    seconds until the next step. Start and end events are pre-aggregated per second, so each window
    partition has at most 86,401 rows regardless of the number of intervals.
    """
    start_s = unix_seconds(start_col)
    end_s = unix_seconds(end_col)
    days = sequence(
        floor(start_s / SECONDS_PER_DAY), floor((end_s - 1) / SECONDS_PER_DAY)
    )
    day_start_s = col("day") * SECONDS_PER_DAY
    boundary_events = array(
        struct(greatest(start_s, day_start_s).alias("second"), lit(1).alias("change")),
        struct(
            least(end_s, day_start_s + SECONDS_PER_DAY).alias("second"),
            lit(-1).alias("change"),
        ),
    )
    changes = (
        intervals.filter(start_s < end_s)
        .withColumn("day", explode(days))
        .select(*keys, "day", inline(boundary_events))
        .groupBy(*keys, "day", "second")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("n_opened"),
        )
    )
    day_window = Window.partitionBy(*keys, "day").orderBy("second")
    return changes.select(
        *keys,
        date_from_unix_date(col("day").cast("int")).alias("usage_dt"),
        timestamp_seconds("second").alias("step_ts"),
        "n_opened",
        F.sum("change")
        .over(day_window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("n_open"),
        (lead("second").over(day_window) - col("second")).alias("step_s"),
    )

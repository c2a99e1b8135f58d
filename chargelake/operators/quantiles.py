"""Quantiles of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

_BRACKET_ACCURACY = 10_000


def sketch_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Estimate named ``quantiles`` of several measures in one pass, using mergeable sketches.

    Returns one row per key and ``measure_name`` that has non-null values, with exact ``n_values``,
    ``min_value`` and ``max_value``. Each estimate is an input value whose rank is within ``rank_error``
    times ``n_values`` of the true quantile's rank.
    """
    summaries = [
        struct(
            lit(measure).alias("measure_name"),
            count(measure).alias("n_values"),
            F.min(measure).alias("min_value"),
            percentile_approx(
                measure, list(quantiles.values()), round(1 / rank_error)
            ).alias("estimates"),
            F.max(measure).alias("max_value"),
        )
        for measure in measures
    ]
    measure_stats = (
        df.groupBy(*keys)
        .agg(array(*summaries).alias("summaries"))
        .select(*keys, inline("summaries"))
    )
    estimates = [col("estimates")[i].alias(name) for i, name in enumerate(quantiles)]
    return measure_stats.filter(col("n_values") > 0).select(
        *keys, "measure_name", "n_values", "min_value", *estimates, "max_value"
    )


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``median`` of ``column`` per key, averaging the two middle values for an even count.

    Spark's built-in ``median`` buffers every value of a group in one task. Here approximate percentiles
    first bound the median; values outside the bounds are only counted, and the roughly 0.1% inside are sorted.
    ``df`` is scanned twice.
    """
    values = df.select(*keys, col(column).alias("value")).filter(
        col("value").isNotNull()
    )
    margin = 4 / _BRACKET_ACCURACY
    # percentile_approx returns the lower of two middle values, so compute the upper bound on negated values.
    bounds = values.groupBy(*keys).agg(
        percentile_approx("value", 0.5 - margin, _BRACKET_ACCURACY).alias("low"),
        (-percentile_approx(-col("value"), 0.5 - margin, _BRACKET_ACCURACY)).alias(
            "high"
        ),
    )
    value = col("value")
    bucketed_value = (
        when(value < col("low"), float("-inf"))
        .when(value > col("high"), float("inf"))
        .otherwise(value)
    )
    counts = (
        values.join(bounds, list(keys))
        .groupBy(*keys, bucketed_value.alias("value"))
        .count()
    )

    value_window = Window.partitionBy(*keys).orderBy("value")
    ranked = counts.withColumns(
        {
            "twice_up_to": 2 * F.sum("count").over(value_window),
            "total": F.sum("count").over(
                value_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    lower_median = F.min(when(col("twice_up_to") >= col("total"), value))
    upper_median = F.min(when(col("twice_up_to") > col("total"), value))
    return ranked.groupBy(*keys).agg(
        ((lower_median + upper_median) / 2).alias("median")
    )

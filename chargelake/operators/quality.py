"""Data quality tests. Each returns its violations as rows; use :func:`require_no_violations` to fail on them."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, when, zeroifnull

from chargelake.errors import DataQualityError
from chargelake.functions.clock import SECONDS_PER_HOUR, fractional_seconds_between
from chargelake.functions.rounding import round_half_away
from chargelake.operators.readings import rejected_readings
from chargelake.operators.stacking import union_by_name

# (child table, parent table, join key columns)
Relationship = tuple[DataFrame, DataFrame, Sequence[str]]


def require_no_violations(
    violations: DataFrame, description: str, weight: str | None = None
) -> None:
    """Raise ``DataQualityError`` with the violation count if it is nonzero. ``weight`` names a count column to sum."""
    (total,) = violations.agg(F.sum(weight or lit(1))).first()
    if total:
        raise DataQualityError(f"{total:,} {description}")


def timestamp_problems(bronze: DataFrame, gate: bool = False) -> DataFrame:
    """Count the bronze rows that silver would reject, by session and rejection reason."""
    violations = (
        rejected_readings(bronze)
        .groupBy("site", "session_id", "session_start_ts", "problem")
        .agg(_row_count_agg())
    )
    if gate:
        require_no_violations(
            violations, "readings have an invalid time", weight="n_rows"
        )
    return violations


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicated non-null values of ``key``, with their counts in ``n_rows``."""
    return (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(_row_count_agg())
        .filter(col("n_rows") > 1)
    )


def find_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows where ``key`` is null."""
    return df.filter(col(key).isNull())


def key_violations(
    tables: Mapping[str, DataFrame], key: str, gate: Collection[str] = ()
) -> DataFrame:
    """Run the ``unique`` and ``not_null`` tests on ``key`` with one pass over each of the named tables.

    Raises ``DataQualityError`` if a table listed in ``gate`` has violations.
    """
    keys = union_by_name(
        [df.select(lit(name).alias("table_name"), key) for name, df in tables.items()]
    )
    test_name = when(col(key).isNull(), "not_null").when(col("n_rows") > 1, "unique")
    violations = (
        keys.groupBy("table_name", key)
        .agg(_row_count_agg())
        .select("table_name", test_name.alias("test_name"), key, "n_rows")
        .filter(col("test_name").isNotNull())
    )
    _enforce_quality_gate(
        violations, "table_name", gate, tables, f"{key} values are null or repeated"
    )
    return violations


def orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the non-null child keys that have no parent row, as a ``missing_key`` string with ``n_rows``.

    Both sides are reduced to one row per key first, so a hot key in ``child_df`` cannot skew the join.
    """
    counts = child_df.dropna(subset=list(keys)).groupBy(*keys).agg(_row_count_agg())
    orphans = counts.join(parent_df.select(*keys).distinct(), list(keys), "left_anti")
    key_string = concat_ws(":", *(col(key).cast("string") for key in keys))
    return orphans.select(key_string.alias("missing_key"), "n_rows")


def find_relationship_violations(
    tests: Mapping[str, Relationship], gate: Collection[str] = ()
) -> DataFrame:
    """Run named referential integrity tests. Raises ``DataQualityError`` if a test listed in ``gate`` fails."""
    violations = union_by_name(
        [
            orphan_keys(*test).select(lit(name).alias("test_name"), "*")
            for name, test in tests.items()
        ]
    )
    _enforce_quality_gate(
        violations, "test_name", gate, tests, "keys have no parent row"
    )
    return violations


def implausible_sessions(
    sessions: DataFrame,
    max_kwh: float = 200.0,
    within_hr: float = 4.0,
    gate: bool = False,
) -> DataFrame:
    """Return the sessions that report more than ``max_kwh`` in at most ``within_hr`` hours."""
    duration_hr = round_half_away("duration_min / 60", 2)
    violations = sessions.select(
        "session_uid",
        "site",
        "station_id",
        "session_dt",
        "energy_delivered_kwh",
        duration_hr.alias("duration_hr"),
    ).filter(
        (col("energy_delivered_kwh") > max_kwh) & (col("duration_hr") <= within_hr)
    )
    if gate:
        require_no_violations(
            violations,
            f"sessions claim over {max_kwh:g} kWh within {within_hr:g} hours",
        )
    return violations


def check_source_freshness(
    sources: Mapping[str, tuple[DataFrame, str]],
    as_of: datetime,
    warn_after_hr: float = 24,
    error_after_hr: float = 168,
) -> DataFrame:
    """Check the age of the latest timestamp in each named ``(table, column)`` relative to ``as_of``.

    The status is ``pass`` up to ``warn_after_hr`` and ``warn`` up to ``error_after_hr``, both inclusive.
    It is ``error`` for a source that is older or has no timestamps.
    """
    if as_of.tzinfo is None:
        raise ValueError("the clock needs a time zone")
    latest = union_by_name(
        [
            df.agg(lit(name).alias("source_name"), F.max(column).alias("latest_at"))
            for name, (df, column) in sources.items()
        ]
    )
    age_hr = fractional_seconds_between("latest_at", lit(as_of)) / SECONDS_PER_HOUR
    status = (
        when(age_hr <= warn_after_hr, "pass")
        .when(age_hr <= error_after_hr, "warn")
        .otherwise("error")
    )
    return latest.withColumns({"age_hours": age_hr, "freshness": status})


def violation_counts(tests: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per named test, with its count of violation rows and a ``passed`` flag."""
    n_violations = count(lit(1))
    return union_by_name(
        violations.agg(
            lit(name).alias("test_name"),
            n_violations.alias("n_violations"),
            (n_violations == 0).alias("passed"),
        )
        for name, violations in tests.items()
    )


def count_rows_by_site(
    bronze: DataFrame, sites: Sequence[str] | None = None
) -> DataFrame:
    """Count rows per site. On the stored bronze table, passing ``sites`` enables partition pruning."""
    filtered = bronze if sites is None else bronze.filter(col("site").isin(list(sites)))
    return filtered.groupBy("site").agg(_row_count_agg())


def get_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``n_rows`` and ``n_columns`` for each named table."""
    return union_by_name(
        [
            df.agg(
                lit(name).alias("table_name"),
                _row_count_agg(),
                lit(len(df.columns)).alias("n_columns"),
            )
            for name, df in tables.items()
        ]
    )


def layer_row_counts(
    bronze: DataFrame,
    rejected: DataFrame,
    readings: DataFrame,
    sessions: DataFrame,
    summary: DataFrame,
    daily: DataFrame,
) -> DataFrame:
    """Count rows per site in every layer, for reconciliation checks on dropped or duplicated rows.

    ``bronze_rows`` should equal ``rejected_rows`` plus ``silver_readings``, ``silver_readings`` should equal
    ``mart_readings``, and ``silver_sessions`` should equal ``daily_sessions``.
    """
    one = lit(1)
    layers = [
        bronze.select("site", one.alias("bronze_rows")),
        rejected.select("site", one.alias("rejected_rows")),
        readings.select("site", one.alias("silver_readings")),
        sessions.select("site", one.alias("silver_sessions")),
        summary.select("site", col("n_readings").alias("mart_readings")),
        daily.select(
            "site", one.alias("daily_rows"), col("sessions").alias("daily_sessions")
        ),
    ]
    all_layers = union_by_name(layers)
    return all_layers.groupBy("site").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in all_layers.columns[1:])
    )


def _enforce_quality_gate(
    violations: DataFrame,
    column: str,
    gate: Collection[str],
    valid_names: Collection[str],
    description: str,
) -> None:
    unknown_names = sorted(set(gate) - set(valid_names))
    if unknown_names:
        raise ValueError(
            f"cannot gate on {', '.join(unknown_names)}; choose from {', '.join(valid_names)}"
        )
    if gate:
        require_no_violations(
            violations.filter(col(column).isin(list(gate))),
            f"{description} in {', '.join(gate)}",
        )


def _row_count_agg() -> Column:
    return count(lit(1)).alias("n_rows")

"""Deterministic half-away-from-zero rounding for published metrics, independent of row order.

Sums and means of rounded values often fall exactly on a rounding tie, where the order of floating-point
additions would determine the last digit. They are therefore computed in fixed-point units (watt-hours,
tenths of a minute), which doubles add exactly up to 2**53.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Floating-point error allowed for a value that should fall exactly on a rounding tie or a threshold.
ROUNDING_TOLERANCE = 1e-9


def round_half_away(value: str, decimals: int) -> Column:
    """Round half away from zero to ``decimals`` places. Values within ``ROUNDING_TOLERANCE`` of a tie count as ties."""
    return expr(
        f"round(({value}) + signum({value}) * {ROUNDING_TOLERANCE}D, {decimals})"
    )


def to_fixed_point(value: str, stored: int) -> Column:
    """Convert a value with ``stored`` decimal places to a whole number by scaling it by ``10**stored``."""
    return expr(_fixed_point_sql(value, stored))


def exact_sum(value: str, stored: int, decimals: int | None = None) -> Column:
    """Sum values that have ``stored`` decimal places, rounding the result to ``decimals`` if given."""
    return _divide_exact_sum(
        "1", value, stored, stored if decimals is None else decimals
    )


def exact_mean(value: str, stored: int, decimals: int) -> Column:
    """Average values that have ``stored`` decimal places, rounding the result to ``decimals``."""
    return _divide_exact_sum(f"count({value})", value, stored, decimals)


def _fixed_point_sql(value: str, stored: int) -> str:
    return f"rint(({value}) * {10**stored}D)"


def _divide_exact_sum(divisor: str, value: str, stored: int, decimals: int) -> Column:
    quotient = f"try_divide(sum({_fixed_point_sql(value, stored)}), {divisor} * {10 ** (stored - decimals)}D)"
    return expr(f"round({quotient}) / {10**decimals}D")

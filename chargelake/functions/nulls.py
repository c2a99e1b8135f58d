"""Helpers that normalize non-finite numbers and empty strings to null."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, when

MAX_DOUBLE = sys.float_info.max


def non_finite_to_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(number.between(-MAX_DOUBLE, MAX_DOUBLE), number)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))

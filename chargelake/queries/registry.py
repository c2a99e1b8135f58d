"""Registry for looking up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chargelake.queries import (
    back_office,
    bronze,
    charging,
    costs,
    dashboard,
    gold,
    models,
    quality,
    silver,
    solar,
    stations,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPIC_MODULES = (
    bronze,
    silver,
    gold,
    dashboard,
    quality,
    charging,
    stations,
    back_office,
    solar,
    costs,
    streams,
    models,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the topic modules, keyed by name."""
    return {
        name: function
        for module in _TOPIC_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

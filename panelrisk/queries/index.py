"""Registry of built-in queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelrisk.queries import (
    cohorts,
    files,
    monitoring,
    panels,
    profiles,
    ratings,
    scoring,
    streams,
    training,
    watchlists,
)

_MODULES = (
    files,
    panels,
    cohorts,
    profiles,
    training,
    scoring,
    watchlists,
    ratings,
    monitoring,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: value
        for module in _MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }

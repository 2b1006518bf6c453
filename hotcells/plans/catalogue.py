"""Registry for looking up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hotcells.plans import (
    calendar,
    cubes,
    flows,
    insights,
    layers,
    learning,
    overviews,
    records,
    rectangles,
    replays,
    reports,
    shapes,
    variants,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    reports,
    records,
    cubes,
    rectangles,
    layers,
    variants,
    insights,
    calendar,
    shapes,
    flows,
    overviews,
    learning,
    replays,
)


def named_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)

"""Registry for looking up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logweir.plans import (
    anomalies,
    estimates,
    exports,
    files,
    health,
    incidents,
    latency,
    learning,
    messages,
    metrics,
    quality,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    files,
    exports,
    upkeep,
    metrics,
    quality,
    anomalies,
    latency,
    health,
    incidents,
    messages,
    streams,
    estimates,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).partition("\n")[0]

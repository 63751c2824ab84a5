"""Named query discovery."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskflow.plans import (
    applications,
    datasets,
    drift,
    evaluation,
    lifecycle,
    logs,
    models,
    requests,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    applications,
    datasets,
    training,
    lifecycle,
    evaluation,
    models,
    requests,
    logs,
    drift,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }

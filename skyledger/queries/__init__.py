"""Predefined queries. Each takes a SparkSession and the directory containing the input tables."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "publishing",
    "ingest",
    "steps",
    "stations",
    "quality",
    "updates",
    "climate",
    "geography",
    "estimates",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in `QUERY_MODULES`, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

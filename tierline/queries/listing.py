"""Registry of built-in queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierline.queries import (
    bronze,
    customers,
    gold,
    inventory,
    quality,
    runs,
    sales,
    silver,
)

MODULES = (bronze, silver, gold, runs, quality, sales, customers, inventory)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

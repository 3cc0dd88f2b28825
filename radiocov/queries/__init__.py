"""Entry points for running each job and analysis on a directory of Parquet tables.

Each function takes a SparkSession and the data directory, and returns a DataFrame. Functions that
run a job create a new warehouse under ``spark.checkpoint.dir``, leave their inputs unmodified, and
return the results read back from that warehouse. Most modules have a matching ``*_sql`` module with
equivalent DuckDB queries, which the tests use as an independent reference implementation.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions in this package, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(__path__, f"{__name__}."):
        if not module.name.endswith(("_sql", ".workspace")):
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            for name, function in members:
                if function.__module__ == module.name and not name.startswith("_"):
                    queries[name] = function
    return queries

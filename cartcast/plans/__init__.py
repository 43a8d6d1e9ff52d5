"""Predefined queries over the tables of one shop, for notebooks and validation.

Each query takes a session and the data directory, uses the default settings and returns a
DataFrame. Queries that run a full job write its output to a scratch folder. Each module has a
`*_sql` counterpart with equivalent DuckDB SQL, and the tests compare their results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    names = [
        info.name
        for info in pkgutil.iter_modules(__path__)
        if not info.name.endswith("_sql")
    ]
    modules = [importlib.import_module(f"{__name__}.{name}") for name in names]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

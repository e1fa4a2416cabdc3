"""Registry for looking up the predefined queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from doublebill import queries

_HELPER_MODULES = {"catalogue", "inputs", "shared_sql"}


class Query(NamedTuple):
    """A query function and its reference DuckDB SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def catalogue() -> dict[str, Query]:
    """Discover the public functions of the query modules and return them keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        if module_info.name in _HELPER_MODULES:
            continue
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                registry[name] = Query(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return registry

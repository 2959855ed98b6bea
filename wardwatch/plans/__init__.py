"""Named queries over a data directory. Each takes (spark, data_dir) and returns a DataFrame.

Queries that write tables, documents or models use a new directory under `spark.checkpoint.dir`.
To choose the output paths, use the CLI or call the jobs directly.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

_SUBJECTS = (
    "readings",
    "tables",
    "notifications",
    "dashboard",
    "datasets",
    "reports",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = (import_module(f"{__name__}.{module_name}") for module_name in _SUBJECTS)
    return {
        name: query
        for module in modules
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }

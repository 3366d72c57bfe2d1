"""Predefined reports and pipeline runs, each a function of a SparkSession and a directory of input tables.

Queries that write output use a new directory under `spark.checkpoint.dir`; call the jobs in
`shelfcast.plans` and `shelfcast.streaming` to choose the location. The `*_sql` modules contain
equivalent DuckDB SQL, which the tests use to compute the expected results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries by name: the public functions defined in this package's non-SQL modules."""
    module_names = [
        module.name for module in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: query
        for module_name in module_names
        if not module_name.endswith("_sql")
        for name, query in vars(importlib.import_module(module_name)).items()
        if inspect.isfunction(query)
        and query.__module__ == module_name
        and not name.startswith("_")
    }

"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that persist tables or models write to a new lake under `spark.checkpoint.dir`. Where a
query can be expressed in plain SQL, a constant named after it holds the reference query in
DuckDB's dialect, and the tests check that the results match.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function defined in this package's modules, keyed by name."""
    module_infos = pkgutil.iter_modules(__path__, prefix=f"{__name__}.")
    modules = [importlib.import_module(module.name) for module in module_infos]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

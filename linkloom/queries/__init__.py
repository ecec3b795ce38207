"""Predefined queries over a delivery archive.

Every public function in these modules takes a SparkSession and the archive directory and returns
a DataFrame. Queries that write files use a new folder under `spark.checkpoint.dir`. If a query
can be expressed in SQL, `sql/` contains an equivalent statement with the same name.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def archive_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the public query functions in this package and return them keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(__path__, f"{__name__}."):
        if not module.ispkg:
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            queries |= {
                name: func for name, func in functions if func.__module__ == module.name
            }
    return {name: queries[name] for name in sorted(queries) if not name.startswith("_")}

"""Discovery of the library's queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martwright import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public ``(spark, data_dir)`` functions in the plans and streaming packages."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            for name, function in functions:
                has_query_signature = list(inspect.signature(function).parameters) == [
                    "spark",
                    "data_dir",
                ]
                if (
                    has_query_signature
                    and function.__module__ == module.name
                    and name[0] != "_"
                ):
                    queries[name] = function
    return queries

"""Discover queries: public functions that take ``(spark, data_dir)`` and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lauter import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_ANNOTATIONS = {"spark": SparkSession, "data_dir": str, "return": DataFrame}


def find_queries() -> dict[str, Query]:
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and function.__annotations__ == _QUERY_ANNOTATIONS
    }

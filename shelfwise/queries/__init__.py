"""Predefined jobs and reports. Each takes a SparkSession and a snapshot directory and returns a DataFrame."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's public modules, keyed by name."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(__path__)
        if not (info.ispkg or info.name.startswith("_"))
    )
    return {
        name: function
        for module in (import_module(f"{__name__}.{name}") for name in module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

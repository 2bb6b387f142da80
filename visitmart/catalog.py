"""Discover the predefined queries in all packages and index them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "sources",
    "warehouse",
    "quality",
    "reports",
    "history",
    "analytics",
    "prediction",
    "plans",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Find every public function in a ``queries`` module that returns a DataFrame, keyed by name."""
    modules = (
        import_module(f"visitmart.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.get_annotations(function, eval_str=True).get("return") is DataFrame
    }

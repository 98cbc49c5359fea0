"""Finds the ready-made queries, which each package keeps in its `queries` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("sources", "operators", "filings", "plans", "analytics", "streaming")


def discover_queries() -> dict[str, Query]:
    """Every query by name. Each takes a session and the path of the tables."""
    modules = [import_module(f"tallyhouse.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def describe_queries() -> str:
    """One line for each query: its name and what it is for."""
    return "\n".join(
        f"{name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in discover_queries().items()
    )

"""The ready-made queries by name. Each takes a session and a folder of Parquet tables."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "operators",
    "sources",
    "plans",
    "jobs",
    "quality",
    "repair",
    "analytics",
    "geo",
    "registry",
    "streaming",
    "ml",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """The public functions of every package's ``queries`` module."""
    found = {}
    for package in PACKAGES:
        found |= get_module_queries(import_module(f"registry_mart.{package}.queries"))
    return found


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: query
        for name, query in functions
        if query.__module__ == module.__name__ and name[0] != "_"
    }

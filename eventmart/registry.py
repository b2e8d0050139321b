"""Finding the ready-made queries by name. Each is a function of a session and a dataset folder."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "operators",
    "plans",
    "reports",
    "maintenance",
    "quality",
    "analytics",
    "graph",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """The public functions of every package's ``queries`` module."""
    modules = [import_module(f"eventmart.{package}.queries") for package in _PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in get_public_functions(module).items()
    }


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """The functions that a module defines and does not mark as private, in their order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

"""Registry of named queries: the public functions of each package's ``queries`` module."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "ingest",
    "quality",
    "loads",
    "warehouse",
    "models",
    "dashboards",
    "history",
    "audit",
    "learning",
    "streaming",
    "plans",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return a package's queries by name. Each takes a session and a dataset directory."""
    module = import_module(f"gatekit.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries of all packages by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }

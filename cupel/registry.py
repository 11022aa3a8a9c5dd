"""Registry of built-in queries: the public ``(spark, folder)`` functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = (
    "jobs",
    "sources",
    "warehouse",
    "plans",
    "functions",
    "operators",
    "quality",
    "incremental",
    "reports",
    "identity",
    "streaming",
    "sketches",
    "models",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return a package's queries keyed by name, in definition order."""
    module = import_module(f"cupel.{package}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }


def get_doc_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]

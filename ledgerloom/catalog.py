"""The queries by name. Each is a function of a session and a folder of feed tables that gives a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

# The packages that have a `queries` module.
QUERY_PACKAGES = (
    "mart",
    "quality",
    "analysis",
    "cash",
    "spend",
    "customers",
    "subscriptions",
    "models",
    "plans",
    "incremental",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of all `queries` modules."""
    modules = [import_module(f"ledgerloom.{area}.queries") for area in QUERY_PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

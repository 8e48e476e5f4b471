"""Find the library's queries and jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

_PACKAGES = ("plans", "jobs", "streaming", "reports", "models")


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries and jobs that run on the plant's logs, keyed by name."""
    queries = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"taktline.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            queries |= discover_queries(importlib.import_module(module_info.name))
    return queries


def discover_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the module's public ``(spark, data_dir, ...)`` functions, excluding ``read_*``."""
    queries = {}
    for name, member in vars(module).items():
        is_module_function = (
            inspect.isfunction(member) and member.__module__ == module.__name__
        )
        if (
            is_module_function
            and not name.startswith(("_", "read_"))
            and _takes_data_dir(member)
        ):
            queries[name] = member
    return queries


def _takes_data_dir(function: Callable[..., DataFrame]) -> bool:
    return list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]

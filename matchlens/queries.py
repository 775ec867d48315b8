"""Discovery of built-in queries: the library's public functions that take ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

QUERY_PACKAGES = ("plans", "jobs", "streaming", "learning")

Query = Callable[..., DataFrame]


def find_queries() -> dict[str, Query]:
    """Return the built-in queries keyed by name, in alphabetical order."""
    queries = {}
    for package_name in QUERY_PACKAGES:
        package = importlib.import_module(f"matchlens.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            queries.update(
                inspect.getmembers(importlib.import_module(module.name), _is_query)
            )
    return dict(sorted(queries.items()))


def _is_query(candidate: object) -> bool:
    return (
        inspect.isfunction(candidate)
        and candidate.__module__.startswith(
            tuple(f"matchlens.{name}." for name in QUERY_PACKAGES)
        )
        and not candidate.__name__.startswith("_")
        and list(inspect.signature(candidate).parameters)[:2] == ["spark", "data_dir"]
    )

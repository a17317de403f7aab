"""Discover the jobs that run on a feed directory."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = (
    "ingest",
    "models",
    "reports",
    "quality",
    "partner",
    "plans",
    "streaming",
    "analytics",
)


def discover_feed_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public `(spark, feed_dir) -> DataFrame` functions of the `queries` modules, keyed by name."""
    modules = [
        importlib.import_module(f"touchline.{package}.queries") for package in _PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] == "DataFrame"
    }

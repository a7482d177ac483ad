"""Registry of all reports and incrementally maintained tables, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from shelfwright.upkeep import monitors, sales
from shelfwright.upkeep.job import Upkeep

AREAS = (
    "plans",
    "stock",
    "catalog",
    "sales",
    "refill",
    "scorecard",
    "quality",
    "upkeep",
    "streaming",
    "models",
)


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every area's ``queries`` module. Each takes a session and a source folder."""
    modules = [import_module(f"shelfwright.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

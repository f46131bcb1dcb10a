"""Plan discovery for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from maltlake.plans import (
    extraction,
    gold,
    history,
    learning,
    mappings,
    matching,
    quality,
    raw,
    silver,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    extraction,
    raw,
    mappings,
    silver,
    gold,
    history,
    quality,
    matching,
    streams,
    learning,
)


def discover_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

"""Look up plans and their reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardrisk.plans import (
    estimates,
    intake,
    learning,
    monitoring,
    networks,
    patterns,
    reads,
    scoring,
    stream_scoring,
    stream_state,
    tuning,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]

MODULES = (
    intake,
    scoring,
    stream_scoring,
    stream_state,
    reads,
    upkeep,
    monitoring,
    tuning,
    patterns,
    networks,
    estimates,
    learning,
)

PLANS: dict[str, Plan] = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def expected_sql(name: str) -> str | None:
    """Return a plan's DuckDB reference query, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(PLANS[name]), f"{name.upper()}_SQL", None)

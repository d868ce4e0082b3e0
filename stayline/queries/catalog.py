"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stayline.queries import (
    history,
    intake,
    models,
    planning,
    reports,
    runs,
    sentiment,
    stages,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    modules = (
        runs,
        stages,
        intake,
        sentiment,
        planning,
        reports,
        models,
        history,
        streams,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

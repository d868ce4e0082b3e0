"""Decision table expressions, and helpers that keep query plans small when they are chained."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN from ordered ``(condition, value)`` pairs, falling back to ``default``."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(default) if expr is None else expr.otherwise(default)


def lookup(key: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up ``key`` in a small mapping of literals, falling back to ``default``.

    Unlike a CASE WHEN chain, this references ``key`` only once. That keeps query plans small when
    Spark inlines one rule's expression into the next.
    """
    if not mapping:
        return F.lit(default)
    map_col = F.create_map(*(F.lit(part) for item in mapping.items() for part in item))
    return F.coalesce(F.try_element_at(map_col, key), F.lit(default))


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown through an expensive expression. Use at most one per ``select``.

    Spark would otherwise inline the expression into a downstream filter and evaluate it twice.
    It does not push filters through a generator, so the value is wrapped in a single-row one.
    """
    return F.explode(F.array(value))

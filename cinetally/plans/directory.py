"""Registry of the predefined queries and their reference SQL, looked up by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from cinetally.plans import (
    graph,
    hotels,
    loading,
    members,
    purchases,
    ratings,
    recommender,
    similarity,
    streams,
    text,
    weather,
)

_QUERY_MODULES = (
    text,
    members,
    weather,
    purchases,
    hotels,
    loading,
    ratings,
    similarity,
    graph,
    recommender,
    streams,
)


def collect_public_functions(
    *modules: ModuleType,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` in source order, excluding imports."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = collect_public_functions(*_QUERY_MODULES)


def get_reference_sql(query_name: str) -> str | None:
    """Return the equivalent DuckDB statement for the named query, or ``None`` if it has none."""
    return getattr(
        inspect.getmodule(QUERIES[query_name]), f"{query_name.upper()}_SQL", None
    )

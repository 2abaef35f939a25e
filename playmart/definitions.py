"""Discovery of named queries and their reference SQL definitions.

A named query is a public function taking ``(spark, data_dir)`` in a package's ``queries``
module. If it can be expressed in SQL, its definition is the DuckDB statement in
``<query name>.sql`` in the same directory. Definitions may use the views in
``shared_views.sql``. They document the expected result and serve as the test oracle.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

_PACKAGES = (
    "sources",
    "plans",
    "quality",
    "maintenance",
    "reports",
    "estimates",
    "graphs",
    "models",
)
_SHARED_VIEWS = Path(__file__).with_name("shared_views.sql")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    modules = [
        importlib.import_module(f"playmart.{package}.queries") for package in _PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_sql_definition(query: Callable) -> str | None:
    """Return the query's reference SQL as a self-contained statement, or None if it has no SQL file."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not path.exists():
        return None
    return (
        f"{_SHARED_VIEWS.read_text('utf-8')}SELECT * FROM (\n{path.read_text('utf-8')})"
    )

"""Registry of named queries: functions that take a SparkSession and a data directory and return a DataFrame."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# Packages that define queries in a ``queries`` module and DuckDB reference SQL in a ``sql`` directory.
TOPICS = (
    "changefeed.plans.feed",
    "changefeed.plans.messages",
    "changefeed.plans.activity",
    "changefeed.plans.editing",
    "changefeed.plans.estimates",
    "changefeed.plans.models",
    "changefeed.plans.history",
    "changefeed.plans.dashboard",
    "changefeed.streaming",
    "changefeed.jobs",
)


def get_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    modules = [import_module(f"{package}.queries") for package in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has no SQL equivalent.

    The SQL runs against views of the data directory's tables. A statement can declare dependencies in a line like
    ``-- uses: valid_events, reduced_lookup``; these are prepended as CTEs.
    """
    statement = _read_sql_file(name)
    if statement is None:
        return None
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql_file(cte_name)})"
        for cte_name in _parts(statement)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _read_sql_file(name: str) -> str | None:
    files = (resources.files(package) / "sql" / f"{name}.sql" for package in TOPICS)
    return next(
        (file.read_text(encoding="utf-8") for file in files if file.is_file()), None
    )


def _parts(statement: str) -> list[str]:
    """Return the names of a statement's direct and transitive dependencies in topological order."""
    direct_deps = [
        name
        for line in re.findall(r"(?m)^-- uses: (.+)$", statement)
        for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep for name in direct_deps for dep in (*_parts(_read_sql_file(name)), name)
        )
    )

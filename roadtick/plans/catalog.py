"""Job registry and the reference SQL statements that define the jobs' expected results."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from roadtick.plans import (
    links,
    models,
    network,
    publishing,
    questions,
    stores,
    streams,
    topic,
    vehicles,
)

Job = Callable[[SparkSession, str], DataFrame]

_SQL = files("roadtick.plans") / "sql"


def get_jobs() -> dict[str, Job]:
    """Return all built-in jobs, keyed by function name."""
    return {
        name: member
        for module in (
            questions,
            publishing,
            topic,
            streams,
            stores,
            links,
            vehicles,
            network,
            models,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_definitions() -> dict[str, str]:
    """Load the DuckDB queries over the input tables for the jobs that can be expressed in SQL."""
    return {
        name: with_shared_views(statement)
        for name, statement in _read_statements(_SQL).items()
    }


def with_shared_views(statement: str) -> str:
    """Make a statement self-contained by prepending the ``sql/shared`` views it depends on as CTEs."""
    shared_views = _read_statements(_SQL / "shared")

    def resolve_dependencies(sql: str) -> list[str]:
        referenced = [
            name for name in shared_views if re.search(rf"\b(FROM|JOIN) {name}\b", sql)
        ]
        return [
            view
            for name in referenced
            for view in (*resolve_dependencies(shared_views[name]), name)
        ]

    ctes = ",\n".join(
        f"{name} AS (\n{shared_views[name]})"
        for name in dict.fromkeys(resolve_dependencies(statement))
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _read_statements(directory) -> dict[str, str]:
    entries = sorted(
        (entry for entry in directory.iterdir() if entry.name.endswith(".sql")),
        key=lambda entry: entry.name,
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in entries
    }

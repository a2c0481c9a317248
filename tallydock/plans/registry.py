"""Job discovery, and loading of the DuckDB SQL that defines each job's expected output."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tallydock.functions.text import WHITE_SPACE
from tallydock.plans import (
    campaign_reports,
    campaign_tables,
    csv_exports,
    export_cleaning,
    export_profiling,
    freight_checks,
    freight_reports,
    loading,
    partitioning,
    predictions,
    sql_reports,
    streams,
)

JOB_MODULES = (
    csv_exports,
    export_profiling,
    export_cleaning,
    freight_checks,
    loading,
    partitioning,
    freight_reports,
    campaign_tables,
    campaign_reports,
    sql_reports,
    streams,
    predictions,
)

_SQL_FOLDER = resources.files(__package__) / "sql"
_WHITE_SPACE_SQL = " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name. A job is any public function defined in one of ``JOB_MODULES``."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_expected_sql(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_expected_sql(name: str) -> str:
    """Build a self-contained DuckDB query from ``sql/<name>.sql``, over views named after the input tables.

    A file declares its dependencies on other files in a ``-- uses:`` comment, optionally aliased as ``x AS y``.
    They are inlined as CTEs. The ``WHITE_SPACE`` placeholder expands to the characters removed by stripping.
    """
    ctes: dict[str, str] = {}

    def add_cte(query_name: str, alias: str) -> None:
        sql = (_SQL_FOLDER / f"{query_name}.sql").read_text(encoding="utf-8")
        dependencies = ",".join(re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE))
        for dependency, dependency_alias in re.findall(
            r"(\w+)(?: AS (\w+))?", dependencies
        ):
            add_cte(dependency, dependency_alias or dependency)
        ctes.setdefault(alias, sql.replace("WHITE_SPACE", _WHITE_SPACE_SQL))

    add_cte(name, name)
    return (
        "WITH "
        + ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )

"""Expose published tables to SQL users as catalog views that are refreshed on every commit.

Views are used because replacing one is atomic and never drops data. A table's ``namespace`` is recorded in the
store's metadata, and each view's comment identifies the store and table version that it points to.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession

from tallydock.runtime import map_concurrently
from tallydock.schema import DEFAULT_PARTITION, PARTITION, YearPartitions

if TYPE_CHECKING:
    from tallydock.sources.store import TableStore, TableVersion

# A default partition with more distinct dates than this cannot be pruned by date filters.
_MAX_LISTED_DATES = 5_000


def quote_identifier(*parts: str) -> str:
    """Build a dot-separated SQL identifier with each part backtick-quoted."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def define_view(
    spark: SparkSession, namespace: str, name: str, query: str, comment: str = ""
) -> None:
    """Create or replace a permanent view in the catalog."""
    escaped_comment = comment.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_identifier(namespace, name)} COMMENT '{escaped_comment}' AS {query}"
    )


def register_tables(
    store: TableStore, namespace: str, table_names: Sequence[str]
) -> None:
    """Register each table as the view ``namespace.<name>``, and its year partitions as ``<name>_<partition>``.

    The database is created inside the store if it does not exist. Existing views with these names are replaced.
    """
    statement = f"CREATE DATABASE IF NOT EXISTS {quote_identifier(namespace)} LOCATION {{location}}"
    store.spark.sql(statement, location=f"{store.root}/_catalog")
    versions = [store.version(name).noting(namespace=namespace) for name in table_names]
    to_refresh = [
        version
        for version in versions
        if _get_view_label(store, version) != _build_version_label(store, version)
    ]
    map_concurrently(
        store.spark, lambda version: _define_table_view(store, version), to_refresh
    )
    if versions != [store.version(name) for name in table_names]:
        store.commit(*versions)


def inherit_registration(
    new_version: TableVersion, old_version: TableVersion | None
) -> TableVersion:
    """Return ``new_version`` with the catalog namespace of ``old_version``, unless it already has its own."""
    namespace = new_version.notes.get("namespace") or (
        old_version and old_version.notes.get("namespace")
    )
    return new_version.noting(namespace=namespace) if namespace else new_version


def refresh_views(store: TableStore, table_names: Iterable[str]) -> None:
    """Point stale views of the given tables at the currently published version."""
    for version in map(store.version, dict.fromkeys(table_names)):
        view_label = _get_view_label(store, version)
        if view_label.startswith(
            f"{store.root}/{version.name} "
        ) and view_label != _build_version_label(store, version):
            _define_table_view(store, version)


def _build_version_label(store: TableStore, version: TableVersion) -> str:
    return f"{store.root}/{version.name} {version.notes.get('years', [])} {version.fingerprint}"


def _get_view_label(store: TableStore, version: TableVersion) -> str:
    """Return the version label of the table's view in this session's catalog, or an empty string if there is none."""
    if "namespace" not in version.notes:
        return ""
    view = quote_identifier(version.notes["namespace"], version.name)
    catalog = store.spark.catalog
    return (catalog.tableExists(view) and catalog.getTable(view).description) or ""


def _define_table_view(store: TableStore, version: TableVersion) -> None:
    """Create or replace a table's view. Partitions are combined with UNION ALL so that filters can prune each one."""
    namespace = version.notes["namespace"]
    query = _build_select_sql(store, version)
    if years := version.notes.get("years"):
        partitions = YearPartitions(tuple(years))
        dates_by_partition = {
            partitions.name_of(year): _list_dates_in_year(year) for year in years
        }

        def define_partition_view(name: str) -> str:
            partition_version = version.in_partitions([name])
            date_column = version.notes["partition_date"]
            dates = (
                _collect_distinct_dates(store, partition_version, date_column)
                if name == DEFAULT_PARTITION
                else dates_by_partition[name]
            )
            select_sql = _build_select_sql(store, partition_version)
            define_view(store.spark, namespace, f"{version.name}_{name}", select_sql)
            return f"SELECT *, '{name}' AS {PARTITION} FROM ({_add_date_pruning_filter(select_sql, date_column, dates)})"

        query = " UNION ALL ".join(
            map_concurrently(store.spark, define_partition_view, partitions.names)
        )
    define_view(
        store.spark,
        namespace,
        version.name,
        query,
        _build_version_label(store, version),
    )


def _build_select_sql(store: TableStore, version: TableVersion) -> str:
    fields = [field for field in version.schema if field.name != PARTITION]
    if not version.paths:
        null_columns = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {quote_identifier(f.name)}"
            for f in fields
        )
        return f"SELECT {null_columns} WHERE false"
    path_glob = (
        version.paths[0]
        if len(version.paths) == 1
        else "{" + ",".join(version.paths) + "}"
    )
    parquet_source = quote_identifier(
        "parquet", f"{store.root}/{version.name}/{path_glob}"
    )
    return f"SELECT {', '.join(quote_identifier(field.name) for field in fields)} FROM {parquet_source}"


def _add_date_pruning_filter(
    select_sql: str, date_column: str, dates: Sequence[date]
) -> str:
    """Wrap ``select_sql``, whose rows must all fall on ``dates``, so a filter on other dates prunes it from the plan.

    Spark does not detect contradictory date ranges. It does push a predicate across a join, evaluate it on an
    inline table during planning, and eliminate a join with an empty side.
    """
    if not dates:
        return select_sql
    date_literals = ", ".join(f"DATE'{day}'" for day in dates)
    return (
        f"SELECT /*+ BROADCAST(calendar) */ * FROM ({select_sql}) "
        f"LEFT SEMI JOIN (VALUES {date_literals}) AS calendar (calendar_day) ON {quote_identifier(date_column)} = calendar_day"
    )


def _list_dates_in_year(year: int) -> list[date]:
    year_start = date(year, 1, 1)
    return [
        year_start + timedelta(days=offset)
        for offset in range((date(year, 12, 31) - year_start).days + 1)
    ]


def _collect_distinct_dates(
    store: TableStore, version: TableVersion, date_column: str
) -> list[date]:
    """Return the sorted distinct dates, or an empty list if one is null or their count exceeds ``_MAX_LISTED_DATES``."""
    distinct_df = (
        store.scan(version).select(date_column).distinct().limit(_MAX_LISTED_DATES + 1)
    )
    dates = [day for (day,) in distinct_df.collect()] if version.paths else []
    return [] if None in dates or len(dates) > _MAX_LISTED_DATES else sorted(dates)

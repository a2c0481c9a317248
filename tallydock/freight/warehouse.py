"""Storage layout of the warehouse tables: typed, sorted by key and partitioned by year."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.freight import views
from tallydock.freight.tables import (
    CARRIERS,
    INITIAL_PARTITIONS,
    SHIPMENTS,
    TABLES,
    read_stored,
)
from tallydock.functions.numbers import money_sum
from tallydock.operators.cleaning import conform_to_schema
from tallydock.operators.constraints import IntegrityError
from tallydock.operators.joins import union_all
from tallydock.operators.profiling import count_table_rows
from tallydock.runtime import map_concurrently
from tallydock.schema import DEFAULT_PARTITION, PARTITION, TableSpec, YearPartitions
from tallydock.sources import catalog
from tallydock.sources.store import TableStore, TableVersion, open_store

# The partition name reported for unpartitioned tables.
UNPARTITIONED_NAME = "all"


def get_year_partitions(store: TableStore, spec: TableSpec) -> YearPartitions:
    """Return a table's current year partitions. They are stored in its metadata, so all later writes use them."""
    years = store.version(spec.name).notes.get("years") if spec.name in store else None
    return YearPartitions(tuple(years)) if years else INITIAL_PARTITIONS


def create_tables(store: TableStore, specs: Sequence[TableSpec] = TABLES) -> None:
    """Create any missing tables as empty tables with their schemas and year partitions."""

    def build_empty_version(spec: TableSpec) -> TableVersion:
        if spec.partition_date is None:
            return TableVersion(spec.name, spec.schema)
        version = TableVersion(spec.name, spec.schema.add(PARTITION, "string"))
        return version.noting(
            years=list(INITIAL_PARTITIONS.years), partition_date=spec.partition_date
        )

    if missing_specs := [spec for spec in specs if spec.name not in store]:
        store.commit(*map(build_empty_version, missing_specs))


def stage_rows(
    store: TableStore,
    spec: TableSpec,
    df: DataFrame,
    partitions: YearPartitions | None = None,
    subpartition_columns: Sequence[str] = (),
) -> TableVersion:
    """Write valid rows in a table's layout without committing. ``subpartition_columns`` are kept as subdirectories.

    Each file holds a range of ids, so updating a row rewrites one file. Rows in a file are sorted by date and then id,
    so that Parquet statistics allow row group skipping.
    """
    df = conform_to_schema(df, spec, *subpartition_columns)
    partition_columns = list(subpartition_columns)
    metadata = {}
    if spec.partition_date:
        partitions = partitions or get_year_partitions(store, spec)
        df = df.withColumn(PARTITION, partitions.route(spec.partition_date))
        partition_columns = [PARTITION, *subpartition_columns]
        metadata = {
            "years": list(partitions.years),
            "partition_date": spec.partition_date,
        }
    # Subpartitions are never merge targets, and most fit in one file. Rebalancing still splits large ones.
    repartitioned_df = (
        df.hint("rebalance", *subpartition_columns)
        if subpartition_columns
        else df.repartitionByRange(*partition_columns, spec.id)
    )
    sorted_df = repartitioned_df.sortWithinPartitions(
        *partition_columns, *reversed(spec.key)
    )
    return store.stage(spec.name, sorted_df, subpartition_columns).noting(**metadata)


def import_tables(store: TableStore, tables: Mapping[str, DataFrame]) -> None:
    """Copy existing warehouse tables into a store in a single commit, without validation."""
    specs = [spec for spec in TABLES if spec.name in tables]
    store.commit(
        *map_concurrently(
            store.spark, lambda spec: stage_rows(store, spec, tables[spec.name]), specs
        )
    )


def open_warehouse(
    spark: SparkSession, data_dir: str, target: str | None, *specs: TableSpec
) -> TableStore:
    """Open the warehouse at ``target``, importing the given tables (all by default) from ``data_dir`` if missing."""
    store = open_store(spark, target)
    if missing_specs := [spec for spec in specs or TABLES if spec.name not in store]:
        import_tables(store, read_stored(spark, data_dir, *missing_specs))
    return store


def is_loaded(store: TableStore) -> bool:
    """Return whether orders or shipments have been loaded into the store."""
    return any(
        store.version(spec.name).paths
        for spec in TABLES
        if spec.partition_date and spec.name in store
    )


def count_rows(store: TableStore, versions: Iterable[TableVersion]) -> dict[str, int]:
    """Scan each version and return its row count, keyed by table name."""
    return dict(
        count_table_rows(
            {version.name: store.scan(version) for version in versions}
        ).collect()
    )


def verify_row_counts(
    store: TableStore, versions: Iterable[TableVersion], expected: Mapping[str, int]
) -> None:
    """Read back staged versions and raise ``IntegrityError`` unless each has the expected row count."""
    actual = count_rows(store, versions)
    if actual != dict(expected):
        raise IntegrityError(
            f"Expected to read back {dict(expected)} rows, but found {actual}"
        )


def register(store: TableStore, namespace: str) -> None:
    """Register the published tables, their year partitions and the delivery report for ongoing SQL access."""
    catalog.register_tables(
        store, namespace, [spec.name for spec in TABLES if spec.name in store]
    )
    if SHIPMENTS.name in store and CARRIERS.name in store:
        views.define_delivery_report(store.spark, namespace)


def read_with_partition_name(store: TableStore, spec: TableSpec) -> DataFrame:
    """Read a published table with its ``table_name`` and the ``partition_name`` each row is stored in."""
    df = store.read(spec.name).withColumn("table_name", F.lit(spec.name))
    return (
        df
        if spec.partition_date
        else df.withColumn(PARTITION, F.lit(UNPARTITIONED_NAME))
    )


def compute_partition_totals(
    store: TableStore, specs: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """Compute control totals (row count, amount, date range) per stored table and partition, including empty ones."""

    def select_control_columns(spec: TableSpec) -> DataFrame:
        df = read_with_partition_name(store, spec).selectExpr(
            "table_name",
            PARTITION,
            "true AS is_row",
            f"CAST({spec.amount or 0} AS decimal(18,2)) AS amount",
            f"CAST({spec.partition_date or 'NULL'} AS date) AS day",
        )
        partition_names = (
            get_year_partitions(store, spec).names
            if spec.partition_date
            else [UNPARTITIONED_NAME]
        )
        placeholder_df = store.spark.range(0, 1, 1, 1).select(
            F.lit(spec.name).alias("table_name"),
            F.explode(F.lit(partition_names)).alias(PARTITION),
        )
        return df.unionByName(placeholder_df, allowMissingColumns=True)

    return (
        union_all(map(select_control_columns, specs))
        .groupBy("table_name", PARTITION)
        .agg(
            F.count("is_row").alias("row_count"),
            money_sum("amount").alias("amount_total"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )


def compute_table_totals(store: TableStore) -> DataFrame:
    """Compute control totals per stored table: ``row_count`` and ``amount_total``."""
    by_table = compute_partition_totals(store).groupBy("table_name")
    return by_table.agg(
        F.sum("row_count").alias("row_count"),
        money_sum("amount_total").alias("amount_total"),
    )


def read_date_range(
    store: TableStore, spec: TableSpec, start: date, end: date
) -> DataFrame:
    """Read rows dated in ``[start, end)``. Partitions outside the range are pruned before file listing."""
    pruned_version = store.version(spec.name).in_partitions(
        get_year_partitions(store, spec).overlapping(start, end)
    )
    date_col = F.col(spec.partition_date)
    return store.scan(pruned_version).filter((date_col >= start) & (date_col < end))


def read_period(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    start: date | None,
    end: date | None,
) -> DataFrame:
    """Read stored rows dated in ``[start, end)``, pruning year partitions in a warehouse. Either bound may be None."""
    df = read_stored(spark, data_dir, spec)[spec.name]
    date_col = F.col(spec.partition_date)
    if (start or end) and spec.name in (store := TableStore(spark, data_dir)):
        partition_names = get_year_partitions(store, spec).overlapping(
            start or date.min, end or date.max
        )
        df = store.scan(store.version(spec.name).in_partitions(partition_names)).select(
            *spec.columns
        )
    df = df.filter(date_col >= start) if start else df
    return df.filter(date_col < end) if end else df


def add_year_partition(store: TableStore, year: int) -> None:
    """Add a ``year`` partition to every partitioned table and move that year's rows out of the default partition.

    Only the default partition is rewritten. All tables are updated in one commit, and the operation is idempotent.
    """
    pending_specs = [
        s
        for s in TABLES
        if s.partition_date
        and s.name in store
        and year not in get_year_partitions(store, s).years
    ]
    if not pending_specs:
        return
    default_partitions = {
        spec.name: store.version(spec.name).in_partitions([DEFAULT_PARTITION])
        for spec in pending_specs
    }

    def split_default_partition(spec: TableSpec) -> TableVersion:
        return stage_rows(
            store,
            spec,
            store.scan(default_partitions[spec.name]),
            get_year_partitions(store, spec).with_year(year),
        )

    staged = map_concurrently(store.spark, split_default_partition, pending_specs)
    verify_row_counts(store, staged, count_rows(store, default_partitions.values()))
    store.commit(
        *(
            store.version(version.name)
            .minus(default_partitions[version.name])
            .plus(version)
            for version in staged
        )
    )

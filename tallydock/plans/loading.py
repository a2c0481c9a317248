"""Jobs that load a flat export into the warehouse.

Jobs that modify an existing warehouse use the one at ``target``. If it does not exist yet, it is initialized with a
copy of the data directory's stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.freight import (
    archive,
    delivery,
    duplicates,
    load,
    merge,
    release,
    warehouse,
)
from tallydock.freight.merge import INSERTED, UNCHANGED, UPDATED
from tallydock.freight.tables import CUSTOMERS, ORDERS, SHIPMENTS, TABLES, read_export
from tallydock.operators.admission import (
    DUPLICATE_KEY,
    DUPLICATE_NAME,
    INVALID,
    NO_PARENT,
)
from tallydock.operators.joins import union_all
from tallydock.schema import PARTITION
from tallydock.sources.store import open_store
from tallydock.sources.tables import from_records

_ORPHAN_REASONS = [
    NO_PARENT.format(key.name) for spec in TABLES for key in spec.foreign_keys
]


def warehouse_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the export into the seven-table warehouse, quarantining bad records, and return totals per table."""
    store = open_store(spark, target)
    load.load_export(read_export(spark, data_dir), store)
    quarantine_counts = load.quarantined(store).groupBy("table_name").count()
    return (
        warehouse.compute_table_totals(store)
        .join(quarantine_counts, "table_name", "left")
        .selectExpr(
            "table_name",
            "row_count AS loaded_rows",
            "zeroifnull(count) AS quarantined_rows",
            "amount_total",
        )
    )


def quarantine_orphans(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the export and return invalid records and their orphaned child records, with reason and source line."""
    store = open_store(spark, target)
    load.load_export(read_export(spark, data_dir), store)
    return load.quarantined(store)


def warehouse_load_restart(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    stop_after: str = ORDERS.name,
    load_id: str = "export",
) -> DataFrame:
    """Partially load the export, resume from the checkpoint, and return each record's table and partition."""
    export = read_export(spark, data_dir)
    initial_store = open_store(spark, target)
    load.load_export(export, initial_store, load_id=load_id, stop_after=stop_after)
    store = open_store(spark, initial_store.root)
    load.load_export(export, store, load_id=load_id)
    return union_all(
        warehouse.read_with_partition_name(store, spec).select(
            "table_name", F.col(spec.id).alias("record_id"), PARTITION
        )
        for spec in TABLES
    )


def _pivot_outcomes(
    spark: SparkSession, outcomes: merge.Outcomes, **groups: list[str]
) -> DataFrame:
    """Pivot outcome counts into one row per table, with a total column for each group of outcomes."""
    return from_records(
        spark,
        [
            {
                "table_name": table,
                **{
                    name: sum(counts.get(outcome, 0) for outcome in group)
                    for name, group in groups.items()
                },
            }
            for table, counts in outcomes.items()
        ],
    )


def warehouse_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the export's new records to the warehouse and return appended and rejected counts per table."""
    store = warehouse.open_warehouse(spark, data_dir, target)
    counts = _pivot_outcomes(
        spark,
        merge.append_export(read_export(spark, data_dir), store),
        invalid_rows=[INVALID],
        duplicate_rows=[DUPLICATE_KEY, DUPLICATE_NAME],
        orphan_rows=_ORPHAN_REASONS,
        appended_rows=[INSERTED],
    )
    return counts.join(warehouse.compute_table_totals(store), "table_name").selectExpr(
        "table_name",
        "row_count - appended_rows AS stored_rows",
        *counts.columns[1:],
        "row_count AS final_rows",
    )


def table_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append only the export's new hubs, carriers, products and customers, and read back the inserted ids."""
    dimensions = [spec for spec in TABLES if not spec.foreign_keys]
    store = warehouse.open_warehouse(spark, data_dir, target, *dimensions)
    previous_versions = {spec.name: store.version(spec.name) for spec in dimensions}
    merge.append_export(read_export(spark, data_dir), store, specs=dimensions)
    return union_all(
        store.scan(store.version(spec.name).minus(previous_versions[spec.name])).select(
            F.lit(spec.name).alias("table_name"), F.col(spec.id).alias("record_id")
        )
        for spec in dimensions
    )


def warehouse_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the export into the warehouse and return rejected, inserted, unchanged and updated counts per table."""
    store = warehouse.open_warehouse(spark, data_dir, target)
    counts = _pivot_outcomes(
        spark,
        merge.upsert_export(read_export(spark, data_dir), store),
        rejected_rows=[INVALID, DUPLICATE_NAME, *_ORPHAN_REASONS],
        inserted_rows=[INSERTED],
        unchanged_rows=[UNCHANGED],
        updated_rows=[UPDATED],
    )
    return counts.join(
        warehouse.compute_table_totals(store), "table_name"
    ).withColumnRenamed("row_count", "final_rows")


def shipment_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the export's shipments, moving rows whose ship date changed to the matching partition."""
    store = warehouse.open_warehouse(spark, data_dir, target, SHIPMENTS)
    merge.upsert_shipments(read_export(spark, data_dir), store)
    return merge.shipments_by_change(store)


def delivery_report_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the stored monthly delivery summary before and after upserting the export's shipments."""
    store = warehouse.open_warehouse(spark, data_dir, target, SHIPMENTS)
    delivery.refresh_monthly_summary(store)
    merge.upsert_shipments(read_export(spark, data_dir), store)
    delivery.refresh_monthly_summary(store)
    return store.read(delivery.MONTHLY_SUMMARY_TABLE)


def quarantine_release(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the export, append ``later_export``, and report quarantined records as released, superseded or retained."""
    store = open_store(spark, target)
    load.load_export(read_export(spark, data_dir), store)
    release.append_and_release(read_export(spark, data_dir, "later_export"), store)
    return store.read(release.RELEASE_OUTCOMES_TABLE)


def customer_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge each duplicate customer cluster into one record, reassign its orders, and return the surviving records."""
    store = warehouse.open_warehouse(spark, data_dir, target, CUSTOMERS, ORDERS)
    duplicates.merge_customers(store)
    return duplicates.summarize_surviving_customers(store)


def warehouse_archive_year(
    spark: SparkSession, data_dir: str, target: str | None = None, year: int = 2024
) -> DataFrame:
    """Move a past year's orders, items and shipments to the archive tables and return each row's location."""
    store = warehouse.open_warehouse(spark, data_dir, target, *archive.ARCHIVED_TABLES)
    archive.archive_year(store, year)
    return archive.read_live_and_archived_rows(store)

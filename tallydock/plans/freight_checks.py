"""Jobs that validate an export against the warehouse constraints and check the warehouse's internal consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.campaign import tables as campaign
from tallydock.freight import checks
from tallydock.freight.tables import (
    CARRIERS,
    ORDER_ITEMS,
    ORDERS,
    SHIPMENTS,
    read_export,
    read_stored,
)
from tallydock.operators import constraints
from tallydock.operators.joins import union_all
from tallydock.operators.profiling import count_table_rows
from tallydock.sources.store import open_store


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export records that would violate each constraint in the freight schema."""
    return checks.audit_export(read_export(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate ids that would violate a primary key on the export or a campaign table."""
    campaign_tables = campaign.read_campaign(spark, data_dir)
    key_checks = [("order_export", read_export(spark, data_dir), ORDER_ITEMS.id)]
    key_checks += [
        (campaign.MIGRATED_NAMES[spec.name], campaign_tables[spec.name], spec.id)
        for spec in campaign.TABLES
    ]
    return union_all(
        constraints.find_primary_key_violations(df, [key])
        .withColumnRenamed(key, "key_value")
        .select(F.lit(name).alias("table_name"), "*")
        for name, df, key in key_checks
    )


def check_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming orders and shipments whose (id, date) key is incomplete, already exists or has a changed date."""
    return checks.find_key_conflicts(
        read_export(spark, data_dir), read_stored(spark, data_dir, ORDERS, SHIPMENTS)
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple carriers across the warehouse and the export."""
    return checks.find_duplicate_carrier_names(
        read_export(spark, data_dir), **read_stored(spark, data_dir, CARRIERS)
    )


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export values that violate a not-null, range or allowed-values constraint, by line and column."""
    return checks.find_invalid_export_values(read_export(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null export values in columns that the warehouse requires."""
    return checks.find_invalid_export_values(
        read_export(spark, data_dir), [constraints.NOT_NULL]
    ).drop("bad_value")


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export quantities, prices and costs below their minimum. Only those columns are read."""
    return checks.find_invalid_export_values(
        read_export(spark, data_dir), [constraints.RANGE]
    )


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export statuses and service levels outside their allowed values. Only those columns are read."""
    return checks.find_invalid_export_values(
        read_export(spark, data_dir), [constraints.ALLOWED_VALUES]
    )


def check_type_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export values too long or too large for their warehouse column, to prevent silent truncation."""
    return checks.find_oversized_export_values(read_export(spark, data_dir))


def check_composite_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export order lines that would be orphaned because their date differs from the order header's."""
    return checks.find_order_date_mismatches(read_export(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders, items and shipments with no parent row, along with the unmatched foreign key."""
    return checks.find_orphan_rows(read_stored(spark, data_dir))


def check_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warehouse rows that satisfy every declared constraint but are logically inconsistent."""
    return checks.find_inconsistent_rows(
        **read_stored(spark, data_dir, ORDERS, ORDER_ITEMS, SHIPMENTS)
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the seven warehouse tables."""
    return count_table_rows(read_stored(spark, data_dir))


def warehouse_validation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the warehouse quality gate (foreign key and completeness checks) and write the results and overall status."""
    store = open_store(spark, target)
    checks.run_quality_gate(read_stored(spark, data_dir), store)
    return store.read("validation")

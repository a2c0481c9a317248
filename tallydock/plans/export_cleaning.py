"""Jobs that clean a flat export and normalize it into tables without loading the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.freight import export, tables
from tallydock.freight.export import STANDARD_RULES, extract_table
from tallydock.freight.tables import read_export
from tallydock.operators import admission, cleaning
from tallydock.operators.profiling import count_table_rows
from tallydock.runtime import map_concurrently
from tallydock.schema import LINE_NO
from tallydock.sources.store import open_store


def export_clean(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate rows, trim whitespace, standardize city case and fill missing emails, then write ``processed``."""
    raw = read_export(spark, data_dir)
    store = open_store(spark, target)
    cleaned = store.publish("processed", export.clean(raw))
    counts = dict(
        count_table_rows({"rows_read": raw, "rows_written": cleaned}).collect()
    )
    store.report(
        "cleaning",
        {**counts, "duplicates_removed": counts["rows_read"] - counts["rows_written"]},
    )
    return cleaned


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate rows from the export, keeping the first occurrence and leaving values unchanged."""
    return cleaning.drop_duplicate_rows(read_export(spark, data_dir))


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from every string column in the export."""
    return cleaning.strip_text(read_export(spark, data_dir))


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw customer city spelling with its standardized form and row count."""
    city_counts = (
        read_export(spark, data_dir)
        .groupBy("customer_city")
        .agg(F.count("*").alias("row_count"))
    )
    with_raw_city = city_counts.select(F.col("customer_city").alias("raw_city"), "*")
    return STANDARD_RULES.apply(with_raw_city, untouched=["raw_city"])


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export line's customer id and email, filling null emails with the placeholder."""
    emails = read_export(spark, data_dir).select(LINE_NO, "customer_id", "email")
    return cleaning.fill_missing(
        emails.withColumn("was_missing", F.isnull("email")), STANDARD_RULES.filled
    )


def entity_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one record per distribution hub from its first export line."""
    return extract_table(read_export(spark, data_dir), tables.WAREHOUSES)


def entity_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one record per carrier from its first export line. Distinct ids that share a name are all kept."""
    return extract_table(read_export(spark, data_dir), tables.CARRIERS)


def entity_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product catalog, taking each product's price from its first export line."""
    return extract_table(read_export(spark, data_dir), tables.PRODUCTS)


def entity_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one cleaned record per customer from the customer's first export line."""
    return extract_table(read_export(spark, data_dir), tables.CUSTOMERS)


def entity_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one header per order. Conflicting values, including the date, are taken from its first export line."""
    return extract_table(read_export(spark, data_dir), tables.ORDERS)


def entity_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one record per order line, with its price and total at the time of sale."""
    return extract_table(read_export(spark, data_dir), tables.ORDER_ITEMS)


def entity_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one record per shipment from its first export line. The cost is not summed across lines."""
    return extract_table(read_export(spark, data_dir), tables.SHIPMENTS)


def normalize_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the seven normalized tables, cleaned but not validated, as ``split_<table>`` and return row counts."""
    store = open_store(spark, target)
    normalized = export.normalize(read_export(spark, data_dir))
    store.commit(
        *map_concurrently(
            spark,
            lambda name: store.stage(f"split_{name}", normalized[name]),
            normalized,
        )
    )
    return count_table_rows({name: store.read(f"split_{name}") for name in normalized})


def typed_table(
    spark: SparkSession, data_dir: str, table: str = "order_items"
) -> DataFrame:
    """Return the export records that pass a table's row-level constraints, cast to that table's schema."""
    spec = {spec.name: spec for spec in tables.TABLES}[table]
    validated = admission.reject_invalid(
        extract_table(read_export(spark, data_dir), spec), spec
    )
    return cleaning.conform_to_schema(admission.filter_accepted(validated), spec)

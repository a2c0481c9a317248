"""Jobs that profile a flat export before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.freight import export
from tallydock.freight.export import STANDARD_RULES
from tallydock.freight.tables import ORDER_ITEMS, TABLES, read_export, read_stored
from tallydock.operators import ordering, profiling
from tallydock.operators.joins import union_all
from tallydock.schema import LINE_NO


def export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw export's shape, duplicate row count and missing-value rate in one row."""
    return profiling.profile_table(read_export(spark, data_dir))


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's row and column counts without reading any values."""
    return profiling.shape(read_export(spark, data_dir))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of duplicates, with distinct and redundant row counts per number of occurrences."""
    return profiling.duplicate_histogram(read_export(spark, data_dir))


def profile_missing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the export's missing values per 100 rows and per 100 cells without shuffling the rows."""
    return profiling.compute_missing_rate(read_export(spark, data_dir))


def profile_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and whitespace-padded values per column, and the nulls that remain after cleaning."""
    quality = profiling.column_quality(read_export(spark, data_dir))
    is_filled = F.col("column_name").isin(list(STANDARD_RULES.filled))
    nulls_clean = F.when(is_filled, 0).otherwise(F.col("nulls_distinct"))
    return quality.withColumn("nulls_clean", nulls_clean).drop("nulls_distinct")


def profile_distinct_values(
    spark: SparkSession, data_dir: str, column: str = "order_status"
) -> DataFrame:
    """Return the first 20 distinct values of a raw column (order status by default) to identify variants."""
    return profiling.get_first_distinct_values(read_export(spark, data_dir), column)


def profile_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 customer city spellings before and after cleaning to verify that variants are merged."""
    raw = read_export(spark, data_dir)
    return union_all(
        profiling.get_first_distinct_values(df, "customer_city").select(
            F.lit(stage).alias("stage_name"), "*"
        )
        for stage, df in {"raw": raw, "clean": export.clean(raw)}.items()
    )


def profile_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile functional dependencies on each id in the cleaned export to justify its normalization."""
    # Duplicate rows cannot violate a functional dependency, so there is no need to deduplicate first.
    return profiling.profile_functional_dependencies(
        STANDARD_RULES.apply(read_export(spark, data_dir)), [spec.id for spec in TABLES]
    )


def entity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each record and column where later export lines conflict with the first line, which is the one loaded."""
    return export.find_discarded_values(read_export(spark, data_dir))


def entity_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first rows of the raw export and of each normalized table in key order."""
    return export.preview_export(read_export(spark, data_dir))


def sorted_head(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return the first ``size`` rows of the raw export in file order, with all columns."""
    return ordering.top_n(read_export(spark, data_dir), [LINE_NO], size)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every export column to identify candidate keys and dimensions."""
    return profiling.approx_cardinalities(read_export(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers, products, hubs and carriers that appear in about 1% or more of export rows."""
    key_columns = ["customer_id", "product_id", "warehouse_id", "carrier_id"]
    return profiling.find_heavy_hitters(read_export(spark, data_dir), key_columns)


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the export with the warehouse by order, reporting what is new, missing, matching or different."""
    return export.reconcile_order_items(
        read_export(spark, data_dir), **read_stored(spark, data_dir, ORDER_ITEMS)
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each product's price history from the order lines, since the catalog stores only one price."""
    return export.build_price_history(read_export(spark, data_dir))

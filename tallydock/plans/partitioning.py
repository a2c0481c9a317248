"""Jobs that write, read and maintain the year partitions of orders and shipments."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.freight import warehouse
from tallydock.freight.tables import ORDER_KEY, ORDERS, SHIPMENTS
from tallydock.operators.joins import union_all
from tallydock.schema import PARTITION

PARTITIONED_TABLES = (ORDERS, SHIPMENTS)

# Start dates are inclusive and end dates are exclusive.
DATE_RANGES = {
    "year_2025": (date(2025, 1, 1), date(2026, 1, 1)),
    "one_day": (date(2025, 12, 31), date(2026, 1, 1)),
    "new_year": (date(2024, 12, 15), date(2025, 1, 15)),
    "launch": (date(2023, 12, 1), date(2024, 2, 1)),
}


def partition_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write orders partitioned by order year and read back the full table with its partition column."""
    return warehouse.open_warehouse(spark, data_dir, target, ORDERS).read(ORDERS.name)


def partition_shipments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write shipments partitioned by ship year and read back the full table with its partition column."""
    return warehouse.open_warehouse(spark, data_dir, target, SHIPMENTS).read(
        SHIPMENTS.name
    )


def partition_by_year(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write orders and shipments to year partitions plus a catch-all partition and return each row's partition."""
    store = warehouse.open_warehouse(spark, data_dir, target, *PARTITIONED_TABLES)
    return union_all(
        warehouse.read_with_partition_name(store, spec).selectExpr(
            "table_name",
            f"{spec.id} AS record_id",
            f"{spec.partition_date} AS key_date",
            "order_id",
            PARTITION,
        )
        for spec in PARTITIONED_TABLES
    )


def pruned_date_scan(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    requests: Mapping[str, tuple[date, date]] = DATE_RANGES,
) -> DataFrame:
    """Read the orders in each named date range, pruning partitions that do not overlap it."""
    store = warehouse.open_warehouse(spark, data_dir, target, ORDERS)
    partitions = warehouse.get_year_partitions(store, ORDERS)
    store.report(
        "partitions_read",
        {name: partitions.overlapping(*bounds) for name, bounds in requests.items()},
    )
    return union_all(
        warehouse.read_date_range(store, ORDERS, *bounds).select(
            F.lit(name).alias("request_name"),
            *ORDER_KEY,
            "customer_id",
            "warehouse_id",
            "order_status",
            PARTITION,
        )
        for name, bounds in requests.items()
    )


def partition_add_year(
    spark: SparkSession, data_dir: str, target: str | None = None, year: int = 2027
) -> DataFrame:
    """Add a year partition, move its rows out of the catch-all partition, and return row counts before and after."""
    store = warehouse.open_warehouse(spark, data_dir, target, *PARTITIONED_TABLES)
    join_keys = ["table_name", PARTITION]
    counts_before = warehouse.compute_partition_totals(
        store, PARTITIONED_TABLES
    ).selectExpr(*join_keys, "row_count AS rows_before")
    warehouse.add_year_partition(store, year)
    joined = (
        warehouse.compute_partition_totals(store, PARTITIONED_TABLES)
        .join(counts_before, join_keys, "left")
        .fillna(0, ["rows_before"])
    )
    return joined.selectExpr(
        *join_keys, "rows_before", "row_count AS rows_after", "first_date", "last_date"
    )

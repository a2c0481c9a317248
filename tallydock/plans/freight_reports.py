"""Reports on the freight warehouse. ``data_dir`` may be the target of a load or a directory of stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallydock.freight import delivery, duplicates, sales, views, warehouse
from tallydock.freight.tables import (
    CARRIERS,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHIPMENTS,
    WAREHOUSES,
    read_stored,
)
from tallydock.operators.itemsets import find_frequent_itemsets
from tallydock.operators.ordering import with_row_number
from tallydock.sources.store import open_store


def delivery_performance(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute each carrier's yearly on-time rate, transit time and cost as the ``vw_delivery_performance`` view.

    Given a date range from ``start`` up to ``end``, only the overlapping year partitions are read.
    """
    shipments = warehouse.read_period(spark, data_dir, SHIPMENTS, start, end)
    report = delivery.compute_carrier_performance(
        shipments, **read_stored(spark, data_dir, CARRIERS)
    )
    report.createOrReplaceTempView(views.DELIVERY)
    return spark.table(views.DELIVERY)


def lane_transit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact transit-time percentiles per lane (hub region to customer region) and service level."""
    return delivery.compute_lane_percentiles(
        **read_stored(spark, data_dir, SHIPMENTS, ORDERS, WAREHOUSES, CUSTOMERS)
    )


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shipping cost quantiles per year, carrier and service level."""
    return delivery.estimate_cost_quantiles(**read_stored(spark, data_dir, SHIPMENTS))


def overdue_shipments(
    spark: SparkSession, data_dir: str, report_day: date = date(2026, 6, 30)
) -> DataFrame:
    """Find shipments overdue as of ``report_day``, with carrier and customer details for follow-up."""
    tables = read_stored(spark, data_dir, SHIPMENTS, CARRIERS, ORDERS, CUSTOMERS)
    return delivery.find_overdue_shipments(**tables, report_day=report_day)


def shipments_in_transit(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2026, 6, 30),
) -> DataFrame:
    """Count each carrier's in-transit shipments for every day of the reporting period."""
    return delivery.count_daily_in_transit(
        **read_stored(spark, data_dir, SHIPMENTS),
        first_day=first_day,
        last_day=last_day,
    )


def daily_hub_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts by status, units and revenue per hub and day, with trailing 7-day revenue."""
    return sales.aggregate_daily_hub_sales(
        **read_stored(spark, data_dir, ORDERS, ORDER_ITEMS)
    )


def order_fulfilment(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a reporting table with each order's value, freight cost and lead time."""
    report = sales.compute_order_fulfilment(
        **read_stored(spark, data_dir, ORDERS, ORDER_ITEMS, SHIPMENTS)
    )
    return open_store(spark, target).publish("order_fulfilment", report)


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order a dense surrogate key in date order, for tools that cannot use the composite (id, date) key."""
    orders = read_stored(spark, data_dir, ORDERS)[ORDERS.name]
    return with_row_number(orders.select("order_date", "order_id"), "order_key")


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, orders and customers by year, hub region and product category, with subtotals."""
    return sales.rollup_revenue(
        **read_stored(spark, data_dir, ORDER_ITEMS, ORDERS, WAREHOUSES, PRODUCTS)
    )


def revenue_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly revenue year over year, with a year-to-date total."""
    return sales.compute_monthly_growth(
        **read_stored(spark, data_dir, ORDER_ITEMS, ORDERS, PRODUCTS)
    )


def top_products(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return the best-selling products per hub and year."""
    return sales.get_top_products(
        **read_stored(spark, data_dir, ORDER_ITEMS, ORDERS, PRODUCTS), size=size
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention over time for each monthly cohort of new customers."""
    return sales.compute_cohort_retention(**read_stored(spark, data_dir, ORDERS))


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_support: int = 5, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of products ordered together, with exact order counts."""
    items = read_stored(spark, data_dir, ORDER_ITEMS)[ORDER_ITEMS.name]
    itemsets = find_frequent_itemsets(
        items.selectExpr("order_id AS basket", "product_id AS item"),
        min_support,
        max_size,
    )
    return itemsets.selectExpr(
        "items AS product_ids", "array_size(items) AS set_size", "basket_count"
    )


def customer_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of likely duplicate customer records by fuzzy name matching."""
    return duplicates.find_near_duplicate_customers(
        **read_stored(spark, data_dir, CUSTOMERS)
    )


def customer_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer records that are transitively linked by a shared email or a shared name and city."""
    return duplicates.cluster_duplicate_customers(
        **read_stored(spark, data_dir, CUSTOMERS)
    )

"""Order and revenue reports. A sale is a line item of a non-cancelled order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallydock.freight.delivery import get_earliest_orders, is_late
from tallydock.freight.tables import ORDER_KEY, ORDER_STATUSES
from tallydock.functions.numbers import (
    TOTAL_TYPE,
    count_sum,
    money_or_zero,
    money_sum,
    percentage,
)
from tallydock.operators.joins import lookup_join
from tallydock.operators.ordering import top_n_per_group


def is_active_order() -> Column:
    """Return a predicate matching non-cancelled orders, which count toward sales."""
    return F.col("order_status") != "Cancelled"


def get_sales_items(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the items of non-cancelled orders, joined with their order's columns."""
    return lookup_join(
        order_items, orders.filter(is_active_order()), ORDER_KEY, "inner"
    )


def with_item_totals(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Add ``item_count``, ``units`` and ``order_value`` to each order. Items are pre-aggregated, so the join is 1:1."""
    item_totals = order_items.groupBy(*ORDER_KEY).agg(
        F.count("*").alias("item_count"),
        F.sum("quantity").alias("units"),
        F.sum("line_total").alias("order_value"),
    )
    joined_df = orders.join(item_totals, ORDER_KEY, "left").fillna(
        0, ["item_count", "units"]
    )
    return joined_df.withColumn("order_value", money_or_zero("order_value"))


def _month_number(date_col: str) -> Column:
    return F.year(date_col) * 12 + F.month(date_col)


def aggregate_daily_hub_sales(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Aggregate order counts by status, units sold, revenue and rolling 7-day revenue per hub and day."""
    daily_sales = (
        with_item_totals(orders, order_items)
        .groupBy("warehouse_id", "order_date")
        .agg(
            F.count("*").alias("order_count"),
            *(
                F.count_if(F.col("order_status") == status).alias(status.lower())
                for status in ORDER_STATUSES
            ),
            count_sum(F.when(is_active_order(), F.col("units"))).alias("units"),
            money_sum(F.when(is_active_order(), F.col("order_value"))).alias("revenue"),
        )
    )
    rolling_7d_window = (
        Window.partitionBy("warehouse_id")
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(-6, 0)
    )
    return daily_sales.withColumn(
        "revenue_7d", F.sum("revenue").over(rolling_7d_window).cast(TOTAL_TYPE)
    )


def compute_order_fulfilment(
    orders: DataFrame, order_items: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Return one row per order with its value, freight cost and, once all shipments are delivered, lead time."""
    all_delivered = F.count("actual_delivery_date") == F.count("*")
    shipment_totals = shipments.groupBy("order_id").agg(
        F.count("*").alias("shipment_count"),
        F.sum("shipping_cost").alias("freight_cost"),
        F.when(all_delivered, F.max("actual_delivery_date")).alias("completed_on"),
        F.when(all_delivered, ~F.bool_or(is_late())).alias("all_on_time"),
    )
    totals_with_order_key = shipment_totals.join(
        get_earliest_orders(orders).select(*ORDER_KEY), "order_id"
    )
    return (
        with_item_totals(orders, order_items)
        .join(totals_with_order_key, ORDER_KEY, "left")
        .select(
            *ORDER_KEY,
            "order_status",
            "item_count",
            "units",
            "order_value",
            F.zeroifnull("shipment_count").alias("shipment_count"),
            money_or_zero("freight_cost").alias("freight_cost"),
            F.datediff("completed_on", "order_date").alias("lead_days"),
            "all_on_time",
        )
    )


def rollup_revenue(
    order_items: DataFrame,
    orders: DataFrame,
    warehouses: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Roll up sales from year, hub region and category (``detail_level`` 3) through subtotals to a grand total (0).

    Order and customer counts are exact at every level. Items are pre-aggregated per order, both by category and
    overall, so orders need only a row count and only customers need a distinct count.
    """
    items_with_category = lookup_join(
        order_items, products.select("product_id", "category"), ["product_id"]
    )
    order_totals = items_with_category.groupingSets(
        [[*ORDER_KEY, "category"], ORDER_KEY], *ORDER_KEY, "category"
    ).agg(
        F.when(F.grouping("category") == 0, F.lit([3]))
        .otherwise(F.lit([2, 1, 0]))
        .alias("levels"),
        F.sum("line_total").alias("revenue"),
        F.sum("quantity").alias("units"),
    )
    sales_with_region = lookup_join(
        get_sales_items(order_totals, orders), warehouses, ["warehouse_id"]
    )
    level = F.col("detail_level")
    return (
        sales_with_region.withColumn("detail_level", F.explode("levels"))
        .groupBy(
            "detail_level",
            F.when(level >= 1, F.year("order_date")).alias("order_year"),
            F.when(level >= 2, F.col("warehouse_region")).alias("warehouse_region"),
            "category",
        )
        .agg(
            money_sum("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
    )


def compute_monthly_growth(
    order_items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute monthly revenue, year-to-date revenue and year-over-year growth per category."""
    monthly_revenue = (
        lookup_join(
            get_sales_items(order_items, orders),
            products.select("product_id", "category"),
            ["product_id"],
        )
        .groupBy("category", F.trunc("order_date", "month").alias("order_month"))
        .agg(money_sum("line_total").alias("revenue"))
    )
    prior_year_window = (
        Window.partitionBy("category")
        .orderBy(_month_number("order_month"))
        .rangeBetween(-12, -12)
    )
    ytd_window = Window.partitionBy("category", F.year("order_month")).orderBy(
        "order_month"
    )
    comparison_df = monthly_revenue.withColumn(
        "prior_revenue", F.max("revenue").over(prior_year_window)
    )
    return comparison_df.select(
        *monthly_revenue.columns,
        F.sum("revenue").over(ytd_window).cast(TOTAL_TYPE).alias("revenue_ytd"),
        "prior_revenue",
        percentage(
            F.col("revenue") - F.col("prior_revenue"), "prior_revenue", TOTAL_TYPE
        ).alias("growth_pct"),
    )


def get_top_products(
    order_items: DataFrame, orders: DataFrame, products: DataFrame, size: int = 10
) -> DataFrame:
    """Return the top ``size`` products by revenue per year and hub, breaking ties by lowest product id."""
    group_columns = ["order_year", "warehouse_id"]
    product_totals = (
        get_sales_items(order_items, orders)
        .groupBy(F.year("order_date").alias("order_year"), "warehouse_id", "product_id")
        .agg(money_sum("line_total").alias("revenue"), F.sum("quantity").alias("units"))
    )
    ranked_df = top_n_per_group(
        product_totals,
        group_columns,
        [F.desc("revenue"), "product_id"],
        size,
        "product_rank",
    )
    enriched_df = lookup_join(ranked_df, products, ["product_id"])
    return enriched_df.select(
        *group_columns, "product_rank", "product_id", "product_name", "revenue", "units"
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first order month.

    Orders are deduplicated to one row per customer and month before any window function is applied.
    """
    customer_months = (
        orders.filter(is_active_order())
        .select("customer_id", F.trunc("order_date", "month").alias("month"))
        .distinct()
    )
    active_counts = (
        customer_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            (_month_number("month") - _month_number("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(F.count("*").alias("active_customers"))
    )
    cohorts = active_counts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return cohorts.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        percentage("active_customers", "cohort_size").alias("retention_pct"),
    )

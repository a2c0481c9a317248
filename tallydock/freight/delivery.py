"""Shipment reports: carrier performance, transit times, and in-transit and overdue shipments."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallydock.freight.merge import SHIPMENT_CHANGES
from tallydock.freight.tables import SHIPMENTS
from tallydock.functions.numbers import count_sum, money_sum, percentage, ratio
from tallydock.operators.joins import lookup_join
from tallydock.operators.ordering import first_per_key
from tallydock.sources.store import TableStore

MONTHLY_SUMMARY_TABLE = "monthly_deliveries"
_MONTHLY_GROUP_KEYS = ["ship_month", "carrier_id"]


def is_late() -> Column:
    """Return whether a shipment was delivered after its expected date, or null if undelivered."""
    return F.col("actual_delivery_date") > F.col("expected_delivery_date")


def transit_days() -> Column:
    """Return the number of days from dispatch to delivery, or null if undelivered."""
    return F.datediff("actual_delivery_date", "ship_date")


def get_earliest_orders(orders: DataFrame) -> DataFrame:
    """Return the earliest order for each ``order_id``, which is the one that shipments are attributed to."""
    headers = orders.select("order_id", "order_date", "customer_id", "warehouse_id")
    return first_per_key(headers, ["order_id"], "order_date")


def with_lanes(
    shipments: DataFrame, orders: DataFrame, warehouses: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add each shipment's ``order_date``, warehouse region and customer region; null where a parent is missing."""
    with_orders = lookup_join(shipments, get_earliest_orders(orders), ["order_id"])
    with_warehouses = lookup_join(
        with_orders,
        warehouses.select("warehouse_id", "warehouse_region"),
        ["warehouse_id"],
    )
    return lookup_join(
        with_warehouses,
        customers.select("customer_id", "customer_region"),
        ["customer_id"],
    )


def compute_carrier_performance(shipments: DataFrame, carriers: DataFrame) -> DataFrame:
    """Compute shipment and delivery counts, on-time rate, mean transit days and total cost per ship year and carrier."""
    totals = shipments.groupBy(
        F.year("ship_date").alias("ship_year"), "carrier_id"
    ).agg(
        F.count("*").alias("shipment_count"),
        F.count("actual_delivery_date").alias("delivered"),
        F.count_if(~is_late()).alias("on_time"),
        F.sum(transit_days()).alias("transit_days"),
        money_sum("shipping_cost").alias("total_cost"),
    )
    return totals.join(carriers, "carrier_id", "left").select(
        "ship_year",
        "carrier_id",
        "carrier_name",
        "shipment_count",
        "delivered",
        "on_time",
        percentage("on_time", "delivered").alias("on_time_pct"),
        ratio("transit_days", "delivered").alias("mean_transit_days"),
        "total_cost",
    )


def compute_lane_percentiles(
    shipments: DataFrame, orders: DataFrame, warehouses: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute exact transit-day percentiles per warehouse region, customer region and service level.

    Percentiles come from a histogram of whole days, so the window sorts only a few rows even for the busiest lane.
    """
    lane_keys = ["warehouse_region", "customer_region", "service_level"]
    delivered = with_lanes(
        shipments.filter(transit_days() >= 0), orders, warehouses, customers
    )
    histogram = (
        delivered.filter(F.isnotnull("order_date"))
        .groupBy(*lane_keys, transit_days().alias("days"))
        .agg(F.count("*").alias("shipments"), F.count_if(is_late()).alias("late"))
    )
    lane_window = Window.partitionBy(*lane_keys)
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("shipments").over(lane_window.orderBy("days")),
            "in_all": F.sum("shipments").over(lane_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("in_all") * percent, F.col("days"))
        )

    return cumulative.groupBy(*lane_keys).agg(
        F.sum("shipments").alias("shipment_count"),
        F.sum("late").alias("late_count"),
        percentile(50).alias("p50_days"),
        percentile(90).alias("p90_days"),
        F.max("days").alias("max_days"),
    )


def estimate_cost_quantiles(shipments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate cost quantiles per year, carrier and service level, with rank error of at most about 1/``accuracy``."""
    group_keys = F.year("ship_date").alias("ship_year"), "carrier_id", "service_level"
    percents = (50, 90, 99)
    quantiles = F.percentile_approx(
        "shipping_cost", [percent / 100 for percent in percents], accuracy
    )
    quantile_columns = [
        quantiles[index].alias(f"p{percent}_cost")
        for index, percent in enumerate(percents)
    ]
    return shipments.groupBy(*group_keys).agg(
        F.count("*").alias("shipment_count"), *quantile_columns
    )


def find_overdue_shipments(
    shipments: DataFrame,
    carriers: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    report_day: date,
) -> DataFrame:
    """Return open shipments that were expected before ``report_day``, with the carrier name and customer email."""
    overdue = shipments.filter(
        F.col("delivery_status").isin("In Transit", "Delayed")
        & F.isnull("actual_delivery_date")
        & (F.col("expected_delivery_date") < report_day)
    )
    overdue = lookup_join(overdue, carriers, ["carrier_id"])
    overdue = lookup_join(overdue, get_earliest_orders(orders), ["order_id"])
    return lookup_join(overdue, customers, ["customer_id"]).select(
        "shipment_id",
        "ship_date",
        "order_id",
        "expected_delivery_date",
        F.datediff(F.lit(report_day), "expected_delivery_date").alias("days_overdue"),
        "carrier_name",
        "customer_id",
        "email",
    )


def count_daily_in_transit(
    shipments: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count departures, arrivals and end-of-day in-transit shipments per carrier and day in a date range.

    The in-transit count is a running total of departures minus arrivals, so each shipment needs two rows regardless
    of transit time. Events before the range are assigned to the day before ``first_day`` as the opening balance.
    """
    opening_date = F.lit(first_day - timedelta(days=1))
    eligible = shipments.filter(
        (F.col("delivery_status") != "Cancelled") & (F.zeroifnull(transit_days()) >= 0)
    )
    events = (
        eligible.selectExpr(
            "carrier_id",
            "stack(2, ship_date, 1, 0, actual_delivery_date, 0, 1) AS (day, out, back)",
        )
        .filter(F.col("day") <= last_day)
        .select(
            "carrier_id",
            F.greatest("day", opening_date).alias("report_date"),
            "out",
            "back",
        )
    )
    report_dates = F.explode(F.sequence(opening_date, F.lit(last_day))).alias(
        "report_date"
    )
    date_spine = (
        shipments.select("carrier_id").distinct().select("carrier_id", report_dates)
    )
    daily_counts = (
        events.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("carrier_id", "report_date")
        .agg(count_sum("out").alias("shipped"), count_sum("back").alias("arrived"))
    )
    balance = F.sum(F.col("shipped") - F.col("arrived")).over(
        Window.partitionBy("carrier_id").orderBy("report_date")
    )
    return daily_counts.withColumn("in_transit", balance).filter(
        F.col("report_date") >= first_day
    )


def _compute_monthly_deltas(shipments: DataFrame, sign: Column) -> DataFrame:
    return shipments.select(
        F.trunc("ship_date", "month").alias("ship_month"),
        "carrier_id",
        sign.alias("shipment_count"),
        F.when(F.isnotnull("actual_delivery_date"), sign).alias("delivered"),
        F.when(~is_late(), sign).alias("on_time"),
        (F.col("shipping_cost") * sign).alias("total_cost"),
    )


def _aggregate_monthly_deltas(deltas: DataFrame) -> DataFrame:
    counts = [
        count_sum(name).alias(name)
        for name in ("shipment_count", "delivered", "on_time")
    ]
    monthly_totals = deltas.groupBy(*_MONTHLY_GROUP_KEYS).agg(
        *counts, money_sum("total_cost").alias("total_cost")
    )
    return monthly_totals.filter(F.col("shipment_count") > 0)


def build_monthly_summary(shipments: DataFrame) -> DataFrame:
    """Aggregate shipments, deliveries, on-time deliveries and cost per ship month and carrier."""
    return _aggregate_monthly_deltas(_compute_monthly_deltas(shipments, F.lit(1)))


def refresh_monthly_summary(store: TableStore) -> str:
    """Refresh ``monthly_deliveries`` to match the shipments table and return the action taken.

    The summary records the shipments version it was built from. If the last upsert is the only change since then,
    its changes are ``merged`` incrementally without scanning the table, and empty groups are dropped.
    After any other change the summary is ``rebuilt``. If the table is unchanged, the summary is ``current``.
    """
    current_fingerprint = store.version(SHIPMENTS.name).fingerprint
    last_fingerprint = (
        store.version(MONTHLY_SUMMARY_TABLE).notes["describes"]
        if MONTHLY_SUMMARY_TABLE in store
        else None
    )
    if last_fingerprint == current_fingerprint:
        return "current"
    if SHIPMENT_CHANGES in store and store.version(SHIPMENT_CHANGES).notes == {
        "before": last_fingerprint,
        "after": current_fingerprint,
    }:
        deltas = _compute_monthly_deltas(store.read(SHIPMENT_CHANGES), F.col("sign"))
        action = "merged"
        summary = _aggregate_monthly_deltas(
            store.read(MONTHLY_SUMMARY_TABLE).unionByName(deltas)
        )
    else:
        action = "rebuilt"
        summary = build_monthly_summary(store.read(SHIPMENTS.name))
    store.commit(
        store.stage(MONTHLY_SUMMARY_TABLE, summary).noting(
            describes=current_fingerprint
        )
    )
    return action

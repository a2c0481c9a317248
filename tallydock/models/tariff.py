"""Fit a freight tariff (base cost plus cost per unit) for each service level by least squares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.operators.joins import lookup_join


def get_single_shipment_orders(
    shipments: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Return the shipments of single-shipment orders, which are known to contain all of the order's ``units``."""
    single_shipment_orders = shipments.groupBy("order_id").count().filter("count = 1")
    order_units = (
        order_items.groupBy("order_id")
        .agg(F.sum("quantity").alias("units"))
        .join(single_shipment_orders, "order_id")
    )
    shipments_with_units = lookup_join(shipments, order_units, ["order_id"], "inner")
    return shipments_with_units.select(
        "shipment_id", "ship_date", "service_level", "units", "shipping_cost"
    )


def fit_tariffs(shipments: DataFrame) -> DataFrame:
    """Fit ``base_cost`` and ``cost_per_unit`` per service level in one aggregation. Constant units give slope 0."""
    slope = F.when(
        F.min("units") < F.max("units"), F.regr_slope("shipping_cost", "units")
    ).otherwise(0.0)
    intercept = F.avg(F.col("shipping_cost").cast("double")) - slope * F.avg("units")
    return shipments.groupBy("service_level").agg(
        intercept.alias("base_cost"),
        slope.alias("cost_per_unit"),
        F.count("*").alias("shipment_count"),
    )


def with_expected_cost(shipments: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Add each shipment's ``expected_cost`` based on the tariff for its service level."""
    shipments_with_tariffs = lookup_join(shipments, tariffs, ["service_level"])
    return shipments_with_tariffs.selectExpr(
        *shipments.columns, "base_cost + cost_per_unit * units AS expected_cost"
    )

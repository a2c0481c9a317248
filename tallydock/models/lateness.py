"""Predict at dispatch time whether a shipment will arrive late."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.freight.delivery import is_late, with_lanes
from tallydock.models.classifier import Classifier
from tallydock.sources.store import TableStore

# Status and actual delivery date are unknown at dispatch, so they are excluded to avoid target leakage.
_FEATURES = {
    "carrier": "string(carrier_id)",
    "service": "service_level",
    "promised_days": "concat(service_level, datediff(expected_delivery_date, ship_date))",
    "month": "string(month(ship_date))",
    "weekday": "string(dayofweek(ship_date))",
    "origin": "warehouse_region",
    "destination": "customer_region",
    "stays_in_region": "warehouse_region = customer_region",
}

LATE_DELIVERY = Classifier(
    "late_delivery", list(_FEATURES), "was_late", "late_probability"
)


def build_dispatch_features(
    shipments: DataFrame, orders: DataFrame, warehouses: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each shipment's key, label (if delivered) and model features."""
    features = [F.expr(sql).alias(name) for name, sql in _FEATURES.items()]
    shipment_lanes = with_lanes(shipments, orders, warehouses, customers)
    return shipment_lanes.select(
        "shipment_id", "ship_date", is_late().alias("was_late"), *features
    )


def predict_lateness(
    shipments: DataFrame,
    orders: DataFrame,
    warehouses: DataFrame,
    customers: DataFrame,
    store: TableStore,
    cutoff: date,
) -> DataFrame:
    """Train on shipments dispatched and delivered before ``cutoff``, and score those dispatched on or after it."""
    train_shipments = shipments.filter(
        (F.col("ship_date") < cutoff) & (F.col("actual_delivery_date") < cutoff)
    )
    test_shipments = shipments.filter(F.col("ship_date") >= cutoff)
    train_df, test_df = (
        build_dispatch_features(df, orders, warehouses, customers)
        for df in (train_shipments, test_shipments)
    )
    return LATE_DELIVERY.train_and_score(train_df, test_df, store)

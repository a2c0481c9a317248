"""Model training and scoring jobs. Each writes its model or evaluation report to ``target``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallydock.campaign import tables as campaign
from tallydock.campaign.tables import read_campaign
from tallydock.freight.tables import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    SHIPMENTS,
    WAREHOUSES,
    read_stored,
)
from tallydock.models import (
    completion,
    demand,
    lateness,
    recommender,
    segments,
    tariff,
    uplift,
)
from tallydock.runtime import materialize
from tallydock.sources.store import open_store


def late_delivery_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = date(2026, 1, 1),
) -> DataFrame:
    """Train a late-delivery model on deliveries before ``cutoff`` and score later shipments as of dispatch."""
    tables = read_stored(spark, data_dir, SHIPMENTS, ORDERS, WAREHOUSES, CUSTOMERS)
    return lateness.predict_lateness(
        **tables, store=open_store(spark, target), cutoff=cutoff
    )


def shipping_cost_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fit a tariff per service level, write it to ``tariffs``, and return expected costs for single-shipment orders."""
    shipments = tariff.get_single_shipment_orders(
        **read_stored(spark, data_dir, SHIPMENTS, ORDER_ITEMS)
    )
    shipments = materialize(shipments, "weighed-shipments")
    tariffs = open_store(spark, target).publish(
        "tariffs", tariff.fit_tariffs(shipments)
    )
    return tariff.with_expected_cost(shipments, tariffs)


def hub_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_day: date = date(2026, 6, 1),
) -> DataFrame:
    """Forecast each hub's daily orders for the four weeks from ``first_day`` and return them alongside actuals."""
    store = open_store(spark, target)
    tables = read_stored(spark, data_dir, ORDERS, WAREHOUSES)
    forecasts = store.publish(
        "demand_forecast", demand.forecast_demand(**tables, first_day=first_day)
    )
    store.report("demand_forecast", demand.sum_squared_errors(forecasts))
    return forecasts.drop("baseline_orders")


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = date(2026, 1, 1),
) -> DataFrame:
    """Recommend ten products to each customer, excluding those they ordered before ``cutoff``."""
    store = open_store(spark, target)
    tables = read_stored(spark, data_dir, ORDERS, ORDER_ITEMS)
    train, holdout = recommender.split_purchases(**tables, cutoff=cutoff)
    model = recommender.Recommender.fit(train)
    recommendations = store.publish("recommendations", model.suggest())
    store.report(
        "recommendations",
        recommender.compute_hit_rates(
            holdout, model=recommendations, baseline=model.suggest_popular()
        ),
    )
    return recommendations


def offer_completion_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff_hour: int = 480,
) -> DataFrame:
    """Predict offer completion at send time from demographics, offer terms and prior behavior."""
    store = open_store(spark, target)
    return completion.predict_completion(
        **read_campaign(spark, data_dir), store=store, cutoff_hour=cutoff_hour
    )


def loyalty_segments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Assign each loyalty customer to one of five behavioral segments and write segment profiles to ``segments``."""
    activity_counts = segments.count_customer_activity(
        **read_campaign(spark, data_dir, campaign.CUSTOMERS, campaign.EVENTS)
    )
    segmented = segments.segment_customers(activity_counts)
    open_store(spark, target).publish("segments", segments.describe_segments(segmented))
    return segmented.drop("point")


def offer_uplift_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate each customer's uplift (incremental purchases caused by an offer) for offer targeting."""
    store = open_store(spark, target)
    scores = store.publish(
        "uplift", uplift.predict_uplift(**read_campaign(spark, data_dir))
    )
    store.report("uplift", uplift.evaluate_uplift(scores))
    return scores

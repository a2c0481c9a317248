"""Predict, at send time, whether a customer will complete an offer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallydock.campaign.features import with_demographics
from tallydock.campaign.funnel import track_received_offers
from tallydock.campaign.tables import (
    EVENT_KINDS,
    REWARDED_OFFERS,
    is_event_type,
    deduplicate_events,
)
from tallydock.models.classifier import Classifier
from tallydock.operators.joins import lookup_join
from tallydock.runtime import materialize
from tallydock.sources.store import TableStore

# Behavioural features are smoothed rates, so they are comparable across the whole campaign.
_FEATURES = {
    "kind": "offer_type",
    "effort": "log1p(difficulty)",
    "prize": "log1p(reward)",
    "time_allowed": "log1p(duration)",
    "income_band": "income_bucket",
    "age_band": "age_group",
    "view_rate": "ln((viewed + 1) / (received + 2))",
    "completion_rate": "ln((completed + 1) / (received + 4))",
    "purchase_rate": "ln((transactions + 1) / (greatest(received_at, 0) / 24 + 4))",
}

OFFER_COMPLETION = Classifier(
    "offer_completion", list(_FEATURES), "was_completed", "completion_probability"
)


def _count_prior_events(events: DataFrame) -> DataFrame:
    """For each hour in which a customer received an offer, count their events by type over strictly earlier hours."""
    valid_events = deduplicate_events(
        events, "customer_id", "time_hours", "event_type"
    ).dropna()
    hourly_counts = valid_events.groupBy(
        "customer_id", F.col("time_hours").alias("received_at")
    ).agg(
        *(
            F.count_if(is_event_type(event_type)).alias(kind)
            for kind, event_type in EVENT_KINDS.items()
        )
    )
    prior_window = (
        Window.partitionBy("customer_id")
        .orderBy("received_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_counts = {
        kind: F.zeroifnull(F.sum(kind).over(prior_window)) for kind in EVENT_KINDS
    }
    return (
        hourly_counts.withColumn("has_receipt", F.col("received") > 0)
        .withColumns(prior_counts)
        .filter("has_receipt")
    )


def build_receipt_features(
    customers: DataFrame, offers: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one row per receipt of a rewarded offer, with its label, validity window and model features."""
    rewarded_offers = offers.filter(F.col("offer_type").isin(*REWARDED_OFFERS))
    receipts = lookup_join(
        track_received_offers(rewarded_offers, events),
        rewarded_offers,
        ["offer_id"],
        "inner",
    )
    receipts = lookup_join(
        receipts, with_demographics(customers.distinct()), ["customer_id"]
    )
    return lookup_join(
        receipts, _count_prior_events(events), ["customer_id", "received_at"]
    ).selectExpr(
        "event_id",
        "customer_id",
        "offer_id",
        "completed_at IS NOT NULL AS was_completed",
        "received_at",
        "bigint(received_at) + duration AS expires_at",
        *(f"{sql} AS {name}" for name, sql in _FEATURES.items()),
    )


def predict_completion(
    customers: DataFrame,
    offers: DataFrame,
    events: DataFrame,
    store: TableStore,
    cutoff_hour: int,
) -> DataFrame:
    """Train on offers that expired before ``cutoff_hour`` and score those received at or after it."""
    features_df = materialize(
        build_receipt_features(customers, offers, events), "receipts"
    )
    holdout_df = features_df.filter(F.col("received_at") >= cutoff_hour).drop(
        "received_at", "expires_at"
    )
    return OFFER_COMPLETION.train_and_score(
        features_df.filter(F.col("expires_at") < cutoff_hour), holdout_df, store
    )

"""Loyalty campaign reports. ``data_dir`` may contain either the raw tables or the output of a migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydock.campaign import attribution, funnel, views
from tallydock.campaign.tables import EVENTS, OFFERS, read_campaign, read_events
from tallydock.operators.joins import skewed_left_join
from tallydock.operators.profiling import count_distinct_values
from tallydock.sources.store import open_store


def _read_offers_and_events(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ...]:
    return tuple(read_campaign(spark, data_dir, OFFERS, EVENTS).values())


def offer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, viewed and completed events per offer, and publish them as ``vw_offer_summary``."""
    views.publish_funnel(*_read_offers_and_events(spark, data_dir))
    return spark.table(views.SUMMARY_VIEW)


def top_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all offers by completion rate, and publish them as ``vw_top_offers`` with a top-ten preview."""
    views.publish_funnel(*_read_offers_and_events(spark, data_dir))
    return spark.table(views.LEADERBOARD_VIEW)


def offer_summary_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the management summary of the ten offers with the highest completion rates."""
    views.publish_funnel(*_read_offers_and_events(spark, data_dir))
    return views.preview_top_offers(spark, views.SUMMARY_VIEW)


def offer_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``vw_informational_offer_influence``: purchases between an informational offer's view and expiry."""
    views.publish_influence(*_read_offers_and_events(spark, data_dir))
    return spark.table(views.INFLUENCE_VIEW)


def report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three offer views, and join them in SQL into one scorecard row per offer."""
    offers, events = _read_offers_and_events(spark, data_dir)
    views.publish_funnel(offers, events)
    views.publish_influence(offers, events)
    return spark.sql(f"""
        SELECT ranked.*, influence.influenced_transactions, influence.transactions_per_view
        FROM {views.LEADERBOARD_VIEW} ranked
        LEFT JOIN {views.INFLUENCE_VIEW} influence ON influence.offer_id = ranked.offer_id
        """)


def join_offer_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join offers to their deduplicated events. An offer without events appears once."""
    offers, events = _read_offers_and_events(spark, data_dir)
    return skewed_left_join(offers, events.distinct(), [OFFERS.id])


def join_offer_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each informational offer view with the first and last hour of its attribution window."""
    offers, events = _read_offers_and_events(spark, data_dir)
    windows = attribution.views(attribution.informational(offers), events)
    return windows.withColumnsRenamed({"start": "window_start", "end": "window_end"})


def join_time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view of any offer with the purchase count in its window and the hours to first purchase."""
    return attribution.aggregate_purchases_per_view(
        *_read_offers_and_events(spark, data_dir)
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and exact distinct event and customer counts per raw event type."""
    return count_distinct_values(
        read_events(spark, data_dir), ["event_type"], ["event_id", "customer_id"]
    )


def conditional_counts(
    spark: SparkSession, data_dir: str, key: str = "customer_id"
) -> DataFrame:
    """Count offers received, viewed and completed, grouped by the event column ``key`` (customer by default)."""
    return funnel.count_distinct_funnel_events(read_events(spark, data_dir), key)


def view_transaction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each informational offer view to the same customer's purchases within its attribution window."""
    return attribution.join_views_to_purchases(
        *_read_offers_and_events(spark, data_dir)
    )


def campaign_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type and active customers for each day and hour of the campaign."""
    return funnel.aggregate_hourly_activity(read_events(spark, data_dir))


def offer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of the distinct customers who received, viewed and completed each offer."""
    return funnel.compute_offer_reach(*_read_offers_and_events(spark, data_dir))


def approx_offer_reach(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate each offer's daily and cumulative audience from persisted, mergeable sketches."""
    audience_sketches = funnel.build_daily_audience_sketches(
        read_events(spark, data_dir)
    )
    return funnel.estimate_audience_growth(
        open_store(spark, target).publish("daily_audiences", audience_sketches)
    )


def offer_receipt_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each received offer through view and completion, identifying rewards paid for unviewed offers."""
    return funnel.track_received_offers(*_read_offers_and_events(spark, data_dir))


def offer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completion metrics for each offer type by income bucket and age group."""
    return funnel.compute_funnel_by_demographics(**read_campaign(spark, data_dir))


def last_view_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the most recently viewed offer that is still valid, if any (last touch)."""
    return attribution.attribute_last_touch(*_read_offers_and_events(spark, data_dir))


def offer_exposure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's hours and purchases inside and outside informational windows, as an influence baseline."""
    return attribution.compute_offer_exposure(**read_campaign(spark, data_dir))


def offer_path_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases across the offers viewed on the conversion path, using Markov removal effects."""
    return attribution.compute_removal_effects(read_events(spark, data_dir))

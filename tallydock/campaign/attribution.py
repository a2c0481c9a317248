"""Attribute purchases to the offers that customers viewed.

Each view opens an attribution window from the view hour through that hour plus the offer duration, inclusive. Views
and purchases are aggregated to one row per customer and hour before the join, so the work per customer is bounded by
the campaign length even under heavy skew, such as a shared card that accounts for a large share of all events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallydock.campaign.tables import (
    CAMPAIGN_HOURS,
    INFORMATIONAL,
    TRANSACTION,
    VIEWED,
    is_event_type,
    deduplicate_events,
)
from tallydock.functions.numbers import count_sum, ratio
from tallydock.operators.joins import interval_join, lookup_join
from tallydock.operators.markov import removal_effects
from tallydock.operators.ordering import with_lag_and_lead

_CUSTOMER_KEY = ["customer_id"]
_CUSTOMER_HOUR_KEY = ["customer_id", "time_hours"]


def informational(offers: DataFrame) -> DataFrame:
    """Filter to informational offers, which can only be measured by the purchases that follow a view."""
    return offers.filter(F.col("offer_type") == INFORMATIONAL)


def get_max_offer_duration(offers: DataFrame) -> int:
    """Return the maximum offer duration, used to size the time buckets of an interval join."""
    return offers.agg(F.max("duration")).first()[0] or 0


def _build_view_windows(offers: DataFrame, events: DataFrame) -> DataFrame:
    view_events = lookup_join(
        events.filter(is_event_type(VIEWED)),
        offers.select("offer_id", "duration"),
        ["offer_id"],
        "inner",
    )
    return view_events.selectExpr(
        "event_id AS view_event_id",
        "offer_id",
        "customer_id",
        "time_hours AS start",
        "bigint(time_hours) + duration AS end",
    )


def views(offers: DataFrame, events: DataFrame) -> DataFrame:
    """Return distinct views of the given offers with nullable attribution window bounds ``start`` and ``end``."""
    return _build_view_windows(offers, events).distinct()


def purchases(events: DataFrame) -> DataFrame:
    """Return deduplicated transactions with their customer id and time."""
    return deduplicate_events(
        events.filter(is_event_type(TRANSACTION)), *_CUSTOMER_HOUR_KEY
    )


def truncate_overlapping_windows(windows: DataFrame) -> DataFrame:
    """Truncate each window from ``views`` to end before the customer's next view of the same offer.

    Total coverage is unchanged, but each covered hour belongs to only one window per offer: that of the latest view.
    """
    keys = ["customer_id", "offer_id"]
    distinct_windows = (
        windows.dropna()
        .groupBy(*keys, "start", "end")
        .agg(F.max("view_event_id").alias("view_event_id"))
    )
    next_start = F.lead("start").over(Window.partitionBy(*keys).orderBy("start"))
    return distinct_windows.withColumn("end", F.least("end", next_start - 1))


def influence(offers: DataFrame, events: DataFrame) -> DataFrame:
    """Count the purchases in each viewed informational offer's windows. A purchase counts once per offer."""
    offers = informational(offers)
    view_windows = views(offers, events)
    hourly_purchases = purchases(events).groupBy(*_CUSTOMER_HOUR_KEY).count()
    attributed = interval_join(
        truncate_overlapping_windows(view_windows),
        hourly_purchases,
        _CUSTOMER_KEY,
        "time_hours",
        get_max_offer_duration(offers),
    )
    counts = (
        view_windows.select("offer_id", "view_event_id")
        .unionByName(attributed.select("offer_id", "count"), allowMissingColumns=True)
        .groupBy("offer_id")
        .agg(
            F.count("view_event_id").alias("total_viewed"),
            count_sum("count").alias("influenced_transactions"),
        )
    )
    return offers.join(counts, "offer_id").select(
        "offer_id",
        "offer_type",
        F.col("duration").alias("offer_duration_hours"),
        "total_viewed",
        "influenced_transactions",
        ratio("influenced_transactions", "total_viewed").alias("transactions_per_view"),
    )


def aggregate_purchases_per_view(offers: DataFrame, events: DataFrame) -> DataFrame:
    """Return the in-window purchase count and hours to first purchase for each view of the given offers."""
    view_windows = views(offers, events)
    hourly_purchases = purchases(events).groupBy(*_CUSTOMER_HOUR_KEY).count()
    joined = interval_join(
        view_windows,
        hourly_purchases,
        _CUSTOMER_KEY,
        "time_hours",
        get_max_offer_duration(offers),
        "left",
    )
    return joined.groupBy("view_event_id", "offer_id", "customer_id").agg(
        count_sum("count").alias("transactions"),
        F.expr("min(time_hours - start) AS hours_to_first"),
    )


def join_views_to_purchases(offers: DataFrame, events: DataFrame) -> DataFrame:
    """Left join each informational offer view to the purchases in its window. Unmatched views appear once with nulls.

    Views are interval-joined to the customer's distinct purchase hours, then joined to the purchases in those hours.
    The second join is an inner equi-join, so it avoids extra comparisons and can be split on either side.
    """
    offers = informational(offers)
    transactions = purchases(events)
    purchase_hours = transactions.select(*_CUSTOMER_HOUR_KEY).distinct()
    view_windows = views(offers, events)
    max_duration = get_max_offer_duration(offers)
    matched = lookup_join(
        interval_join(
            view_windows, purchase_hours, _CUSTOMER_KEY, "time_hours", max_duration
        ),
        transactions,
        _CUSTOMER_HOUR_KEY,
        "inner",
    )
    unmatched = interval_join(
        view_windows,
        purchase_hours,
        _CUSTOMER_KEY,
        "time_hours",
        max_duration,
        "left_anti",
    )
    return matched.unionByName(unmatched, allowMissingColumns=True).selectExpr(
        "view_event_id",
        "event_id AS transaction_event_id",
        "offer_id",
        "customer_id",
        "start AS view_time",
        "time_hours - start AS hours_after_view",
    )


def attribute_last_touch(offers: DataFrame, events: DataFrame) -> DataFrame:
    """Attribute each purchase to the latest unexpired view of any offer, breaking ties by highest event id."""
    transactions = purchases(events)
    purchase_hours = (
        events.filter(is_event_type(TRANSACTION)).select(*_CUSTOMER_HOUR_KEY).distinct()
    )
    windows = truncate_overlapping_windows(views(offers, events))
    candidates = interval_join(
        windows,
        purchase_hours,
        _CUSTOMER_KEY,
        "time_hours",
        get_max_offer_duration(offers),
    )
    last_touches = candidates.groupBy(*_CUSTOMER_HOUR_KEY).agg(
        F.max(F.struct("start", "view_event_id", "offer_id")).alias("winner")
    )
    return lookup_join(transactions, last_touches, _CUSTOMER_HOUR_KEY).selectExpr(
        *transactions.columns,
        "winner.view_event_id",
        "winner.offer_id",
        "time_hours - winner.start AS hours_after_view",
    )


def compute_offer_exposure(
    customers: DataFrame, offers: DataFrame, events: DataFrame
) -> DataFrame:
    """Count each customer's campaign hours and purchases inside and outside informational offer windows.

    A single pass over a customer's active hours (at most 720) tracks the running maximum window end.
    """
    last_hour = CAMPAIGN_HOURS - 1
    exposure_windows = (
        _build_view_windows(informational(offers), events)
        .dropna()
        .selectExpr(
            "customer_id",
            "greatest(start, 0) AS time_hours",
            f"least(end, {last_hour}) AS end",
        )
        .filter("time_hours <= end")
    )
    transactions = (
        purchases(events).dropna().filter(F.col("time_hours").between(0, last_hour))
    )
    hourly_activity = (
        exposure_windows.unionByName(transactions, allowMissingColumns=True)
        .groupBy(*_CUSTOMER_HOUR_KEY)
        .agg(F.max("end").alias("end"), F.count("event_id").alias("purchases"))
    )
    preceding_window = (
        Window.partitionBy("customer_id")
        .orderBy("time_hours")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_exposed_hours = F.expr("greatest(end - greatest(reached, time_hours - 1), 0)")
    is_exposed = F.expr("greatest(reached, end, -1) >= time_hours")
    totals = (
        hourly_activity.withColumn("reached", F.max("end").over(preceding_window))
        .groupBy("customer_id")
        .agg(
            F.sum(newly_exposed_hours).cast("int").alias("exposed_hours"),
            F.sum(F.when(is_exposed, F.col("purchases"))).alias("exposed_transactions"),
            F.sum(F.when(~is_exposed, F.col("purchases"))).alias("other_transactions"),
        )
    )
    return (
        customers.select("customer_id")
        .distinct()
        .join(totals, "customer_id", "left")
        .fillna(0, totals.columns[1:])
        .withColumn("other_hours", CAMPAIGN_HOURS - F.col("exposed_hours"))
        .select(
            "customer_id",
            "exposed_hours",
            "other_hours",
            "exposed_transactions",
            "other_transactions",
        )
    )


def compute_removal_effects(events: DataFrame) -> DataFrame:
    """Attribute purchases to offers by removal effect: the drop in conversion when an offer is removed.

    A journey is a sequence of consecutive views by one customer. It is converted if a purchase follows it, and lost
    otherwise. The transitions of all journeys define a first-order Markov chain over the offers.
    """
    start = "start"
    converted = "converted"
    lost = "lost"
    journey_events = events.filter(
        is_event_type(TRANSACTION) | (is_event_type(VIEWED) & F.isnotnull("offer_id"))
    )
    state = F.when(is_event_type(VIEWED), F.col("offer_id").cast("string")).otherwise(
        converted
    )
    steps = deduplicate_events(
        journey_events.dropna(subset=_CUSTOMER_HOUR_KEY).withColumn("state", state),
        *_CUSTOMER_HOUR_KEY,
        "state",
    )
    sequenced_steps = with_lag_and_lead(
        steps, "customer_id", ["time_hours", "event_id"], "state"
    )
    touchpoints = sequenced_steps.filter(F.col("state") != converted)

    is_journey_start = F.coalesce("previous", F.lit(converted)) == converted
    start_transition = F.struct(
        F.when(is_journey_start, start).alias("source"), F.col("state").alias("target")
    )
    next_transition = F.struct(
        F.col("state").alias("source"), F.coalesce("next", F.lit(lost)).alias("target")
    )
    transitions = touchpoints.select(
        F.inline(F.array(start_transition, next_transition))
    ).filter(F.isnotnull("source"))
    effects = removal_effects(transitions, start, converted).withColumn(
        "state", F.col("state").try_cast("bigint")
    )
    return effects.withColumnsRenamed({"state": "offer_id", "visits": "view_count"})

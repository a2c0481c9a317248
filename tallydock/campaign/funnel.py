"""Offer funnel reports (received, viewed, completed). All reports count duplicate rows once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallydock.campaign.features import (
    DEMOGRAPHIC_COLUMNS,
    with_day_and_hour,
    with_demographics,
)
from tallydock.campaign.tables import (
    COMPLETED,
    EVENT_KINDS,
    FUNNEL,
    RECEIVED,
    VIEWED,
    is_event_type,
    deduplicate_events,
)
from tallydock.functions.hours import day_number
from tallydock.functions.numbers import percentage
from tallydock.operators.joins import lookup_join

TOTAL_COLUMNS = [f"total_{step}" for step in FUNNEL]

# Audience sketches have 2^14 registers, for a standard error of 0.8%.
_SKETCH_PRECISION = 14


def filter_funnel_events(events: DataFrame) -> DataFrame:
    """Filter to received, viewed and completed events with a non-null ``offer_id``."""
    return events.filter(is_event_type(*FUNNEL.values()) & F.isnotnull("offer_id"))


def _completion_rate() -> Column:
    return percentage("total_completed", "total_received").alias("completion_rate_pct")


def count_funnel_steps(distinct_events: DataFrame, *keys: str) -> DataFrame:
    """Compute ``total_received``, ``total_viewed`` and ``total_completed`` by ``keys``. Expects deduplicated events."""
    counts = [
        F.count_if(is_event_type(event_type)).alias(f"total_{step}")
        for step, event_type in FUNNEL.items()
    ]
    return distinct_events.groupBy(*keys).agg(*counts)


def count_distinct_funnel_events(events: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate raw funnel events, then aggregate them with ``count_funnel_steps``."""
    return count_funnel_steps(
        deduplicate_events(
            filter_funnel_events(events), *sorted({"event_type", *keys})
        ),
        *keys,
    )


def build_offer_summary(offers: DataFrame, counts: DataFrame) -> DataFrame:
    """Join offers to their ``count_distinct_funnel_events`` totals (zero if missing) and add the completion rate."""
    return (
        offers.join(counts, "offer_id", "left")
        .fillna(0, TOTAL_COLUMNS)
        .select("*", _completion_rate())
    )


def summary(offers: DataFrame, events: DataFrame) -> DataFrame:
    """Return funnel metrics per offer. Counts ignore event order and customer, so the rate can exceed 100%."""
    return build_offer_summary(offers, count_distinct_funnel_events(events, "offer_id"))


def compute_offer_reach(offers: DataFrame, events: DataFrame) -> DataFrame:
    """Count the distinct customers who received, viewed and completed each offer, and those who did all three."""
    step_flags = (
        filter_funnel_events(events)
        .filter(F.isnotnull("customer_id"))
        .groupBy("offer_id", "customer_id")
        .agg(
            *(
                F.bool_or(is_event_type(event_type)).alias(step)
                for step, event_type in FUNNEL.items()
            )
        )
        .withColumn("all_three", F.expr(" AND ".join(FUNNEL)))
    )
    counts = step_flags.groupBy("offer_id").agg(
        *(F.count_if(s).alias(f"customers_{s}") for s in [*FUNNEL, "all_three"])
    )
    return (
        offers.select("offer_id", "offer_type")
        .join(counts, "offer_id", "left")
        .fillna(0, counts.columns[1:])
    )


def compute_funnel_by_demographics(
    customers: DataFrame, offers: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute funnel metrics by offer type, income bucket and age group, for known customers and offers only."""
    counts = lookup_join(
        count_distinct_funnel_events(events, "customer_id", "offer_id"),
        offers,
        ["offer_id"],
        "inner",
    )
    return (
        lookup_join(
            counts, with_demographics(customers.distinct()), ["customer_id"], "inner"
        )
        .groupBy("offer_type", *DEMOGRAPHIC_COLUMNS)
        .agg(
            F.count_distinct("customer_id").alias("customer_count"),
            *(F.sum(name).alias(name) for name in TOTAL_COLUMNS),
        )
        .select("*", _completion_rate())
    )


def aggregate_hourly_activity(events: DataFrame) -> DataFrame:
    """Count events by type and active customers for each day and hour. Null times are grouped into one row."""
    is_other = ~is_event_type(*EVENT_KINDS.values()).eqNullSafe(True)
    return (
        with_day_and_hour(
            deduplicate_events(events, "customer_id", "event_type", "time_hours"), "int"
        )
        .groupBy("day", "hour_of_day")
        .agg(
            *(
                F.count_if(is_event_type(event_type)).alias(kind)
                for kind, event_type in EVENT_KINDS.items()
            ),
            F.count_if(is_other).alias("other_events"),
            F.count_distinct("customer_id").alias("active_customers"),
        )
    )


def track_received_offers(offers: DataFrame, events: DataFrame) -> DataFrame:
    """Return each received offer with its first view and first completion up to expiry, and the resulting outcome.

    Events are aggregated to one row per customer, offer and hour. A single descending window finds the next view
    and completion from each hour, which avoids joining receipts to individual events.
    """
    hourly_keys = ["customer_id", "offer_id", "time_hours"]
    funnel_events = filter_funnel_events(events).dropna(subset=hourly_keys)
    steps = {"viewed_at": VIEWED, "completed_at": COMPLETED}
    hourly_events = funnel_events.groupBy(*hourly_keys).agg(
        F.bool_or(is_event_type(RECEIVED)).alias("has_receipt"),
        *(
            F.max(F.when(is_event_type(event_type), F.col("time_hours"))).alias(name)
            for name, event_type in steps.items()
        ),
    )
    descending_window = Window.partitionBy("customer_id", "offer_id").orderBy(
        F.desc("time_hours")
    )
    next_event_times = hourly_events.withColumns(
        {name: F.min(name).over(descending_window) for name in steps}
    ).filter("has_receipt")

    offer_durations = offers.select("offer_id", "duration").dropna()
    receipts = lookup_join(
        deduplicate_events(funnel_events.filter(is_event_type(RECEIVED)), *hourly_keys),
        offer_durations,
        ["offer_id"],
        "inner",
    )
    expiry = F.col("time_hours").cast("bigint") + F.col("duration")
    tracked_receipts = lookup_join(
        receipts, next_event_times, hourly_keys, "inner"
    ).withColumns({name: F.when(F.col(name) <= expiry, F.col(name)) for name in steps})
    outcome = (
        F.when(F.col("viewed_at") <= F.col("completed_at"), "completed_after_view")
        .when(F.isnotnull("completed_at"), "completed_unseen")
        .when(F.isnotnull("viewed_at"), "viewed_only")
        .otherwise("ignored")
    )
    received_at = F.col("time_hours").alias("received_at")
    return tracked_receipts.select(
        "event_id",
        "customer_id",
        "offer_id",
        received_at,
        *steps,
        outcome.alias("outcome"),
    )


def build_daily_audience_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of viewers per offer and day. Sketches can be merged over any range of days."""
    views = events.filter(is_event_type(VIEWED)).dropna(
        subset=["offer_id", "customer_id", "time_hours"]
    )
    audience_sketch = F.hll_sketch_agg("customer_id", _SKETCH_PRECISION).alias(
        "audience"
    )
    return views.groupBy("offer_id", day_number("time_hours").alias("day")).agg(
        audience_sketch
    )


def estimate_audience_growth(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct viewers per offer from ``build_daily_audience_sketches`` output."""
    cumulative_sketch = F.hll_union_agg("audience").over(
        Window.partitionBy("offer_id").orderBy("day")
    )
    return daily_sketches.select(
        "offer_id",
        "day",
        F.hll_sketch_estimate("audience").alias("approx_viewers"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_viewers_to_date"),
    )

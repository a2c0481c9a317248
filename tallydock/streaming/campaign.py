"""Streaming jobs for campaign events.

Events and their duplicates can arrive weeks late and must still be counted exactly once, so no watermarks are used.
State is keyed by event, which distributes it evenly regardless of customer or offer skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallydock.campaign import attribution, funnel
from tallydock.campaign.features import with_day_and_hour
from tallydock.campaign.integrity import flag_orphan_events
from tallydock.campaign.tables import TRANSACTION, VIEWED, is_event_type
from tallydock.functions.numbers import floor_to_multiple
from tallydock.operators.admission import filter_accepted, filter_rejected
from tallydock.operators.joins import interval_join, semi_join
from tallydock.runtime import persisted, run_concurrently
from tallydock.sources.store import TableStore, TableVersion
from tallydock.streaming import sink
from tallydock.streaming.sink import UpsertTable, AppendTable

_WINDOW_KEY = ("window_start", "window_end", "event_type")


def _sum_counts(counts: DataFrame, key: Sequence[str]) -> DataFrame:
    return counts.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in counts.columns if name not in key)
    )


OFFER_SUMMARY = "offer_summary"
ACCEPTED_EVENTS = AppendTable("accepted_events")
ORPHAN_EVENTS = AppendTable("orphan_events")
ACTIVITY_WINDOWS = UpsertTable(
    "activity_windows", "window_start", combine=partial(_sum_counts, key=_WINDOW_KEY)
)
INFLUENCED = AppendTable("influenced_transactions", "time_hours")
_OFFER_COUNTS = "offer_counts"
_VIEW_HISTORY = AppendTable("seen_views", "start")
_PURCHASE_HISTORY = AppendTable("seen_purchases", "time_hours")


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each event only in the micro-batch where it first appears. Requires update mode.

    Streaming ``dropDuplicates`` would shuffle all copies of an event to one task, whereas an aggregation combines
    them map-side. ``current_timestamp`` is constant within a batch and stable across replays, so an event is new
    if and only if its earliest and latest batch timestamps are equal.
    """
    grouped = events.withColumn("batch_time", F.current_timestamp()).groupBy(
        *events.columns
    )
    return (
        grouped.agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def ingest_events(
    events: DataFrame,
    parents: Mapping[str, DataFrame],
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate events, add day and hour, and append them to the accepted table or, with a reason, the orphan table."""

    def process_batch(batch_df: DataFrame) -> list[TableVersion]:
        with persisted(
            flag_orphan_events(with_day_and_hour(batch_df, "int"), parents)
        ) as flagged_df:
            return [
                ACCEPTED_EVENTS.stage(store, filter_accepted(flagged_df)),
                ORPHAN_EVENTS.stage(store, filter_rejected(flagged_df)),
            ]

    return sink.start(
        "event_intake",
        _deduplicate_events(events),
        store,
        process_batch,
        interval,
        output_mode="update",
    )


def summarize_offers(
    events: DataFrame, offers: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``offer_summary`` (one row per offer) to match the batch report over all events so far."""
    offers = offers.select("offer_id", "offer_type")

    def process_batch(batch_df: DataFrame) -> list[TableVersion]:
        counts = funnel.count_funnel_steps(batch_df, "offer_id")
        if _OFFER_COUNTS in store:
            counts = _sum_counts(
                counts.unionByName(store.read(_OFFER_COUNTS)), ["offer_id"]
            )
        staged_counts = store.stage(_OFFER_COUNTS, counts)
        return [
            staged_counts,
            store.stage(
                OFFER_SUMMARY,
                funnel.build_offer_summary(offers, store.scan(staged_counts)),
            ),
        ]

    funnel_events = _deduplicate_events(
        funnel.filter_funnel_events(events).select("event_id", "offer_id", "event_type")
    )
    return sink.start(
        "offer_summary",
        funnel_events,
        store,
        process_batch,
        interval,
        output_mode="update",
    )


def count_activity(
    events: DataFrame,
    store: TableStore,
    length: int = 24,
    slide: int = 6,
    interval: str | None = None,
) -> StreamingQuery:
    """Count events by type over sliding windows of ``length`` hours, starting at every multiple of ``slide``."""
    if length % slide:
        raise ValueError("The window length must be a multiple of the slide")

    def process_batch(batch_df: DataFrame) -> list[TableVersion]:
        slide_counts = batch_df.groupBy(
            "event_type", floor_to_multiple("time_hours", slide).alias("latest")
        ).count()
        windows = slide_counts.selectExpr(
            "*",
            f"explode(sequence(latest - {length - slide}, latest, {slide})) AS start",
        )
        counts = windows.selectExpr("start", f"start + {length}", "event_type", "count")
        return [ACTIVITY_WINDOWS.stage(store, counts.toDF(*_WINDOW_KEY, "event_count"))]

    timed_events = _deduplicate_events(
        events.filter(F.isnotnull("time_hours")).select(
            "event_id", "event_type", "time_hours"
        )
    )
    return sink.start(
        "activity_windows",
        timed_events,
        store,
        process_batch,
        interval,
        output_mode="update",
    )


def detect_influence(
    events: DataFrame, offers: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Append purchases that fall within an informational offer's attribution window, once per offer.

    A match is emitted as soon as both the view and the purchase have arrived. Both are stored in history tables
    sorted by time. Each micro-batch joins new purchases to all views and new views to historical purchases, reading
    only the relevant time range and shuffling only the affected customers.
    """
    offers = attribution.informational(offers)
    max_duration = attribution.get_max_offer_duration(offers)

    def attribute_purchases(views: DataFrame, purchases: DataFrame) -> DataFrame:
        joined_df = interval_join(
            attribution.truncate_overlapping_windows(views),
            purchases,
            ["customer_id"],
            "time_hours",
            max_duration,
        )
        return joined_df.selectExpr(
            "offer_id", "event_id AS transaction_event_id", "customer_id", "time_hours"
        )

    def find_new_attributions(
        batch_df: DataFrame, views: DataFrame, purchases: DataFrame
    ) -> DataFrame:
        if INFLUENCED.name not in store:
            return attribute_purchases(views, purchases)
        min_hour, max_hour = (
            hour or 0
            for hour in batch_df.agg(F.min("time_hours"), F.max("time_hours")).first()
        )

        def read_history(
            table: AppendTable, time_col: str, customers_df: DataFrame
        ) -> DataFrame:
            history_df = table.read(store).filter(
                F.col(time_col).between(
                    min_hour - max_duration, max_hour + max_duration
                )
            )
            return semi_join(history_df, customers_df, ["customer_id"])

        return (
            attribute_purchases(
                read_history(_VIEW_HISTORY, "start", purchases).unionByName(views),
                purchases,
            )
            .unionByName(
                attribute_purchases(
                    views, read_history(_PURCHASE_HISTORY, "time_hours", views)
                )
            )
            .subtract(read_history(INFLUENCED, "time_hours", batch_df))
        )

    def process_batch(batch_df: DataFrame) -> list[TableVersion]:
        with persisted(batch_df):
            views = attribution.views(offers, batch_df)
            purchases = attribution.purchases(batch_df)
            attributed_df = find_new_attributions(batch_df, views, purchases)
            return run_concurrently(
                store.spark,
                lambda: INFLUENCED.stage(store, attributed_df),
                lambda: _VIEW_HISTORY.stage(store, views),
                lambda: _PURCHASE_HISTORY.stage(store, purchases),
            )

    relevant_events = events.filter(is_event_type(VIEWED, TRANSACTION)).dropna(
        subset=["customer_id", "time_hours"]
    )
    return sink.start(
        "offer_influence", relevant_events, store, process_batch, interval
    )

"""Jobs that register tables and report views in the catalog and query them through Spark SQL."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.campaign import migration
from tallydock.campaign import views as offer_views
from tallydock.campaign.tables import EVENTS, OFFERS, read_campaign
from tallydock.freight import merge, views, warehouse
from tallydock.freight.tables import (
    CARRIERS,
    ORDER_ITEMS,
    ORDERS,
    SHIPMENTS,
    read_export,
    read_stored,
)
from tallydock.operators.joins import union_all
from tallydock.runtime import new_scratch_path
from tallydock.sources.catalog import quote_identifier
from tallydock.sources.store import open_store

# Start dates are inclusive and end dates are exclusive.
PERIODS = {
    "two_years": (date(2024, 1, 1), date(2026, 1, 1)),
    "year_end": (date(2025, 11, 15), date(2026, 2, 15)),
    "one_day": (date(2025, 12, 31), date(2026, 1, 1)),
    "ahead": (date(2026, 12, 1), date(2027, 4, 1)),
}

# Each report's per-offer or per-carrier metrics, projected onto _REPORT_METRIC_COLUMNS.
_REPORT_METRIC_COLUMNS = ("record_id", "ship_year", "base_count", "hit_count", "rate")
_REPORT_METRIC_EXPRESSIONS = {
    offer_views.SUMMARY_VIEW: "offer_id, int(NULL), total_received, total_completed, completion_rate_pct",
    offer_views.LEADERBOARD_VIEW: "offer_id, int(NULL), total_received, total_completed, completion_rate_pct",
    offer_views.INFLUENCE_VIEW: "offer_id, int(NULL), total_viewed, influenced_transactions, transactions_per_view",
    views.DELIVERY: "carrier_id, ship_year, delivered, on_time, on_time_pct",
}


def sql_period_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    namespace: str = "period_reports",
    periods: Mapping[str, tuple[date, date]] = PERIODS,
) -> DataFrame:
    """Report monthly orders, revenue and deliveries per period, using SQL date filters that prune year partitions."""
    store = warehouse.open_warehouse(
        spark, data_dir, target, ORDERS, ORDER_ITEMS, SHIPMENTS
    )
    warehouse.register(store, namespace)
    reports = {
        name: views.period_report(spark, namespace, *date_range)
        for name, date_range in periods.items()
    }
    store.report(
        "partitions_read",
        {name: views.partitions_read(report) for name, report in reports.items()},
    )
    return union_all(
        report.select(F.lit(name).alias("period_name"), "*")
        for name, report in reports.items()
    )


def live_report_views(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    namespace: str = "live_reports",
    hour: int = 360,
) -> DataFrame:
    """Register the offer and delivery views once, then query them from another session before and after an update.

    The initial load includes the events before ``hour``. The update appends the remaining events and upserts the
    export's shipments.
    """
    store = open_store(spark, target)
    offers, events = read_campaign(spark, data_dir, OFFERS, EVENTS).values()
    is_before_cutoff = (F.col("time_hours") < hour).eqNullSafe(True)
    warehouse.import_tables(store, read_stored(spark, data_dir, CARRIERS, SHIPMENTS))
    store.commit(
        store.stage(OFFERS.name, offers),
        store.stage(EVENTS.name, events.filter(is_before_cutoff)),
    )
    warehouse.register(store, namespace)
    migration.register_in_catalog(store, namespace)

    before_df = _read_report_metrics(spark, namespace, "before")
    store.commit(store.stage_append(EVENTS.name, events.filter(~is_before_cutoff)))
    merge.upsert_shipments(read_export(spark, data_dir), store)
    return before_df.unionByName(_read_report_metrics(spark, namespace, "after"))


def _read_report_metrics(spark: SparkSession, namespace: str, stage: str) -> DataFrame:
    """Snapshot the current key metrics of the four report views, queried from a new session."""
    reader_session = spark.newSession()
    snapshot_path = new_scratch_path(spark, "headlines")
    queries = [
        f"SELECT :stage, '{view}', {columns} FROM {quote_identifier(namespace, view)}"
        for view, columns in _REPORT_METRIC_EXPRESSIONS.items()
    ]
    metrics_df = reader_session.sql(" UNION ALL ".join(queries), {"stage": stage}).toDF(
        "stage", "view_name", *_REPORT_METRIC_COLUMNS
    )
    metrics_df.write.parquet(snapshot_path)
    return spark.read.schema(metrics_df.schema).parquet(snapshot_path)

"""Post-migration job that enforces constraints on the campaign tables and prepares them for reporting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.campaign import features, views
from tallydock.campaign.funnel import TOTAL_COLUMNS
from tallydock.campaign.integrity import flag_orphan_events
from tallydock.campaign.layout import stage_clustered
from tallydock.campaign.tables import CUSTOMERS, EVENTS, OFFERS, TABLES
from tallydock.functions.numbers import count_sum
from tallydock.operators.admission import filter_accepted, filter_rejected
from tallydock.operators.constraints import IntegrityError, count_primary_key_violations
from tallydock.operators.joins import union_all
from tallydock.runtime import persisted, run_concurrently
from tallydock.sources import catalog
from tallydock.sources.store import TableStore

QUARANTINE_TABLE = "quarantine_events"
VERIFICATION_TABLE = "verification"


def migrate(tables: Mapping[str, DataFrame], store: TableStore) -> DataFrame:
    """Enforce key constraints, add derived columns, publish tables and views, and return verification metrics.

    Exact duplicates are dropped and orphan events are quarantined. Conflicting rows with the same primary key cannot
    be resolved, so they fail the job. The tables are published in a single commit, so the job is safe to rerun.
    """
    spark = store.spark
    customers, offers, events = (
        tables[spec.name].select(*spec.columns).distinct() for spec in TABLES
    )
    with persisted(flag_orphan_events(events, tables)) as flagged_events:
        _require_primary_keys(
            {
                CUSTOMERS.name: customers,
                OFFERS.name: offers,
                EVENTS.name: flagged_events,
            }
        )
        staged = run_concurrently(
            spark,
            lambda: stage_clustered(
                store,
                EVENTS,
                features.with_time_features(filter_accepted(flagged_events)),
            ),
            lambda: stage_clustered(
                store, CUSTOMERS, features.with_demographics(customers)
            ),
            lambda: stage_clustered(store, OFFERS, offers),
            lambda: store.stage(
                QUARANTINE_TABLE, filter_rejected(flagged_events).hint("rebalance")
            ),
        )
    store.commit(*staged)

    views.publish_funnel(store.read(OFFERS.name), store.read(EVENTS.name))
    views.publish_influence(store.read(OFFERS.name), store.read(EVENTS.name))
    metrics, bucket_counts, top_offers = run_concurrently(
        spark,
        lambda: store.publish(
            VERIFICATION_TABLE, _compute_verification_metrics(store, customers)
        ),
        lambda: [
            row.asDict()
            for row in features.count_customers_by_demographic(
                store.read(CUSTOMERS.name)
            ).collect()
        ],
        lambda: [
            row.asDict()
            for row in views.preview_top_offers(spark, views.SUMMARY_VIEW).collect()
        ],
    )
    store.report("migration", {"buckets": bucket_counts, "best_offers": top_offers})
    return metrics


def register_in_catalog(store: TableStore, namespace: str) -> None:
    """Register the tables and report views in the catalog, where they outlive the session and reflect later changes."""
    catalog.register_tables(
        store, namespace, [spec.name for spec in TABLES if spec.name in store]
    )
    views.create_report_views(store.spark, namespace)


def _require_primary_keys(tables: Mapping[str, DataFrame]) -> None:
    violation_counts = union_all(
        count_primary_key_violations(tables[spec.name], spec.key).select(
            F.lit(spec.name).alias("table"), "violations"
        )
        for spec in TABLES
    )
    if violations_by_table := {
        table: violations
        for table, violations in violation_counts.collect()
        if violations
    }:
        raise IntegrityError(
            f"Rows whose id is null or names different records: {violations_by_table}"
        )


def _compute_verification_metrics(
    store: TableStore, customers_before: DataFrame
) -> DataFrame:
    """Return one row per migration verification metric, computed from the written tables and published views."""
    spark = store.spark
    customers = store.read(CUSTOMERS.name)
    events = store.read(EVENTS.name)
    metric_dfs = [
        customers.agg(
            F.count("*").alias("customers"),
            *(F.count(n).alias(f"with_{n}") for n in features.DEMOGRAPHIC_COLUMNS),
        ),
        events.agg(F.count("*").alias("events")),
        store.read(QUARANTINE_TABLE).agg(F.count("*").alias("quarantined_events")),
        features.profile_time_features(events),
        features.count_placeholder_ages(customers_before, customers),
        spark.table(views.SUMMARY_VIEW).agg(
            F.count("*").alias("offers"),
            *(count_sum(n).alias(n) for n in TOTAL_COLUMNS),
        ),
        spark.table(views.INFLUENCE_VIEW).agg(
            count_sum("influenced_transactions").alias("influenced_transactions")
        ),
    ]
    return union_all(
        df.unpivot([], df.columns, "measure_name", "measure_value") for df in metric_dfs
    )

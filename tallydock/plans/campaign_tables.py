"""Jobs that validate, enrich and cluster the migrated campaign tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.campaign import features, integrity, migration
from tallydock.campaign.layout import stage_clustered
from tallydock.campaign.tables import (
    COMPLETED,
    CUSTOMERS,
    EVENTS,
    INFORMATIONAL,
    OFFERS,
    UNKNOWN_AGE,
    VIEWED,
    is_event_type,
    deduplicate_events,
    read_campaign,
    read_customers,
    read_events,
)
from tallydock.functions.hours import as_interval
from tallydock.operators.cleaning import nullify_placeholder
from tallydock.operators.constraints import (
    IntegrityError,
    find_orphans,
    count_primary_key_violations,
)
from tallydock.operators.joins import union_all
from tallydock.operators.ordering import with_row_number
from tallydock.operators.profiling import compute_label_distribution
from tallydock.runtime import map_concurrently
from tallydock.schema import TableSpec
from tallydock.sources.store import open_store
from tallydock.sources.tables import from_records

DELETE_REQUESTS = {
    "unknown_age": (CUSTOMERS, f"age = {UNKNOWN_AGE}"),
    "informational": (OFFERS, f"offer_type = '{INFORMATIONAL}'"),
    "too_hard": (OFFERS, "difficulty >= 50"),
}


def campaign_migration(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Run the full campaign migration: enforce keys, add features, publish tables and views, and verify the result."""
    store = open_store(spark, target)
    metrics = migration.migrate(read_campaign(spark, data_dir), store)
    if namespace:
        migration.register_in_catalog(store, namespace)
    return metrics


def campaign_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per constraint to show which constraints can be added to the migrated tables."""
    return integrity.audit_constraints(read_campaign(spark, data_dir))


def check_event_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that reference a nonexistent customer or offer."""
    return integrity.find_foreign_key_violations(read_campaign(spark, data_dir))


def check_nullable_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per offer id missing from the offers table. Null offer ids, as on purchases, are allowed."""
    offers, events = read_campaign(spark, data_dir, OFFERS, EVENTS).values()
    orphan_events = deduplicate_events(
        find_orphans(events, offers, [OFFERS.id]), OFFERS.id
    )
    return orphan_events.groupBy(OFFERS.id).agg(F.count("*").alias("event_count"))


def check_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with a known but implausible age, for review before adding an age constraint."""
    return (
        read_customers(spark, data_dir)
        .filter(integrity.has_implausible_age())
        .distinct()
    )


def delete_restrict(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    requests: Mapping[str, tuple[TableSpec, str]] = DELETE_REQUESTS,
) -> DataFrame:
    """Apply each delete request to a copy of its table, rejecting the request if an event references a matched row."""
    tables = read_campaign(spark, data_dir)
    root = open_store(spark, target).root

    def apply_delete(name: str) -> dict[str, object]:
        (spec, condition), store = requests[name], open_store(spark, f"{root}/{name}")
        store.publish(spec.name, tables[spec.name].distinct())
        outcome = integrity.delete_if_unreferenced(
            store, spec, F.expr(condition), tables[EVENTS.name]
        )
        return {"request_name": name, **asdict(outcome)}

    return from_records(spark, map_concurrently(spark, apply_delete, requests))


def event_surrogate_key(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Assign events a dense, deterministic surrogate key in time order, as if they were migrated without a key."""
    store = open_store(spark, target)
    events = read_events(spark, data_dir).select(
        "time_hours", "customer_id", "offer_id", "event_type"
    )
    staged = store.stage(
        "keyed_events",
        with_row_number(events, "event_key").select("event_key", *EVENTS.columns[1:]),
    )
    if (
        count_primary_key_violations(store.scan(staged), ["event_key"])
        .first()
        .violations
    ):
        raise IntegrityError("The generated event_key is not a primary key")
    store.commit(staged)
    return store.read(staged.name)


def event_time_features(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write events with campaign day, hour of day and elapsed interval. The interval is returned in seconds."""
    events = features.with_time_features(read_events(spark, data_dir).distinct())
    published = open_store(spark, target).publish(EVENTS.name, events)
    return published.withColumn(
        "interval_seconds", F.col("time_interval").cast("bigint")
    ).drop("time_interval")


def time_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's campaign day and hour of day without writing output."""
    return features.with_day_and_hour(
        deduplicate_events(read_events(spark, data_dir), "time_hours")
    )


def time_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's elapsed seconds since the campaign start without writing output."""
    seconds = as_interval("time_hours").cast("bigint")
    return deduplicate_events(read_events(spark, data_dir), "time_hours").withColumn(
        "interval_seconds", seconds
    )


def time_feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile day and hour ranges and null intervals to check that events fall within the campaign period."""
    return features.profile_time_features(
        features.with_time_features(
            deduplicate_events(read_events(spark, data_dir), "time_hours")
        )
    )


def _read_customers_with_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_demographics(read_customers(spark, data_dir).distinct())


def customer_demographic_features(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write customers with an income bucket, an age group and placeholder ages replaced by null."""
    store = open_store(spark, target)
    raw_customers = read_customers(spark, data_dir)
    published = store.publish(
        CUSTOMERS.name, features.with_demographics(raw_customers.distinct())
    )
    store.report(
        "placeholder_ages",
        features.count_placeholder_ages(raw_customers, published).first().asDict(),
    )
    return published


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace placeholder customer ages with null so they do not distort statistics."""
    return nullify_placeholder(
        read_customers(spark, data_dir).distinct(), "age", UNKNOWN_AGE
    )


def sentinel_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with the placeholder age before and after cleaning. The count after should be zero."""
    return features.count_placeholder_ages(
        read_customers(spark, data_dir),
        _read_customers_with_demographics(spark, data_dir),
    )


def income_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's income and income bucket without writing output."""
    return _read_customers_with_demographics(spark, data_dir).select(
        "customer_id", "income", "income_bucket"
    )


def age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's cleaned age and age group without writing output."""
    return _read_customers_with_demographics(spark, data_dir).select(
        "customer_id", "age", "age_group"
    )


def demographic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per income bucket and per age group, including unknown values."""
    return features.count_customers_by_demographic(
        _read_customers_with_demographics(spark, data_dir)
    )


def income_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per income bucket, sorted by label with the unknown bucket last."""
    return compute_label_distribution(
        _read_customers_with_demographics(spark, data_dir),
        "income_bucket",
        "customer_count",
    )


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per age group, sorted by label with the unknown group last."""
    return compute_label_distribution(
        _read_customers_with_demographics(spark, data_dir),
        "age_group",
        "customer_count",
    )


def clustered_layout(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write events and customers clustered for data skipping, then run seven typical lookups against the files."""
    store = open_store(spark, target)
    tables = read_campaign(spark, data_dir, EVENTS, CUSTOMERS)
    staged = map_concurrently(
        spark,
        lambda spec: stage_clustered(store, spec, tables[spec.name].distinct()),
        (EVENTS, CUSTOMERS),
    )
    store.commit(*staged)
    clustered = {name: store.read(name) for name in tables}
    customer_id, offer_id = (
        clustered[EVENTS.name].agg(F.min("customer_id"), F.min("offer_id")).first()
    )
    lookups = {
        "customer": (EVENTS, F.col("customer_id") == customer_id),
        "offer": (EVENTS, F.col("offer_id") == offer_id),
        "event_type": (EVENTS, is_event_type(COMPLETED)),
        "time": (EVENTS, F.col("time_hours").between(0, 48)),
        "offer_and_type": (
            EVENTS,
            (F.col("offer_id") == offer_id) & is_event_type(VIEWED),
        ),
        "income": (CUSTOMERS, F.col("income").between(60_000, 79_999)),
        "age": (CUSTOMERS, F.col("age").between(25, 34)),
    }
    return union_all(
        clustered[spec.name]
        .filter(condition)
        .select(F.lit(name), spec.id)
        .toDF("lookup_name", "record_id")
        for name, (spec, condition) in lookups.items()
    )

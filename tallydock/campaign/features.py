"""Derived columns for reporting. Each transform overwrites its output columns, so it is idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.campaign.tables import UNKNOWN_AGE
from tallydock.functions.hours import as_interval, day_number, hour_of_day
from tallydock.functions.numbers import Bands
from tallydock.operators.cleaning import nullify_placeholder
from tallydock.operators.joins import union_all
from tallydock.operators.profiling import compute_label_distribution

# Reporting buckets for annual income and age.
INCOME_BUCKETS = Bands(
    (30_000, 60_000, 80_000),
    ("Low Income", "Lower-Mid Income", "Upper-Mid Income", "High Income"),
)
AGE_GROUPS = Bands(
    (25, 35, 45, 55, 65), ("Under 25", "25–34", "35–44", "45–54", "55–64", "65+")
)

DEMOGRAPHIC_COLUMNS = ("income_bucket", "age_group")


def with_day_and_hour(events: DataFrame, data_type: str = "smallint") -> DataFrame:
    """Add the campaign ``day`` and ``hour_of_day``. A day that overflows ``data_type`` becomes null."""
    return events.withColumns(
        {
            "day": day_number("time_hours").try_cast(data_type),
            "hour_of_day": hour_of_day("time_hours").cast(data_type),
        }
    )


def with_time_features(events: DataFrame) -> DataFrame:
    """Add ``day``, ``hour_of_day`` and ``time_interval`` (the elapsed time since the campaign started)."""
    return with_day_and_hour(events).withColumn(
        "time_interval", as_interval("time_hours")
    )


def profile_time_features(events: DataFrame) -> DataFrame:
    """Return a single-row profile for checking that the time features are populated and within the campaign range."""
    return events.agg(
        F.min("day").alias("min_day"),
        F.max("day").alias("max_day"),
        F.min("hour_of_day").alias("min_hour"),
        F.max("hour_of_day").alias("max_hour"),
        F.count_if(F.isnull("time_interval")).alias("null_intervals"),
    )


def with_demographics(customers: DataFrame) -> DataFrame:
    """Replace the placeholder age with null, then add ``income_bucket`` and ``age_group``. Nulls propagate."""
    cleaned = nullify_placeholder(customers, "age", UNKNOWN_AGE)
    return cleaned.withColumns(
        {
            "income_bucket": INCOME_BUCKETS.label("income"),
            "age_group": AGE_GROUPS.label("age"),
        }
    )


def count_placeholder_ages(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return a single row counting customers with the placeholder age before and after cleaning."""
    stages = {"before": before, "after": after}
    flagged = union_all(
        df.filter(F.col("age") == UNKNOWN_AGE).select(
            "customer_id", F.lit(stage).alias("stage")
        )
        for stage, df in stages.items()
    )
    return flagged.distinct().agg(
        *(
            F.count_if(F.col("stage") == s).alias(f"age_{UNKNOWN_AGE}_{s}")
            for s in stages
        )
    )


def count_customers_by_demographic(customers: DataFrame) -> DataFrame:
    """Count labelled customers per income bucket and per age group, with unknown values in a separate, final group."""
    return union_all(
        compute_label_distribution(customers, dimension, "customer_count").select(
            F.lit(dimension).alias("dimension_name"),
            F.col(dimension).alias("bucket_label"),
            "list_position",
            "customer_count",
        )
        for dimension in DEMOGRAPHIC_COLUMNS
    )

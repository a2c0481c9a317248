"""Schemas and readers for the three loyalty campaign tables. The raw migrated data may contain duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from tallydock.schema import Field, ForeignKey, TableSpec
from tallydock.sources.tables import read_declared_tables

# Event types and offer types. An offer is either rewarded on completion or purely informational.
RECEIVED = "offer received"
VIEWED = "offer viewed"
COMPLETED = "offer completed"
TRANSACTION = "transaction"
REWARDED_OFFERS = ("bogo", "discount")
INFORMATIONAL = "informational"

# The campaign lasts from hour 0 through hour 719.
CAMPAIGN_HOURS = 720

# Placeholder value that the source system uses for a missing age.
UNKNOWN_AGE = 118

FUNNEL = {"received": RECEIVED, "viewed": VIEWED, "completed": COMPLETED}
EVENT_KINDS = {**FUNNEL, "transactions": TRANSACTION}

CUSTOMERS = TableSpec(
    "customers",
    (
        Field("customer_id", LongType()),
        Field("age", IntegerType(), required=False),
        Field("income", IntegerType(), required=False),
    ),
    key=("customer_id",),
)

OFFERS = TableSpec(
    "offers",
    (
        Field("offer_id", LongType()),
        Field("offer_type", StringType(), required=False),
        Field("difficulty", IntegerType(), required=False),
        Field("reward", IntegerType(), required=False),
        Field("duration", IntegerType(), required=False),
    ),
    key=("offer_id",),
)

EVENTS = TableSpec(
    "events",
    (
        Field("event_id", LongType()),
        Field("customer_id", LongType(), required=False),
        Field("offer_id", LongType(), required=False),
        Field("event_type", StringType(), required=False),
        Field("time_hours", IntegerType(), required=False),
    ),
    key=("event_id",),
    foreign_keys=(
        ForeignKey("customer", ("customer_id",), CUSTOMERS.name),
        ForeignKey("offer", ("offer_id",), OFFERS.name),
    ),
)

TABLES = (CUSTOMERS, OFFERS, EVENTS)

# Names of the raw tables delivered by the migration.
MIGRATED_NAMES = {
    CUSTOMERS.name: "loyalty_customers",
    OFFERS.name: "offers",
    EVENTS.name: "campaign_events",
}


def read_campaign(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> dict[str, DataFrame]:
    """Read the given campaign tables (all three by default) into a dict keyed by table name.

    ``data_dir`` is either a directory of raw Parquet files or the output directory of ``migration.migrate``.
    """
    return read_declared_tables(
        spark, data_dir, {MIGRATED_NAMES[spec.name]: spec for spec in specs or TABLES}
    )


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_campaign(spark, data_dir, CUSTOMERS)[CUSTOMERS.name]


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_campaign(spark, data_dir, EVENTS)[EVENTS.name]


def is_event_type(*event_types: str) -> Column:
    """Check whether ``event_type`` is one of the given types. Matching is case- and whitespace-sensitive."""
    return F.col("event_type").isin(*event_types)


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Select distinct ``event_id`` and ``columns``. Rows sharing an id are duplicates, so other columns need no shuffle."""
    return events.select("event_id", *columns).distinct()

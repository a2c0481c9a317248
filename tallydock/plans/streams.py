"""Jobs that backfill a streaming job from the tables in a data directory and return its output tables.

The input is replayed in several batches, and the stream is stopped and resumed between them. To run the same jobs
on a live directory, call ``tallydock.streaming`` directly or use the ``stream`` command.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.campaign.tables import EVENTS, OFFERS, read_campaign, read_events
from tallydock.freight.tables import TABLES, read_archive, read_export
from tallydock.operators.admission import REASON
from tallydock.operators.joins import union_all
from tallydock.schema import LINE_NO
from tallydock.sources.store import open_store
from tallydock.streaming import campaign, freight
from tallydock.streaming.source import replay_files, replay_table


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest each CSV export exactly once as it arrives, and return control totals per file."""
    store = open_store(spark, target)
    replay_files(
        read_archive(spark, data_dir),
        lambda folder: freight.ingest_csv(folder, store),
        store,
    )
    return freight.get_file_control_totals(store)


def stream_entity_split(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the seven entity tables from streaming order lines, and return the source line chosen per record."""
    store = open_store(spark, target)
    replay_table(
        read_export(spark, data_dir),
        lambda lines: freight.split_entities(lines, store),
        store,
    )
    return union_all(
        freight.ENTITY_TABLES[spec.name]
        .read(store)
        .select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.id).alias("record_id"),
            LINE_NO,
        )
        for spec in TABLES
    )


def stream_shipment_status(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track the latest state of each shipment from a stream of order lines and their corrections."""
    store = open_store(spark, target)
    replay_table(
        read_export(spark, data_dir),
        lambda lines: freight.track_shipments(lines, store),
        store,
    )
    return freight.SHIPMENT_STATUS.read(store).drop("first_line_no")


def stream_event_intake(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate streaming events against the key constraints, and return each event once with its outcome."""
    store = open_store(spark, target)
    tables = read_campaign(spark, data_dir)
    events = tables.pop(EVENTS.name)
    replay_table(
        events,
        lambda stream: campaign.ingest_events(stream, tables, store),
        store,
        *tables.values(),
    )
    accepted_df = campaign.ACCEPTED_EVENTS.read(store).withColumn(
        "outcome", F.lit("accepted")
    )
    return accepted_df.unionByName(
        campaign.ORPHAN_EVENTS.read(store).withColumnRenamed(REASON, "outcome")
    )


def stream_offer_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain each offer's funnel counts and completion rate from streaming events."""
    store = open_store(spark, target)
    offers, events = read_campaign(spark, data_dir, OFFERS, EVENTS).values()
    replay_table(
        events,
        lambda stream: campaign.summarize_offers(stream, offers, store),
        store,
        offers,
    )
    return store.read(campaign.OFFER_SUMMARY)


def stream_offer_influence(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Detect purchases influenced by informational offers. View and purchase events may arrive out of order."""
    store = open_store(spark, target)
    offers, events = read_campaign(spark, data_dir, OFFERS, EVENTS).values()
    replay_table(
        events,
        lambda stream: campaign.detect_influence(stream, offers, store),
        store,
        offers,
    )
    return campaign.INFLUENCED.read(store)


def stream_activity_windows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count streaming events by type over sliding 24-hour event-time windows."""
    store = open_store(spark, target)
    replay_table(
        read_events(spark, data_dir),
        lambda events: campaign.count_activity(events, store),
        store,
    )
    return campaign.ACTIVITY_WINDOWS.read(store)

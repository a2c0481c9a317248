"""Streaming jobs on order exports. Rows may arrive in any order, and none is dropped for being late.

They keep no state in Spark: the written tables are the state, merged by line number.
"""

from __future__ import annotations

import time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallydock.freight.delivery import is_late
from tallydock.freight.export import STANDARD_RULES, extract_records
from tallydock.freight.tables import EXPORT_LAYOUT, TABLES
from tallydock.functions.numbers import money_sum
from tallydock.functions.text import strip
from tallydock.operators.cleaning import TextCleaningRules
from tallydock.operators.ordering import first_per_key
from tallydock.runtime import map_concurrently, persisted
from tallydock.schema import LINE_NO, TableSpec
from tallydock.sources.csv import FILE_NAME, CsvLayout, parse_lines, skipped_files
from tallydock.sources.store import TableStore, TableVersion
from tallydock.streaming import sink
from tallydock.streaming.sink import UpsertTable, AppendTable
from tallydock.streaming.source import read_line_stream

_POLL_INTERVAL_SECONDS = 600
_LATEST_COLUMNS = (
    "delivery_status",
    "carrier_id",
    "expected_delivery_date",
    "actual_delivery_date",
)


def _combine_statuses(statuses: DataFrame) -> DataFrame:
    return statuses.groupBy("shipment_id").agg(
        F.min("first_line_no").alias("first_line_no"),
        F.max("last_line_no").alias("last_line_no"),
        F.min_by("first_status", "first_line_no").alias("first_status"),
        *(
            F.max_by(name, "last_line_no").alias(name)
            for name in (*_LATEST_COLUMNS, "is_late")
        ),
    )


def _extreme_changed_sql(extreme: str, column: str) -> str:
    """SQL that says whether an arriving row moves the ``least`` or ``greatest`` value of a column."""
    return f"{extreme}({column}, new_{column}) IS DISTINCT FROM {column}"


LANDED_ROWS = AppendTable("landed_rows")
REJECTED_LINES = AppendTable("landed_rejects")
SHIPMENT_STATUS = UpsertTable(
    "shipment_status",
    "shipment_id",
    combine=_combine_statuses,
    changed_if=f"{_extreme_changed_sql('least', 'first_line_no')} OR {_extreme_changed_sql('greatest', 'last_line_no')}",
)
ENTITY_TABLES = {
    spec.name: UpsertTable(
        f"live_{spec.name}",
        spec.id,
        combine=partial(first_per_key, key=[spec.id], order=LINE_NO),
        changed_if=_extreme_changed_sql("least", LINE_NO),
    )
    for spec in TABLES
}


def ingest_csv(
    folder: str,
    store: TableStore,
    layout: CsvLayout = EXPORT_LAYOUT,
    interval: str | None = None,
) -> StreamingQuery:
    """Parse each CSV file that lands in ``folder`` by its own header, appending its rows and rejects exactly once.

    A file with a hidden name may be an upload in progress, so it does not stop the stream. Such files are reported as
    ``skipped_files`` at the start, and again with a batch at most every ten minutes.
    """
    next_look = time.monotonic()

    def report_skipped() -> None:
        nonlocal next_look
        if time.monotonic() >= next_look:
            next_look = time.monotonic() + _POLL_INTERVAL_SECONDS
            if skipped := skipped_files(store.spark, folder):
                store.report("skipped_files", {"files": skipped})

    def step(batch: DataFrame) -> list[TableVersion]:
        report_skipped()
        with parse_lines(batch, folder, layout) as parsed, persisted(parsed.lines):
            return [
                LANDED_ROWS.stage(store, parsed.rows),
                REJECTED_LINES.stage(store, parsed.rejects),
            ]

    report_skipped()
    return sink.start(
        "csv_ingest", read_line_stream(store.spark, folder), store, step, interval
    )


def get_file_control_totals(store: TableStore) -> DataFrame:
    """Control totals for each file that ``ingest_csv`` has landed a row or rejected a line of."""
    lines = LANDED_ROWS.read(store).unionByName(
        REJECTED_LINES.read(store), allowMissingColumns=True
    )
    return lines.groupBy(FILE_NAME).agg(
        F.count_if(F.isnull("reason")).alias("parsed_rows"),
        F.count("reason").alias("rejected_lines"),
        F.count_distinct("order_id").alias("order_count"),
        money_sum("line_total").alias("amount_total"),
        F.max("order_date").alias("last_order_date"),
    )


def split_entities(
    export: DataFrame,
    store: TableStore,
    rules: TextCleaningRules = STANDARD_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the seven split tables current. The lowest line of each non-null id wins, whenever it arrives."""

    def step(batch: DataFrame) -> list[TableVersion]:
        def upsert(spec: TableSpec) -> TableVersion:
            return ENTITY_TABLES[spec.name].stage(
                store, extract_records(batch.filter(F.isnotnull(spec.id)), spec, rules)
            )

        with persisted(batch):
            return map_concurrently(store.spark, upsert, TABLES)

    return sink.start("entity_split", export, store, step, interval)


def track_shipments(
    export: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Keep each shipment's first status and its latest state. An older line never overwrites a newer one."""
    statuses = (
        export.filter(F.isnotnull("shipment_id"))
        .withColumn("delivery_status", strip("delivery_status"))
        .select(
            "shipment_id",
            F.col(LINE_NO).alias("first_line_no"),
            F.col(LINE_NO).alias("last_line_no"),
            F.col("delivery_status").alias("first_status"),
            *_LATEST_COLUMNS,
            is_late().alias("is_late"),
        )
    )
    return sink.start(
        "shipment_status",
        statuses,
        store,
        lambda batch: [SHIPMENT_STATUS.stage(store, batch)],
        interval,
    )

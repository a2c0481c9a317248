"""Jobs that parse, load and rebuild CSV exports.

A data directory archives past exports line by line in the ``export_lines`` table. These jobs restore it to a directory
of CSV files and then run the regular CSV reader. To load existing files, see ``freight.ingest.load_csv``.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from tallydock.freight import export, ingest, load, warehouse
from tallydock.freight.export import STANDARD_RULES
from tallydock.freight.tables import EXPORT_LAYOUT, read_archive, read_stored
from tallydock.operators.cleaning import TextCleaningRules
from tallydock.runtime import materialize, new_scratch_path
from tallydock.schema import LINE_NO, PARTITION
from tallydock.sources import csv
from tallydock.sources.store import open_store


def _parse_files(spark: SparkSession, data_dir: str) -> csv.ParsedLines:
    return csv.read_csv(
        spark, csv.restore_files(read_archive(spark, data_dir)), EXPORT_LAYOUT
    )


def csv_scan(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse CSV files with differing schemas into typed rows, writing malformed lines to ``rejected_lines``."""
    parsed = _parse_files(spark, data_dir)
    open_store(spark, target).publish(load.REJECTED_LINES, parsed.rejects)
    return parsed.rows.drop(LINE_NO)


def csv_rejects(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write malformed CSV lines and their rejection reasons to ``rejected_lines`` for the sender to fix."""
    rejects = open_store(spark, target).publish(
        load.REJECTED_LINES, _parse_files(spark, data_dir).rejects
    )
    return rejects.drop("file_line")


def column_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per file and country. A missing country column gets the default; an empty field stays null."""
    df = _parse_files(spark, data_dir).rows
    return (
        df.groupBy(csv.FILE_NAME, *EXPORT_LAYOUT.defaults)
        .count()
        .withColumnRenamed("count", "row_count")
    )


def csv_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: TextCleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Run the full freight pipeline from CSV to the partitioned warehouse and return control totals per partition."""
    store = open_store(spark, target)
    ingest.load_csv(csv.restore_files(read_archive(spark, data_dir)), store, rules)
    totals = warehouse.compute_partition_totals(store)
    return totals.selectExpr(
        "table_name", PARTITION, "row_count AS loaded_rows", "amount_total"
    )


def warehouse_load_strict(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load each CSV file atomically and report whether it was accepted and what was written."""
    store = open_store(spark, target)
    load.load_files_strictly(_parse_files(spark, data_dir), store)
    return load.batch_outcomes(store)


def flat_export_rebuild(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Denormalize the seven tables into a flat export and write it as CSV to a new directory under ``target``."""
    flat_export = materialize(export.flatten(read_stored(spark, data_dir)), "flat")
    csv.write_csv(
        flat_export,
        (
            f"{target}/export-{time.time_ns()}"
            if target
            else new_scratch_path(spark, "flat-export")
        ),
    )
    return flat_export

"""Archive a past year's orders, order items and shipments from the live warehouse."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.freight import warehouse
from tallydock.freight.tables import ORDER_ITEMS, ORDERS, SHIPMENTS
from tallydock.operators.joins import with_match_flag, lookup_join, union_all
from tallydock.runtime import map_concurrently, materialize, run_concurrently
from tallydock.schema import TableSpec
from tallydock.sources.store import TableStore, TableVersion

# Child tables come first because catalog views must drop child rows before their parents.
ARCHIVED_TABLES = (ORDER_ITEMS, SHIPMENTS, ORDERS)


def get_archive_spec(spec: TableSpec) -> TableSpec:
    """Return the spec of a table's archive, which uses the same store and layout."""
    return replace(spec, name=f"archive_{spec.name}")


def archive_year(store: TableStore, year: int) -> None:
    """Move the orders and items dated in ``year``, and their shipments, to the archive tables.

    A shipment is archived with its order, unless another order with that id stays live. An orphan shipment is archived
    if it shipped in ``year``. Only files containing rows to archive are rewritten. The live and archive outputs are
    verified and then committed atomically, so an interrupted job moves nothing. The operation is idempotent.
    """

    def is_in_year(column: str) -> Column:
        return F.col(column).between(date(year, 1, 1), date(year, 12, 31))

    order_flags = (
        store.read(ORDERS.name)
        .groupBy(ORDERS.id)
        .agg(F.bool_and(is_in_year("order_date")).alias("order_moves"))
    )
    shipments = lookup_join(store.read(SHIPMENTS.name), order_flags, [ORDERS.id])
    shipments_to_archive = shipments.filter(
        F.coalesce("order_moves", is_in_year("ship_date"))
    )
    shipments_to_archive = materialize(
        shipments_to_archive.select(*SHIPMENTS.key), "leaving"
    )

    def stage_archive(spec: TableSpec) -> list[TableVersion]:
        def with_archive_flag(df: DataFrame) -> DataFrame:
            if spec is SHIPMENTS:
                return with_match_flag(df, shipments_to_archive, spec.key, "moves")
            return df.withColumn("moves", is_in_year("order_date"))

        unaffected, affected = store.split(
            store.version(spec.name), lambda df: with_archive_flag(df).filter("moves")
        )
        if not affected.paths:
            return []
        flagged = with_archive_flag(store.scan(affected))
        partitions = warehouse.get_year_partitions(store, spec)
        counts, archived, live = run_concurrently(
            store.spark,
            lambda: dict(flagged.groupBy("moves").count().collect()),
            lambda: warehouse.stage_rows(
                store, get_archive_spec(spec), flagged.filter("moves"), partitions
            ),
            lambda: warehouse.stage_rows(store, spec, flagged.filter("NOT moves")),
        )
        warehouse.verify_row_counts(
            store,
            [archived, live],
            {archived.name: counts[True], live.name: counts.get(False, 0)},
        )
        return [
            (
                store.version(archived.name).plus(archived)
                if archived.name in store
                else archived
            ),
            unaffected.plus(live),
        ]

    if versions := [
        version
        for staged in map_concurrently(store.spark, stage_archive, ARCHIVED_TABLES)
        for version in staged
    ]:
        store.commit(*versions)


def read_live_and_archived_rows(store: TableStore) -> DataFrame:
    """List every stored order, item and shipment, with ``stored_in`` set to ``live`` or ``archive``."""
    return union_all(
        store.read(name).selectExpr(
            f"'{spec.name}' AS table_name",
            f"{spec.id} AS record_id",
            f"{spec.partition_date or 'order_date'} AS record_date",
            f"'{location}' AS stored_in",
        )
        for spec in ARCHIVED_TABLES
        for location, name in (
            ("live", spec.name),
            ("archive", get_archive_spec(spec).name),
        )
        if name in store
    )

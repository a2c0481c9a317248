"""Exactly-once streaming sink that writes micro-batches to a table store."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallydock.operators.joins import lookup_join, semi_join, anti_join
from tallydock.operators.ranges import covering_filters
from tallydock.runtime import default_settings, persisted
from tallydock.sources.files import Folder
from tallydock.sources.store import TableStore, TableVersion

_SMALL_BYTES = 32 * 1024**2
_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# Duplicates can arrive arbitrarily late, so deduplication state never expires. RocksDB keeps it off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class AppendTable:
    """An append-only sink table. Each file is sorted by ``order``, if set.

    Small files are compacted every ``tidy_every`` writes so they do not accumulate across micro-batches.
    """

    name: str
    order: str | None = None
    tidy_every: int = 16

    def read(self, store: TableStore) -> DataFrame:
        """Read the published version of the table."""
        return store.read(self.name)

    def stage(self, store: TableStore, df: DataFrame) -> TableVersion:
        """Stage an unpublished version of the table with ``df`` appended."""
        return self._add(store, self._published(store, df), df)

    def _published(self, store: TableStore, df: DataFrame) -> TableVersion:
        return (
            store.version(self.name)
            if self.name in store
            else TableVersion(self.name, df.schema)
        )

    def _add(
        self, store: TableStore, table: TableVersion, df: DataFrame
    ) -> TableVersion:
        write_count = table.notes.get("writes", 0) + 1
        if write_count % self.tidy_every == 0:
            small_files = store.smaller_than(table, _SMALL_BYTES)
            table = table.minus(small_files)
            df = df.unionByName(store.scan(small_files)).hint("rebalance")
        return table.plus(store.stage(self.name, self._arranged(df))).noting(
            writes=write_count
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(self.order) if self.order else df


@dataclass(frozen=True, kw_only=True)
class UpsertTable(AppendTable):
    """A sink table that upserts each micro-batch, keeping one row per key.

    ``combine`` merges rows with the same key. ``order`` is a non-null integer key column used to range-partition
    the files. A batch rewrites only the files containing rows it changes.

    If ``order`` is the entire key, ``changed_if`` can be a SQL predicate that tests whether an incoming row changes
    an existing one, with incoming columns named ``new_<name>``. Only the columns it references are then shuffled to
    find the files to rewrite.
    """

    combine: Callable[[DataFrame], DataFrame]
    changed_if: str | None = None

    def stage(self, store: TableStore, df: DataFrame) -> TableVersion:
        """Stage an unpublished version of the table with ``df`` upserted."""
        key = [self.order]
        # Sorting by key improves cache and shuffle compression.
        with persisted(self.combine(df).sortWithinPartitions(*key)) as incoming_df:
            table = self._published(store, incoming_df)
            if not table.paths:
                return self._add(store, table, incoming_df)
            pruning_filter = covering_filters(incoming_df, key)[self.order]
            if self.changed_if:
                return self._merge_by_condition(
                    store, table, incoming_df, pruning_filter
                )
            existing_df = semi_join(
                store.scan(table).filter(pruning_filter), incoming_df, key
            )
            with persisted(
                self.combine(existing_df.unionByName(incoming_df))
                .subtract(existing_df)
                .select(*key)
            ) as changed_keys:
                untouched, touched = store.split(
                    table,
                    lambda target_df: semi_join(
                        target_df.filter(pruning_filter), changed_keys, key
                    ),
                )
                return self._add(
                    store,
                    untouched,
                    store.scan(touched).unionByName(
                        semi_join(incoming_df, changed_keys, key)
                    ),
                )

    def _merge_by_condition(
        self,
        store: TableStore,
        table: TableVersion,
        incoming_df: DataFrame,
        pruning_filter: Column,
    ) -> TableVersion:
        key = [self.order]
        prefixed_df = incoming_df.withColumnsRenamed(
            {name: f"new_{name}" for name in incoming_df.columns if name not in key}
        )

        def find_changed_rows(target_df: DataFrame) -> DataFrame:
            # Force a sort-merge join: sorted keys compress so well that Spark would broadcast millions of them.
            return lookup_join(
                target_df.filter(pruning_filter),
                prefixed_df.hint("merge"),
                key,
                "inner",
            ).filter(self.changed_if)

        untouched, touched = store.split(table, find_changed_rows)
        if untouched.paths:
            incoming_df = anti_join(
                incoming_df.hint("merge"),
                store.scan(untouched).filter(pruning_filter),
                key,
            )
        return self._add(store, untouched, store.scan(touched).unionByName(incoming_df))

    def _arranged(self, df: DataFrame) -> DataFrame:
        # Range partitioning co-locates rows with the same key, so one shuffle covers both the merge and the file layout.
        return self.combine(df.repartitionByRange(self.order)).sortWithinPartitions(
            self.order
        )


def _rebind_to_session(batch_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a micro-batch to ``spark``, since a stateful stream's session disables AQE and its skew handling."""
    view = f"batch_{uuid.uuid4().hex}"
    batch_df.createGlobalTempView(view)
    try:
        return spark.table(f"global_temp.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def start(
    name: str,
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame], Iterable[TableVersion]],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` on each micro-batch and atomically commits the versions it stages.

    Each commit records the batch ID, so batches replayed after a restart are not applied twice. Checkpoints are
    saved inside the store. Without a trigger ``interval`` such as ``"1 minute"``, the query processes all available
    data and stops; restarting it resumes from the checkpoint.
    """
    batch_id_key = f"{name}_batch"
    checkpoints = Folder(store.spark, f"{store.root}/_checkpoints")
    if any(
        batch_id_key in version.notes for version in store.versions
    ) and not checkpoints.exists(name):
        raise RuntimeError(
            f"The checkpoint of {name} is gone, so its batches cannot be told apart; use a new target"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if any(
            version.notes.get(batch_id_key, -1) >= batch_id
            for version in store.versions
        ):
            # This batch is already committed, but it must still be evaluated so stateful operators update their state.
            batch_df.write.format("noop").mode("append").save()
        else:
            store.commit(
                *(
                    version.noting(**{batch_id_key: batch_id})
                    for version in process_batch(
                        _rebind_to_session(batch_df, store.spark)
                    )
                )
            )

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with default_settings(store.spark, _STATE_SETTINGS):
        return writer.start(checkpointLocation=f"{checkpoints.path}/{name}")

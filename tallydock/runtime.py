"""Shared job utilities: scratch paths, materialization, repartitioning, caching and concurrent actions."""

from __future__ import annotations

import math
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Let adaptive query execution (AQE) size the partitions of cached DataFrames, and thus the files written from them.
_CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
_SETTINGS_LOCK = threading.Lock()

ROWS_PER_TASK = 200_000
# Bypass-merge threshold: up to this many partitions, Spark streams shuffle rows to disk without an in-memory sort.
_STREAMED_PARTITIONS = 200


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-process session may leave the setting out; it is then given a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallydock-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared scratch directory as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the files are columnar
    and their size is known, so downstream steps can prune columns and choose join strategies from actual sizes.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, purpose)
    rows.write.parquet(scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)


def repartition_by_hash(rows: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition ``rows`` by ``columns`` (default: all) into the configured number of shuffle partitions.

    Use this before a step that fans out rows, where AQE would otherwise size the tasks from the small input.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(num_partitions, *(columns or rows.columns))


def repartition_by_row_count(rows: DataFrame, size: int, *columns: str) -> DataFrame:
    """Hash-partition ``size`` rows by the grouping keys ``columns``, targeting ``ROWS_PER_TASK`` rows per partition.

    Use this for wide rows in small groups, where map-side aggregation merges few rows and holds a whole decompressed
    input split in memory. A shuffle into more than 200 partitions also buffers a whole split, so it is used only
    when there are more than 200 splits and 200 tasks would each hold even more. In that case the partition count is
    capped at the number of splits or of shuffle partitions, whichever is larger.
    """
    spark = rows.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(size / ROWS_PER_TASK)
    )
    max_partitions = _STREAMED_PARTITIONS
    if (
        target_partitions > max_partitions
        and (num_splits := rows.rdd.getNumPartitions()) > max_partitions
    ):
        max_partitions = max(
            num_splits, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    return rows.repartition(min(target_partitions, max_partitions), *columns)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost cache blocks are recomputed from the lineage."""
    with _SETTINGS_LOCK, default_settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item in a thread pool, so that small tables do not leave the cluster idle.

    The threads inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run ``actions`` with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)

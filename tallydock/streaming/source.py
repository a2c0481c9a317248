"""File-based streaming sources and backfill helpers that replay archived data through them."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallydock.operators.constraints import IntegrityError
from tallydock.operators.profiling import content_digest
from tallydock.runtime import default_settings, run_concurrently
from tallydock.sources import csv
from tallydock.sources.csv import ARRIVAL
from tallydock.sources.files import Folder
from tallydock.sources.store import TableStore

# Approximate maximum size of a micro-batch when processing a backlog.
BATCH_BYTES = 32 * 1024**3

_READ_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}

StreamingJob = Callable[[DataFrame], StreamingQuery]


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream rows from the Parquet files under ``path``, regardless of file age."""
    return (
        spark.readStream.schema(schema)
        .options(**_READ_OPTIONS, maxBytesPerTrigger=batch_bytes)
        .parquet(path)
    )


def read_line_stream(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream lines from the text files under ``path``, with the split metadata that ``csv.parse_lines`` needs."""
    return csv.with_split_metadata(
        spark.readStream.options(**_READ_OPTIONS, maxBytesPerTrigger=batch_bytes).text(
            path
        )
    )


def replay_table(
    df: DataFrame,
    job: StreamingJob,
    store: TableStore,
    *static_dfs: DataFrame,
    num_batches: int = 3,
) -> None:
    """Backfill a streaming job by replaying a table, unchanged, in batches of roughly equal size.

    Rows are assigned to batches independently of their values, so duplicates span batches and late data is common.
    ``static_dfs`` are the other tables that the job reads.
    """
    batched_df = df.withColumn(
        ARRIVAL, _hash_bucket(F.monotonically_increasing_id(), num_batches)
    )

    def write_batches(path: str) -> None:
        # One concurrent writer per batch avoids sorting each task's rows by batch, which would spill to disk.
        with default_settings(
            df.sparkSession,
            {"spark.sql.maxConcurrentOutputFileWriters": str(num_batches + 1)},
        ):
            batched_df.write.partitionBy(ARRIVAL).parquet(path, compression="zstd")

    def write_empty_batch(path: str) -> None:
        df.limit(0).write.parquet(path)

    def start_query(landing_dir: str) -> StreamingQuery:
        return job(read_parquet_stream(store.spark, landing_dir, df.schema))

    _replay_batches(
        store, [df, *static_dfs], write_batches, write_empty_batch, start_query
    )


def replay_files(
    archive_df: DataFrame,
    job: Callable[[str], StreamingQuery],
    store: TableStore,
    num_batches: int = 3,
) -> None:
    """Backfill a job that watches a directory by replaying archived CSV files in batches of whole files."""
    batched_df = csv.split_archive(archive_df).withColumn(
        ARRIVAL, _hash_bucket(F.col(csv.FILE_NAME), num_batches)
    )

    def write_batches(path: str) -> None:
        csv.write_parts(batched_df, path, ARRIVAL)

    def write_empty_batch(path: str) -> None:
        archive_df.select("line_text").limit(0).write.text(path)

    _replay_batches(store, [archive_df], write_batches, write_empty_batch, job)


def _hash_bucket(value: Column, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(num_buckets))


def _replay_batches(
    store: TableStore,
    input_dfs: Sequence[DataFrame],
    write_batches: Callable[[str], None],
    write_empty_batch: Callable[[str], None],
    start_query: Callable[[str], StreamingQuery],
) -> None:
    """Move batches into a landing directory one at a time, restarting the job from its checkpoint for each.

    Batches are persisted in the store, so rerunning a replay resumes where it stopped. Resuming with different
    ``input_dfs`` raises ``IntegrityError``, because their rows would be ignored.
    """
    replay_dir = Folder(store.spark, f"{store.root}/_replay")

    def compute_digests() -> list[str]:
        return [content_digest(df) for df in input_dfs]

    if not replay_dir.exists("pending"):
        staging_dir = uuid.uuid4().hex
        input_digests, _ = run_concurrently(
            store.spark,
            compute_digests,
            lambda: write_batches(f"{replay_dir.path}/{staging_dir}"),
        )
        replay_dir.write_json(f"{staging_dir}/_inputs.json", input_digests)
        if not replay_dir.names(staging_dir):
            # Write one empty batch so that the job still publishes its tables.
            write_empty_batch(f"{replay_dir.path}/{staging_dir}/{ARRIVAL}=0")
        replay_dir.move(staging_dir, "pending")
    elif replay_dir.read_json("pending/_inputs.json") != compute_digests():
        raise IntegrityError(
            f"{store.root} was backfilled from other input; use a new target, or stream from a folder"
        )
    elif replay_dir.exists("landing"):
        start_query(f"{replay_dir.path}/landing").awaitTermination()
    for batch in replay_dir.names("pending"):
        replay_dir.move(f"pending/{batch}", f"landing/{batch}")
        start_query(f"{replay_dir.path}/landing").awaitTermination()

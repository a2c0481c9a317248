"""Execution helpers for the corpus operators: code distribution, materialization and broadcast join selection."""

from __future__ import annotations

import io
import uuid
import zipfile
from importlib.util import find_spec
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.runtime import default_settings, materialize, new_scratch_path
from tallydock.sources.files import Folder

BROADCAST_BYTES = 16 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_PREPARED_SESSIONS: WeakSet[SparkSession] = WeakSet()
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SAVE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def prepare_session(spark: SparkSession) -> None:
    """Configure a session to run this library's Python tasks.

    Lowers the Arrow batch size unless it is already set, because both the JVM and the Python worker retain buffers
    sized for the largest batch. If the library is not installed on the executors, it is shipped as a zip archive.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, 2 << 20)

    @F.arrow_udf("boolean")
    def is_installed(ids: pa.Array) -> pa.Array:
        return pa.array(
            [bool(find_spec("tallydock") and find_spec("tallydock.llm"))] * len(ids)
        )

    if (
        spark not in _PREPARED_SESSIONS
        and not spark.range(0, 1, 1, 1).select(is_installed("id")).collect()[0][0]
    ):
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, new_scratch_path(spark, "code"))
        archive_name = f"tallydock-{uuid.uuid4().hex}.zip"
        folder.write_bytes(archive_name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{archive_name}")
    _PREPARED_SESSIONS.add(spark)


def save(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and let Spark clean up its upstream shuffle files."""
    with default_settings(df.sparkSession, _SAVE_SETTINGS):
        return materialize(df, label)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its estimated size is at most ``BROADCAST_BYTES``.

    The estimate scans ``df``, which should have a flat schema and be cheap to read. Larger DataFrames are returned
    without a hint and fall back to a shuffle join.
    """
    variable_lengths = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    (total_bytes,) = df.agg(
        F.sum(sum(variable_lengths, F.lit(8 * (1 + len(df.columns)))))
    ).first()
    return F.broadcast(df) if (total_bytes or 0) <= BROADCAST_BYTES else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias("text")


def text_checksum(column: Column | str = "text") -> Column:
    """Return a hash of the full text, used to distinguish rows with the same id."""
    return F.xxhash64(sanitize_text(column)).alias("checksum")


def semi_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` and ``checksum`` are in ``doc_keys``, preserving all columns.

    ``doc_keys`` should already be materialized.
    """
    return _join_on_document_key(docs, doc_keys, "left_semi")


def anti_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` with no match in ``doc_keys``, the complement of ``semi_join_documents``."""
    return _join_on_document_key(docs, doc_keys, "left_anti")


def _join_on_document_key(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    doc_keys = broadcast_if_small(doc_keys.select("doc_id", "checksum"))
    checksum_matches = text_checksum(docs["text"]) == doc_keys["checksum"]
    return docs.join(
        doc_keys, docs["doc_id"].eqNullSafe(doc_keys["doc_id"]) & checksum_matches, how
    )

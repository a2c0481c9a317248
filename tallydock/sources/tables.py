"""Readers for the input tables in a data directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallydock.schema import TableSpec
from tallydock.sources.store import TableStore


def read_parquet(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with an explicit schema."""
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def read_declared_tables(
    spark: SparkSession, data_dir: str, specs: Mapping[str, TableSpec]
) -> dict[str, DataFrame]:
    """Read the tables in ``specs`` and return them keyed by table name.

    Uses the version published in ``data_dir`` if there is one, otherwise the Parquet file named by the ``specs`` key.
    """
    store = TableStore(spark, data_dir)

    def read_table(file_name: str, spec: TableSpec) -> DataFrame:
        if spec.name in store:
            return store.read(spec.name).select(*spec.columns)
        return read_parquet(spark, data_dir, file_name, spec.schema)

    return {spec.name: read_table(file_name, spec) for file_name, spec in specs.items()}


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from driver-side records, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(pa.Table.from_pylist(list(records)))

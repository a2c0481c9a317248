"""Helpers shared by the tests."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallydock.freight.tables import EXPORT_SCHEMA
from tallydock.plans.registry import load_expected_sql
from tallydock.sources.store import TableStore, TableVersion


def open_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset of tuples, so that comparisons ignore order but count duplicates."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Iterable], expected: DataFrame | Iterable[Iterable]
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:5]}\n{len(missing)} missing: {missing[:5]}"


def assert_matches_sql(result_df: DataFrame, name: str, data_dir: str | Path) -> None:
    """Assert that the columns and rows match the reference SQL, allowing for rounding error in doubles."""
    query = open_duckdb(data_dir).execute(load_expected_sql(name))
    assert result_df.columns == [column[0] for column in query.description]
    actual = result_df.collect()
    expected = query.fetchall()
    if "double" not in dict(result_df.dtypes).values():
        assert_same_rows(actual, expected)
        return
    expected_approx = [
        tuple(pytest.approx(v, abs=1e-6) if isinstance(v, float) else v for v in row)
        for row in sorted(expected)
    ]
    assert sorted(map(tuple, actual)) == expected_approx


def make_export_row(line_no: int, **overrides: object) -> dict:
    """Build a synthetic export row with valid defaults. Item, order and shipment IDs default to ``line_no``."""
    return {
        "line_no": line_no,
        "order_item_id": line_no,
        "order_id": line_no,
        "order_date": date(2025, 3, 1),
        "order_status": "Completed",
        "customer_id": 1,
        "customer_name": "Test Customer",
        "email": "customer@mail.example",
        "customer_city": "Acre-End",
        "customer_region": "North",
        "customer_country": "Ghana",
        "warehouse_id": 1,
        "warehouse_name": "Main Hub",
        "warehouse_city": "Acre-End",
        "warehouse_region": "North",
        "product_id": 1,
        "product_name": "Tape",
        "category": "Packaging",
        "unit_price": Decimal("2.50"),
        "quantity": 4,
        "line_total": Decimal("10.00"),
        "shipment_id": line_no,
        "carrier_id": 1,
        "carrier_name": "Road Lines",
        "service_level": "Standard",
        "ship_date": date(2025, 3, 2),
        "expected_delivery_date": date(2025, 3, 5),
        "actual_delivery_date": date(2025, 3, 4),
        "delivery_status": "Delivered",
        "shipping_cost": Decimal("7.00"),
        **overrides,
    }


def make_export_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, EXPORT_SCHEMA)


def make_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def dying_at_commit(number: int) -> Iterator[None]:
    """Inject and expect a crash just before the ``number``-th commit, after that commit's files are written."""
    call_counter = count(1)
    original_commit = TableStore.commit

    def commit_or_fail(store: TableStore, *versions: TableVersion) -> None:
        if next(call_counter) == number:
            raise Stopped("Stopped before a commit")
        original_commit(store, *versions)

    with mock.patch.object(TableStore, "commit", commit_or_fail), pytest.raises(
        Exception, match="Stopped before"
    ):
        yield


def reopen_store(store: TableStore) -> TableStore:
    """Reopen the store from its persisted state, as another process would."""
    return TableStore(store.spark, store.root)


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def aggregates_before_shuffle(df: DataFrame) -> bool:
    """Return whether the plan's last input is aggregated map-side, which keeps groups in the scan tasks' memory."""
    return "Aggregate" in get_final_plan(df).rpartition("Exchange")[2]

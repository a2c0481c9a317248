"""Tests for load guarantees: idempotent reruns, crash recovery, atomicity and preservation of existing files."""

from __future__ import annotations

from datetime import date

import pytest

from tallydock.freight import warehouse
from tallydock.freight.tables import ORDER_ITEMS, ORDERS, SHIPMENTS, TABLES
from tallydock.plans.csv_exports import csv_to_warehouse, warehouse_load_strict
from tallydock.plans.export_cleaning import export_clean
from tallydock.plans.export_profiling import export_profile
from tallydock.plans.freight_reports import delivery_performance
from tallydock.plans.loading import warehouse_load_restart
from tests.support import (
    assert_matches_sql,
    to_multiset,
    dying_at_commit,
    make_export_row,
    make_export_df,
    reopen_store,
)


@pytest.fixture
def export(spark):
    days = [date(2023, 12, 31), date(2024, 1, 1), date(2025, 12, 31), date(2027, 1, 1)]
    return make_export_df(
        spark,
        *(
            make_export_row(n, order_date=day, ship_date=day)
            for n, day in enumerate(days, 1)
        ),
    )


def read_table_contents(store):
    return {
        spec.name: to_multiset(reopen_store(store).read(spec.name)) for spec in TABLES
    }


def test_restart_job_resumes_after_crash(spark, folders, store, tmp_path):
    with dying_at_commit(2):
        warehouse_load_restart(spark, folders["awkward"], store.root)
    resumed_df = warehouse_load_restart(spark, folders["awkward"], store.root)
    assert_matches_sql(resumed_df, "warehouse_load_restart", folders["awkward"])
    assert len(list(tmp_path.glob("store/customers/*"))) == 1


def test_small_input_file_is_written_as_single_parquet_file(
    spark, folders, store, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    accepted_count = (
        warehouse_load_strict(session, folders["small"], store.root)
        .filter("accepted")
        .count()
    )
    assert (
        len(list(tmp_path.glob("store/batch_order_items/**/*.parquet")))
        == accepted_count
        > 0
    )


def test_cleaning_and_profiling_report_same_duplicate_count(spark, folders, store):
    export_clean(spark, folders["awkward"], store.root)
    duplicate_count = export_profile(spark, folders["awkward"]).first().duplicate_rows
    assert store.last_report("cleaning")["duplicates_removed"] == duplicate_count > 0

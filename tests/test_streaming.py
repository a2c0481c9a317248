from __future__ import annotations

from dataclasses import replace
from functools import partial
from unittest import mock

import pytest

from tallydock.campaign.tables import EVENTS, read_events
from tallydock.operators.constraints import IntegrityError
from tallydock.operators.ordering import first_per_key
from tallydock.plans.registry import discover_jobs
from tallydock.sources.store import TableStore
from tallydock.streaming import campaign, freight
from tallydock.streaming.sink import UpsertTable, AppendTable
from tallydock.streaming.source import read_parquet_stream
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    dying_at_commit,
    get_final_plan,
    make_df,
    reopen_store,
)

MIN_LINE_TABLE = UpsertTable(
    "lowest", "key", combine=partial(first_per_key, key=["key"], order="line")
)


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name.startswith("stream_")]
)
def test_stream_is_exactly_once_when_crashing_before_or_after_commit(
    spark, folders, store, name
):
    run_job = partial(discover_jobs()[name], spark, folders["awkward"], store.root)
    original_commit = TableStore.commit

    def commit_then_fail(target, *versions):
        original_commit(target, *versions)
        raise Stopped("Stopped after a commit")

    with mock.patch.object(TableStore, "commit", commit_then_fail), pytest.raises(
        Exception, match="Stopped after"
    ):
        run_job()
    with dying_at_commit(1):
        run_job()
    assert_matches_sql(run_job(), name, folders["awkward"])


def test_running_stream_ingests_each_file_once(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "_late.csv").write_text("order_id\n9\n")
    query = freight.ingest_csv(str(landing_dir), store, interval="100 milliseconds")
    files = {
        "a.csv": "order_id,line_total\n1,2.50\nx,1\n",
        "b.csv": "line_total,order_id\n4,7\n4,7\n",
    }
    try:
        for name, text in files.items():
            (tmp_path / name).write_text(text)
            (tmp_path / name).rename(landing_dir / name)
            query.processAllAvailable()
    finally:
        query.stop()
    totals_df = freight.get_file_control_totals(reopen_store(store))
    assert_same_rows(
        totals_df, [("a.csv", 1, 1, 1, 2.5, None), ("b.csv", 2, 0, 1, 8, None)]
    )
    assert store.last_report("skipped_files") == {"files": ["_late.csv"]}


def test_activity_counts_match_sql_across_multiple_micro_batches(
    spark, folders, store, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    read_events(spark, folders["awkward"]).repartition(10).write.parquet(landing_dir)
    campaign.count_activity(
        read_parquet_stream(spark, landing_dir, EVENTS.schema, batch_bytes=1), store
    ).awaitTermination()
    assert store.version(campaign.ACTIVITY_WINDOWS.name).notes["writes"] == 10
    assert_matches_sql(
        campaign.ACTIVITY_WINDOWS.read(store),
        "stream_activity_windows",
        folders["awkward"],
    )


def test_stream_rejects_existing_tables_without_checkpoint(spark, store, tmp_path):
    store.commit(
        store.stage("activity_windows", spark.range(1)).noting(activity_windows_batch=4)
    )
    with pytest.raises(RuntimeError, match="checkpoint"):
        campaign.count_activity(
            read_parquet_stream(spark, str(tmp_path), EVENTS.schema), store
        )


def test_existing_target_rejects_different_input(spark, folders, store):
    discover_jobs()["stream_shipment_status"](spark, folders["empty"], store.root)
    with pytest.raises(IntegrityError, match="other input"):
        discover_jobs()["stream_shipment_status"](spark, folders["small"], store.root)


@pytest.mark.parametrize(
    ("name", "table", "key"),
    [
        ("stream_shipment_status", "shipment_status", ["shipment_id"]),
        ("stream_entity_split", "live_warehouses", ["warehouse_id"]),
        ("stream_activity_windows", "activity_windows", ["window_start", "event_type"]),
    ],
)
def test_readers_see_one_row_per_key_after_every_batch(
    spark, folders, store, name, table, key
):
    original_commit = TableStore.commit
    max_rows_per_key = []

    def commit_and_record_max_count(target, *versions):
        original_commit(target, *versions)
        max_rows_per_key.append(
            reopen_store(target)
            .read(table)
            .groupBy(*key)
            .count()
            .agg({"count": "max"})
            .first()[0]
        )

    with mock.patch.object(TableStore, "commit", commit_and_record_max_count):
        discover_jobs()[name](spark, folders["small"], store.root)
    assert max_rows_per_key == [1, 1, 1]


@pytest.mark.parametrize("is_keyed", [False, True])
def test_sink_compaction_limits_path_count_and_preserves_rows(spark, store, is_keyed):
    table = (
        replace(MIN_LINE_TABLE, tidy_every=3)
        if is_keyed
        else AppendTable("all", tidy_every=3)
    )
    for batch_no in range(1, 8):
        store.commit(
            table.stage(
                store,
                make_df(
                    spark, [(0, -batch_no), (batch_no, batch_no)], "key int, line int"
                ),
            )
        )
        assert (
            len({path.split("/")[0] for path in store.version(table.name).paths}) <= 3
        )
    zero_key_rows = [(0, -7)] if is_keyed else [(0, -n) for n in range(1, 8)]
    assert_same_rows(
        reopen_store(store).read(table.name),
        [*zero_key_rows, *((n, n) for n in range(1, 8))],
    )


def test_upsert_rewrites_only_files_with_changed_rows(shuffling, tmp_path):
    store = TableStore(shuffling, str(tmp_path))
    store.commit(
        MIN_LINE_TABLE.stage(
            store, shuffling.range(800).selectExpr("id AS key", "5 AS line")
        )
    )
    files_before = set(MIN_LINE_TABLE.read(store).inputFiles())
    store.commit(
        MIN_LINE_TABLE.stage(
            store,
            shuffling.range(800).selectExpr("id AS key", "if(id = 400, 4, 6) AS line"),
        )
    )
    assert (
        len(files_before) == 8
        and len(files_before - set(MIN_LINE_TABLE.read(store).inputFiles())) == 1
    )
    assert_same_rows(
        MIN_LINE_TABLE.read(store),
        [(key, 4 if key == 400 else 5) for key in range(800)],
    )


def make_order_lines_df(spark, num_rows: int, line_no_expr: str, status: str):
    return spark.range(num_rows).selectExpr(
        "id AS order_id", f"'{status}' AS order_status", f"{line_no_expr} AS line_no"
    )


def test_entity_upsert_shuffles_once(shuffling, tmp_path):
    store = TableStore(shuffling, str(tmp_path))
    table = freight.ENTITY_TABLES["orders"]
    plans = []
    store.commit(
        table.stage(store, make_order_lines_df(shuffling, 800, "5", "Processing"))
    )
    original_stage = store.stage

    def capture_plan_and_stage(name, df):
        plans.append(get_final_plan(df).split("InMemoryRelation")[0])
        return original_stage(name, df)

    with mock.patch.object(store, "stage", capture_plan_and_stage):
        store.commit(
            table.stage(store, make_order_lines_df(shuffling, 900, "4", "Completed"))
        )
    assert [plan.count("Exchange") for plan in plans] == [1]
    assert_same_rows(table.read(store), [(key, "Completed", 4) for key in range(900)])


def test_entity_upsert_selects_files_to_rewrite_by_line_number_only(
    shuffling, tmp_path
):
    store = TableStore(shuffling, str(tmp_path))
    table = freight.ENTITY_TABLES["orders"]
    store.commit(
        table.stage(store, make_order_lines_df(shuffling, 800, "5", "Processing"))
    )
    files_before = set(table.read(store).inputFiles())
    store.commit(
        table.stage(
            store,
            make_order_lines_df(shuffling, 801, "if(id = 400, 4, 6)", "Completed"),
        )
    )
    assert (
        len(files_before) == 8
        and len(files_before - set(table.read(store).inputFiles())) == 1
    )
    unchanged_rows = [(key, "Processing", 5) for key in range(800) if key != 400]
    assert_same_rows(
        table.read(store),
        [*unchanged_rows, (400, "Completed", 4), (800, "Completed", 6)],
    )

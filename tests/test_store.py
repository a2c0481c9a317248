from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tallydock import runtime
from tallydock.sources import catalog
from tallydock.sources.store import TableStore
from tests.support import assert_same_rows, make_df, reopen_store

ROWS = [(1, "y2024"), (2, "y2024"), (3, "y2025")]
SCHEMA = "id bigint, partition_name string"


def test_staged_rows_are_not_visible_until_commit(spark, store):
    store.publish("numbers", spark.range(2))
    staged = [
        store.stage("numbers", spark.range(5)),
        store.stage("others", spark.range(1)),
    ]
    assert reopen_store(store).read("numbers").count() == 2
    assert "others" not in reopen_store(store)
    store.commit(*staged)
    assert [
        reopen_store(store).read(name).count() for name in ("numbers", "others")
    ] == [5, 1]


def test_overwriting_table_from_itself_preserves_previous_snapshot(
    spark, store, tmp_path
):
    snapshot_df = store.publish("numbers", spark.range(3))
    files_before = set(tmp_path.rglob("*"))
    assert_same_rows(
        store.publish("numbers", snapshot_df.selectExpr("id * 10 AS id")),
        zip([0, 10, 20]),
    )
    assert_same_rows(snapshot_df, zip([0, 1, 2]))
    assert files_before < set(tmp_path.rglob("*"))


def test_stale_writer_cannot_overwrite_commit(spark, store):
    stale_store = reopen_store(store)
    store.publish("numbers", spark.range(3))
    with pytest.raises(FileExistsError):
        stale_store.publish("numbers", spark.range(1))
    assert reopen_store(store).read("numbers").count() == 3


def test_empty_partitioned_table_preserves_schema(spark, store):
    store.publish("rows", make_df(spark, [], SCHEMA))
    assert reopen_store(store).read("rows").dtypes == [
        ("id", "bigint"),
        ("partition_name", "string"),
    ]


def test_deleting_rows_skips_folders_without_matches(spark, store):
    store.publish("rows", make_df(spark, ROWS, SCHEMA).coalesce(1))
    staged_version = store.stage_append("rows", make_df(spark, [(4, "y2024")], SCHEMA))
    untouched_version, rewrite_df = store.cut_out(
        staged_version, make_df(spark, zip([1, 99]), "id bigint"), F.col("id") != 2
    )
    assert_same_rows(store.scan(untouched_version), [(3, "y2025"), (4, "y2024")])
    assert_same_rows(rewrite_df, [(2, "y2024")])


def test_deleting_row_skips_other_files_in_same_folder(spark, store):
    store.publish("numbers", spark.range(0, 100, 1, 20))
    untouched_version, rewrite_df = store.cut_out(
        store.version("numbers"), spark.range(42, 43), F.lit(True)
    )
    assert_same_rows(rewrite_df, zip([40, 41, 43, 44]))
    store.commit(untouched_version)
    assert reopen_store(store).read("numbers").count() == 95
    assert_same_rows(spark.read.parquet(*store.superseded_paths()), zip(range(40, 45)))


def test_only_unreferenced_folders_are_superseded(spark, store):
    store.publish("rows", make_df(spark, ROWS, SCHEMA))
    store.publish("numbers", spark.range(1))
    dropped = store.version("rows").in_partitions(["y2024"])
    uncommitted = store.stage("numbers", spark.range(2))
    store.commit(store.version("rows").minus(dropped))
    expected = [
        f"{store.root}/{version.name}/{version.paths[0]}"
        for version in (dropped, uncommitted)
    ]
    assert store.superseded_paths() == expected


def test_store_is_relocatable_and_supports_spaces_in_path(spark, tmp_path: Path):
    TableStore(spark, str(tmp_path / "old place")).publish(
        "rows", make_df(spark, ROWS, SCHEMA)
    )
    moved_store = TableStore(
        spark, str((tmp_path / "old place").rename(tmp_path / "new place"))
    )
    assert_same_rows(moved_store.read("rows"), ROWS)


def test_publish_does_not_refresh_views_reregistered_by_another_store(
    spark, store, tmp_path
):
    other_store = TableStore(spark, str(tmp_path / "o'ther"))
    for num_rows, table_store in enumerate((store, other_store), 1):
        table_store.publish("numbers", spark.range(num_rows))
        catalog.register_tables(table_store, "contested", ["numbers"])
    other_store.publish("numbers", spark.range(3))
    store.publish("numbers", spark.range(9))
    assert spark.table("contested.numbers").count() == 3


def test_registered_tables_are_pruned_by_partition_name(spark, store):
    dated_df = make_df(spark, ROWS, SCHEMA).selectExpr(
        "*", "make_date(substr(partition_name, 2), 1, 1) AS day"
    )
    store.commit(
        store.stage("rows", dated_df).noting(years=[2024, 2025], partition_date="day")
    )
    catalog.register_tables(store, "pruning", ["rows"])
    assert_same_rows(spark.table("pruning.rows").drop("day"), ROWS)
    assert spark.table("pruning.rows_default").isEmpty()
    files = spark.sql(
        "SELECT * FROM pruning.rows WHERE partition_name = 'y2025'"
    ).inputFiles()
    assert files and all("y2025" in file for file in files)


def test_scratch_path_uses_configured_shared_folder():
    session = mock.Mock(**{"conf.get.return_value": "hdfs://cluster/shared/"})
    assert runtime.new_scratch_path(session, "step").startswith(
        "hdfs://cluster/shared/step-"
    )


def test_scratch_path_does_not_fall_back_to_local_folder_on_cluster():
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "local-cluster[2,1,1024]"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.new_scratch_path(session, "step")


def test_concurrent_actions_inherit_callers_job_group(spark):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "nightly")
    job_groups = runtime.map_concurrently(
        spark, spark.sparkContext.getLocalProperty, ["spark.jobGroup.id"] * 3
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["nightly"] * 3

"""Tests for detecting duplicates among wide rows with low per-task memory use."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from tallydock import runtime
from tallydock.freight import export
from tallydock.operators import cleaning, profiling
from tests.support import (
    assert_same_rows,
    get_final_plan,
    make_df,
    aggregates_before_shuffle,
)

SCHEMA = "line_no long, customer_city string, email string"


@pytest.fixture
def lines(spark):
    # The addresses are synthetic. Lines 4 to 6 have the same hash because hashing skips nulls.
    rows = [
        (3, " acre", "a@mail.example"),
        (1, " acre", "a@mail.example"),
        (2, "Acre", "a@mail.example"),
    ]
    return make_df(spark, [*rows, (4, "", None), (5, None, ""), (6, None, "")], SCHEMA)


def get_shuffle_row_counts(executed_df: DataFrame) -> Iterator[int]:
    """Yield the number of rows written by each shuffle of an executed single-input query."""
    stage = executed_df._jdf.queryExecution().executedPlan().executedPlan()
    while (
        stage := stage.plan().collectLeaves().head()
    ).nodeName() == "ShuffleQueryStage":
        yield stage.shuffle().metrics().apply("shuffleRecordsWritten").value()


def uses_streaming_shuffle_write(executed_df: DataFrame) -> bool:
    """Return whether an executed query shuffled its last input without buffering rows (bypass merge sort)."""
    stage = executed_df._jdf.queryExecution().executedPlan().executedPlan()
    while (
        (child := stage.plan().collectLeaves().last()).nodeName().endswith("QueryStage")
    ):
        stage = child
    return (
        "BypassMergeSort"
        in stage.shuffle().shuffleDependency().shuffleHandle().toString()
    )


def measure_first_pass(
    transform: Callable[[DataFrame], DataFrame], df: DataFrame
) -> tuple[DataFrame, int]:
    """Return the lazy result of ``transform`` and the maximum number of groups shuffled in its eager first pass."""
    with mock.patch.object(
        type(df), "collect", autospec=True, side_effect=type(df).collect
    ) as collect_spy:
        result_df = transform(df)
    return result_df, max(
        count
        for call in collect_spy.call_args_list
        for count in get_shuffle_row_counts(*call.args)
    )


def test_deduplication_avoids_map_side_aggregation(lines):
    deduplicated_df = cleaning.drop_duplicate_rows(lines)
    assert not aggregates_before_shuffle(deduplicated_df)
    assert_same_rows(deduplicated_df, lines.where("line_no IN (1, 2, 4, 5)"))


@pytest.mark.parametrize("size", [1_000, 3_000])
def test_task_size_stays_bounded_as_row_count_and_skew_grow(spark, monkeypatch, size):
    for module in (runtime, cleaning):
        monkeypatch.setattr(module, "ROWS_PER_TASK", 100)
    df = spark.range(2 * size).selectExpr(
        "id AS line_no", f"least(id, {size}) AS value"
    )
    counts_df = cleaning.deduplicate_with_counts(df)
    assert_same_rows(counts_df, [*((n, n, 1) for n in range(size)), (size, size, size)])
    counts_by_task = (
        counts_df.selectExpr("spark_partition_id() AS task", "copies")
        .toPandas()
        .groupby("task")
        .copies
    )
    assert counts_by_task.count().max() < 150
    assert counts_by_task.sum().max() == size


def test_export_cleaning_avoids_map_side_aggregation(lines):
    cleaned_df = export.clean(lines)
    assert not aggregates_before_shuffle(cleaned_df)
    expected = [
        (1, "Acre", "a@mail.example"),
        (2, "Acre", "a@mail.example"),
        (4, "", "Not Given"),
        (5, None, ""),
    ]
    assert_same_rows(cleaned_df, expected)


def test_duplicate_histogram_avoids_map_side_aggregation(lines):
    histogram_df = profiling.duplicate_histogram(lines)
    assert not aggregates_before_shuffle(histogram_df)
    assert_same_rows(histogram_df, [(1, 2, 0), (2, 2, 2)])


def test_column_quality_avoids_map_side_aggregation(lines):
    quality_df = profiling.column_quality(lines)
    assert not aggregates_before_shuffle(quality_df)
    assert_same_rows(quality_df, [("customer_city", 2, 1, 2, 1), ("email", 1, 2, 0, 1)])


def test_cleaning_first_pass_group_count_stays_bounded_when_input_doubles(spark):
    def count_first_pass_groups(size: int) -> float:
        df = spark.range(size, numPartitions=2).selectExpr(
            "id AS line_no", "string(id) AS customer_name"
        )
        cleaned_df, max_groups = measure_first_pass(export.clean, df)
        assert cleaned_df.count() == size
        return max_groups

    assert count_first_pass_groups(1_000_000) < 1.1 * count_first_pass_groups(500_000)


def test_duplicate_histogram_is_exact_when_rows_share_bucket_with_hot_key(
    spark, monkeypatch
):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(cleaning, "_BUCKETS", 8, raising=False)
    value_expr = (
        "CASE WHEN id < 800 THEN id WHEN id < 1000 THEN id - id % 2 END AS value"
    )
    df = spark.range(3_000, numPartitions=2).selectExpr("id AS line_no", value_expr)
    histogram_df, max_groups = measure_first_pass(profiling.duplicate_histogram, df)
    assert_same_rows(histogram_df, [(1, 800, 0), (2, 100, 100), (2_000, 1, 1_999)])
    assert max_groups <= 2 * 8


def test_column_quality_avoids_map_side_aggregation_when_all_buckets_are_large(
    spark, monkeypatch
):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(cleaning, "_BUCKETS", 8, raising=False)
    columns = (
        "id AS line_no",
        "id % 2000 AS item",
        "if(id % 4 = 0, NULL, ' text') AS note",
    )
    quality_df, max_groups = measure_first_pass(
        profiling.column_quality,
        spark.range(2_400, numPartitions=2).selectExpr(*columns),
    )
    assert not aggregates_before_shuffle(quality_df)
    assert_same_rows(quality_df, [("item", 0, 0, 0, 0), ("note", 600, 0, 1_800, 500)])
    assert max_groups == 2 * 8


def test_duplicate_histogram_buffers_rows_in_only_one_operator(lines):
    histogram_df = profiling.duplicate_histogram(lines)
    assert (
        len(
            re.findall(
                r"(Aggregate|Sort)\b.*customer_city", get_final_plan(histogram_df)
            )
        )
        == 1
    )
    assert_same_rows(histogram_df, [(1, 2, 0), (2, 2, 2)])


def test_counts_duplicates_with_repeated_or_null_line_numbers(spark):
    rows = [
        (None, "a"),
        (5, "a"),
        (2, "a"),
        (None, "b"),
        (None, "b"),
        (2, None),
        (2, None),
        (2, ""),
    ]
    counts_df = cleaning.deduplicate_with_counts(
        make_df(spark, rows, "line_no long, value string")
    )
    assert_same_rows(counts_df, [("a", 2, 3), ("b", None, 2), (None, 2, 2), ("", 2, 1)])


def test_column_quality_uses_bypass_merge_sort_with_many_shuffle_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "240")
    columns = (
        "id AS line_no",
        "id % 2000 AS item",
        "if(id % 4 = 0, NULL, ' text') AS note",
    )
    quality_df = profiling.column_quality(
        session.range(2_400, numPartitions=2).selectExpr(*columns)
    )
    assert_same_rows(quality_df, [("item", 0, 0, 0, 0), ("note", 600, 0, 1_800, 500)])
    assert uses_streaming_shuffle_write(quality_df)


@pytest.mark.parametrize(
    ("splits", "partitions", "tasks"),
    [(40, 8, 200), (40, 600, 200), (300, 8, 300), (300, 400, 400), (300, 600, 500)],
)
def test_repartition_adds_partitions_only_when_they_would_exceed_input_split_size(
    shuffling, splits, partitions, tasks
):
    shuffling.conf.set("spark.sql.shuffle.partitions", partitions)
    repartitioned_df = runtime.repartition_by_row_count(
        shuffling.range(1, numPartitions=splits), 500 * runtime.ROWS_PER_TASK, "id"
    )
    assert repartitioned_df.rdd.getNumPartitions() == tasks

"""Order-dependent operators that avoid moving an entire table, or all rows of a key, into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallydock.runtime import materialize

SortOrder = Sequence[Column | str]


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: str, count: str | None = None
) -> DataFrame:
    """Return the full row with the lowest ``order`` for each key, preserving nulls. Null keys form one group.

    ``order`` must be non-null and unique within a key. Partial aggregation keeps one row per key in each task before
    the shuffle, so hot keys cause no skew. ``count`` names an optional column for the row count per key.
    """
    value_aggs = [
        F.expr(f"min_by({name}, {order}) AS {name}")
        for name in rows.columns
        if name not in {*key, order}
    ]
    first_rows = rows.groupBy(*key).agg(
        F.min(order).alias(order), F.count("*").alias("_rows"), *value_aggs
    )
    return first_rows.select(
        *rows.columns, *([F.col("_rows").alias(count)] if count else [])
    )


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def top_n(
    rows: DataFrame, order: SortOrder, n: int, rank_col: str = "list_position"
) -> DataFrame:
    """Return the first ``n`` rows, ranked from 1. The limit is applied before the unpartitioned window."""
    return (
        rows.orderBy(*order)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    )


def _range_partition_and_sort(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition and sort rows, adding the partition ID ``_block`` and a ``_position`` consecutive within it.

    Range boundaries are sampled, so the result is materialized to give all downstream steps the same partitions.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = sorted_df.withColumns(
        {"_block": F.spark_partition_id(), "_position": F.monotonically_increasing_id()}
    )
    return materialize(indexed_df, "sorted")


def with_row_number(rows: DataFrame, output_col: str) -> DataFrame:
    """Add consecutive row numbers from 1, ascending by all columns from left to right with nulls last.

    Rows are numbered within each range partition and offset by the sizes of the preceding partitions. The offset
    table has one row per shuffle partition, so it is safe to use in an unpartitioned window and to broadcast.
    """
    order = [F.col(column).asc_nulls_last() for column in rows.columns]
    # The tie-breaker lets many identical rows span partitions. Sorting first keeps it deterministic on task retries.
    with_tiebreaker = rows.sortWithinPartitions(*order).withColumn(
        "_copy", F.monotonically_increasing_id()
    )
    sorted_df = _range_partition_and_sort(with_tiebreaker, [*order, "_copy"])
    partition_sizes = sorted_df.groupBy("_block").agg(
        F.count("*").alias("size"), F.min("_position").alias("first")
    )
    preceding_count = F.sum("size").over(Window.orderBy("_block")) - F.col("size")
    offsets = partition_sizes.select(
        "_block", (preceding_count - F.col("first") + 1).alias("_offset")
    )
    row_number = F.col("_position") + F.col("_offset")
    return sorted_df.join(F.broadcast(offsets), "_block").select(
        row_number.alias(output_col), *rows.columns
    )


def with_lag_and_lead(
    rows: DataFrame, key: str, order: Sequence[str], value_col: str
) -> DataFrame:
    """Add the ``previous`` and ``next`` value within each non-null ``key``. ``order`` must have no ties.

    Lag and lead run within range partitions, so a hot key is spread across tasks. Rows at partition boundaries
    get their adjacent value from a table with one row per shuffle partition, which is small enough to use in an
    unpartitioned window and to broadcast.
    """
    sorted_df = _range_partition_and_sort(rows, [key, *order])
    row_struct = F.struct("_position", key, value_col)
    boundaries = sorted_df.groupBy("_block").agg(
        F.min(row_struct).alias("_first"), F.max(row_struct).alias("_last")
    )
    boundary_window = Window.orderBy("_block")
    boundaries = boundaries.withColumns(
        {
            "_before": F.lag("_last").over(boundary_window),
            "_after": F.lead("_first").over(boundary_window),
        }
    )

    def fill_boundary_value(name: str, boundary_col: str, adjacent_col: str) -> Column:
        crosses_partition = (F.col("_position") == F.col(boundary_col)["_position"]) & (
            F.col(adjacent_col)[key] == F.col(key)
        )
        return (
            F.when(crosses_partition, F.col(adjacent_col)[value_col])
            .otherwise(F.col(name))
            .alias(name)
        )

    local_window = Window.partitionBy("_block", key).orderBy("_position")
    lag_lead_df = sorted_df.withColumns(
        {
            "previous": F.lag(value_col).over(local_window),
            "next": F.lead(value_col).over(local_window),
        }
    )
    return lag_lead_df.join(F.broadcast(boundaries), "_block").select(
        *rows.columns,
        fill_boundary_value("previous", "_first", "_before"),
        fill_boundary_value("next", "_last", "_after"),
    )

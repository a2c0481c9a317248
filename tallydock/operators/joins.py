"""Skew-tolerant joins.

These joins never force a broadcast: Spark chooses one when the measured size allows it. Otherwise both sides are
shuffled, and adaptive query execution (AQE) splits skewed partitions across tasks. AQE does so only if each side
comes directly from its own shuffle and no downstream step reuses the join's partitioning, which rules out the
common case of joining to an aggregate. Adding a derived column to the join key guarantees both conditions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.numbers import floor_to_multiple

_ROUTE = "_route"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. All inputs must have the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that AQE can split a hot key in ``df``, or on either side of an inner join.

    The columns of ``df`` come first and keep their order.
    """
    cast_keys = [
        F.col(name).try_cast(df.schema[name].dataType.simpleString()) for name in on
    ]
    joined = df.withColumn(_ROUTE, F.hash(*on)).join(
        lookup_df.withColumn(_ROUTE, F.hash(*cast_keys)), [*on, _ROUTE], how
    )
    left_columns = df.columns
    return joined.select(
        *left_columns,
        *(name for name in joined.columns if name not in {*left_columns, _ROUTE}),
    )


def semi_join(df: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose join key exists in ``other_df``. Duplicate keys on either side cause no fan-out."""
    return lookup_join(df, other_df.select(*on).distinct(), on, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose join key does not exist in ``other_df``, including those with a null in the key."""
    return lookup_join(df, other_df.select(*on).distinct(), on, "left_anti")


def with_match_flag(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the join key exists in ``lookup_df``, whose keys must be unique."""
    joined = lookup_join(
        df, lookup_df.select(*on).withColumn(flag_col, F.lit(True)), on
    )
    return joined.withColumn(flag_col, F.isnotnull(flag_col))


def skewed_left_join(
    df: DataFrame, other_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join on a key that may be skewed on both sides. The key must be non-null in ``df``.

    Spark cannot split skewed partitions on the right side of a left join. Padding ``other_df`` with a row of
    nulls for each missing key lets an inner join return the same result.
    """
    missing_keys = anti_join(df.select(*on).distinct(), other_df, on)
    return lookup_join(
        df, other_df.unionByName(missing_keys, allowMissingColumns=True), on, "inner"
    )


def interval_join(
    intervals: DataFrame,
    points: DataFrame,
    on: Sequence[str],
    time_col: str,
    max_duration: int,
    how: str = "inner",
) -> DataFrame:
    """Join intervals to points with the same key and an integer ``time_col`` in the range ``[start, end]``.

    ``max_duration`` must be at least the maximum ``end - start``. It sizes the time bins that are added to the
    join key, so each interval is compared with points from at most two bins and hot keys are spread across bins.
    ``how`` is ``inner``, ``left`` or ``left_anti``; the last two keep unmatched intervals.
    """
    bin_width = max(max_duration, 0) + 1
    interval_bin = floor_to_multiple("start", bin_width)
    point_bin = floor_to_multiple(time_col, bin_width)
    if how == "inner":
        interval_bin = F.explode(
            F.array_distinct(F.array(interval_bin, floor_to_multiple("end", bin_width)))
        )
    else:
        point_bin = F.explode(F.array(point_bin - bin_width, point_bin))
    join_keys = [*on, _ROUTE]
    left = intervals.withColumn(_ROUTE, interval_bin)
    right = points.withColumn(_ROUTE, point_bin).withColumnsRenamed(
        {key: f"point_{key}" for key in join_keys}
    )
    key_conditions = [F.col(key) == F.col(f"point_{key}") for key in join_keys]
    joined = left.join(
        right,
        [*key_conditions, F.col(time_col).between(F.col("start"), F.col("end"))],
        how,
    )
    return joined.drop(_ROUTE, *(f"point_{key}" for key in join_keys))

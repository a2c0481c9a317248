"""Cleaning steps for flat data, and the rules that combine them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from tallydock.functions import text
from tallydock.runtime import ROWS_PER_TASK, repartition_by_row_count
from tallydock.schema import LINE_NO, TableSpec

# Skew detection counts rows per hash bucket, which caps the number of counters per task regardless of input size.
_BUCKETS = 2**16


def data_columns(df: DataFrame) -> list[str]:
    """Return all column names except the source line number."""
    return [name for name in df.columns if name != LINE_NO]


def text_columns(df: DataFrame) -> list[str]:
    return [
        column.name for column in df.schema if isinstance(column.dataType, StringType)
    ]


def _find_skewed_buckets(df: DataFrame, bucket: Column) -> tuple[list[int], int]:
    """Return the buckets more than ``ROWS_PER_TASK`` rows above the mean size, and the row count of the rest."""
    bucket_counts = df.groupBy(bucket.alias("bucket")).count()
    large_buckets, total_rows = bucket_counts.selectExpr(
        f"collect_list(struct(bucket, count)) FILTER (WHERE count > {ROWS_PER_TASK})",
        "zeroifnull(sum(count))",
    ).first()
    skewed_counts = {
        bucket_id: count
        for bucket_id, count in large_buckets
        if count > total_rows // _BUCKETS + ROWS_PER_TASK
    }
    return list(skewed_counts), total_rows - sum(skewed_counts.values())


def _count_duplicates_by_sorting(df: DataFrame) -> DataFrame:
    """Deduplicate and count pre-partitioned rows. Sorting stores each row once; ``groupBy`` builds two hash tables."""
    columns = data_columns(df)
    window = Window.partitionBy(*columns).orderBy(F.col(LINE_NO).asc_nulls_last())
    row_count = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    numbered = df.select(
        *columns,
        LINE_NO,
        row_count.alias("copies"),
        F.row_number().over(window).alias("_copy_no"),
    )
    return numbered.filter("_copy_no = 1").drop("_copy_no")


def deduplicate_with_counts(df: DataFrame, narrow: bool = False) -> DataFrame:
    """Deduplicate on all data columns, returning each row's first ``line_no`` and occurrence count (``copies``).

    Rows are shuffled into bounded-size partitions and compared on all values. A first pass finds skewed hash buckets
    whose duplicates would overload a task, and only those are pre-aggregated before the shuffle. Set ``narrow`` to skip
    that pass and pre-aggregate all rows when there are few enough columns for a task to hold the distinct rows of an
    input split.
    """
    columns = data_columns(df)

    def aggregate_duplicates(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*columns).agg(
            F.min(LINE_NO).alias(LINE_NO), F.count("*").alias("copies")
        )

    if narrow:
        return aggregate_duplicates(df)
    bucket = F.pmod(F.xxhash64(*columns), F.lit(_BUCKETS))
    skewed_buckets, unskewed_count = _find_skewed_buckets(df, bucket)
    unskewed_df = _count_duplicates_by_sorting(
        repartition_by_row_count(
            df.filter(~bucket.isin(skewed_buckets)), unskewed_count, *columns
        )
    )
    return (
        unskewed_df.unionByName(
            aggregate_duplicates(df.filter(bucket.isin(skewed_buckets)))
        )
        if skewed_buckets
        else unskewed_df
    )


def drop_duplicate_rows(df: DataFrame, narrow: bool = False) -> DataFrame:
    """Deduplicate on all data columns, keeping the first occurrence. Nulls compare as equal."""
    return deduplicate_with_counts(df, narrow).select(*df.columns)


def strip_text(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Strip leading and trailing whitespace from the given columns (default: all text columns)."""
    return df.withColumns(
        {
            name: text.strip(name)
            for name in (text_columns(df) if columns is None else columns)
        }
    )


def title_case(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert the given columns to title case."""
    return df.withColumns({name: text.title_case(name) for name in columns})


def fill_missing(df: DataFrame, values: Mapping[str, str]) -> DataFrame:
    """Fill nulls with a per-column value. Empty strings are left unchanged."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in values.items()}
    )


def nullify_placeholder(
    df: DataFrame, column: str, placeholder: int | str
) -> DataFrame:
    """Replace a sentinel value meaning "unknown" with null."""
    return df.withColumn(column, F.nullif(F.col(column), F.lit(placeholder)))


def conform_to_schema(df: DataFrame, spec: TableSpec, *extra_columns: str) -> DataFrame:
    """Select a table's columns by name in schema order and cast them to their declared types.

    Defaults apply only to columns missing from ``df``; explicit nulls are preserved.
    """
    missing_defaults = {
        name: F.lit(value)
        for name, value in spec.defaults.items()
        if name not in df.columns
    }
    cast_exprs = [
        f"CAST({f.name} AS {f.data_type.simpleString()}) AS {f.name}"
        for f in spec.fields
    ]
    return df.withColumns(missing_defaults).selectExpr(*cast_exprs, *extra_columns)


@dataclass(frozen=True)
class TextCleaningRules:
    """Text cleaning rules: strip all text columns, then apply title case and fill nulls in the configured ones."""

    title_cased: tuple[str, ...] = ()
    filled: Mapping[str, str] = field(default_factory=dict)

    def apply(self, df: DataFrame, untouched: Iterable[str] = ()) -> DataFrame:
        """Clean only the text columns present in ``df``, so the rules work on a flat export or its column subsets."""
        columns = [name for name in text_columns(df) if name not in set(untouched)]
        df = strip_text(df, columns)
        df = title_case(df, [name for name in self.title_cased if name in columns])
        return fill_missing(
            df, {name: value for name, value in self.filled.items() if name in columns}
        )

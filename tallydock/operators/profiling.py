"""Data profiling for flat tables. Profiles that depend on row order require a ``line_no`` column."""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallydock.functions import text
from tallydock.functions.numbers import count_sum, percentage
from tallydock.operators.cleaning import (
    deduplicate_with_counts,
    data_columns,
    text_columns,
)
from tallydock.operators.joins import with_match_flag, semi_join, union_all
from tallydock.operators.ordering import top_n, top_n_per_group
from tallydock.runtime import ROWS_PER_TASK, repartition_by_row_count, materialize
from tallydock.schema import LINE_NO

_KEY_COLUMNS = ("key_index", "key_value")
# Minimum average rows per ID at which partial aggregation before the shuffle is worthwhile.
_FREQUENT_ID_THRESHOLD = 8


def _unpivot_metrics(
    names: Sequence[str],
    metrics_sql: Callable[[str], str],
    label_col: str = "column_name",
) -> Column:
    """Unpivot a wide row into one row per name, holding the name and the SQL select list ``metrics_sql(name)``."""
    structs = ", ".join(
        f"struct('{name}' AS {label_col}, {metrics_sql(name)})" for name in names
    )
    return F.expr(f"inline(array({structs}))")


def _fill_missing_counts(
    counts: DataFrame, names: Sequence[str], label_col: str = "column_name"
) -> DataFrame:
    """Add a row of zeros for each name missing from ``counts``, and replace null counts with zero."""
    names_df = counts.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(names))).alias(label_col)
    )
    return names_df.join(counts, label_col, "left").fillna(0)


def _fingerprint(name: str, seed: int = 0) -> str:
    return f"nvl2({name}, xxhash64({name}, {seed}), NULL)"


def content_digest(rows: DataFrame) -> str:
    """Return a checksum of a table's schema and data, independent of row order and partitioning."""
    column_hashes = [F.xxhash64(name) for name in rows.columns]
    count, hash_sum = rows.agg(
        F.count("*"), F.sum(F.xxhash64(*column_hashes).cast("decimal(28, 0)"))
    ).first()
    return hashlib.sha256(f"{rows.dtypes} {count} {hash_sum}".encode()).hexdigest()


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    return union_all(
        rows.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, rows in tables.items()
    )


def shape(rows: DataFrame) -> DataFrame:
    """Return one row with the row count and the number of data columns."""
    return rows.agg(
        F.count("*").alias("row_count"),
        F.lit(len(data_columns(rows))).alias("column_count"),
    )


def duplicate_histogram(rows: DataFrame) -> DataFrame:
    """Count distinct rows and their duplicates, grouped by number of occurrences (``copies``)."""
    by_copies = deduplicate_with_counts(rows).groupBy("copies")
    return by_copies.agg(
        F.count("*").alias("distinct_rows"),
        F.sum(F.col("copies") - 1).alias("duplicate_rows"),
    )


def _count_nulls_in_row(columns: Sequence[str]) -> Column:
    return F.expr(" + ".join(f"int({name} IS NULL)" for name in columns))


def _with_missing_rates(totals: DataFrame, column_count: int) -> DataFrame:
    return totals.withColumns(
        {
            "missing_per_100_rows": percentage("missing_cells", "row_count"),
            "missing_cell_pct": percentage(
                "missing_cells", F.col("row_count") * column_count
            ),
        }
    )


def compute_missing_rate(rows: DataFrame) -> DataFrame:
    """Return one row with the null count, nulls per 100 rows (can exceed 100) and percentage of null cells."""
    columns = data_columns(rows)
    totals = rows.agg(
        F.count("*").alias("row_count"),
        count_sum(_count_nulls_in_row(columns)).alias("missing_cells"),
    )
    return _with_missing_rates(totals, len(columns))


def profile_table(rows: DataFrame) -> DataFrame:
    """Return one row with the duplicate row count and the metrics of ``shape`` and ``compute_missing_rate``."""
    columns = data_columns(rows)
    totals = deduplicate_with_counts(rows).agg(
        count_sum("copies").alias("row_count"),
        F.lit(len(columns)).alias("column_count"),
        count_sum(F.col("copies") - 1).alias("duplicate_rows"),
        count_sum(F.col("copies") * _count_nulls_in_row(columns)).alias(
            "missing_cells"
        ),
    )
    return _with_missing_rates(totals, len(columns))


def count_nulls(rows: DataFrame) -> DataFrame:
    """Return one row with the null count of each data column."""
    return rows.selectExpr(
        *(f"count_if({name} IS NULL) AS {name}" for name in data_columns(rows))
    )


def column_quality(rows: DataFrame) -> DataFrame:
    """Count null, blank and whitespace-padded values per column, plus the nulls remaining after deduplication.

    Each row is encoded as a pattern with one status character per column. There are few distinct patterns, so they
    are aggregated before unpivoting.
    """
    columns = data_columns(rows)
    string_columns = text_columns(rows)

    def build_status_sql(name: str) -> str:
        string_cases = f"WHEN {name}_stripped = '' THEN 'b' WHEN {name}_stripped != {name} THEN 'p'"
        return f"CASE WHEN {name} IS NULL THEN 'n' {string_cases if name in string_columns else ''} ELSE '-' END"

    patterns = (
        deduplicate_with_counts(rows)
        .withColumns({f"{name}_stripped": text.strip(name) for name in string_columns})
        .groupBy(
            F.expr(f"concat({', '.join(map(build_status_sql, columns))}) AS pattern")
        )
        .agg(F.sum("copies").alias("all_rows"), F.count("*").alias("distinct_rows"))
    )
    status_codes = _unpivot_metrics(
        columns, lambda name: f"substr(pattern, {columns.index(name) + 1}, 1) AS flaw"
    )
    unpivoted = patterns.select("*", status_codes)
    counts = unpivoted.groupBy("column_name").agg(
        F.expr("sum(all_rows) FILTER (WHERE flaw = 'n') AS nulls_raw"),
        F.expr("sum(all_rows) FILTER (WHERE flaw = 'b') AS blank_values"),
        F.expr("sum(all_rows) FILTER (WHERE flaw = 'p') AS padded_values"),
        F.expr("sum(distinct_rows) FILTER (WHERE flaw = 'n') AS nulls_distinct"),
    )
    return _fill_missing_counts(counts, columns)


def get_first_distinct_values(
    rows: DataFrame, column: str, size: int = 20
) -> DataFrame:
    """Return the first ``size`` distinct values of a column in order of appearance, with their row counts."""
    value_counts = rows.groupBy(column).agg(
        F.min(LINE_NO).alias("first_line_no"), F.count("*").alias("row_count")
    )
    return top_n(value_counts, ["first_line_no"], size).select(
        "list_position", *value_counts.columns
    )


def count_distinct_values(
    rows: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each group's ``row_count`` and the exact number of distinct non-null values in each of ``columns``."""
    distinct_counts = [
        F.count_distinct(name).alias(f"distinct_{name}") for name in columns
    ]
    return rows.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"), *distinct_counts
    )


def compute_label_distribution(
    rows: DataFrame, label_col: str, count: str
) -> DataFrame:
    """Count rows per value of a column with a fixed set of labels, numbered in label order with nulls last."""
    label_counts = rows.groupBy(label_col).agg(F.count("*").alias(count))
    position = F.row_number().over(Window.orderBy(F.col(label_col).asc_nulls_last()))
    return label_counts.select(label_col, position.alias("list_position"), count)


def _find_collision_free_seed(rows: DataFrame) -> int:
    """Find a hash seed that produces no fingerprint collisions within any string column."""
    string_array = F.array(*text_columns(rows)).cast("array<string>")
    values = rows.select(
        F.posexplode(string_array).alias("position", "value")
    ).distinct()

    def is_collision_free(seed: int) -> bool:
        return (
            not values.groupBy("position", F.expr(_fingerprint("value", seed)))
            .count()
            .filter("count > 1")
            .count()
        )

    return next(filter(is_collision_free, itertools.count()))


def _explode_id_columns(
    rows: DataFrame, ids: Sequence[str], *columns: str
) -> DataFrame:
    return rows.select(
        F.posexplode(F.array(*ids)).alias(*_KEY_COLUMNS), *columns
    ).filter(F.isnotnull("key_value"))


def _build_rare_id_filter(keyed_df: DataFrame) -> tuple[Column, int]:
    """Return a predicate for ID columns whose values rarely repeat, excluding hot keys, and its matching row count."""
    counts = (
        keyed_df.groupBy(*_KEY_COLUMNS)
        .count()
        .withColumn("is_hot", F.col("count") > ROWS_PER_TASK)
    )
    key_stats = counts.groupBy("key_index").agg(
        F.expr("collect_list(xxhash64(key_value)) FILTER (WHERE is_hot)"),
        F.expr("count_if(NOT is_hot)"),
        F.expr("sum(if(is_hot, 0, count))"),
    )
    is_rare, rare_row_count = F.lit(False), 0
    for key_index, hot_key_hashes, key_count, row_count in key_stats.collect():
        if row_count < _FREQUENT_ID_THRESHOLD * key_count:
            is_rare |= (F.col("key_index") == key_index) & ~F.xxhash64(
                "key_value"
            ).isin(hot_key_hashes)
            rare_row_count += row_count
    return is_rare, rare_row_count


def profile_functional_dependencies(rows: DataFrame, ids: Sequence[str]) -> DataFrame:
    """For each ID column and every other column, count the IDs that map to more than one non-null value.

    An ID has multiple values exactly when its min and max differ, which takes constant space per ID. Strings are
    replaced with fingerprints verified to be collision-free, which is exact and avoids a sort. Frequent IDs are
    aggregated before the shuffle. Rare IDs are aggregated after it, as partial aggregation would only cause spills.
    """
    columns = data_columns(rows)
    seed = _find_collision_free_seed(rows)
    hashed_df = rows.withColumns(
        {name: F.expr(_fingerprint(name, seed)) for name in text_columns(rows)}
    )
    keyed_df = _explode_id_columns(hashed_df, ids, *columns)
    is_rare, rare_row_count = _build_rare_id_filter(keyed_df)

    def count_conflicting_keys(df: DataFrame) -> DataFrame:
        per_key = df.groupBy(*_KEY_COLUMNS).agg(
            *(F.expr(f"min({name}) != max({name}) AS {name}") for name in columns)
        )
        conflict_counts = [F.expr(f"count_if({name}) AS {name}") for name in columns]
        return per_key.groupBy("key_index").agg(
            F.count("*").alias("key_count"), *conflict_counts
        )

    totals = (
        materialize(count_conflicting_keys(keyed_df.filter(~is_rare)), "frequent-ids")
        .unionByName(
            count_conflicting_keys(
                repartition_by_row_count(
                    keyed_df.filter(is_rare), rare_row_count, *_KEY_COLUMNS
                )
            )
        )
        .groupBy(F.get(F.lit(list(ids)), "key_index").alias("key_column"))
        .agg(*(F.sum(name).alias(name) for name in ("key_count", *columns)))
    )
    column_pairs = _fill_missing_counts(totals, ids, "key_column").select(
        "key_column",
        "key_count",
        _unpivot_metrics(columns, lambda name: f"{name} AS conflicting_keys"),
    )
    return column_pairs.filter(F.col("key_column") != F.col("column_name")).selectExpr(
        "key_column",
        "column_name",
        "key_count",
        "conflicting_keys",
        "conflicting_keys = 0 AS dependency_holds",
    )


def profile_conflicts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report conflicts with each ID's first row, per table, non-null ID and column. Null counts as a value.

    The ID is a table's first data column. For IDs with multiple rows, each distinct value is mapped to its first line
    number. The two lowest line numbers identify the retained row and the first conflicting row.
    """

    def unpivot_duplicate_id_rows(name: str, rows: DataFrame) -> DataFrame:
        id_col, *columns = data_columns(rows)
        unpivot_expr = _unpivot_metrics(
            columns, lambda column: f"string({column}) AS value"
        )
        record_key = F.lit(name).alias("table_name"), F.col(id_col).alias("record_id")
        rows = rows.filter(F.isnotnull(id_col))
        ids = rows.groupBy(id_col).agg(
            (F.min(LINE_NO) < F.max(LINE_NO)).alias("has_several")
        )
        return semi_join(rows, ids.filter("has_several"), [id_col]).select(
            *record_key, LINE_NO, unpivot_expr
        )

    key = ["table_name", "record_id", "column_name"]
    unpivoted = union_all(
        unpivot_duplicate_id_rows(name, rows) for name, rows in tables.items()
    )
    values = unpivoted.groupBy(*key, "value").agg(F.min(LINE_NO).alias(LINE_NO))
    value_counts = values.groupBy(*key).agg(
        F.count("*").alias("value_count"), F.min(LINE_NO).alias("kept_line_no")
    )
    first_conflicts = top_n_per_group(values, key, [LINE_NO], 2, "place").filter(
        "place = 2"
    )
    return value_counts.filter("value_count > 1").join(
        first_conflicts.select(*key, F.col(LINE_NO).alias("conflict_line_no")), key
    )


def approx_cardinalities(rows: DataFrame, standard_error: float = 0.01) -> DataFrame:
    """Return each column's exact non-null count and a HyperLogLog estimate of its distinct count.

    The estimate depends only on the set of values, not on their order or partitioning.
    """
    columns = data_columns(rows)
    fingerprints = rows.selectExpr(
        f"posexplode(array({', '.join(map(_fingerprint, columns))})) AS (position, fingerprint)"
    )
    counts = fingerprints.groupBy("position").agg(
        F.count("fingerprint").alias("non_null_values"),
        F.approx_count_distinct("fingerprint", standard_error).alias("approx_distinct"),
    )
    return _fill_missing_counts(
        counts.withColumn("column_name", F.get(F.lit(columns), "position")).drop(
            "position"
        ),
        columns,
    )


def find_heavy_hitters(
    rows: DataFrame, ids: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find ID values that occur in at least ``share`` of the rows. Values below ``share / 2`` are never returned.

    A frequent-items sketch with ``m`` entries has an error below ``3.5 / m`` of the row count, here less than
    ``share / 10``, so a threshold of ``0.75 * share`` separates the two cases.
    """
    top_k = math.ceil(2 / share) + 1
    max_items_tracked = math.ceil(40 / share)
    unpivoted = rows.select(_unpivot_metrics(ids, lambda name: f"{name} AS value"))
    sketches = unpivoted.groupBy("column_name").agg(
        F.expr(f"approx_top_k(value, {top_k}, {max_items_tracked}) AS frequent"),
        F.count("*").alias("total_rows"),
    )
    frequent = sketches.select(
        "column_name",
        F.inline("frequent").alias("key_value", "approx_rows"),
        "total_rows",
    )
    return frequent.filter(
        F.isnotnull("key_value")
        & (F.col("approx_rows") >= 0.75 * share * F.col("total_rows"))
    )

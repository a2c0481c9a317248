"""Set-based checks for value and key constraints. Checks return violations, so an empty result means a pass."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallydock.functions.numbers import count_sum
from tallydock.operators.cleaning import data_columns
from tallydock.operators.joins import anti_join
from tallydock.schema import Field

NOT_NULL = "not_null"
RANGE = "range"
ALLOWED_VALUES = "allowed_values"
TOO_LONG = "too_long"
TOO_LARGE = "too_large"


class IntegrityError(Exception):
    """Raised on an unrecoverable constraint violation. No output is published."""


@dataclass(frozen=True)
class Rule:
    """A validation rule for one column. As with a SQL ``CHECK``, a row passes when ``broken`` is null."""

    column: str
    kind: str
    broken: Column


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def any_null(columns: Iterable[str]) -> Column:
    return any_of(F.isnull(name) for name in columns)


def build_row_rules(
    fields: Iterable[Field],
    source_schema: StructType,
    kinds: Sequence[str] | None = None,
) -> list[Rule]:
    """Build the rules that validate ``source_schema`` rows against ``fields``, optionally filtered by ``kinds``."""
    rules = []
    for field in fields:
        name, value = field.name, F.col(field.name)
        if field.required:
            rules.append(Rule(name, NOT_NULL, F.isnull(value)))
        if field.minimum is not None:
            rules.append(Rule(name, RANGE, value < field.minimum))
        if field.allowed:
            rules.append(Rule(name, ALLOWED_VALUES, ~value.isin(*field.allowed)))
        if field.max_length is not None:
            rules.append(Rule(name, TOO_LONG, F.length(value) > field.max_length))
        if source_schema[name].dataType != field.data_type:
            cast_value = value.try_cast(field.data_type.simpleString())
            rules.append(
                Rule(name, TOO_LARGE, F.isnotnull(value) & F.isnull(cast_value))
            )
    return [rule for rule in rules if kinds is None or rule.kind in kinds]


def find_rule_violations(
    df: DataFrame, rules: Sequence[Rule], row_id: str
) -> DataFrame:
    """Return one row per violation, with ``row_id``, ``column_name``, ``rule_name`` and ``bad_value`` as a string.

    Only the indices of violated rules are exploded, so a valid row costs no more than evaluating the predicates.
    """
    violated_indices = F.concat_ws(
        " ", *(F.when(rule.broken, str(index)) for index, rule in enumerate(rules, 1))
    )
    violations = df.withColumn(
        "_rule", F.explode(F.split(violated_indices, " "))
    ).filter(F.col("_rule") != "")

    def select_by_rule(exprs: Iterable[str]) -> str:
        return f"elt(int(_rule), {', '.join(exprs)})"

    return violations.selectExpr(
        row_id,
        f"{select_by_rule(repr(rule.column) for rule in rules)} AS column_name",
        f"{select_by_rule(repr(rule.kind) for rule in rules)} AS rule_name",
        f"{select_by_rule(f'string({rule.column})' for rule in rules)} AS bad_value",
    )


def find_primary_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their ``row_count`` and number of distinct versions."""
    versions = df.groupBy(*data_columns(df)).agg(F.count("*").alias("copies"))
    key_counts = versions.groupBy(*key).agg(
        F.sum("copies").alias("row_count"), F.count("*").alias("version_count")
    )
    return key_counts.filter((F.col("row_count") > 1) | any_null(key))


def find_uniqueness_violations(df: DataFrame, column: str, id_column: str) -> DataFrame:
    """Return non-null ``column`` values shared by multiple ids, with ``holder_count`` and sorted ids (``holders``)."""
    distinct_pairs = df.select(column, id_column).dropna().distinct()
    value_counts = distinct_pairs.groupBy(column).agg(
        F.count("*").alias("holder_count"),
        F.sort_array(F.collect_list(id_column)).alias("holders"),
    )
    return value_counts.filter(F.col("holder_count") > 1)


def find_orphans(
    children: DataFrame, parents: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return child rows whose foreign key matches no parent. Keys containing a null are skipped."""
    return anti_join(children.filter(~any_null(on)), parents, on)


def _count_violations(key_counts: DataFrame, is_violation: Column) -> DataFrame:
    return key_counts.agg(
        count_sum("count").alias("checked_rows"),
        count_sum(F.when(is_violation, F.col("count"))).alias("violations"),
    )


def count_condition_violations(df: DataFrame, is_violation: Column) -> DataFrame:
    """Count rows where ``is_violation`` is true, returning one row of ``checked_rows`` and ``violations``."""
    return df.agg(
        F.count("*").alias("checked_rows"), F.count_if(is_violation).alias("violations")
    )


def count_primary_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count rows whose key is duplicated or has a null, returning one row of ``checked_rows`` and ``violations``."""
    return _count_violations(
        df.groupBy(*key).count(), (F.col("count") > 1) | any_null(key)
    )


def count_foreign_key_violations(
    children: DataFrame, parents: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Count orphan rows, returning one row of ``checked_rows`` and ``violations``.

    Both sides are reduced to distinct keys before the join.
    """
    parent_keys = parents.select(*on).distinct().withColumn("found", F.lit(True))
    return _count_violations(
        children.groupBy(*on).count().join(parent_keys, list(on), "left"),
        F.isnull("found") & ~any_null(on),
    )

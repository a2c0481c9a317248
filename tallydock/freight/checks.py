"""Pre-load integrity checks on an export and post-load checks on the warehouse."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.freight.export import extract_table, normalize, extract_records
from tallydock.freight.tables import (
    CARRIERS,
    EXPORT_FIELDS,
    ORDER_ITEMS,
    ORDER_KEY,
    ORDERS,
    SHIPMENT_ORDER_FK,
    SHIPMENTS,
    TABLES,
)
from tallydock.functions.numbers import count_sum
from tallydock.operators import constraints
from tallydock.operators.cleaning import strip_text
from tallydock.operators.constraints import (
    ALLOWED_VALUES,
    NOT_NULL,
    RANGE,
    TOO_LARGE,
    TOO_LONG,
    Rule,
)
from tallydock.operators.joins import with_match_flag, lookup_join, union_all
from tallydock.runtime import map_concurrently, materialize
from tallydock.schema import LINE_NO, TableSpec
from tallydock.sources.store import TableStore

VALUE_RULES = (NOT_NULL, RANGE, ALLOWED_VALUES)


def find_invalid_export_values(
    export: DataFrame, rule_kinds: Sequence[str] = VALUE_RULES
) -> DataFrame:
    """Return the export values that violate a rule of the given kinds after trimming, by line and column."""
    rules = constraints.build_row_rules(EXPORT_FIELDS, export.schema, rule_kinds)
    return constraints.find_rule_violations(strip_text(export), rules, LINE_NO)


def find_oversized_export_values(export: DataFrame) -> DataFrame:
    """Find export values that exceed their warehouse column's size, reporting the length of oversized text."""
    length = F.when(F.col("rule_name") == TOO_LONG, F.length("bad_value"))
    return (
        find_invalid_export_values(export, (TOO_LONG, TOO_LARGE))
        .withColumn("text_length", length)
        .drop("bad_value")
    )


def find_key_conflicts(
    export: DataFrame, stored_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find incoming orders and shipments whose (id, date) key has a null, already exists, or exists with another date."""

    def find_table_conflicts(spec: TableSpec) -> DataFrame:
        key_columns = [
            F.col(spec.id).alias("record_id"),
            F.col(spec.partition_date).alias("key_date"),
        ]
        existing_keys = stored_tables[spec.name].select(*key_columns)
        conflict_type = (
            F.when(constraints.any_null(["record_id", "key_date"]), "null_key")
            .when(F.col("is_held"), "duplicate_key")
            .when(F.isnotnull("count"), "other_date")
        )
        return (
            extract_table(export, spec)
            .select(*key_columns)
            .join(existing_keys.groupBy("record_id").count(), "record_id", "left")
            .filter(
                F.isnotnull("count") | constraints.any_null(["record_id", "key_date"])
            )
            .join(
                existing_keys.withColumn("is_held", F.lit(True)),
                ["record_id", "key_date"],
                "left",
            )
            .select(
                F.lit(spec.name).alias("table_name"),
                "record_id",
                "key_date",
                conflict_type.alias("finding"),
                F.zeroifnull("count").alias("stored_rows"),
            )
        )

    return union_all(map(find_table_conflicts, (ORDERS, SHIPMENTS)))


def find_duplicate_carrier_names(export: DataFrame, carriers: DataFrame) -> DataFrame:
    """Return names shared by multiple carriers across the export and the stored table."""
    duplicates = constraints.find_uniqueness_violations(
        carriers.unionByName(extract_table(export, CARRIERS)),
        "carrier_name",
        "carrier_id",
    )
    return duplicates.withColumnsRenamed(
        {"holder_count": "carrier_count", "holders": "carrier_ids"}
    )


def find_order_date_mismatches(export: DataFrame) -> DataFrame:
    """Return order items that would be orphaned because their header takes a different date from an earlier line."""
    items = extract_records(export, ORDER_ITEMS).dropna(subset=ORDER_KEY)
    headers = extract_table(export, ORDERS).select(
        "order_id", F.col("order_date").alias("header_date")
    )
    joined = lookup_join(items, headers, ["order_id"], "inner")
    mismatches = joined.filter(~F.col("order_date").eqNullSafe(F.col("header_date")))
    return mismatches.select("order_item_id", *ORDER_KEY, "header_date", LINE_NO)


def audit_export(export: DataFrame) -> DataFrame:
    """Count the export records that violate each schema constraint. Violations do not cascade to child records."""
    tables = normalize(export)
    # Materialize each parent table once, since both its own audit and every foreign key to it read it.
    parents = sorted({fk.parent for spec in TABLES for fk in spec.foreign_keys})
    tables |= zip(
        parents,
        map_concurrently(
            export.sparkSession, lambda name: materialize(tables[name], name), parents
        ),
    )

    def audit_table(spec: TableSpec) -> DataFrame:
        df = tables[spec.name]
        rules = constraints.build_row_rules(spec.fields, df.schema, VALUE_RULES)
        rules = [
            rule if rule.kind == NOT_NULL else replace(rule, kind="check")
            for rule in rules
        ]
        # Records are already deduplicated by id, so only a null can violate the primary key.
        rules.append(Rule(spec.id, "primary_key", constraints.any_null(spec.key)))
        for fk in (
            *spec.foreign_keys,
            *([SHIPMENT_ORDER_FK] if spec is SHIPMENTS else []),
        ):
            df = with_match_flag(df, tables[fk.parent], fk.columns, f"has_{fk.name}")
            is_orphan = ~(F.col(f"has_{fk.name}") | constraints.any_null(fk.columns))
            rules.append(
                Rule(
                    fk.columns[0],
                    "advisory" if fk is SHIPMENT_ORDER_FK else "foreign_key",
                    is_orphan,
                )
            )
        if unique_column := spec.unique_name:
            df = lookup_join(df, df.groupBy(unique_column).count(), [unique_column])
            rules.append(Rule(unique_column, "unique", F.col("count") > 1))
        counts = [
            F.struct(F.lit(rule.kind), F.lit(rule.column), F.count_if(rule.broken))
            for rule in rules
        ]
        return df.select(F.lit(spec.name), F.inline(F.array(*counts))).toDF(
            "table_name", "constraint_type", "column_name", "violations"
        )

    return union_all(map(audit_table, TABLES))


def find_orphan_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the stored rows that violate a declared foreign key, with the missing parent id."""
    return union_all(
        constraints.find_orphans(
            tables[spec.name], tables[fk.parent], fk.columns
        ).select(
            F.lit(f"{spec.name}.{fk.name}").alias("check_name"),
            F.col(spec.id).alias("record_id"),
            F.col(spec.partition_date or "order_date").alias("record_date"),
            F.col(fk.columns[0]).alias("missing_id"),
        )
        for spec in TABLES
        for fk in spec.foreign_keys
    )


@dataclass(frozen=True)
class _QualityCheck:
    """For rows of ``table`` matching ``applies``, ``key`` must exist in ``other``, or be unique if ``other`` is None."""

    name: str
    table: str
    key: Sequence[str]
    other: str | None = None
    applies: str = "true"
    is_blocking: bool = False


_QUALITY_CHECKS = (
    *(
        _QualityCheck(fk.name, spec.name, fk.columns, fk.parent, is_blocking=True)
        for spec in TABLES
        for fk in spec.foreign_keys
    ),
    _QualityCheck("order", SHIPMENTS.name, SHIPMENT_ORDER_FK.columns, ORDERS.name),
    _QualityCheck("has_items", ORDERS.name, ORDERS.key, ORDER_ITEMS.name),
    _QualityCheck(
        "has_shipment",
        ORDERS.name,
        [ORDERS.id],
        SHIPMENTS.name,
        "order_status = 'Completed'",
    ),
    _QualityCheck("single_date", ORDERS.name, [ORDERS.id]),
    _QualityCheck("single_date", SHIPMENTS.name, [SHIPMENTS.id]),
)


def validate_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count violations of the blocking foreign key checks and of five advisory completeness checks.

    Each table is scanned once. Its rows emit a checked key or a lookup key for each check, and a single aggregation
    matches the two sides. This avoids joins and lets hot keys be partially aggregated before the shuffle.
    """

    def build_stack_row(
        check_index: int, check: _QualityCheck, is_checked: bool
    ) -> str:
        key_id, key_date, *_ = *check.key, "date(NULL)"
        condition = check.applies if is_checked else "false"
        return f"{check_index}, {key_id}, {key_date}, {is_checked}, {condition}"

    def unpivot_keys(name: str) -> DataFrame:
        stack_rows = [
            build_stack_row(i, check, check.table == name)
            for i, check in enumerate(_QUALITY_CHECKS)
            if name in (check.table, check.other)
        ]
        return tables[name].selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (number, id, day, is_checked, applies)"
        )

    def lookup_by_check(values: Iterable) -> Column:
        return F.get(F.lit(list(values)), "number")

    check_indexes = (
        tables[ORDERS.name]
        .sparkSession.range(0, len(_QUALITY_CHECKS), 1, 1)
        .selectExpr("int(id) AS number")
    )
    keys = union_all(unpivot_keys(spec.name) for spec in TABLES).unionByName(
        check_indexes, allowMissingColumns=True
    )
    keys = keys.groupBy("number", "id", "day").agg(
        F.count_if("is_checked").alias("rows"),
        F.count_if("applies").alias("due"),
        F.count_if(~F.col("is_checked")).alias("found"),
    )
    has_null_key = F.isnull("id") | (
        F.isnull("day")
        & lookup_by_check(len(check.key) > 1 for check in _QUALITY_CHECKS)
    )
    is_violation = F.when(
        lookup_by_check(check.other is None for check in _QUALITY_CHECKS),
        (F.col("rows") > 1) | has_null_key,
    )
    is_violation = is_violation.otherwise((F.col("found") == 0) & ~has_null_key)
    return keys.groupBy(
        lookup_by_check(
            f"{check.table}.{check.name}" for check in _QUALITY_CHECKS
        ).alias("check_name"),
        lookup_by_check(check.is_blocking for check in _QUALITY_CHECKS).alias(
            "is_blocking"
        ),
    ).agg(
        F.sum("rows").alias("checked_rows"),
        count_sum(F.when(is_violation, F.col("due"))).alias("violations"),
    )


def run_quality_gate(tables: Mapping[str, DataFrame], store: TableStore) -> bool:
    """Publish ``validate_tables`` results as the ``validation`` table and report; return whether all blocking checks passed."""
    results = store.publish("validation", validate_tables(tables)).collect()
    passed = not any(result.violations for result in results if result.is_blocking)
    violations = {result.check_name: result.violations for result in results}
    store.report(
        "validation",
        {"verdict": "passed" if passed else "failed", "violations": violations},
    )
    return passed


def find_inconsistent_rows(
    orders: DataFrame, order_items: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Find cross-column and cross-table inconsistencies that the declared rules miss, one row per failed check."""

    def find_failures(
        df: DataFrame, id_column: str, date_column: str, **checks: str
    ) -> DataFrame:
        failed_check = F.explode(
            F.array(
                *(F.when(F.expr(condition), name) for name, condition in checks.items())
            )
        )
        results = df.select(failed_check, id_column, date_column).toDF(
            "check_name", "record_id", "record_date"
        )
        return results.filter(F.isnotnull("check_name"))

    earliest_order_dates = orders.groupBy("order_id").agg(
        F.min("order_date").alias("order_date")
    )
    item_failures = find_failures(
        order_items,
        "order_item_id",
        "order_date",
        wrong_line_total="line_total != quantity * unit_price",
    )
    shipment_failures = find_failures(
        lookup_join(shipments, earliest_order_dates, ["order_id"]),
        "shipment_id",
        "ship_date",
        shipped_before_order="ship_date < order_date",
        delivered_before_shipped="actual_delivery_date < ship_date",
        delivered_without_date="delivery_status = 'Delivered' AND actual_delivery_date IS NULL",
    )
    return item_failures.unionByName(shipment_failures)

"""Integrity checks for the campaign tables: constraint audits, orphan detection and restricted deletes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.campaign.tables import (
    CUSTOMERS,
    EVENTS,
    MIGRATED_NAMES,
    TABLES,
    UNKNOWN_AGE,
)
from tallydock.operators import admission, constraints
from tallydock.operators.joins import semi_join, union_all
from tallydock.schema import TableSpec
from tallydock.sources.store import TableStore

# Minimum and maximum plausible customer age, inclusive.
PLAUSIBLE_AGES = (18, 100)


def has_implausible_age() -> Column:
    """Check whether a known age is outside the plausible range. Nulls and the placeholder are not flagged."""
    return ~F.col("age").between(*PLAUSIBLE_AGES) & (F.col("age") != UNKNOWN_AGE)


def audit_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the existing rows that violate each candidate primary key, foreign key and check constraint."""

    def build_audit_entry(
        spec: TableSpec,
        constraint_name: str,
        constraint_type: str,
        violation_counts: DataFrame,
    ) -> DataFrame:
        return violation_counts.select(
            F.lit(MIGRATED_NAMES[spec.name]).alias("table_name"),
            F.lit(constraint_name).alias("constraint_name"),
            F.lit(constraint_type).alias("constraint_type"),
            F.lit(constraint_type != "check").alias("is_blocking"),
            "*",
        )

    entries = [
        build_audit_entry(
            s,
            f"pk_{s.name}",
            "primary_key",
            constraints.count_primary_key_violations(tables[s.name], s.key),
        )
        for s in TABLES
    ]
    for key in EVENTS.foreign_keys:
        fk_violations = constraints.count_foreign_key_violations(
            tables[EVENTS.name], tables[key.parent], key.columns
        )
        entries.append(
            build_audit_entry(
                EVENTS, f"fk_events_{key.name}", "foreign_key", fk_violations
            )
        )
    age_violations = constraints.count_condition_violations(
        tables[CUSTOMERS.name], has_implausible_age()
    )
    return union_all(
        [
            *entries,
            build_audit_entry(CUSTOMERS, "chk_customers_age", "check", age_violations),
        ]
    )


def find_foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per event and foreign key that references a missing customer or offer."""
    return union_all(
        constraints.find_orphans(
            tables[EVENTS.name], tables[key.parent], key.columns
        ).select(
            "event_id",
            F.lit(f"fk_events_{key.name}").alias("constraint_name"),
            F.col(key.columns[0]).alias("missing_id"),
            "event_type",
            "time_hours",
        )
        for key in EVENTS.foreign_keys
    ).distinct()


def flag_orphan_events(
    events: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a rejection ``reason`` to orphan events. ``unknown_customer`` takes precedence over ``unknown_offer``."""
    parent_keys = {
        key.parent: parents[key.parent].select(*key.columns).distinct()
        for key in EVENTS.foreign_keys
    }
    return admission.reject_orphans(events, EVENTS, parent_keys, reason="unknown_{}")


@dataclass(frozen=True)
class DeleteOutcome:
    """Row counts for a delete request: matched, blocked by references, deleted and remaining."""

    matched_rows: int
    blocked_rows: int
    deleted_rows: int
    remaining_rows: int


def delete_if_unreferenced(
    store: TableStore, spec: TableSpec, condition: Column, events: DataFrame
) -> DeleteOutcome:
    """Delete the customers or offers matching ``condition``, unless an event references any of them.

    As with ON DELETE RESTRICT, one referenced row blocks the whole delete and leaves the table unchanged. The
    referenced ids are published as ``blocked_<table>``, in the same commit as the delete.
    """
    parents = store.read(spec.name)
    matched_ids = parents.filter(condition).select(spec.id)
    staged_blocked = store.stage(
        f"blocked_{spec.name}", semi_join(matched_ids, events, [spec.id])
    )
    matched_count = matched_ids.count()
    blocked_count = store.scan(staged_blocked).count()
    deleted_count = 0 if blocked_count else matched_count
    staged_remaining = (
        [store.stage(spec.name, parents.filter(~condition.eqNullSafe(True)))]
        if deleted_count
        else []
    )
    store.commit(staged_blocked, *staged_remaining)
    return DeleteOutcome(
        matched_count, blocked_count, deleted_count, store.read(spec.name).count()
    )

"""Validate incoming records against a table's constraints and record rejection reasons.

Each step sets ``reason`` only where it is still null, so the first failed check is the one reported. Records must be
unique by id, and existing rows and parents by key. ``scope`` lists columns that split the records into independent
batches: key, name and parent lookups are then limited to the same batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.operators.constraints import any_null, any_of, build_row_rules
from tallydock.operators.joins import with_match_flag, lookup_join
from tallydock.schema import TableSpec

REASON = "reason"
INVALID = "invalid"
DUPLICATE_KEY = "duplicate_key"
DUPLICATE_NAME = "duplicate_name"
NO_PARENT = "no_{}"


def filter_accepted(records: DataFrame) -> DataFrame:
    """Return the records that have not been rejected."""
    return records.filter(F.isnull(REASON)).drop(REASON)


def filter_rejected(records: DataFrame) -> DataFrame:
    """Return the rejected records with their ``reason``."""
    return records.filter(F.isnotnull(REASON))


def _reject_where(records: DataFrame, condition: Column, reason: str) -> DataFrame:
    new_reason = F.when(condition, reason)
    return records.withColumn(
        REASON,
        F.coalesce(REASON, new_reason) if REASON in records.columns else new_reason,
    )


def reject_invalid(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Reject records that violate a row-level validation rule."""
    return _reject_where(
        records,
        any_of(rule.broken for rule in build_row_rules(spec.fields, records.schema)),
        INVALID,
    )


def reject_existing_keys(
    records: DataFrame, spec: TableSpec, existing: DataFrame
) -> DataFrame:
    """Reject records whose full key already exists in the table."""
    return _reject_where(
        with_match_flag(records, existing, spec.key, "_held"),
        F.col("_held"),
        DUPLICATE_KEY,
    ).drop("_held")


def reject_orphans(
    records: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
    scope: Sequence[str] = (),
    reason: str = NO_PARENT,
) -> DataFrame:
    """Reject records with a fully non-null foreign key that matches no parent. Keys are checked in declared order."""
    for key in spec.foreign_keys:
        flagged = with_match_flag(
            records, parents[key.parent], [*scope, *key.columns], "_found"
        )
        records = _reject_where(
            flagged, ~(F.col("_found") | any_null(key.columns)), reason.format(key.name)
        ).drop("_found")
    return records


def reject_duplicate_names(
    records: DataFrame,
    spec: TableSpec,
    existing: DataFrame | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Reject records that duplicate a unique name. An existing row takes precedence, then the lowest accepted id."""
    if spec.unique_name is None:
        return records
    name_key = [*scope, spec.unique_name]
    candidates = filter_accepted(records).select(
        *name_key, spec.id, F.lit(False).alias("is_stored")
    )
    if existing is not None:
        candidates = candidates.unionByName(
            existing.select(*name_key, spec.id, F.lit(True).alias("is_stored"))
        )
    owner_id = F.coalesce(
        F.min(F.when(F.col("is_stored"), F.col(spec.id))), F.min(spec.id)
    )
    joined = lookup_join(
        records, candidates.groupBy(*name_key).agg(owner_id.alias("_owner")), name_key
    )
    return _reject_where(
        joined, F.col("_owner") != F.col(spec.id), DUPLICATE_NAME
    ).drop("_owner")

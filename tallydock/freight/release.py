"""Release quarantined records once a later export supplies their missing parent records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallydock.freight import warehouse
from tallydock.freight.export import STANDARD_RULES, extract_records
from tallydock.freight.load import Outcomes, quarantine_of
from tallydock.freight.merge import INSERTED, id_ranges, screen_for_append
from tallydock.freight.tables import TABLES
from tallydock.operators import admission
from tallydock.operators.admission import (
    NO_PARENT,
    REASON,
    filter_accepted,
    filter_rejected,
)
from tallydock.operators.cleaning import TextCleaningRules
from tallydock.operators.joins import with_match_flag, union_all
from tallydock.runtime import map_concurrently, materialize, run_concurrently
from tallydock.schema import LINE_NO, TableSpec, group_by_dependency_level
from tallydock.sources.store import TableStore, TableVersion

SUPERSEDED = "superseded"
RELEASED = "released"
HELD = "held"
RELEASE_OUTCOMES_TABLE = "release_outcomes"


def append_and_release(
    export: DataFrame, store: TableStore, rules: TextCleaningRules = STANDARD_RULES
) -> Outcomes:
    """Append an export to a loaded warehouse, retrying each table's quarantined orphan records after its append.

    Released records count as parents, so a release cascades from a customer to its orders and their items. A
    quarantined record is dropped as superseded if the export contains a valid record with the same id. Retry outcomes
    are published as ``release_outcomes`` in the same commit as the tables. Returns the counts per table and outcome.
    """
    staged, id_filters = {
        version.name: version for version in store.versions
    }, id_ranges(export)
    initial_counts = warehouse.count_rows(store, (staged[spec.name] for spec in TABLES))

    def merge_table(
        spec: TableSpec,
    ) -> tuple[dict[str, int], DataFrame, list[TableVersion]]:
        parents = {fk.parent: store.scan(staged[fk.parent]) for fk in spec.foreign_keys}
        filtered_parents = {
            name: df.filter(id_filters[name]) for name, df in parents.items()
        }
        existing_df = store.read(spec.name)
        incoming_df = screen_for_append(
            extract_records(export, spec, rules),
            spec,
            existing_df.filter(id_filters[spec.name]),
            filtered_parents,
        )
        incoming_df = materialize(incoming_df, "incoming")
        quarantine_df = (
            store.read(quarantine_of(spec))
            if quarantine_of(spec) in store
            else incoming_df.limit(0)
        )
        retried_df = materialize(
            _retry_quarantined_records(
                quarantine_df, spec, filter_accepted(incoming_df), existing_df, parents
            ),
            "retried",
        )

        combined_df = incoming_df.unionByName(retried_df.select(*incoming_df.columns))
        accepted_df = combined_df.filter(F.col("outcome").isin(INSERTED, RELEASED))
        counts, appended_version, quarantine_version = run_concurrently(
            store.spark,
            lambda: dict(combined_df.groupBy("outcome").count().collect()),
            lambda: warehouse.stage_rows(store, spec, accepted_df),
            lambda: store.stage(
                quarantine_of(spec),
                filter_rejected(combined_df).drop("outcome").distinct(),
            ),
        )
        table_version = (
            staged[spec.name].plus(appended_version)
            if INSERTED in counts or RELEASED in counts
            else staged[spec.name]
        )
        id_columns = (
            F.lit(spec.name).alias("table_name"),
            F.col(spec.id).alias("record_id"),
            LINE_NO,
        )
        outcome_df = retried_df.select(
            *id_columns, "first_reason", "outcome", F.col(REASON).alias("held_reason")
        )
        return counts, outcome_df, [table_version, quarantine_version]

    outcomes, outcome_dfs = {}, []
    for level_specs in group_by_dependency_level(TABLES):
        for spec, (counts, outcome_df, versions) in zip(
            level_specs, map_concurrently(store.spark, merge_table, level_specs)
        ):
            outcomes[spec.name] = counts
            outcome_dfs.append(outcome_df)
            staged |= {version.name: version for version in versions}

    expected_counts = {
        name: initial_counts[name]
        + table_counts.get(INSERTED, 0)
        + table_counts.get(RELEASED, 0)
        for name, table_counts in outcomes.items()
    }
    warehouse.verify_row_counts(
        store, (staged[name] for name in expected_counts), expected_counts
    )
    store.commit(
        *staged.values(), store.stage(RELEASE_OUTCOMES_TABLE, union_all(outcome_dfs))
    )
    store.report("release", outcomes)
    return outcomes


def _retry_quarantined_records(
    quarantine_df: DataFrame,
    spec: TableSpec,
    appended_df: DataFrame,
    existing_df: DataFrame,
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Return each quarantined record with its ``first_reason``, ``outcome`` and, if still held, current ``reason``."""
    was_orphan = F.col(REASON).startswith(NO_PARENT.format(""))
    df = quarantine_df.withColumns(
        {"first_reason": F.col(REASON), REASON: F.when(~was_orphan, F.col(REASON))}
    )
    df = admission.reject_existing_keys(
        admission.reject_orphans(df, spec, parents), spec, existing_df
    )
    df = with_match_flag(df, appended_df, [spec.id], "is_replaced")
    # Deduplicate: several exports may have quarantined records with the same key, and only one can be loaded.
    dedup_window = Window.partitionBy(*spec.key, REASON).orderBy(LINE_NO, *spec.columns)
    outcome = (
        F.when(F.col("is_replaced"), SUPERSEDED)
        .when(F.isnotnull(REASON), HELD)
        .when(F.row_number().over(dedup_window) == 1, RELEASED)
        .otherwise(SUPERSEDED)
    )
    return df.withColumn("outcome", outcome).withColumn(
        REASON, F.when(F.col("outcome") == HELD, F.col(REASON))
    )

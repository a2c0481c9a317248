"""Detect and merge duplicate customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.freight import warehouse
from tallydock.freight.export import EMAIL_PLACEHOLDER
from tallydock.freight.tables import CUSTOMERS, ORDERS
from tallydock.functions.text import match_key
from tallydock.operators.components import cluster_by_shared_keys
from tallydock.operators.joins import lookup_join, semi_join, anti_join
from tallydock.operators.similarity import find_pairs_within_two_edits
from tallydock.runtime import materialize, run_concurrently
from tallydock.sources.store import TableStore, TableVersion

MERGED_CUSTOMERS_TABLE = "merged_customers"

_CUSTOMER_KEY = [CUSTOMERS.id]


def find_near_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Return all pairs of customers in the same city with names within edit distance 2, ignoring case and padding."""
    names = customers.select(
        F.col("customer_id").alias("id"),
        match_key("customer_city").alias("group"),
        match_key("customer_name").alias("text"),
    )
    return find_pairs_within_two_edits(names.dropna()).toDF(
        "customer_id", "other_customer_id", "edit_distance"
    )


def cluster_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Cluster customers into connected components, linked by matching email or by matching name and city.

    Case and padding are ignored. Blank values and the missing-email placeholder never match.
    """
    match_keys = customers.select(
        F.col("customer_id").alias("id"),
        F.nullif(match_key("email"), F.lit(EMAIL_PLACEHOLDER.lower())).alias("email"),
        match_key("customer_name").alias("name"),
        match_key("customer_city").alias("city"),
    )
    return cluster_by_shared_keys(
        match_keys, [["email"], ["name", "city"]]
    ).withColumnRenamed("id", "customer_id")


def merge_customers(store: TableStore) -> None:
    """Merge each cluster of duplicate customers into its lowest id and reassign their orders to that survivor.

    Removed records are logged in ``merged_customers`` with their ``survivor_id`` and ``moved_orders`` count. All three
    tables are committed atomically, so no order ever references a removed customer. The operation is idempotent.
    """
    duplicates = cluster_duplicate_customers(store.read(CUSTOMERS.name)).filter(
        "customer_id != cluster_id"
    )
    survivor_map = materialize(
        duplicates.selectExpr("customer_id", "cluster_id AS survivor_id"),
        "removed-customers",
    )
    if not (duplicate_count := survivor_map.count()):
        return

    def split_affected_files(name: str) -> tuple[TableVersion, DataFrame]:
        unaffected, affected = store.split(
            store.version(name), lambda df: semi_join(df, survivor_map, _CUSTOMER_KEY)
        )
        return unaffected, store.scan(affected)

    counts_before, (unaffected_orders, orders), (unaffected_customers, customers) = (
        run_concurrently(
            store.spark,
            lambda: warehouse.count_rows(
                store, map(store.version, (ORDERS.name, CUSTOMERS.name))
            ),
            lambda: split_affected_files(ORDERS.name),
            lambda: split_affected_files(CUSTOMERS.name),
        )
    )
    reassigned_orders = lookup_join(orders, survivor_map, _CUSTOMER_KEY).withColumn(
        "customer_id", F.coalesce("survivor_id", "customer_id")
    )
    order_counts = orders.groupBy(*_CUSTOMER_KEY).agg(
        F.count("*").alias("moved_orders")
    )
    merge_log = (
        customers.join(survivor_map, _CUSTOMER_KEY)
        .join(order_counts, _CUSTOMER_KEY, "left")
        .fillna(0, ["moved_orders"])
    )
    if MERGED_CUSTOMERS_TABLE in store:
        # Remap earlier entries whose survivor is being merged. Reset their counts, as its count includes their orders.
        previous_log = lookup_join(
            store.read(MERGED_CUSTOMERS_TABLE),
            survivor_map.toDF("survivor_id", "heir"),
            ["survivor_id"],
        )
        previous_log = previous_log.withColumn(
            "moved_orders", F.nvl2("heir", F.lit(0), "moved_orders")
        )
        merge_log = merge_log.unionByName(
            previous_log.withColumn(
                "survivor_id", F.coalesce("heir", "survivor_id")
            ).drop("heir")
        )
    survivors = anti_join(customers, survivor_map, _CUSTOMER_KEY)
    *table_versions, log_version = run_concurrently(
        store.spark,
        lambda: unaffected_orders.plus(
            warehouse.stage_rows(store, ORDERS, reassigned_orders)
        ),
        lambda: unaffected_customers.plus(
            warehouse.stage_rows(store, CUSTOMERS, survivors)
        ),
        lambda: store.stage(MERGED_CUSTOMERS_TABLE, merge_log),
    )
    warehouse.verify_row_counts(
        store,
        table_versions,
        {
            **counts_before,
            CUSTOMERS.name: counts_before[CUSTOMERS.name] - duplicate_count,
        },
    )
    store.commit(*table_versions, log_version)


def summarize_surviving_customers(store: TableStore) -> DataFrame:
    """Return each stored customer with its counts of merged duplicates, orders and reassigned orders."""
    increments = store.read(ORDERS.name).selectExpr(
        "customer_id", "0L AS removed", "1L AS owned", "0L AS moved"
    )
    if MERGED_CUSTOMERS_TABLE in store:
        increments = increments.union(
            store.read(MERGED_CUSTOMERS_TABLE).selectExpr(
                "survivor_id", "1L", "0L", "moved_orders"
            )
        )
    count_columns = ["removed_records", "order_count", "moved_orders"]
    totals = (
        increments.groupBy(*_CUSTOMER_KEY)
        .sum("removed", "owned", "moved")
        .toDF(*_CUSTOMER_KEY, *count_columns)
    )
    return (
        store.read(CUSTOMERS.name)
        .join(totals, _CUSTOMER_KEY, "left")
        .fillna(0, count_columns)
    )

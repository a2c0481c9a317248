"""Clean a flat order export and normalize it into the seven warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallydock.freight.tables import (
    CARRIERS,
    CUSTOMERS,
    EXPORT_COLUMNS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHIPMENTS,
    TABLES,
    WAREHOUSES,
)
from tallydock.functions.numbers import money_sum
from tallydock.operators import profiling
from tallydock.operators.cleaning import TextCleaningRules, drop_duplicate_rows
from tallydock.operators.joins import skewed_left_join, lookup_join, union_all
from tallydock.operators.ordering import first_per_key, top_n
from tallydock.schema import LINE_NO, TableSpec

# Fill value for a missing customer email.
EMAIL_PLACEHOLDER = "Not Given"

STANDARD_RULES = TextCleaningRules(
    title_cased=("customer_city",), filled={"email": EMAIL_PLACEHOLDER}
)


def clean(
    export: DataFrame, rules: TextCleaningRules = STANDARD_RULES, narrow: bool = False
) -> DataFrame:
    """Drop exact duplicate rows, then clean the text. Rows that become identical only after cleaning are kept.

    Set ``narrow`` when passing only a few of the export's columns; see ``deduplicate_with_counts``.
    """
    return rules.apply(drop_duplicate_rows(export, narrow))


def extract_records(
    export: DataFrame,
    spec: TableSpec,
    rules: TextCleaningRules = STANDARD_RULES,
    batch_keys: Sequence[str] = (),
) -> DataFrame:
    """Return one cleaned record per id of a table, taking all values and the ``line_no`` from its first line.

    This is equivalent to extracting from the output of ``clean``. A duplicate row is never the first line for an id,
    so keeping first lines deduplicates without shuffling full-width rows, and only the retained rows need cleaning.
    If ``batch_keys`` is given, each batch is deduplicated independently.
    """
    lines = export.select(*batch_keys, *spec.columns, LINE_NO)
    return rules.apply(
        first_per_key(lines, [*batch_keys, spec.id], LINE_NO), untouched=batch_keys
    )


def extract_table(
    export: DataFrame, spec: TableSpec, rules: TextCleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return the output of ``extract_records`` with only the table's columns. No validation is applied."""
    return extract_records(export, spec, rules).drop(LINE_NO)


def normalize(
    export: DataFrame, rules: TextCleaningRules = STANDARD_RULES
) -> dict[str, DataFrame]:
    """Split an export into all seven tables, keyed by table name."""
    return {spec.name: extract_table(export, spec, rules) for spec in TABLES}


def flatten(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Denormalize the tables into one export row per item and shipment of its order; the inverse of ``normalize``.

    Items with a missing parent or shipment are kept with nulls. The narrow tables are joined first, so the
    dimensions' wide text columns go through as few shuffles as possible.
    """
    joined = lookup_join(tables[ORDER_ITEMS.name], tables[ORDERS.name], ORDERS.key)
    joined = skewed_left_join(joined, tables[SHIPMENTS.name], [ORDERS.id])
    for spec in (PRODUCTS, CUSTOMERS, WAREHOUSES, CARRIERS):
        joined = lookup_join(joined, tables[spec.name].drop("unit_price"), spec.key)
    return joined.select(*EXPORT_COLUMNS)


def preview_export(
    export: DataFrame, limit: int = 5, warehouse_limit: int = 15
) -> DataFrame:
    """List the first raw lines of an export and the lowest ids of each table, with their source line numbers."""

    def build_preview(
        name: str, df: DataFrame, id_column: str, sort_column: str, num_rows: int
    ) -> DataFrame:
        top_rows = top_n(df, [F.col(sort_column).asc_nulls_last()], num_rows)
        return top_rows.selectExpr(
            f"'{name}' AS table_name",
            "list_position",
            f"{id_column} AS record_id",
            LINE_NO,
        )

    previews = [build_preview("order_export", export, ORDER_ITEMS.id, LINE_NO, limit)]
    for spec in TABLES:
        ids = first_per_key(export.select(spec.id, LINE_NO), [spec.id], LINE_NO)
        previews.append(
            build_preview(
                spec.name,
                ids,
                spec.id,
                spec.id,
                warehouse_limit if spec is WAREHOUSES else limit,
            )
        )
    return union_all(previews)


def find_discarded_values(
    export: DataFrame, rules: TextCleaningRules = STANDARD_RULES
) -> DataFrame:
    """Report values lost to deduplication: each record and column where later lines differ from the first after cleaning."""
    cleaned_tables = {
        spec.name: clean(export.select(*spec.columns, LINE_NO), rules, narrow=True)
        for spec in TABLES
    }
    return profiling.profile_conflicts(cleaned_tables)


def reconcile_order_items(export: DataFrame, order_items: DataFrame) -> DataFrame:
    """Compare item counts and totals between the export and the stored table, for every order on either side."""
    lines = export.select("order_item_id", "order_id", "line_total", LINE_NO).filter(
        F.isnotnull("order_item_id")
    )
    export_items = first_per_key(lines, ["order_item_id"], LINE_NO).filter(
        F.isnotnull("order_id")
    )
    all_items = union_all(
        items.select("order_id", "line_total", F.lit(is_export).alias("is_export"))
        for items, is_export in ((export_items, True), (order_items, False))
    )
    in_export = F.col("is_export")
    order_totals = all_items.groupBy("order_id").agg(
        F.count_if(in_export).alias("export_items"),
        F.count_if(~in_export).alias("stored_items"),
        money_sum(F.when(in_export, F.col("line_total"))).alias("export_total"),
        money_sum(F.when(~in_export, F.col("line_total"))).alias("stored_total"),
    )
    status = (
        F.when(F.col("stored_items") == 0, "only_export")
        .when(F.col("export_items") == 0, "only_stored")
        .when(
            F.expr("export_items = stored_items AND export_total = stored_total"),
            "equal",
        )
        .otherwise("different")
    )
    return order_totals.withColumn("match_status", status)


def build_price_history(export: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history for each product, taking each day's price from its first line.

    ``valid_to`` is exclusive, and null for the current price. Rows are deduplicated by product and day before windowing.
    """
    lines = export.select("product_id", "order_date", "unit_price", LINE_NO).dropna()
    daily_prices = first_per_key(lines, ["product_id", "order_date"], LINE_NO)
    product_window = Window.partitionBy("product_id").orderBy("order_date")
    price_changed = ~F.col("unit_price").eqNullSafe(
        F.lag("unit_price").over(product_window)
    )
    periods = (
        daily_prices.withColumn("changed", price_changed)
        .withColumn("period", F.count_if("changed").over(product_window))
        .groupBy("product_id", "period", "unit_price")
        .agg(F.min("order_date").alias("valid_from"), F.count("*").alias("priced_days"))
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("product_id").orderBy("valid_from")
    )
    return periods.select(
        "product_id",
        "valid_from",
        valid_to.alias("valid_to"),
        "unit_price",
        "priced_days",
    )

"""Schemas and readers for the seven freight warehouse tables and their flat source export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallydock.schema import LINE_NO, Field, ForeignKey, TableSpec, YearPartitions
from tallydock.sources.csv import FILE_NAME, CsvLayout
from tallydock.sources.tables import read_declared_tables, read_parquet

# Allowed values for the status and service level columns.
ORDER_STATUSES = ("Completed", "Processing", "Cancelled")
SERVICE_LEVELS = ("Standard", "Express", "Overnight", "Freight")
DELIVERY_STATUSES = ("Delivered", "In Transit", "Delayed", "Cancelled")

# Years that get a dedicated partition in a new warehouse.
INITIAL_PARTITIONS = YearPartitions((2024, 2025, 2026))

ID = LongType()
TEXT = StringType()
DAY = DateType()
PRICE = DecimalType(10, 2)

WAREHOUSES = TableSpec(
    "warehouses",
    (
        Field("warehouse_id", ID),
        Field("warehouse_name", TEXT, max_length=150),
        Field("warehouse_city", TEXT, max_length=150),
        Field("warehouse_region", TEXT, max_length=150),
    ),
    key=("warehouse_id",),
)

CARRIERS = TableSpec(
    "carriers",
    (Field("carrier_id", ID), Field("carrier_name", TEXT, max_length=150)),
    key=("carrier_id",),
    unique_name="carrier_name",
)

PRODUCTS = TableSpec(
    "products",
    (
        Field("product_id", ID),
        Field("product_name", TEXT, max_length=255),
        Field("category", TEXT, max_length=100),
        Field("unit_price", PRICE, minimum=0),
    ),
    key=("product_id",),
    amount="unit_price",
)

CUSTOMERS = TableSpec(
    "customers",
    (
        Field("customer_id", ID),
        Field("customer_name", TEXT, max_length=150),
        Field("email", TEXT, required=False, max_length=255),
        Field("customer_city", TEXT, max_length=100),
        Field("customer_region", TEXT, required=False, max_length=50),
        Field("customer_country", TEXT, max_length=50, default="Ghana"),
    ),
    key=("customer_id",),
)

ORDERS = TableSpec(
    "orders",
    (
        Field("order_id", ID),
        Field("customer_id", ID),
        Field("warehouse_id", ID),
        Field("order_date", DAY),
        Field("order_status", TEXT, max_length=20, allowed=ORDER_STATUSES),
    ),
    key=("order_id", "order_date"),
    foreign_keys=(
        ForeignKey("customer", ("customer_id",), CUSTOMERS.name),
        ForeignKey("warehouse", ("warehouse_id",), WAREHOUSES.name),
    ),
    partition_date="order_date",
)

ORDER_ITEMS = TableSpec(
    "order_items",
    (
        Field("order_item_id", ID),
        Field("order_id", ID),
        Field("order_date", DAY),
        Field("product_id", ID),
        Field("quantity", IntegerType(), minimum=1),
        Field("unit_price", PRICE),
        Field("line_total", DecimalType(12, 2)),
    ),
    key=("order_item_id",),
    foreign_keys=(
        ForeignKey("order", ORDERS.key, ORDERS.name),
        ForeignKey("product", ("product_id",), PRODUCTS.name),
    ),
    amount="line_total",
)

SHIPMENTS = TableSpec(
    "shipments",
    (
        Field("shipment_id", ID),
        Field("order_id", ID),
        Field("carrier_id", ID),
        Field("service_level", TEXT, max_length=20, allowed=SERVICE_LEVELS),
        Field("ship_date", DAY),
        Field("expected_delivery_date", DAY),
        Field("actual_delivery_date", DAY, required=False),
        Field("delivery_status", TEXT, max_length=20, allowed=DELIVERY_STATUSES),
        Field("shipping_cost", PRICE, minimum=0),
    ),
    key=("shipment_id", "ship_date"),
    foreign_keys=(ForeignKey("carrier", ("carrier_id",), CARRIERS.name),),
    partition_date="ship_date",
    amount="shipping_cost",
)

# Shipments lack the date part of the composite order key, so this foreign key is reported on but never enforced.
SHIPMENT_ORDER_FK = ForeignKey("order", ("order_id",), ORDERS.name)

# In load order: parents before children.
TABLES = (WAREHOUSES, CARRIERS, PRODUCTS, CUSTOMERS, ORDERS, ORDER_ITEMS, SHIPMENTS)

ORDER_KEY = list(ORDERS.key)

# The columns of a flat export, in their usual order.
EXPORT_COLUMNS = """
    order_item_id order_id order_date order_status
    customer_id customer_name email customer_city customer_region customer_country
    warehouse_id warehouse_name warehouse_city warehouse_region
    product_id product_name category unit_price quantity line_total
    shipment_id carrier_id carrier_name service_level
    ship_date expected_delivery_date actual_delivery_date delivery_status shipping_cost
""".split()

# Each export column inherits its type and constraints from the first table that defines it.
EXPORT_FIELDS = tuple(
    next(f for spec in TABLES for f in spec.fields if f.name == name)
    for name in EXPORT_COLUMNS
)


def _widen_export_type(data_type: DataType) -> DataType:
    """Widen a table's numeric type for reading exports, so out-of-range values can be detected and rejected."""
    if isinstance(data_type, DecimalType):
        return DecimalType(18, 2)
    return LongType() if isinstance(data_type, IntegerType) else data_type


EXPORT_LAYOUT = CsvLayout(
    StructType(
        [
            StructField(field.name, _widen_export_type(field.data_type))
            for field in EXPORT_FIELDS
        ]
    ),
    defaults=CUSTOMERS.defaults,
)
EXPORT_SCHEMA = StructType([StructField(LINE_NO, ID), *EXPORT_LAYOUT.schema])
ARCHIVE_SCHEMA = StructType(
    [
        StructField(LINE_NO, ID),
        StructField(FILE_NAME, TEXT),
        StructField("line_text", TEXT),
    ]
)


def read_export(
    spark: SparkSession, data_dir: str, name: str = "order_export"
) -> DataFrame:
    """Read a raw flat export with one row per order line, numbered by ``line_no``."""
    return read_parquet(spark, data_dir, name, EXPORT_SCHEMA)


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived CSV exports with one row per unparsed line."""
    return read_parquet(spark, data_dir, "export_lines", ARCHIVE_SCHEMA)


def read_stored(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> dict[str, DataFrame]:
    """Read the given warehouse tables (all seven by default), keyed by table name.

    ``data_dir`` is either the target of a load or a directory of ``stored_<table>.parquet`` copies.
    """
    return read_declared_tables(
        spark, data_dir, {f"stored_{spec.name}": spec for spec in specs or TABLES}
    )

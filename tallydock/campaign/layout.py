"""File layouts that enable data skipping on campaign table lookups, in place of database indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallydock.campaign.tables import CUSTOMERS, EVENTS, OFFERS
from tallydock.schema import TableSpec
from tallydock.sources.store import TableStore, TableVersion

# Low-cardinality columns come first, so each forms long runs in which the next column is also sorted and Parquet
# statistics can prune on any of them. The id comes last so that a skewed value can be split across many files.
_SORT_ORDERS = {
    EVENTS.name: ("event_type", "offer_id", "time_hours", "event_id"),
    CUSTOMERS.name: ("age", "income", "customer_id"),
    OFFERS.name: ("offer_id",),
}

# The sort order scatters each customer's rows, so a Bloom filter prunes row groups for customer lookups. Row groups
# are kept small enough for the filter to stay selective.
_WRITER_OPTIONS = {
    "parquet.bloom.filter.enabled#customer_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(2 * 1024 * 1024),
    "parquet.block.size": str(16 * 1024 * 1024),
}


def stage_clustered(store: TableStore, spec: TableSpec, df: DataFrame) -> TableVersion:
    """Stage a campaign table, range-partitioned and sorted by its common lookup columns."""
    sort_columns = _SORT_ORDERS[spec.name]
    return store.stage(
        spec.name,
        df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns),
        **_WRITER_OPTIONS,
    )

"""Tests that the approximate jobs match exact results within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tallydock.freight.tables import EXPORT_COLUMNS
from tallydock.plans.campaign_reports import approx_offer_reach
from tallydock.plans.export_profiling import (
    approx_column_cardinality,
    approx_heavy_keys,
)
from tallydock.plans.freight_reports import approx_cost_quantiles
from tests.support import open_duckdb


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request, folders):
    return folders[request.param]


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_column_cardinalities(spark, folder):
    actual = {
        row[0]: row[1:] for row in approx_column_cardinality(spark, folder).collect()
    }
    assert sorted(actual) == sorted(EXPORT_COLUMNS)
    export = open_duckdb(folder).table("order_export")
    for column in EXPORT_COLUMNS:
        non_null_count, distinct_count = export.aggregate(
            f"count({column}), count(DISTINCT {column})"
        ).fetchall()[0]
        assert actual[column] == (non_null_count, approx_count(distinct_count))


def test_heavy_hitters(spark, folder):
    actual = approx_heavy_keys(spark, folder).collect()
    export = open_duckdb(folder).table("order_export")
    for column in ("customer_id", "product_id", "warehouse_id", "carrier_id"):
        counts = Counter(value for (value,) in export.select(column).fetchall())
        total, heavy_hitters = counts.total(), {
            row.key_value: row for row in actual if row.column_name == column
        }
        counts.pop(None, None)
        assert {key for key, count in counts.items() if count >= 0.01 * total} <= set(
            heavy_hitters
        )
        for key, row in heavy_hitters.items():
            assert counts[key] >= 0.005 * total
            assert abs(row.approx_rows - counts[key]) <= 0.005 * total
            assert row.total_rows == total


def test_cost_quantiles(spark, folder):
    query = "SELECT year(ship_date), carrier_id, service_level, list(shipping_cost) FROM stored_shipments GROUP BY ALL"
    groups = {
        row[:3]: sorted(row[3]) for row in open_duckdb(folder).sql(query).fetchall()
    }
    actual = {
        row[:3]: row[3:] for row in approx_cost_quantiles(spark, folder).collect()
    }
    assert set(actual) == set(groups)
    for group, (size, *estimates) in actual.items():
        assert size == len(groups[group]) and estimates == sorted(estimates)
        for quantile, cost in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(groups[group], cost) + 1
            max_rank = bisect_right(groups[group], cost)
            tolerance = 0.002 * size + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * size <= max_rank + tolerance
            )


def test_offer_reach(spark, folder):
    query = """
        WITH views AS (
            SELECT DISTINCT offer_id, time_hours // 24 AS day, customer_id
            FROM campaign_events
            WHERE event_type = 'offer viewed' AND offer_id IS NOT NULL AND day IS NOT NULL AND customer_id IS NOT NULL
        )
        SELECT DISTINCT offer_id, day, count(*) OVER (PARTITION BY offer_id, day),
               count(DISTINCT customer_id) OVER (PARTITION BY offer_id ORDER BY day)
        FROM views
    """
    expected = {
        row[:2]: (approx_count(row[2]), approx_count(row[3]))
        for row in open_duckdb(folder).sql(query).fetchall()
    }
    assert {
        row[:2]: row[2:] for row in approx_offer_reach(spark, folder).collect()
    } == expected

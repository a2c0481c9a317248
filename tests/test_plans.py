"""Tests for physical plan properties that affect performance on a cluster."""

from __future__ import annotations

import inspect
import re

import pytest

from tallydock.freight import checks
from tallydock.freight.tables import read_stored
from tallydock.plans import (
    campaign_reports,
    export_profiling,
    freight_checks,
    freight_reports,
)
from tallydock.plans.registry import discover_jobs
from tests.support import get_final_plan

READ_ONLY_MODULES = {
    module.__name__
    for module in (campaign_reports, export_profiling, freight_checks, freight_reports)
}
MATERIALIZING_JOBS = {
    "frequent_product_sets",
    "customer_duplicate_clusters",
    "offer_path_attribution",
    "surrogate_key",
}
LAZY_JOBS = [
    name
    for name, job in discover_jobs().items()
    if job.__module__ in READ_ONLY_MODULES
    and name not in MATERIALIZING_JOBS
    and "target" not in inspect.signature(job).parameters
]


def get_job_plan(spark, job_name: str, folder: str) -> str:
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return (
        discover_jobs()[job_name](spark, folder)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_reports_do_not_require_broadcasts_cross_joins_or_python_udfs(
    shuffling, folders, name
):
    assert not re.search(
        "Broadcast|Cartesian|Python|Pandas",
        get_job_plan(shuffling, name, folders["small"]),
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "entity_carriers",
            "ReadSchema: struct<line_no:bigint,carrier_id:bigint,carrier_name:string>",
        ),
        ("entity_carriers", "partial_min_by"),
        (
            "offer_summary",
            "ReadSchema: struct<event_id:bigint,offer_id:bigint,event_type:string>",
        ),
        ("offer_influence", "EqualTo(event_type,transaction)"),
        ("overdue_shipments", "LessThan(expected_delivery_date,2026-06-30)"),
        ("top_products", "row_number(), 10, Partial"),
        ("entity_preview", "TakeOrderedAndProject(limit=15"),
    ],
)
def test_data_is_reduced_before_shuffle(shuffling, folders, name, expected):
    assert expected in get_job_plan(shuffling, name, folders["small"])


@pytest.mark.parametrize(
    ("name", "scans"),
    [("constraint_audit", 2), ("entity_conflicts", 7), ("profile_dependencies", 1)],
)
def test_jobs_avoid_redundant_export_scans(shuffling, folders, name, scans):
    shuffling.conf.set("spark.sql.maxMetadataStringLength", "2000")
    assert (
        get_final_plan(discover_jobs()[name](shuffling, folders["small"])).count(
            "order_export.parquet"
        )
        == scans
    )


def test_validation_scans_each_table_once(shuffling, folders):
    assert (
        get_final_plan(
            checks.validate_tables(read_stored(shuffling, folders["small"]))
        ).count("FileScan")
        == 7
    )

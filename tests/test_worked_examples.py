"""Test reports and data quality checks against hand-computed results covering ties, nulls and boundary values.

Each expected table lists all output columns in order, prefixes key columns with ``*``, and represents null as ``-``.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tallydock.campaign.tables import COMPLETED, RECEIVED, TRANSACTION, VIEWED
from tallydock.plans.registry import discover_jobs
from tests import awkward
from tests.support import assert_same_rows, make_export_row


@pytest.fixture
def expect(spark, tmp_path_factory):
    def assert_job_output(
        job_name: str, tables: dict, expected: str, where: str = "true"
    ) -> None:
        result_df = discover_jobs()[job_name](
            spark, str(awkward.write(tmp_path_factory.mktemp(job_name), tables))
        )
        header, _, body = expected.partition("===")
        assert result_df.columns == header.replace("*", "").split()
        key_columns = [name[1:] for name in header.split() if name.startswith("*")]
        rows = result_df.selectExpr("*", f"{where} AS is_shown").collect()
        assert len({tuple(row[name] for name in key_columns) for row in rows}) == len(
            rows
        )
        actual_rows = [
            [
                "-" if value is None else str(value).replace(" ", "_")
                for value in row[:-1]
            ]
            for row in rows
            if row[-1]
        ]
        assert_same_rows(actual_rows, map(str.split, body.strip().splitlines()))

    return assert_job_output


def make_row(number: int, **overrides) -> dict:
    """Build an export row, also usable in any stored table. Dates and monetary amounts may be passed as strings."""
    for name, value in overrides.items():
        if value is not None and name.endswith("_date"):
            overrides[name] = date.fromisoformat(value)
        elif value is not None and name in (
            "unit_price",
            "line_total",
            "shipping_cost",
        ):
            overrides[name] = Decimal(value)
    return make_export_row(number, **overrides)


def make_table_rows(table_name: str, *rows: tuple) -> dict:
    columns = awkward.SCHEMAS[table_name].names
    return {
        table_name: [
            make_row(0, **dict(zip(columns, row, strict=True))) for row in rows
        ]
    }


# Order 1 is stored under two dates. Orphaned foreign keys: warehouse 9, customer 9, product 9, carrier 9 and order 8.
WAREHOUSE = {
    **make_table_rows("stored_warehouses", (1, "Hub", "Town", "North")),
    **make_table_rows("stored_carriers", (1, "Road")),
    **make_table_rows(
        "stored_products", (1, "Rope", "Tools", "5"), (2, "Saw", "Tools", "5")
    ),
    **make_table_rows(
        "stored_customers", (1, "Ann", "ann@mail.example", "Town", "South", "Land")
    ),
    **make_table_rows(
        "stored_orders",
        (1, 1, 1, "2024-01-01", "Completed"),
        (1, 1, 1, "2024-01-07", "Processing"),
        (2, 9, 1, "2024-01-08", "Completed"),
        (3, 9, 1, "2024-01-08", "Cancelled"),
        (4, 1, 9, "2025-01-31", "Completed"),
        (5, 1, 9, "2025-02-01", "Completed"),
    ),
    **make_table_rows(
        "stored_order_items",
        (1, 1, "2024-01-01", 2, 2, "5", "10"),
        (2, 1, "2024-01-01", 9, 1, "-3", "-3"),
        (3, 1, "2024-01-07", 1, 1, "4", "4"),
        (4, 2, "2024-01-08", 1, 2, "3", "6"),
        (5, 3, "2024-01-08", 1, 1, "99", "99"),
        (6, 4, "2025-01-31", 1, 5, "5", "25.01"),
        (7, 4, "2025-01-31", 9, 1, "2", "2"),
        (8, 5, "2025-02-02", 1, 1, "77", "77"),
    ),
    **make_table_rows(
        "stored_shipments",
        (
            1,
            1,
            1,
            "Express",
            "2024-01-01",
            "2024-01-01",
            "2024-01-01",
            "Delivered",
            "1",
        ),
        (2, 1, 1, "Express", "2023-12-31", "2024-01-02", "2024-01-03", "Delayed", "2"),
        (
            3,
            2,
            1,
            "Express",
            "2024-01-08",
            "2024-01-09",
            "2024-01-07",
            "Delivered",
            "4",
        ),
        (
            4,
            4,
            1,
            "Freight",
            "2025-02-01",
            "2025-02-09",
            "2025-02-03",
            "Cancelled",
            "8",
        ),
        (5, 4, 9, "Freight", "2026-06-01", "2026-06-29", None, "Delayed", "16"),
        (6, 8, 1, "Freight", "2026-06-01", "2026-06-30", None, "In Transit", "32"),
        (6, 8, 1, "Freight", "2026-06-02", "2026-06-03", None, "Delivered", "64"),
    ),
}

# Customer 1 and event 5 are duplicated. Orphaned foreign keys: customer 9 and offer 9.
CAMPAIGN = {
    **make_table_rows(
        "loyalty_customers",
        (1, 25, 30_000),
        (1, 25, 30_000),
        (2, 118, None),
        (3, 17, 29_999),
    ),
    **make_table_rows(
        "offers",
        (1, "informational", 0, 0, 10),
        (2, "bogo", 5, 5, 2),
        (3, "discount", 5, 5, None),
    ),
    **make_table_rows(
        "campaign_events",
        (1, 1, 1, RECEIVED, -2),
        (2, 1, 1, VIEWED, -2),
        (3, 1, 2, RECEIVED, 3),
        (4, 1, 2, VIEWED, 5),
        (5, 1, 2, COMPLETED, 5),
        (5, 1, 2, COMPLETED, 5),
        (6, 1, None, TRANSACTION, 5),
        (7, 1, 9, TRANSACTION, 8),
        (8, 1, None, TRANSACTION, 9),
        (9, 2, 2, RECEIVED, 24),
        (10, 2, 2, COMPLETED, 24),
        (11, 2, 2, VIEWED, 27),
        (12, 2, 1, VIEWED, 27),
        (13, 2, None, TRANSACTION, 27),
        (14, 9, 2, RECEIVED, 24),
        (15, None, 3, "Offer received", None),
    ),
}


def test_sales_reports(expect):
    expected_daily_operations = """
        *warehouse_id *order_date order_count completed processing cancelled units revenue revenue_7d ===
        1 2024-01-01 1 1 0 0 3  7.00  7.00
        1 2024-01-07 1 0 1 0 1  4.00 11.00
        1 2024-01-08 2 1 0 1 2  6.00 10.00
        9 2025-01-31 1 1 0 0 6 27.01 27.01
        9 2025-02-01 1 1 0 0 0  0.00 27.01
    """
    expect("daily_hub_operations", WAREHOUSE, expected_daily_operations)
    expected_rollup = """
        *detail_level *order_year *warehouse_region *category revenue units order_count customer_count ===
        3 2024 North Tools 20.00  5 3 2
        3 2024 North -     -3.00  1 1 1
        3 2025 -     Tools 25.01  5 1 1
        3 2025 -     -      2.00  1 1 1
        2 2024 North -     17.00  6 3 2
        2 2025 -     -     27.01  6 1 1
        1 2024 -     -     17.00  6 3 2
        1 2025 -     -     27.01  6 1 1
        0 -    -     -     44.01 12 4 2
    """
    expect("revenue_rollup", WAREHOUSE, expected_rollup)
    expected_growth = """
        *category *order_month revenue revenue_ytd prior_revenue growth_pct ===
        Tools 2024-01-01 20.00 20.00 -     -
        Tools 2025-01-01 25.01 25.01 20.00 25.05
        -     2024-01-01 -3.00 -3.00 -     -
        -     2025-01-01  2.00  2.00 -3.00 -
    """
    expect("revenue_year_over_year", WAREHOUSE, expected_growth)
    expected_top_products = """
        *order_year *warehouse_id *product_rank product_id product_name revenue units ===
        2024 1 1 1 Rope 10.00 3
        2024 1 2 2 Saw  10.00 2
        2024 1 3 9 -    -3.00 1
        2025 9 1 1 Rope 25.01 5
        2025 9 2 9 -     2.00 1
    """
    expect("top_products", WAREHOUSE, expected_top_products)
    expected_retention = """
        *cohort_month *months_since cohort_size active_customers retention_pct ===
        2024-01-01  0 2 2 100.00
        2024-01-01 12 2 1  50.00
        2024-01-01 13 2 1  50.00
    """
    expect("customer_cohort_retention", WAREHOUSE, expected_retention)
    expected_fulfilment = """
        *order_id *order_date order_status item_count units order_value shipment_count freight_cost lead_days
        all_on_time ===
        1 2024-01-01 Completed  2 3  7.00 2  3.00  2 False
        1 2024-01-07 Processing 1 1  4.00 0  0.00  - -
        2 2024-01-08 Completed  1 2  6.00 1  4.00 -1 True
        3 2024-01-08 Cancelled  1 1 99.00 0  0.00  - -
        4 2025-01-31 Completed  2 6 27.01 2 24.00  - -
        5 2025-02-01 Completed  0 0  0.00 0  0.00  - -
    """
    expect("order_fulfilment", WAREHOUSE, expected_fulfilment)


def test_delivery_reports(expect):
    expected_performance = """
        *ship_year *carrier_id carrier_name shipment_count delivered on_time on_time_pct mean_transit_days
        total_cost ===
        2023 1 Road 1 1 0   0.00  3.00  2.00
        2024 1 Road 2 2 2 100.00 -0.50  5.00
        2025 1 Road 1 1 1 100.00  2.00  8.00
        2026 1 Road 2 0 0 -      -     96.00
        2026 9 -    1 0 0 -      -     16.00
    """
    expect("delivery_performance", WAREHOUSE, expected_performance)
    expected_transit_times = """
        *warehouse_region *customer_region *service_level shipment_count late_count p50_days p90_days max_days ===
        North South Express 2 1 0 3 3
        -     South Freight 1 0 2 2 2
    """
    expect("lane_transit_times", WAREHOUSE, expected_transit_times)
    expected_overdue = """
        *shipment_id *ship_date order_id expected_delivery_date days_overdue carrier_name customer_id email ===
        5 2026-06-01 4 2026-06-29 1 - 1 ann@mail.example
    """
    expect("overdue_shipments", WAREHOUSE, expected_overdue)
    expected_in_transit = """
        *carrier_id *report_date shipped arrived in_transit ===
        1 2024-01-01 1 1 1
        1 2024-01-03 0 1 0
        1 2026-06-01 1 0 1
        1 2026-06-02 1 0 2
        9 2026-06-01 1 0 1
    """
    expect(
        "shipments_in_transit",
        WAREHOUSE,
        expected_in_transit,
        where="shipped + arrived > 0",
    )


def test_warehouse_checks(expect):
    expected_validation = """
        *check_name is_blocking checked_rows violations ===
        orders.customer       True  6 2
        orders.warehouse      True  6 2
        order_items.product   True  8 2
        order_items.order     True  8 1
        shipments.carrier     True  7 1
        shipments.order       False 7 2
        orders.has_items      False 6 1
        orders.has_shipment   False 6 1
        orders.single_date    False 6 2
        shipments.single_date False 7 2
    """
    expect("warehouse_validation", WAREHOUSE, expected_validation)
    expected_inconsistencies = """
        *check_name *record_id *record_date ===
        wrong_line_total         6 2025-01-31
        shipped_before_order     2 2023-12-31
        delivered_before_shipped 3 2024-01-08
        delivered_without_date   6 2026-06-02
    """
    expect("check_consistency", WAREHOUSE, expected_inconsistencies)


def test_export_checks(expect):
    export_rows = [
        make_row(
            1,
            order_date="2024-01-07",
            quantity=0,
            unit_price="0",
            email=None,
            category="x" * 100 + " ",
        ),
        make_row(
            2,
            order_id=1,
            order_status=" completed",
            carrier_id=2,
            carrier_name=" Road",
            shipping_cost="-0.01",
        ),
        make_row(
            3,
            order_item_id=2,
            carrier_id=3,
            carrier_name="Road",
            category="x" * 101,
            quantity=2**31,
        ),
        make_row(
            4,
            order_item_id=None,
            order_id=None,
            shipment_id=None,
            line_total="9999999999.99",
        ),
    ]
    tables = {**WAREHOUSE, **CAMPAIGN, "order_export": export_rows}
    expected_audit = """
        *table_name *constraint_type *column_name violations ===
        carriers    unique      carrier_name  2
        orders      not_null    order_id      1
        orders      primary_key order_id      1
        order_items not_null    order_item_id 1
        order_items not_null    order_id      1
        order_items primary_key order_item_id 1
        order_items check       quantity      1
        order_items foreign_key order_id      1
        shipments   not_null    shipment_id   1
        shipments   not_null    order_id      1
        shipments   primary_key shipment_id   1
        shipments   check       shipping_cost 1
    """
    expect("constraint_audit", tables, expected_audit, where="violations > 0")
    expected_rule_violations = """
        *line_no *column_name rule_name bad_value ===
        1 quantity      range          0
        2 order_status  allowed_values completed
        2 shipping_cost range          -0.01
        4 order_item_id not_null       -
        4 order_id      not_null       -
        4 shipment_id   not_null       -
    """
    expect("check_row_rules", tables, expected_rule_violations)
    expected_limit_violations = """
        *line_no *column_name rule_name text_length ===
        3 category too_long  101
        3 quantity too_large -
    """
    expect("check_type_limits", tables, expected_limit_violations)
    expected_pk_violations = """
        *table_name *key_value row_count version_count ===
        order_export      2 2 2
        order_export      - 1 1
        loyalty_customers 1 2 1
        campaign_events   5 2 1
    """
    expect("check_primary_key", tables, expected_pk_violations)
    expected_composite_key_violations = """
        *table_name *record_id key_date finding stored_rows ===
        orders    1 2024-01-07 duplicate_key 2
        orders    3 2025-03-01 other_date    1
        orders    - 2025-03-01 null_key      0
        shipments 1 2025-03-02 other_date    1
        shipments 2 2025-03-02 other_date    1
        shipments 3 2025-03-02 other_date    1
        shipments - 2025-03-02 null_key      0
    """
    expect("check_composite_key", tables, expected_composite_key_violations)
    expect(
        "check_unique",
        tables,
        "*carrier_name carrier_count carrier_ids === Road 3 [1,_2,_3]",
    )
    expected_fk_violations = "*order_item_id order_id order_date header_date line_no === 2 1 2025-03-01 2024-01-07 2"
    expect("check_composite_foreign_key", tables, expected_fk_violations)


def test_export_profiles(expect):
    first_row = make_row(
        1,
        customer_city="ACRE ",
        email=None,
        order_date="2025-01-01",
        unit_price="3",
        line_total="3",
    )
    export_rows = [
        first_row,
        {**first_row, "line_no": 2},
        make_row(
            3,
            order_id=1,
            customer_city="Acre",
            order_date="2025-01-01",
            unit_price="9",
            line_total="4",
        ),
        make_row(
            4,
            customer_city=" ",
            order_date="2025-01-05",
            unit_price="3",
            line_total=None,
        ),
        make_row(7, customer_city=None, order_date="2025-01-06", unit_price="4"),
    ]
    tables = {**WAREHOUSE, "order_export": export_rows}
    expected_profile = """
        row_count column_count duplicate_rows missing_cells missing_per_100_rows missing_cell_pct ===
        5 29 1 4 80.00 2.76
    """
    expect("export_profile", tables, expected_profile)
    expected_null_counts = """
        *column_name nulls_raw blank_values padded_values nulls_clean ===
        email         2 0 0 0
        customer_city 1 1 2 1
        line_total    1 0 0 1
    """
    expect(
        "profile_null_counts",
        tables,
        expected_null_counts,
        where="nulls_raw + blank_values + padded_values > 0",
    )
    expected_spellings = """
        *stage_name *list_position customer_city first_line_no row_count ===
        raw   1 ACRE_ 1 2
        raw   2 Acre  3 1
        raw   4 -     7 1
        clean 1 Acre  1 2
        clean 3 -     7 1
    """
    expect(
        "profile_city_spellings", tables, expected_spellings, where="first_line_no != 4"
    )
    expected_conflicts = """
        *table_name *record_id *column_name value_count kept_line_no conflict_line_no ===
        customers 1 email         2 1 3
        customers 1 customer_city 3 1 4
        products  1 unit_price    3 1 3
    """
    expect("entity_conflicts", tables, expected_conflicts)
    expected_dependencies = """
        *key_column *column_name key_count conflicting_keys dependency_holds ===
        order_id order_item_id 3 1 False
        order_id email         3 1 False
        order_id unit_price    3 1 False
        order_id line_total    3 1 False
        order_id shipment_id   3 1 False
    """
    expect(
        "profile_dependencies",
        tables,
        expected_dependencies,
        where="key_count > 1 AND conflicting_keys > 0",
    )
    expected_price_history = """
        *product_id *valid_from valid_to unit_price priced_days ===
        1 2025-01-01 2025-01-06 3.00 2
        1 2025-01-06 -          4.00 1
    """
    expect("product_price_history", tables, expected_price_history)
    expected_reconciliation = """
        *order_id export_items stored_items export_total stored_total match_status ===
        1 2 3  7.00 11.00 different
        2 0 1  0.00  6.00 only_stored
        3 0 1  0.00 99.00 only_stored
        4 1 2  0.00 27.01 different
        5 0 1  0.00 77.00 only_stored
        7 1 0 10.00  0.00 only_export
    """
    expect("export_reconciliation", tables, expected_reconciliation)


def test_offer_funnels(expect):
    expected_summary = """
        *offer_id offer_type difficulty reward duration total_received total_viewed total_completed
        completion_rate_pct ===
        1 informational 0 0 10 1 2 0  0.00
        2 bogo          5 5  2 3 2 2 66.67
        3 discount      5 5  - 0 0 0 -
    """
    expect("offer_summary", CAMPAIGN, expected_summary)
    expected_top_offers = """
        offer_rank *offer_id offer_type total_received total_completed completion_rate_pct ===
        1 2 bogo          3 2 66.67
        2 1 informational 1 0  0.00
        3 3 discount      0 0 -
    """
    expect("top_offers", CAMPAIGN, expected_top_offers)
    expected_funnel = """
        *event_id customer_id offer_id received_at viewed_at completed_at outcome ===
         1 1 1 -2 -2  - viewed_only
         3 1 2  3  5  5 completed_after_view
         9 2 2 24  - 24 completed_unseen
        14 9 2 24  -  - ignored
    """
    expect("offer_receipt_funnel", CAMPAIGN, expected_funnel)
    expected_reach = """
        *offer_id offer_type customers_received customers_viewed customers_completed customers_all_three ===
        1 informational 1 2 0 0
        2 bogo          3 2 2 2
        3 discount      0 0 0 0
    """
    expect("offer_reach", CAMPAIGN, expected_reach)
    expected_demographics = """
        *offer_type *income_bucket *age_group customer_count total_received total_viewed total_completed
        completion_rate_pct ===
        informational Lower-Mid_Income 25–34 1 1 1 0   0.00
        bogo          Lower-Mid_Income 25–34 1 1 1 1 100.00
        informational -                -     1 0 1 0 -
        bogo          -                -     1 1 1 1 100.00
    """
    expect("offer_demographics", CAMPAIGN, expected_demographics)
    expected_hourly_activity = """
        *day *hour_of_day received viewed completed transactions other_events active_customers ===
        0 -2 1 1 0 0 0 1
        0  3 1 0 0 0 0 1
        0  5 0 1 1 1 0 1
        0  8 0 0 0 1 0 1
        0  9 0 0 0 1 0 1
        1  0 2 0 1 0 0 2
        1  3 0 2 0 1 0 1
        -  - 0 0 0 0 1 0
    """
    expect("campaign_activity", CAMPAIGN, expected_hourly_activity)


def test_purchase_attribution(expect):
    expected_attribution = """
        *event_id customer_id time_hours view_event_id offer_id hours_after_view ===
         6 1  5  4 2  0
         7 1  8  2 1 10
         8 1  9  - -  -
        13 2 27 12 1  0
    """
    expect("last_view_attribution", CAMPAIGN, expected_attribution)
    expected_pairs = """
        *view_event_id *transaction_event_id offer_id customer_id view_time hours_after_view ===
         2  6 1 1 -2  7
         2  7 1 1 -2 10
        12 13 1 2 27  0
    """
    expect("view_transaction_pairs", CAMPAIGN, expected_pairs)
    expected_influence = """
        *offer_id offer_type offer_duration_hours total_viewed influenced_transactions transactions_per_view ===
        1 informational 10 2 3 1.50
    """
    expect("offer_influence", CAMPAIGN, expected_influence)
    expected_exposure = """
        *customer_id exposed_hours other_hours exposed_transactions other_transactions ===
        1  9 711 2 1
        2 11 709 1 0
        3  0 720 0 0
    """
    expect("offer_exposure_rates", CAMPAIGN, expected_exposure)


def test_campaign_checks(expect):
    expected_audit = """
        table_name *constraint_name constraint_type is_blocking checked_rows violations ===
        loyalty_customers pk_customers       primary_key True   4 2
        offers            pk_offers          primary_key True   3 0
        campaign_events   pk_events          primary_key True  16 2
        campaign_events   fk_events_customer foreign_key True  16 1
        campaign_events   fk_events_offer    foreign_key True  16 1
        loyalty_customers chk_customers_age  check       False  4 1
    """
    expect("campaign_constraint_audit", CAMPAIGN, expected_audit)
    expected_orphans = """
        *event_id *constraint_name missing_id event_type time_hours ===
         7 fk_events_offer    9 transaction     8
        14 fk_events_customer 9 offer_received 24
    """
    expect("check_event_references", CAMPAIGN, expected_orphans)
    expected_distribution = """
        *dimension_name *bucket_label list_position customer_count ===
        income_bucket Low_Income       1 1
        income_bucket Lower-Mid_Income 2 1
        income_bucket -                3 1
        age_group     25–34            1 1
        age_group     Under_25         2 1
        age_group     -                3 1
    """
    expect("demographic_distribution", CAMPAIGN, expected_distribution)

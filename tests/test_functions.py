from __future__ import annotations

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydock.campaign.features import AGE_GROUPS, INCOME_BUCKETS, with_time_features
from tallydock.freight.tables import INITIAL_PARTITIONS, TABLES
from tallydock.functions.numbers import TOTAL_TYPE, Bands, percentage, ratio
from tallydock.functions.text import WHITE_SPACE, strip, title_case
from tallydock.schema import group_by_dependency_level
from tests.support import make_df

fast_settings = settings(max_examples=8, deadline=None, database=None, derandomize=True)
texts = st.text(WHITE_SPACE + "   aZzß'-.3~!éÉɔƆǆǅİıΣσŉª名🚚\u0301\u200b", max_size=10)
amounts = st.decimals(-(10**15), 10**15, places=2) | st.integers(-400, 400).map(Decimal)


@fast_settings
@given(st.lists(texts, min_size=100, max_size=100))
def test_strip_matches_python(spark, values):
    rows = make_df(spark, zip(values), "text string").select(strip("text")).collect()
    assert [row[0] for row in rows] == [value.strip() for value in values]


@fast_settings
@given(st.lists(texts, min_size=100, max_size=100))
def test_title_case_matches_python(spark, values):
    rows = (
        make_df(spark, zip(values), "text string").select(title_case("text")).collect()
    )
    assert [row[0] for row in rows] == [reference_title_case(value) for value in values]


def reference_title_case(value: str) -> str:
    runs = groupby(value, key=lambda char: char.islower() or char.istitle())
    return "".join("".join(run).title() for _, run in runs)


def test_title_case_capitalizes_after_any_uncased_character(spark):
    cases = {
        "ACRE-END": "Acre-End",
        "o'dell  town": "O'Dell  Town",
        "3rd ave": "3Rd Ave",
        "": "",
        None: None,
    }
    assert (
        dict(
            make_df(spark, zip(cases), "text string")
            .select("text", title_case("text"))
            .collect()
        )
        == cases
    )


@fast_settings
@given(st.lists(st.tuples(amounts, amounts), min_size=50, max_size=50))
def test_percentage_is_exact(spark, pairs):
    rows = (
        make_df(spark, pairs, f"part {TOTAL_TYPE}, whole {TOTAL_TYPE}")
        .select(percentage("part", "whole", TOTAL_TYPE))
        .collect()
    )
    with localcontext(prec=60):
        expected = [
            (100 * a / b).quantize(Decimal("0.01"), ROUND_HALF_UP) if b > 0 else None
            for a, b in pairs
        ]
    assert [row[0] for row in rows] == expected


def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = [
        (2300, 160, "14.38"),
        (201, 200, "1.01"),
        (-201, 200, "-1.01"),
        (5 * 10**15 - 1, 10**18, "0.00"),
    ]
    rows = (
        make_df(spark, cases, "a bigint, b bigint, expected string")
        .select("expected", ratio("a", "b"))
        .collect()
    )
    assert all(Decimal(expected) == actual for expected, actual in rows)


def test_band_labels_change_at_boundaries(spark):
    for bands in (INCOME_BUCKETS, AGE_GROUPS):
        cases = {None: None}
        for index, edge in enumerate(bands.edges):
            cases |= {edge - 1: bands.labels[index], edge: bands.labels[index + 1]}
        assert (
            dict(
                make_df(spark, zip(cases), "value int")
                .select("value", bands.label("value"))
                .collect()
            )
            == cases
        )
    with pytest.raises(ValueError):
        Bands((2, 1), ("a", "b", "c"))


def test_time_features_truncate_toward_zero(spark):
    events_df = make_df(spark, zip([50, 719, -50, 786_432, None]), "time_hours int")
    assert with_time_features(with_time_features(events_df)).collect() == [
        (50, 2, 2, timedelta(days=2, hours=2)),
        (719, 29, 23, timedelta(hours=719)),
        (-50, -2, -2, timedelta(hours=-50)),
        (786_432, None, 0, timedelta(days=32_768)),
        (None, None, None, None),
    ]


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        (date(2025, 1, 1), date(2026, 1, 1), ["y2025"]),
        (date(2024, 12, 31), date(2025, 1, 2), ["y2024", "y2025"]),
        (date(2023, 12, 1), date(2024, 2, 1), ["default", "y2024"]),
        (date(2026, 6, 1), date(2027, 1, 1), ["y2026"]),
        (date(2025, 6, 1), date(2025, 6, 1), []),
    ],
)
def test_date_range_selects_only_overlapping_partitions(start, end, expected):
    assert INITIAL_PARTITIONS.overlapping(start, end) == expected


def test_tables_are_grouped_in_dependency_order():
    assert [
        [spec.name for spec in group] for group in group_by_dependency_level(TABLES)
    ] == [
        ["warehouses", "carriers", "products", "customers"],
        ["orders", "shipments"],
        ["order_items"],
    ]

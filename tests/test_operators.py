"""Tests that compare the generic operators with brute-force implementations on skewed and edge-case data."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tallydock.freight.tables import CUSTOMERS
from tallydock.operators import profiling
from tallydock.operators.cleaning import conform_to_schema
from tallydock.operators.components import connected_components
from tallydock.operators.itemsets import find_frequent_itemsets
from tallydock.operators.joins import interval_join, skewed_left_join, lookup_join
from tallydock.operators.ordering import (
    first_per_key,
    with_row_number,
    with_lag_and_lead,
)
from tallydock.operators.similarity import find_pairs_within_two_edits
from tests.support import (
    assert_same_rows,
    make_export_row,
    make_export_df,
    get_final_plan,
    make_df,
    aggregates_before_shuffle,
)


def make_skewed_df(spark, num_rows: int = 60_000):
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_key_between_aggregations(shuffling, how):
    lookup_df = shuffling.range(0, 5_000, 2).groupBy(F.col("id").alias("key")).count()

    def aggregate_by_key(joined_df):
        return joined_df.groupBy("key").agg(
            *(F.max(column) for column in joined_df.columns[1:])
        )

    actual_df = aggregate_by_key(
        lookup_join(make_skewed_df(shuffling), lookup_df, ["key"], how)
    )
    assert "skew=true" in get_final_plan(actual_df)
    assert_same_rows(
        actual_df,
        aggregate_by_key(make_skewed_df(shuffling).join(lookup_df, "key", how)),
    )


def test_left_join_splits_skewed_key_on_right_side(shuffling):
    left_df = shuffling.range(-5, 50).toDF("key")
    actual_df = skewed_left_join(left_df, make_skewed_df(shuffling), ["key"])
    assert "skew=true" in get_final_plan(actual_df)
    assert_same_rows(actual_df, left_df.join(make_skewed_df(shuffling), "key", "left"))


def test_lookup_join_matches_int_and_bigint_keys(spark):
    int_df = make_df(spark, zip([1, 2]), "key int")
    bigint_df = make_df(spark, zip([2, 2**40]), "key bigint")
    assert lookup_join(int_df, bigint_df, ["key"], "inner").collect() == [(2,)]
    assert lookup_join(bigint_df, int_df, ["key"], "inner").collect() == [(2,)]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_interval_join_matches_naive_range_join(spark, how):
    rng = Random(0)
    starts = [rng.randrange(-40, 40) for _ in range(150)]
    intervals = [
        (rng.choice([1, 2, 3, None]), start, start + rng.randrange(-2, 8))
        for start in starts
    ]
    intervals = make_df(
        spark, [*intervals, (1, None, 3), (1, 3, None)], "key int, start int, end int"
    )
    points_df = make_df(
        spark,
        [(rng.choice([1, 2, None]), point) for point in [*starts[:50], None]],
        "key int, at int",
    )
    join_condition = (intervals.key == points_df.key) & points_df.at.between(
        intervals.start, intervals.end
    )
    expected_df = intervals.join(points_df, join_condition, how).drop(points_df.key)
    assert_same_rows(
        interval_join(intervals, points_df, ["key"], "at", 7, how), expected_df
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_first_per_key_preserves_entire_row(spark, partitions):
    rows = [
        (1, 9, "late", 9),
        (1, 2, None, 2),
        (1, 5, "middle", None),
        (None, 8, "b", 8),
        (None, 7, "a", None),
    ]
    df = make_df(spark, rows, "key int, line int, text string, number int").repartition(
        partitions
    )
    assert_same_rows(first_per_key(df, ["key"], "line"), [rows[1], rows[4]])


def test_row_numbers_are_consecutive_across_partitions_and_duplicates(shuffling):
    rng = Random(1)
    rows = [(5, "same")] * 700
    rows += [
        (rng.choice([None, *range(9)]), rng.choice([None, "a", "B", "é"]))
        for _ in range(900)
    ]
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    actual_df = with_row_number(
        make_df(shuffling, rows, "a int, b string").repartition(5), "number"
    )
    assert_same_rows(
        actual_df, [(row_number, *row) for row_number, row in enumerate(sorted_rows, 1)]
    )


def test_lag_and_lead_cross_partitions_but_not_keys(shuffling):
    rng = Random(2)
    rows = [
        (
            rng.choice([0] * 30 + list(range(30))),
            step,
            rng.choice([None, "x", str(step)]),
        )
        for step in range(800)
    ]
    steps_df = make_df(shuffling, rows, "key int, step int, value string")
    window = "OVER (PARTITION BY key ORDER BY step)"
    expected_df = steps_df.selectExpr(
        "*", f"lag(value) {window}", f"lead(value) {window}"
    )
    assert_same_rows(with_lag_and_lead(steps_df, "key", ["step"], "value"), expected_df)


def test_default_fills_missing_column_but_not_null_value(spark):
    export_df = make_export_df(spark, make_export_row(1, customer_country=None))
    assert conform_to_schema(export_df, CUSTOMERS).first().customer_country is None
    assert (
        conform_to_schema(export_df.drop("customer_country"), CUSTOMERS)
        .first()
        .customer_country
        == "Ghana"
    )


def test_connected_components_on_long_chains_stars_and_random_edges(spark):
    rng = Random(3)
    edges = [
        *pairwise(rng.sample(range(1_000), 1_000)),
        *pairwise(range(1_000, 1_300)),
        (5_000, 5_000),
    ]
    edges += [(2_999, leaf) for leaf in range(2_000, 2_500)]
    edges += [(rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(260)] * 2

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(make_df(spark, edges, "one bigint, other bigint")),
        expected,
    )


def levenshtein(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def add_typos(rng: Random, text: str) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "", "a", "b", "é", "🚚"])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("crowd", [0, 1, 3, 10_000])
def test_finds_all_pairs_within_two_edits_with_either_filter(spark, crowd):
    rng = Random(4)
    originals = [
        "".join(rng.choices("abcdé🚚", k=size)) for size in [*range(1, 14), 22, 31]
    ]
    texts = [
        (f"{n}-{rng.random() < 0.1}", add_typos(rng, text))
        for n, text in enumerate(originals)
        for _ in range(60)
    ]
    texts += [("template", f"customer number {number:04d}") for number in range(120)]
    records = [
        (record_id, *text)
        for record_id, text in zip(rng.sample(range(9_999), len(texts)), texts)
    ]
    pairs = [
        (a[0], b[0], levenshtein(a[2], b[2]))
        for a, b in combinations(sorted(records), 2)
        if a[1] == b[1]
    ]
    actual_df = find_pairs_within_two_edits(
        make_df(spark, records, "id bigint, group string, text string"), crowd
    )
    assert_same_rows(actual_df, [pair for pair in pairs if pair[2] <= 2])


@pytest.mark.parametrize(
    ("min_support", "large_size"), [(1, 4), (3, 4), (5, 1), (5, 256)]
)
def test_frequent_itemsets_match_brute_force_counts(spark, min_support, large_size):
    rng = Random(5)
    baskets = [
        rng.choices(range(25), k=rng.choice([1, 2, 3, 5, 5, 20])) for _ in range(70)
    ]
    counts = Counter(
        s
        for basket in baskets
        for size in (2, 3, 4)
        for s in combinations(sorted(set(basket)), size)
    )
    items_df = make_df(
        spark,
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "basket int, item int",
    )
    actual_df = find_frequent_itemsets(items_df, min_support, 4, large_size)
    assert_same_rows(
        actual_df, [entry for entry in counts.items() if entry[1] >= min_support]
    )


def test_large_baskets_count_toward_support_without_subset_enumeration(spark):
    large_baskets_df = spark.range(200_000).selectExpr(
        "explode(array(-1, -2 - id div 25000)) AS basket", "id AS item"
    )
    singletons_df = spark.range(200_000).selectExpr(
        "explode(sequence(3 * id + 10, 3 * id + 12)) AS basket", "id AS item"
    )
    triples_df = make_df(
        spark,
        [(basket, item) for basket in range(3) for item in (7, 8, 9)],
        "basket bigint, item bigint",
    )
    actual_df = find_frequent_itemsets(
        large_baskets_df.union(singletons_df).union(triples_df), 5, 4
    )
    assert_same_rows(actual_df, [([7, 8], 5), ([7, 9], 5), ([8, 9], 5), ([7, 8, 9], 5)])


def test_dependency_profile_is_exact_when_fingerprints_collide(spark, monkeypatch):
    original_fingerprint = profiling._fingerprint
    monkeypatch.setattr(
        profiling,
        "_fingerprint",
        lambda name, seed: (
            original_fingerprint(name, seed) if seed else f"length({name})"
        ),
    )
    df = make_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (2, None)], "id long, name string"
    )
    assert profiling.profile_functional_dependencies(df, ["id"]).collect() == [
        ("id", "name", 2, 1, False)
    ]


def test_dependency_profile_shuffles_rare_keys_once_and_counts_skewed_and_frequent_keys(
    shuffling, monkeypatch
):
    monkeypatch.setattr(profiling, "ROWS_PER_TASK", 50, raising=False)
    columns = ["item", "order_id", "hub", "note"]
    rows = [
        (
            max(n, 3),
            min(n // 2, 100),
            n % 10 or None,
            f"note {n // 3}" if n % 5 else None,
        )
        for n in range(300)
    ]
    actual_df = profiling.profile_functional_dependencies(
        make_df(shuffling, rows, "item long, order_id long, hub int, note string"),
        columns[:3],
    )

    def build_expected_row(key_idx: int, col_idx: int) -> tuple:
        pairs = {
            (row[key_idx], row[col_idx]) for row in rows if row[key_idx] is not None
        }
        conflict_count = sum(
            count > 1
            for count in Counter(
                key for key, value in pairs if value is not None
            ).values()
        )
        return (
            columns[key_idx],
            columns[col_idx],
            len(dict(pairs)),
            conflict_count,
            not conflict_count,
        )

    assert_same_rows(
        actual_df,
        [
            build_expected_row(key_idx, col_idx)
            for key_idx in range(3)
            for col_idx in range(4)
            if key_idx != col_idx
        ],
    )
    assert not aggregates_before_shuffle(
        actual_df
    ) and "Join [item" not in get_final_plan(actual_df)

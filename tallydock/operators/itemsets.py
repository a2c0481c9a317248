"""Exact frequent itemset mining with a maximum itemset size.

Spark's FP-growth has no size limit, so a few large overlapping baskets cause a combinatorial explosion. This module
grows itemsets one item at a time (Apriori-style) and uses three optimizations to avoid truncating large baskets:

* Each item is excluded from candidate generation in up to ``min_support - 1`` of its largest baskets. A frequent
  itemset occurs in more baskets than that, so its smallest basket still generates it, and the excluded baskets are
  only probed to complete its count. A large basket thus combines only items it shares with several larger ones.
* Two itemsets are joined only if both are frequent and differ only in their last item. Items are ordered by
  ascending support, so the most common items come last and generate few candidates.
* Candidate generation for a large basket is sharded across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.operators.joins import lookup_join, union_all
from tallydock.operators.ordering import top_n_per_group
from tallydock.runtime import materialize, repartition_by_hash

_ITEMSET_KEY = ["prefix", "item"]


def _filter_frequent_items(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return the distinct frequent items of multi-item baskets, with item ``support`` and basket ``size``."""
    basket_items = basket_items.distinct()
    support = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("support"))
        .filter(F.col("support") >= min_support)
    )
    basket_sizes = (
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    return lookup_join(
        lookup_join(basket_items, support, ["item"], "inner"),
        basket_sizes,
        ["basket"],
        "inner",
    )


def _build_singleton_itemsets(
    basket_items: DataFrame,
    large_baskets: DataFrame,
    min_support: int,
    large_basket_size: int,
) -> DataFrame:
    """Build single-item occurrences with an empty prefix, listing each item's excluded baskets in ``aside``."""
    largest_baskets = top_n_per_group(
        large_baskets, ["item"], [F.desc("size"), "basket"], min_support - 1, "place"
    )
    excluded_baskets = largest_baskets.groupBy("item").agg(
        F.collect_list("basket").alias("aside")
    )
    singletons = lookup_join(basket_items, excluded_baskets, ["item"]).selectExpr(
        "basket",
        f"ceil(size / {large_basket_size}) AS shards",
        "slice(array(item), 1, 0) AS prefix",
        "item",
        "support",
        "coalesce(aside, array()) AS aside",
    )
    return singletons.filter("NOT array_contains(aside, basket)")


def _generate_candidate_itemsets(itemsets: DataFrame) -> DataFrame:
    """Generate candidate occurrences one item larger by self-joining itemsets on basket and prefix."""
    left = itemsets.withColumn("shard", F.pmod(F.xxhash64("item"), "shards"))
    right = itemsets.selectExpr(
        "basket",
        "prefix",
        "explode(sequence(0, shards - 1)) AS shard",
        "item AS next_item",
        "support AS next_support",
        "aside AS next_aside",
    )
    join_keys = ["basket", "prefix", "shard"]
    return (
        repartition_by_hash(left, *join_keys)
        .join(right.hint("merge"), join_keys)
        .filter(
            "support < next_support OR (support = next_support AND item < next_item)"
        )
        .selectExpr(
            "basket",
            "shards",
            "concat(prefix, array(item)) AS prefix",
            "next_item AS item",
            "next_support AS support",
            "array_union(aside, next_aside) AS aside",
        )
    )


def _count_frequent_itemsets(
    itemsets: DataFrame, large_baskets: DataFrame, min_support: int
) -> DataFrame:
    """Return frequent itemsets with their ``basket_count``, including the excluded baskets that contain them."""
    candidates = (
        itemsets.groupBy(*_ITEMSET_KEY, "aside")
        .count()
        .filter(F.col("count") + F.array_size("aside") >= min_support)
    )
    probes = candidates.withColumn("basket", F.explode_outer("aside")).withColumn(
        "member", F.explode(_itemset_array())
    )
    probe_results = lookup_join(
        probes,
        large_baskets.selectExpr("basket", "item AS member", "true AS is_held"),
        ["basket", "member"],
    )
    return (
        probe_results.groupBy(*_ITEMSET_KEY, "count", "basket")
        .agg(F.bool_and(F.isnotnull("is_held")).alias("holds_all"))
        .groupBy(*_ITEMSET_KEY)
        .agg((F.max("count") + F.count_if("holds_all")).alias("basket_count"))
        .filter(F.col("basket_count") >= min_support)
    )


def _itemset_array() -> Column:
    return F.concat("prefix", F.array("item"))


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_support: int,
    max_size: int,
    large_basket_size: int = 256,
) -> DataFrame:
    """Find all sets of 2 to ``max_size`` items that occur together in at least ``min_support`` baskets.

    ``basket_items`` must have non-null ``basket`` and ``item`` columns; duplicates count once. The result has the
    sorted ``items`` and their exact ``basket_count``. Baskets with more than ``large_basket_size`` items are treated
    as large, which affects only performance.
    """
    if min_support < 1 or max_size < 2:
        raise ValueError("min_support must be at least 1 and max_size at least 2")
    basket_items = materialize(
        _filter_frequent_items(basket_items, min_support), "baskets"
    )
    large_baskets = basket_items.filter(F.col("size") > large_basket_size)
    itemsets = _build_singleton_itemsets(
        basket_items, large_baskets, min_support, large_basket_size
    )
    results = []
    for _ in range(max_size - 1):
        candidates = _generate_candidate_itemsets(materialize(itemsets, "occurrences"))
        frequent = materialize(
            _count_frequent_itemsets(candidates, large_baskets, min_support), "itemsets"
        )
        results.append(
            frequent.select(
                F.sort_array(_itemset_array()).alias("items"), "basket_count"
            )
        )
        itemsets = lookup_join(candidates, frequent, _ITEMSET_KEY, "left_semi")
    return union_all(results)

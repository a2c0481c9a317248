"""Compute connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic
in the length of the longest chain, and the edge count never exceeds that of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.operators.joins import lookup_join, union_all
from tallydock.runtime import materialize


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher-id neighbours to its minimum neighbour."""
    joined = lookup_join(
        edges, _find_min_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _find_min_neighbours(edges), ["high"], "inner")
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or("is_high") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``id`` in a two-column edge list to its ``cluster_id``, the minimum id in its component.

    The minimum id of each component is omitted from the output.
    """
    src, dst = edges.columns
    edges = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    ).filter("high > low")
    edges = materialize(edges, "edges")
    while not _is_star_forest(edges):
        edges = materialize(_large_star(_small_star(edges)), "edges")
    return edges.toDF("id", "cluster_id")


def cluster_by_shared_keys(
    records: DataFrame, keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Cluster records that match on any of ``keys``, returning ``id``, ``cluster_id`` and ``cluster_size``.

    Keys containing a null never match. Records sharing a key are linked to their minimum id rather than
    pairwise, so the edge count stays linear even for a very common key.
    """

    def build_edges(key: Sequence[str]) -> DataFrame:
        keyed_records = records.select("id", *key).dropna()
        key_stats = keyed_records.groupBy(*key).agg(
            F.min("id").alias("lowest"), F.count("*").alias("holders")
        )
        return lookup_join(
            keyed_records, key_stats.filter("holders > 1"), key, "inner"
        ).select("id", "lowest")

    non_root_nodes = connected_components(union_all(map(build_edges, keys)))
    cluster_sizes = non_root_nodes.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    assignments = (
        records.select("id")
        .join(non_root_nodes, "id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "id"))
    )
    return lookup_join(assignments, cluster_sizes, ["cluster_id"]).fillna(
        {"cluster_size": 1}
    )

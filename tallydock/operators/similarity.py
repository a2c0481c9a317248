"""Exact similarity self-join for strings within edit distance 2, without comparing all pairs in a group.

Strings are deduplicated first. Candidate pairs then come from two blocking filters, neither of which produces
false negatives:

1. Segment signatures: split the shorter string into five segments. Two edits affect at most two of them, so the
   other three appear in the longer string, possibly shifted. This gives at most 48 signatures per string,
   regardless of length.
2. Deletion signatures: strings generated from one template can create oversized signature buckets. Only those
   strings are matched on every deletion of up to two characters in the range where they may differ. This costs
   more per string, but pairs only strings within four edits of each other.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.operators.joins import lookup_join
from tallydock.runtime import materialize, repartition_by_hash

MAX_EDITS = 2
NUM_SEGMENTS = 5


def _enumerate_segment_masks() -> list[tuple[int, int, int, int]]:
    """List every pair of edited segments with the possible length change of each.

    Two edits in one segment are covered by pairing it with an adjacent segment, where only the total length change
    matters. Non-adjacent segments therefore contain one edit each.
    """
    masks = []
    for first, second in combinations(range(NUM_SEGMENTS), 2):
        if second == first + 1:
            length_deltas = [(0, delta) for delta in range(MAX_EDITS + 1)]
        else:
            length_deltas = [
                pair for pair in product((-1, 0, 1), repeat=2) if sum(pair) >= 0
            ]
        masks += [(first, second, *pair) for pair in length_deltas]
    return masks


def _build_segment_signatures(texts: DataFrame) -> DataFrame:
    """Build signatures treating each string as an edit of one no longer than it. ``is_own`` marks unshifted ones."""
    masks_sql = ", ".join(f"struct{mask}" for mask in _enumerate_segment_masks())

    def offset_sql(segment: str) -> str:
        return f"int(({segment}) * size div {NUM_SEGMENTS})"

    prefix = f"substr(text, 1, {offset_sql('i')})"
    middle = f"substr(text, {offset_sql('i + 1')} + gain_i + 1, {offset_sql('j')} - {offset_sql('i + 1')})"
    suffix = f"substr(text, {offset_sql('j + 1')} + gain_i + gain_j + 1)"
    return (
        texts.selectExpr("*", f"inline(array({masks_sql})) AS (i, j, gain_i, gain_j)")
        .withColumn("size", F.expr("length(text) - gain_i - gain_j"))
        .filter("size >= 0")
        .selectExpr(
            "id",
            f"xxhash64(group, size, i, j, {prefix}, {middle}, {suffix}) AS signature",
            "gain_i = 0 AND gain_j = 0 AS is_own",
            f"{offset_sql('i')} + 1 AS first_masked",
            f"{offset_sql('j + 1')} + gain_i + gain_j AS last_masked",
        )
    )


def _build_deletion_signatures(texts: DataFrame) -> DataFrame:
    """Build a signature for each deletion of up to two characters, at ``i < j``, from a string's masked range.

    Two sentinel positions represent no deletion and are shifted past the end of the string.
    """
    remaining_text = "concat(substr(text, 1, i - 1), substr(text, i + 1, j - i - 1), substr(text, j + 1))"
    signatures = (
        texts.selectExpr("*", "explode(sequence(first_masked, last_masked + 1)) AS i")
        .selectExpr("*", "explode(sequence(i + 1, last_masked + 2)) AS j")
        .withColumns(
            {
                pos: F.expr(f"if({pos} > last_masked, {pos} + length(text), {pos})")
                for pos in ("i", "j")
            }
        )
        .selectExpr("id", f"xxhash64(group, {remaining_text}) AS signature")
    )
    return signatures.repartition("signature").distinct()


def _generate_candidate_pairs(texts: DataFrame, max_bucket_size: int) -> DataFrame:
    signatures = _build_segment_signatures(repartition_by_hash(texts))
    buckets = signatures.groupBy("signature").agg(
        F.count_if("is_own").alias("owners"),
        (F.min("id") < F.max("id")).alias("is_shared"),
    )
    # Force a sort-merge join: Spark's size estimates ignore signature fan-out, so neither side is safe to broadcast.
    shared_signatures = lookup_join(
        signatures,
        buckets.filter("owners > 0 AND is_shared").hint("merge"),
        ["signature"],
        "inner",
    )
    shared_signatures = materialize(shared_signatures, "signatures")

    small_buckets = shared_signatures.filter(F.col("owners") <= max_bucket_size)
    unshifted_signatures = small_buckets.filter("is_own").select(
        "signature", F.col("id").alias("other_id")
    )
    segment_pairs = lookup_join(
        small_buckets.select("id", "signature"),
        unshifted_signatures,
        ["signature"],
        "inner",
    )

    mask_bounds = [
        F.min("first_masked").alias("first_masked"),
        F.max("last_masked").alias("last_masked"),
    ]
    large_bucket_ranges = (
        shared_signatures.filter(F.col("owners") > max_bucket_size)
        .groupBy("id")
        .agg(*mask_bounds)
    )
    deletions = _build_deletion_signatures(
        repartition_by_hash(texts.join(large_bucket_ranges, "id"))
    )
    deletion_pairs = deletions.join(
        deletions.withColumnRenamed("id", "other_id").hint("merge"), "signature"
    )

    pairs = segment_pairs.unionByName(deletion_pairs).filter("id != other_id")
    return pairs.selectExpr(
        "least(id, other_id) AS id", "greatest(id, other_id) AS other_id"
    ).distinct()


def find_pairs_within_two_edits(
    records: DataFrame, max_bucket_size: int = 64
) -> DataFrame:
    """Find all record pairs in the same ``group`` whose ``text`` values have a Levenshtein distance of at most 2.

    ``records`` must have a unique ``id`` and no nulls. The result has ``id``, the higher ``other_id`` and ``distance``.
    Signature buckets larger than ``max_bucket_size`` use the deletion filter; this affects only performance.
    """
    texts = materialize(
        records.groupBy("group", "text").agg(F.min("id").alias("id")), "texts"
    )
    other_texts = texts.toDF("other_group", "other_text", "other_id")
    candidates = lookup_join(
        lookup_join(
            _generate_candidate_pairs(texts, max_bucket_size), texts, ["id"], "inner"
        ),
        other_texts,
        ["other_id"],
        "inner",
    )
    matches = (
        candidates.filter("group = other_group")
        .select(
            "id",
            "other_id",
            F.levenshtein("text", "other_text", MAX_EDITS).alias("distance"),
        )
        .filter("distance >= 0")
        .unionByName(texts.selectExpr("id", "id AS other_id", "0 AS distance"))
    )
    id_mapping = lookup_join(
        records.withColumnRenamed("id", "holder"), texts, ["group", "text"], "inner"
    )
    pairs = lookup_join(matches, id_mapping.select("id", "holder"), ["id"], "inner")
    pairs = lookup_join(
        pairs,
        id_mapping.selectExpr("id AS other_id", "holder AS other_holder"),
        ["other_id"],
        "inner",
    )
    return pairs.filter("distance > 0 OR holder < other_holder").select(
        F.least("holder", "other_holder").alias("id"),
        F.greatest("holder", "other_holder").alias("other_id"),
        "distance",
    )

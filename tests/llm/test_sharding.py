from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tallydock.llm import queries, sharding
from tests.llm.support import assert_native_plan, with_conflicting_columns
from tests.support import assert_same_rows, make_df

SCHEMA = "id long, name string, bytes long, shard string"


def shard(spark, rows, num_shards, partitions=3, key_tolerance=0.01):
    df = with_conflicting_columns(
        make_df(spark, [(*row, "old") for row in rows], SCHEMA)
    ).repartition(partitions)
    return sharding.assign_shards(
        df, num_shards, F.col("name"), F.col("bytes"), F.col("id"), 0.01, key_tolerance
    )


def collect_in_order(rows):
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    shard_counts = Counter()
    for row in rows:
        assert row.slot == shard_counts[row.shard]
        shard_counts[row.shard] += 1
    return rows


def test_shards_are_contiguous_and_balanced_with_skewed_key(shuffling):
    rng = Random(12)
    names = [
        rng.choice(["hot", f'k"{rng.paretovariate(0.3):.0f}']) for _ in range(20_000)
    ]
    rows = [(i, name, rng.choice([1, 10, 200])) for i, name in enumerate(names)]
    sharded_df = shard(shuffling, rows, 7)
    actual = collect_in_order(sharded_df.collect())
    assert_same_rows([row[:3] for row in actual], rows)
    assert [row.name for row in actual] == sorted(names)
    sizes, shards_by_key = Counter(), defaultdict(set)
    for row in actual:
        sizes[row.shard] += row.bytes
        shards_by_key[row.name].add(row.shard)
    assert sizes == pytest.approx(dict.fromkeys(range(7), sizes.total() / 7), rel=0.01)
    assert sum(len(shard_ids) - 1 for shard_ids in shards_by_key.values()) <= 6
    assert_same_rows(shard(shuffling, rows[::-1], 7, partitions=5), actual)
    assert_native_plan(sharded_df)


@pytest.mark.parametrize(("key_tolerance", "shards_of_b"), [(0.01, {0, 1}), (0.1, {0})])
def test_key_is_split_across_shards_only_when_tolerance_is_exceeded(
    spark, key_tolerance, shards_of_b
):
    rows = [(i, name, 1) for i, name in enumerate("a" * 470 + "b" * 50 + "c" * 480)]
    assert {
        row.shard
        for row in shard(spark, rows, 2, 3, key_tolerance)
        .filter("name = 'b'")
        .collect()
    } == shards_of_b


def test_assigns_slot_to_every_edge_case_row(spark):
    rows = [
        (1, None, 5),
        (None, None, None),
        (2, "", 0),
        (3, "a", -4),
        (4, "b", 10**15),
        *[(5, "c", 7)] * 3,
    ]
    actual = collect_in_order(shard(spark, rows, 4).collect())
    assert_same_rows([row[:3] for row in actual], rows)
    assert [row.name for row in actual] == [None, None, "", "a", "b", "c", "c", "c"]
    assert [row.shard for row in actual] == [0, 0, 0, 0, 1, 3, 3, 3]
    assert {row["position"] for row in actual} == {"extra"}


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        sharding.write_shards(shard(spark, [], 4), str(tmp_path / "shards")).collect()
        == []
    )


def test_query_writes_all_documents_to_balanced_shards(spark, folders, tmp_path):
    actual = collect_in_order(
        queries.document_shards(
            spark, folders["large"], str(tmp_path / "shards")
        ).collect()
    )
    docs = queries.read_table(spark, folders["large"], "documents").collect()
    expected = [
        (row.doc_id, len(row.text.encode()) + 8, zlib.crc32(row.text.encode()), "bytes")
        for row in docs
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    sizes = [
        sum(row.size for row in actual if row.shard == shard_id)
        for shard_id in range(24)
    ]
    assert sizes == pytest.approx(
        [sum(sizes) / 24] * 24, abs=max(row.size for row in actual)
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 24

from __future__ import annotations

import math

import numpy as np
import pytest

from tallydock.llm import queries, statements, top_k
from tests.llm.support import assert_matches_statement, with_conflicting_columns
from tests.support import assert_same_rows, make_df


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(query_rows, corpus_rows, k):
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in corpus_rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize("block", [13, 10_000])
def test_search_matches_brute_force_with_many_ties(shuffling, block):
    rng = np.random.default_rng(10)
    vectors = [
        *rng.integers(-2, 3, (150, 4)).tolist(),
        *[[2, 2, 2, 2]] * 60,
        [0, 0, 0, 0],
        [],
        [1],
        [1, 0, 0, 0, 9],
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    query_rows = rows[:20] + rows[-6:]
    result_df = top_k.top_k_search(
        make_vectors_df(shuffling, query_rows),
        make_vectors_df(shuffling, rows),
        5,
        block,
        block,
    )
    assert_same_rows(result_df, brute_force_top_k(query_rows, rows, 5))


def test_early_termination_returns_exact_results():
    rng = np.random.default_rng(11)
    vectors = rng.integers(-1000, 1000, (20_000, 3))
    sorted_lists = top_k.SortedLists(vectors)
    for query in rng.integers(-9, 10, (30, 3)):
        indices, _, depth = sorted_lists.top(query, 5, np.zeros(len(vectors), bool))
        assert (
            indices.tolist()
            == np.argsort(-(vectors @ query), kind="stable")[:5].tolist()
        )
        assert depth < len(vectors) / 4


def test_handles_duplicates_nulls_overflow_and_empty_inputs(spark):
    df = make_vectors_df(
        spark,
        [
            (1, [2**40]),
            (1, [2**40]),
            (2, [2**40]),
            (3, [-3]),
            (None, [5]),
            (4, None),
            (5, [None]),
        ],
    )
    assert_same_rows(
        top_k.top_k_search(df.filter("vec_id = 1"), df, 5),
        [(1, 1, 2, 2**63 - 1), (1, 2, 3, -3 * 2**40)],
    )
    assert top_k.top_k_search(df, df.limit(0), 5).collect() == []
    assert top_k.top_k_search(df.limit(0), df, 5).collect() == []


def test_quantize_floors_values_and_drops_invalid_embeddings(spark):
    rows = enumerate([[0.5, -0.001], None, [None], [math.nan], [1.0, -math.inf], []])
    assert_same_rows(
        top_k.quantize(
            make_df(spark, rows, "vec_id long, embedding array<float>"), 256
        ),
        [(0, [128, -1]), (5, [])],
    )


def test_query_matches_reference_sql(spark, folders):
    assert_matches_statement(
        queries.nearest_vectors(spark, folders["large"]),
        statements.NEAREST_VECTORS_SQL,
        folders["large"],
    )

from __future__ import annotations

from random import Random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallydock.llm import jaccard, queries, statements
from tests.llm.support import (
    assert_matches_statement,
    make_documents_df,
    replace_random_words,
    generate_text,
    shingles,
)
from tests.support import assert_same_rows


def brute_force_clusters(rows, threshold):
    shingle_sets = {
        doc_id: shingles((text or "").lower().split()) for doc_id, text in rows
    }
    neighbors = {
        id_a: [
            id_b
            for id_b, b in shingle_sets.items()
            if id_b != id_a and a and len(a & b) / len(a | b) >= threshold
        ]
        for id_a, a in shingle_sets.items()
    }
    cluster_ids = {}
    for root in sorted(shingle_sets):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in cluster_ids:
                cluster_ids[node] = root
                stack += neighbors[node]
    return [
        (doc_id, cluster_ids[doc_id], len(neighbors[doc_id])) for doc_id in shingle_sets
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = Random(2)
    base_text = generate_text(rng, 120)
    boilerplate = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    chain = [generate_text(rng, 100)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = (
        [replace_random_words(rng, base_text, rng.randrange(4)) for _ in range(90)]
        + [base_text] * 40
        + chain
    )
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(40))}" for _ in range(50)
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 50),
        f"{long_text[: len(long_text) // 2]} {generate_text(rng, 15_000)}",
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "a b",
        "A\tB ",
        "a b c",
        "b a",
        *(generate_text(rng, 30) for _ in range(20)),
    ]
    rng.shuffle(texts)
    return [(2**40 - 7 * index, text) for index, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("threshold", "block_texts"), [(0.8, 512), (0.8, 8), (0.55, 32)]
)
def test_clusters_and_neighbor_counts_match_brute_force(
    shuffling, corpus, threshold, block_texts
):
    clusters_df = jaccard.jaccard_join(
        make_documents_df(shuffling, corpus), threshold, block_texts=block_texts
    )
    assert_same_rows(clusters_df, brute_force_clusters(corpus, threshold))


def test_threshold_is_inclusive_and_nulls_and_duplicates_are_handled(spark):
    words = generate_text(Random(3), 14).split()
    full_text, at_threshold, below_threshold = (
        " ".join(words[start:end]) for start, end in ((0, 14), (0, 12), (3, 14))
    )
    docs_df = make_documents_df(
        spark,
        [
            (1, full_text),
            (2, at_threshold),
            (3, below_threshold),
            (3, below_threshold),
            (None, full_text),
            (4, None),
            (5, None),
        ],
    )
    assert_same_rows(
        jaccard.jaccard_join(docs_df),
        [(1, 1, 1), (2, 1, 1), (3, 3, 1), (3, 3, 1), (4, 4, 0), (5, 5, 0)],
    )
    deduped_df = jaccard.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(deduped_df.select("doc_id"), zip([1, 3, None, 4, 5]))


@pytest.mark.parametrize("block_texts", [4, 512])
def test_keeps_lowest_id_per_cluster(shuffling, corpus, block_texts):
    deduped_df = jaccard.drop_near_duplicates(
        make_documents_df(shuffling, corpus), block_texts=block_texts
    )
    assert_same_rows(
        deduped_df.select("doc_id"),
        {(cluster_id,) for _, cluster_id, _ in brute_force_clusters(corpus, 0.8)},
    )


def test_deduplicates_large_cluster_with_linear_work(spark):
    rng = Random(4)
    base_text = generate_text(rng, 150)
    docs_df = make_documents_df(
        spark,
        [(doc_id, replace_random_words(rng, base_text, 1)) for doc_id in range(3_000)],
    )
    with mock.patch.object(
        jaccard._CorpusIndex,
        "links",
        autospec=True,
        side_effect=jaccard._CorpusIndex.links,
    ) as links_spy:
        assert jaccard.drop_near_duplicates(docs_df, block_texts=16).select(
            "doc_id"
        ).collect() == [(0,)]
    num_tile_assignments = sum(
        call.args[1].select(F.explode("tiles")).count()
        for call in links_spy.call_args_list
    )
    assert num_tile_assignments <= 4 * 3_000


def test_rows_with_duplicate_ids_are_compared_independently(spark):
    rng = Random(5)
    text_a, text_b, text_c = (generate_text(rng, 100) for _ in range(3))
    docs_df = make_documents_df(
        spark,
        [
            (1, text_a),
            (2, replace_random_words(rng, text_a, 1)),
            (2, text_b),
            (3, text_b),
            (3, text_c),
        ],
    )
    assert_same_rows(
        jaccard.jaccard_join(docs_df),
        [(1, 1, 1), (2, 1, 1), (2, 2, 1), (3, 2, 1), (3, 3, 0)],
    )
    assert_same_rows(
        jaccard.drop_near_duplicates(docs_df).select("doc_id", "text"),
        [(1, text_a), (2, text_b), (3, text_c)],
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard.drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_prunes_pairs_exactly_when_posterior_is_below_tolerance():
    similarity = np.linspace(1e-6, 1 - 1e-6, 200_001)

    def posterior(num_matches, num_compared):
        density = similarity**num_matches * (1 - similarity) ** (
            num_compared - num_matches
        )
        return density[similarity >= 0.8].sum() / density.sum()

    for round_number, min_matches in enumerate(
        jaccard.SimilarityCriteria.derive(0.8, 5, 1e-4).least_matches, 1
    ):
        num_compared = round_number * jaccard.VALUES_PER_ROUND
        assert (
            posterior(min_matches - 1, num_compared)
            < 1e-4
            <= posterior(min_matches, num_compared)
        )


@pytest.mark.parametrize(("similarity", "survivors"), [(0.8, 2000), (0.45, 0)])
def test_pruning_keeps_similar_pairs_and_drops_dissimilar_pairs(similarity, survivors):
    mismatches = (
        np.random.default_rng(0).random((2000, jaccard.SIGNATURE_VALUES)) > similarity
    )
    signatures = np.vstack([np.zeros(jaccard.SIGNATURE_VALUES), mismatches])
    criteria = jaccard.SimilarityCriteria.derive(0.8, 5, 1e-8)
    assert (
        len(
            jaccard.prune_candidate_pairs(
                signatures, np.zeros(2000, int), np.arange(1, 2001), criteria
            )[0]
        )
        == survivors
    )


def test_query_matches_reference_sql(spark, folders):
    result_df = queries.near_duplicate_classes(spark, folders["medium"])
    assert_matches_statement(
        result_df, statements.NEAR_DUPLICATE_CLASSES_SQL, folders["medium"]
    )

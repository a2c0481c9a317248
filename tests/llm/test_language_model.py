from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from tallydock.llm import language_model, queries, seating
from tallydock.llm.language_model import fit_language_model, score_documents
from tallydock.llm.seating import Prior
from tests.llm.support import make_documents_df


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def expected_unigram_scores(train_texts, rows):
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        score = sum(math.log10((count + 1) / total) for count in token_counts)
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), pytest.approx(
            score
        )


def test_gibbs_sampler_converges_to_exact_chinese_restaurant_posterior():
    prior = Prior(0.6, 1.5)
    parent_probs = np.array([0.5, 0.2])
    customer_counts = np.array([4, 3])
    posterior = Counter({((), ()): 1.0})
    for dish in np.repeat([0, 1], customer_counts):
        previous, posterior = posterior, Counter()
        for tables, weight in previous.items():
            for index, size in enumerate((*tables[dish], 0)):
                table_weight = (
                    size - prior.discount
                    if size
                    else prior.new_table(sum(map(len, tables))) * parent_probs[dish]
                )
                dish_tables = (
                    *tables[dish][:index],
                    size + 1,
                    *tables[dish][index + 1 :],
                )
                posterior[
                    (dish_tables, tables[1]) if dish == 0 else (tables[0], dish_tables)
                ] += (weight * table_weight)

    rng = np.random.default_rng(20)
    num_chains = 40_000
    samples = np.ones((num_chains, 2), int)
    for _ in range(12):
        rates = np.outer(prior.appetites(samples.sum(axis=1), rng), parent_probs)
        samples = prior.draw_tables(
            np.tile(customer_counts, num_chains), rates.ravel(), rng
        ).reshape(num_chains, 2)
    for table_counts in product(range(1, 5), range(1, 4)):
        exact_weight = sum(
            weight
            for tables, weight in posterior.items()
            if tuple(map(len, tables)) == table_counts
        )
        assert (samples == table_counts).all(axis=1).mean() == pytest.approx(
            exact_weight / posterior.total(), abs=0.01
        )


@pytest.mark.parametrize("rate", [1e-9, 0.5, 20, 500, 1e5])
def test_samples_for_large_counts_match_exact_moments(rate):
    num_customers = seating.MAX_EXACT_CUSTOMERS + 88
    table_counts = np.arange(1, num_customers + 1)
    log_weights = seating.log_stirling(0.8, num_customers)[
        num_customers, 1:
    ] + table_counts * math.log(rate)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ table_counts
    samples = Prior(0.8, 1).draw_tables(
        np.full(20_000, num_customers), np.full(20_000, rate), np.random.default_rng(21)
    )
    assert samples.mean() == pytest.approx(mean, rel=0.02)
    assert samples.std() == pytest.approx(
        math.sqrt(probs @ (table_counts - mean) ** 2), rel=0.1, abs=0.01
    )


def test_scores_match_closed_form_when_table_assignment_is_unique(spark):
    context_prior = Prior(0.7, 2)
    parent_prior = Prior(0.4, 3)
    train_text = "a B\tc\x0bÉ\xa0d"
    bigrams = set(pairwise([None, *tokens(train_text)]))
    vocab = set(tokens(train_text))

    def bigram_prob(context, word):
        parent_prob = (
            (word in vocab) * (1 - parent_prior.discount)
            + parent_prior.new_table(5) / 6
        ) / (parent_prior.strength + 5)
        discounted_count = ((context, word) in bigrams) * (1 - context_prior.discount)
        return (
            (discounted_count + context_prior.new_table(1) * parent_prob)
            / (context_prior.strength + 1)
            if context in vocab
            else parent_prob
        )

    rows = list(
        enumerate([train_text, None, "", " b  A ", "é\xa0d new a b", "a b " * 100_000])
    )
    model = fit_language_model(
        make_documents_df(spark, [(0, train_text)]), 0, 2, context_prior, parent_prior
    )
    actual = (
        score_documents(make_documents_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row[:4] for row in actual] == list(
        expected_unigram_scores([train_text], rows)
    )
    expected = [
        sum(math.log10(bigram_prob(*pair)) for pair in pairwise([None, *tokens(text)]))
        for _, text in rows
    ]
    assert [row.score for row in actual] == pytest.approx(expected)
    assert actual[1].perplexity == pytest.approx(1 / bigram_prob(None, None))

    duplicate_id_scores = (
        score_documents(
            make_documents_df(spark, zip([1, 1, -(2**63), None], "aaaa")), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row[:2] for row in duplicate_id_scores] == [(-(2**63), 2), (1, 4)]
    assert duplicate_id_scores[1].score == pytest.approx(
        2 * duplicate_id_scores[0].score
    )


def test_probabilities_sum_to_one_and_are_independent_of_partitioning_and_direct_block_limit(
    spark, monkeypatch
):
    rng = Random(22)
    texts = [""] * 3_000 + [rng.choice(["a", "a", "b", "a b"]) for _ in range(900)]
    docs_df = make_documents_df(spark, enumerate(texts))
    eval_texts = [
        " ".join(words)
        for length in range(8)
        for words in product(["a", "b", "unknown"], repeat=length)
    ]
    eval_df = make_documents_df(spark, enumerate(eval_texts))

    def fit_and_score(train_df):
        model = fit_language_model(train_df, burn_in=1, samples=2)
        assert all(num_customers > 7 for num_customers, _ in model.totals.parent_sizes)
        return dict(score_documents(eval_df, model).select("doc_id", "score").collect())

    baseline_scores = fit_and_score(docs_df)
    monkeypatch.setattr(language_model, "_MOST_DIRECT_BLOCKS", 0)
    repartitioned_scores = fit_and_score(docs_df.repartition(5))
    assert sum(10**score for score in baseline_scores.values()) == pytest.approx(
        1, abs=1e-6
    )
    assert baseline_scores == pytest.approx(repartitioned_scores)


def test_empty_tables(spark):
    model = fit_language_model(make_documents_df(spark, []), burn_in=0, samples=1)
    assert score_documents(make_documents_df(spark, []), model).collect() == []
    assert score_documents(make_documents_df(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0, 0, 1)
    ]


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, folders):
    rows = sorted(
        queries.read_table(spark, folders["medium"], "documents")
        .select("doc_id", "text")
        .collect()
    )
    train_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    actual = sorted(queries.language_model_scores(spark, folders["medium"]).collect())
    unigram_scores = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in actual
    ]
    assert unigram_scores == list(expected_unigram_scores(train_texts, rows))
    assert {row.train_tokens for row in actual} == {
        sum(row.n_tokens for row in actual if not row.held_out)
    }
    assert np.median([row.score - row.base_score for row in actual if row.held_out]) > 0

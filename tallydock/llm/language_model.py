"""Document scoring with a hierarchical Pitman-Yor bigram language model (Teh, 2006) trained on the full corpus.

In the Chinese restaurant process representation, each context word has a restaurant whose dishes are the words that
follow it. Every table in these restaurants is a customer in one shared parent restaurant, which has a uniform base
distribution. Seating arrangements are drawn by Gibbs sampling (see ``seating``), and word probabilities are averaged
over the last few samples.

Words are hash-partitioned into *stripes*, and the bigrams of two stripes form a *block*, as in a distributed block
matrix. This spreads a very frequent word over an entire row and column of tasks. Each Gibbs sweep sends every stripe's
weights to its blocks, which resample the seating of their bigrams and return table counts. No task holds more than one
block and its two stripes, the model is never pruned or broadcast, and only a few sums per sweep are collected to the
driver. The task functions are defined in ``bigrams`` and ``restaurants``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm import bigrams, restaurants
from tallydock.llm.bundles import BUNDLE_SCHEMA, dispatch_bundles
from tallydock.llm.execution import (
    broadcast_if_small,
    prepare_session,
    save,
    sanitize_text,
)
from tallydock.llm.restaurants import BundleKind, ParentSample, ModelConfig, ModelTotals
from tallydock.llm.seating import Prior
from tallydock.operators.joins import union_all

_MIN_STRIPES = 3
_MOST_DIRECT_BLOCKS = 1024


@dataclass(frozen=True)
class LanguageModel:
    """Materialized counts and seating samples for ``stripes`` and ``blocks``, plus training token counts per block."""

    setup: ModelConfig
    totals: ModelTotals
    stripes: DataFrame
    blocks: DataFrame
    block_tokens: DataFrame


def fit_language_model(
    docs: DataFrame,
    burn_in: int = 3,
    samples: int = 3,
    context_prior: Prior = Prior(discount=0.8, strength=10),
    parent_prior: Prior = Prior(discount=0.6, strength=10),
    block_bytes: int = 32 << 20,
    seed: int = 0,
) -> LanguageModel:
    """Fit the model on the full ``text`` of ``docs``, keeping ``samples`` Gibbs samples after ``burn_in`` sweeps.

    Text is split on ASCII whitespace, A-Z is lowercased and an end token is appended, so a null or empty text has one
    token. Duplicate rows are counted every time, and extra columns are ignored. A model fitted on empty input contains
    only the unknown word, with probability 1. Words are identified by a 64-bit hash. There is one block for every
    ``block_bytes`` of text.
    """
    if samples < 1 or burn_in < 0:
        raise ValueError("At least one seating must be kept")
    prepare_session(docs.sparkSession)
    texts = docs.select(sanitize_text())
    (total_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    config = ModelConfig(
        max(_MIN_STRIPES, math.ceil(math.sqrt((total_bytes or 0) / block_bytes))),
        context_prior,
        parent_prior,
        seed,
    )

    words = texts.mapInArrow(partial(bigrams.emit_words, config.stripes), BUNDLE_SCHEMA)
    vocabulary = save(
        dispatch_bundles(words, config.stripes, restaurants.merge_words), "vocabulary"
    )
    block_inputs = _route_bigrams(texts, config, vocabulary, {}).unionByName(
        _replicate_to_blocks(vocabulary, config, BundleKind.VOCABULARY)
    )
    bigram_counts = save(
        dispatch_bundles(
            block_inputs, config.blocks, partial(restaurants.merge_bigrams, config)
        ),
        "bigrams",
    )

    sums = _sum_by_kind(vocabulary)
    n_tokens = int(sums[BundleKind.TOKEN_COUNT])
    vocab_size = int(sums[BundleKind.VOCABULARY])
    rng = np.random.default_rng(seed)
    context_state = bigram_counts
    n_parent_tables = vocab_size
    stripe_dfs = [vocabulary]
    block_dfs = [_filter_by_kind(bigram_counts, BundleKind.SINGLE, BundleKind.REPEATED)]
    parent_sizes = []
    for sweep in range(burn_in + samples + 1):
        parent_sample = ParentSample.given(
            n_parent_tables, vocab_size, parent_prior, rng
        )
        marginals = _filter_by_kind(
            bigram_counts, BundleKind.SINGLE_MARGINS
        ).unionByName(_filter_by_kind(context_state, BundleKind.REPEATED_MARGINS))
        parent_state = save(
            dispatch_bundles(
                marginals,
                config.stripes,
                partial(restaurants.seat_parent, config, sweep, parent_sample),
            ),
            "parent",
        )
        sums = _sum_by_kind(parent_state)
        n_parent_tables = sums[BundleKind.PARENT_SEATING]
        if sweep > burn_in:
            stripe_dfs.append(parent_state)
            block_dfs.append(_filter_by_kind(context_state, BundleKind.TABLES))
            parent_sizes.append((sums[BundleKind.CONTEXT_TABLES], n_parent_tables))
        if sweep < burn_in + samples:
            sweep_inputs = _filter_by_kind(
                bigram_counts, BundleKind.REPEATED
            ).unionByName(
                _replicate_to_blocks(
                    parent_state, config, BundleKind.APPETITES, BundleKind.WEIGHTS
                )
            )
            resample_contexts = partial(
                restaurants.seat_contexts,
                config,
                sweep + 1,
                sums[BundleKind.WEIGHTS] + parent_sample.share_of_rest,
            )
            context_state = save(
                dispatch_bundles(sweep_inputs, config.blocks, resample_contexts),
                "seating",
            )

    block_tokens = (
        _filter_by_kind(bigram_counts, BundleKind.SINGLE, BundleKind.REPEATED)
        .groupBy("key")
        .agg(F.sum("total").alias("tokens"))
    )
    totals = ModelTotals(n_tokens, vocab_size, tuple(parent_sizes))
    return LanguageModel(
        config, totals, union_all(stripe_dfs), union_all(block_dfs), block_tokens
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each document.

    ``score`` is the log10 probability of the full text under the model. ``base_score`` is the same under a unigram
    baseline with add-one smoothing, and ``n_known`` counts the tokens seen in training. All out-of-vocabulary words
    share one probability.

    A null or empty text is scored as a single end token. Rows with the same id are treated as parts of one document,
    and their counts and scores are summed. Rows with a null id are dropped, empty input produces an empty result, and
    extra columns are ignored.
    """
    config = model.setup
    model_bundles = _replicate_to_blocks(
        model.stripes,
        config,
        BundleKind.VOCABULARY,
        BundleKind.CONTEXT_TABLES,
        BundleKind.PARENT_SEATING,
    )
    model_bundles = model_bundles.unionByName(model.blocks)
    replicas, n_keys = _plan_hot_block_replicas(model)
    if replicas:
        replica_table = pa.Table.from_pylist(
            [
                {"key": block, "copy": replica_key}
                for block, replica_keys in replicas.items()
                for replica_key in replica_keys
            ]
        )
        model_bundles = model_bundles.join(
            broadcast_if_small(docs.sparkSession.createDataFrame(replica_table)),
            "key",
            "left",
        )
        model_bundles = model_bundles.withColumn("key", F.coalesce("copy", "key")).drop(
            "copy"
        )

    texts = docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"), sanitize_text()
    )
    query_bundles = _route_bigrams(texts, config, model.stripes, replicas)
    score_bundles = dispatch_bundles(
        model_bundles.unionByName(query_bundles),
        n_keys,
        partial(restaurants.score_block, config, model.totals),
    )
    schema = ", ".join(map(" ".join, restaurants.SCORE_COLUMNS.items()))
    partial_scores = dispatch_bundles(
        score_bundles, config.blocks, restaurants.add_up_scores, schema
    )
    scores = partial_scores.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in partial_scores.columns[1:])
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _plan_hot_block_replicas(model: LanguageModel) -> tuple[dict[int, list[int]], int]:
    """Return the replica task keys for each block skewed by a very frequent bigram, and the total number of keys."""
    relative_load = F.floor(
        F.col("tokens") * model.setup.blocks / max(model.totals.tokens, 1)
    )
    replicas, n_keys = {}, model.setup.blocks
    for block, n_tasks in sorted(
        model.block_tokens.filter(relative_load > 1)
        .select("key", relative_load)
        .collect()
    ):
        replicas[block] = [block, *range(n_keys, n_keys + n_tasks - 1)]
        n_keys += n_tasks - 1
    return replicas, n_keys


def _route_bigrams(
    texts: DataFrame,
    config: ModelConfig,
    vocabulary: DataFrame,
    replicas: dict[int, list[int]],
) -> DataFrame:
    """Return the bigrams of ``texts`` as bundles keyed by block.

    When there are many blocks, bundles pass through relay tasks, allocated to stripes in proportion to token count.
    """
    if config.blocks <= _MOST_DIRECT_BLOCKS:
        return texts.mapInArrow(
            partial(
                bigrams.emit_bigrams, bigrams.BigramRoute(config.stripes, {}, replicas)
            ),
            BUNDLE_SCHEMA,
        )
    tokens_by_stripe = dict(
        _filter_by_kind(vocabulary, BundleKind.TOKEN_COUNT)
        .select("key", "total")
        .collect()
    )
    tokens_per_relay = max(sum(tokens_by_stripe.values()), 1) / config.blocks
    relay_offsets = list(
        accumulate(
            (
                1 + int(tokens_by_stripe.get(stripe, 0) / tokens_per_relay)
                for stripe in range(config.stripes)
            ),
            initial=0,
        )
    )
    route = bigrams.BigramRoute(
        config.stripes,
        {
            stripe: range(*bounds)
            for stripe, bounds in enumerate(pairwise(relay_offsets))
        },
        replicas,
    )
    stripe_bundles = texts.mapInArrow(
        partial(bigrams.emit_bigrams, route), BUNDLE_SCHEMA
    )
    return dispatch_bundles(
        stripe_bundles, relay_offsets[-1], partial(bigrams.relay, route)
    )


def _filter_by_kind(bundles: DataFrame, *kinds: BundleKind) -> DataFrame:
    return bundles.filter(F.col("kind").isin([int(kind) for kind in kinds]))


def _sum_by_kind(bundles: DataFrame) -> dict[BundleKind, float]:
    """Sum ``total`` by bundle kind, using decimals so that the result does not depend on task order."""
    sums = dict(
        bundles.groupBy("kind")
        .agg(F.sum(F.col("total").cast("decimal(28, 6)")))
        .collect()
    )
    return {kind: float(sums.get(kind, 0)) for kind in BundleKind}


def _replicate_to_blocks(
    stripe_bundles: DataFrame, config: ModelConfig, *kinds: BundleKind
) -> DataFrame:
    """Replicate each stripe's context bundles across its block row and its next-word (dish) bundles down its column."""
    replicated = _filter_by_kind(stripe_bundles, *kinds).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(config.stripes - 1)))
    )
    row_bundles = _filter_by_kind(
        replicated,
        BundleKind.VOCABULARY,
        BundleKind.APPETITES,
        BundleKind.CONTEXT_TABLES,
    )
    column_bundles = _filter_by_kind(
        replicated, BundleKind.VOCABULARY, BundleKind.WEIGHTS, BundleKind.PARENT_SEATING
    )
    column_bundles = column_bundles.replace(
        int(BundleKind.VOCABULARY), int(BundleKind.DISH_VOCABULARY), "kind"
    )
    row_bundles = row_bundles.withColumn(
        "key", F.col("key") * config.stripes + F.col("other")
    )
    column_bundles = column_bundles.withColumn(
        "key", F.col("other") * config.stripes + F.col("key")
    )
    return row_bundles.unionByName(column_bundles).drop("other")

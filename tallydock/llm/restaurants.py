"""Executor tasks for ``language_model``: count, resample and score one vocabulary stripe or one bigram block.

A word is identified by its index in its stripe's sorted vocabulary of hashes. Within a block, a bigram is identified
by its flattened *cell* index, ``context index * word stripe size + word index``. Customers, tables and dishes are
Chinese restaurant process terms; see ``seating``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum, auto
from itertools import chain, groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa

from tallydock.llm.bigrams import EncodedBigrams
from tallydock.llm.bundles import STREAM_KIND, Bundle, make_bundle
from tallydock.llm.seating import Prior
from tallydock.llm.words import find_run_starts

SCORE_COLUMNS = {
    "doc_id": "long",
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}

_ENTRIES_PER_MERGE = 1 << 20
_CONTEXT, _DISH = 0, 1


class BundleKind(IntEnum):
    """The model components that a bundle can hold."""

    VOCABULARY = auto()
    DISH_VOCABULARY = auto()
    TOKEN_COUNT = auto()
    SINGLE = auto()
    REPEATED = auto()
    TABLES = auto()
    CONTEXT_TABLES = auto()
    PARENT_SEATING = auto()
    APPETITES = auto()
    WEIGHTS = auto()
    SINGLE_MARGINS = auto()
    REPEATED_MARGINS = auto()


@dataclass(frozen=True)
class ModelConfig:
    """The number of stripes, the context-level and parent-level priors, and the random seed."""

    stripes: int
    contexts: Prior
    parent: Prior
    seed: int

    @property
    def blocks(self) -> int:
        return self.stripes**2

    def random(self, kind: BundleKind, sweep: int, key: int) -> np.random.Generator:
        """Return a random generator seeded per task, so that retries are deterministic."""
        return np.random.default_rng([self.seed, kind, sweep, key])


@dataclass(frozen=True)
class ModelTotals:
    """Training token count, vocabulary size, and the parent's customer and table counts for each retained sample."""

    tokens: int
    types: int
    parent_sizes: tuple[tuple[float, float], ...]


@dataclass(frozen=True)
class ParentSample:
    """Values shared by all stripes in a Gibbs sweep: the parent's table rate and its unassigned mass per word."""

    rate: float
    share_of_rest: float

    @classmethod
    def given(
        cls, n_tables: float, vocab_size: int, prior: Prior, rng: np.random.Generator
    ) -> ParentSample:
        uniform_prob = 1 / (vocab_size + 1)
        return cls(
            prior.appetites(n_tables, rng) * uniform_prob,
            rng.gamma(prior.new_table(n_tables)) * uniform_prob,
        )


class _BlockInputs:
    """A block task's inputs: the buffered model bundles, followed by a lazily consumed bigram stream."""

    def __init__(self, bundles: Iterator[Bundle]) -> None:
        self._parts: dict[int, list[Bundle]] = defaultdict(list)
        self.stream: Iterable[Bundle] = ()
        for bundle in bundles:
            if bundle.kind == STREAM_KIND:
                self.stream = chain([bundle], bundles)
                break
            self._parts[bundle.kind].append(bundle)
        self.contexts, self.context_counts = self.arrays(BundleKind.VOCABULARY, 2)
        self.words, self.word_counts = self.arrays(BundleKind.DISH_VOCABULARY, 2)

    def arrays(
        self, kind: BundleKind, n_arrays: int, sample: int = 0
    ) -> list[np.ndarray]:
        """Return a bundle's arrays, or ``n_arrays`` empty arrays if an empty stripe or block produced no bundle."""
        return (
            self._parts[kind][sample].arrays()
            if self._parts[kind]
            else [np.zeros(0, np.int64)] * n_arrays
        )

    def places(self, bigrams: EncodedBigrams) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary indices of each bigram's context and word, or -1 if out of vocabulary."""
        context_idx = _lookup_indices(bigrams.contexts, self.contexts)
        word_idx = _lookup_indices(bigrams.words, self.words)
        return np.repeat(context_idx, bigrams.runs), word_idx.take(bigrams.word_choices)


def merge_words(stripe: int, bundles: Iterator[Bundle]) -> Iterator[pa.RecordBatch]:
    """Aggregate a stripe's word counts."""
    words, counts = _sum_by_key(bundle.arrays() for bundle in bundles)
    yield make_bundle(stripe, BundleKind.VOCABULARY, words, counts, total=len(words))
    yield make_bundle(stripe, BundleKind.TOKEN_COUNT, total=counts.sum())


def merge_bigrams(
    setup: ModelConfig, key: int, bundles: Iterator[Bundle]
) -> Iterator[pa.RecordBatch]:
    """Aggregate a block's bigram counts and initialise each bigram with one table.

    Singleton bigrams always have exactly one table, so they are stored separately and never resampled.
    """
    block = _BlockInputs(bundles)

    def decode_counts(bundle: Bundle) -> list[np.ndarray]:
        bigrams = EncodedBigrams(*bundle.arrays())
        context_idx, word_idx = block.places(bigrams)
        return [
            context_idx * len(block.words) + word_idx,
            bigrams.values.take(bigrams.value_choices),
        ]

    cells, counts = _sum_by_key(
        chain([[np.zeros(0, np.int64)] * 2], map(decode_counts, block.stream))
    )
    singletons = cells[counts == 1]
    repeated = cells[counts > 1]
    counts = counts[counts > 1]
    yield make_bundle(
        key, BundleKind.SINGLE, np.diff(singletons, prepend=0), total=len(singletons)
    )
    yield make_bundle(
        key,
        BundleKind.REPEATED,
        np.diff(repeated, prepend=0),
        counts,
        total=counts.sum(),
    )
    shape = len(block.contexts), len(block.words)
    yield from _compute_marginals(
        setup, key, BundleKind.SINGLE_MARGINS, shape, singletons, None
    )
    yield from _compute_marginals(
        setup, key, BundleKind.REPEATED_MARGINS, shape, repeated, None
    )


def seat_parent(
    setup: ModelConfig,
    sweep: int,
    draw: ParentSample,
    stripe: int,
    bundles: Iterator[Bundle],
) -> Iterator[pa.RecordBatch]:
    """Resample a stripe's parent-level table counts, and sample the variables that condition the next block sweep.

    These are each context's auxiliary variable and each word's weight in the parent distribution (a Dirichlet sample).
    """
    marginals: dict[tuple[int, int], np.ndarray] = defaultdict(int)
    for bundle in bundles:
        marginals[bundle.kind, bundle.number] += bundle.arrays()[0]
    repeated_tables = marginals[BundleKind.REPEATED_MARGINS, _CONTEXT]
    repeated_customers = marginals[BundleKind.REPEATED_MARGINS, _DISH]
    context_tables = marginals[BundleKind.SINGLE_MARGINS, _CONTEXT] + repeated_tables
    customers = marginals[BundleKind.SINGLE_MARGINS, _DISH] + repeated_customers

    rng = setup.random(BundleKind.PARENT_SEATING, sweep, stripe)
    tables = setup.parent.draw_tables(
        customers, np.full(len(customers), draw.rate), rng
    )
    weights = rng.gamma(customers - setup.parent.discount * tables) + draw.share_of_rest
    aux_vars = setup.contexts.appetites(context_tables, rng)
    yield make_bundle(
        stripe,
        BundleKind.CONTEXT_TABLES,
        context_tables,
        number=sweep,
        total=context_tables.sum(),
    )
    yield make_bundle(
        stripe,
        BundleKind.PARENT_SEATING,
        customers,
        tables,
        number=sweep,
        total=tables.sum(),
    )
    # A sweep only looks up words that occur in repeated bigrams, so zero out the rest to save space.
    yield make_bundle(
        stripe,
        BundleKind.APPETITES,
        aux_vars.astype(np.float32) * (repeated_tables > 0),
    )
    yield make_bundle(
        stripe,
        BundleKind.WEIGHTS,
        weights.astype(np.float32) * (repeated_customers > 0),
        total=weights.sum(),
    )


def seat_contexts(
    setup: ModelConfig,
    sweep: int,
    total_weight: float,
    block: int,
    bundles: Iterator[Bundle],
) -> Iterator[pa.RecordBatch]:
    """Resample the table counts of a block's repeated bigrams, and emit the new marginals to its two stripes."""
    inputs = {bundle.kind: bundle.arrays() for bundle in bundles}
    if BundleKind.REPEATED not in inputs:
        return
    (deltas, counts), (aux_vars,), (weights,) = (
        inputs[BundleKind.REPEATED],
        inputs[BundleKind.APPETITES],
        inputs[BundleKind.WEIGHTS],
    )
    cells = np.cumsum(deltas)
    context_idx, word_idx = np.divmod(cells, max(len(weights), 1))
    rates = aux_vars[context_idx] * (
        weights[word_idx].astype(np.float64) / total_weight
    )
    tables = setup.contexts.draw_tables(
        counts, rates, setup.random(BundleKind.TABLES, sweep, block)
    )
    yield make_bundle(block, BundleKind.TABLES, tables, number=sweep)
    yield from _compute_marginals(
        setup,
        block,
        BundleKind.REPEATED_MARGINS,
        (len(aux_vars), len(weights)),
        cells,
        tables,
    )


def score_block(
    setup: ModelConfig, totals: ModelTotals, key: int, bundles: Iterator[Bundle]
) -> Iterator[pa.RecordBatch]:
    """Score the tokens routed to a block, and emit per-document partial sums to one reducer per sender."""
    block = _BlockInputs(bundles)
    predictor = _BlockPredictor(setup, totals, block)
    unigram_log_probs = np.log10(
        (np.append(block.word_counts, 0) + 1) / (totals.tokens + totals.types + 1)
    )
    for bundle in block.stream:
        bigrams = EncodedBigrams(*bundle.arrays())
        (context_idx, word_idx), doc_ids, doc_idx = (
            block.places(bigrams),
            bigrams.values,
            bigrams.value_choices,
        )
        counts = np.bincount(doc_idx), np.bincount(
            doc_idx[word_idx >= 0], minlength=len(doc_ids)
        )
        log_probs = unigram_log_probs.take(word_idx), np.log10(
            predictor.predict(context_idx, word_idx)
        )
        scores = [np.bincount(doc_idx, token_scores) for token_scores in log_probs]
        yield make_bundle(
            bundle.number % setup.blocks,
            STREAM_KIND,
            doc_ids,
            *counts,
            *scores,
            number=bundle.number,
        )


def add_up_scores(key: int, bundles: Iterator[Bundle]) -> Iterator[pa.RecordBatch]:
    """Aggregate the partial sums from all blocks into one row per sender and document."""
    for _, sender_bundles in groupby(bundles, attrgetter("number")):
        yield pa.record_batch(
            _sum_by_key(bundle.arrays() for bundle in sender_bundles),
            list(SCORE_COLUMNS),
        )


class _BlockPredictor:
    """Predictor for one model block. Each value array ends with a sentinel for unknown items, selected by index -1."""

    def __init__(
        self, setup: ModelConfig, totals: ModelTotals, block: _BlockInputs
    ) -> None:
        prior = setup.contexts
        parent_prior = setup.parent
        n_samples = len(totals.parent_sizes)
        self._width = len(block.words)
        # Context counts equal word counts, because each token is the context of the next and the boundary wraps around.
        self._normalisers = prior.strength + np.append(block.context_counts, 0)
        self._new_table = np.zeros((len(block.contexts) + 1, n_samples))
        self._parent = np.zeros((len(block.words) + 1, n_samples))
        deltas, counts = block.arrays(BundleKind.REPEATED, 2)
        discounted = counts.astype(np.float64)
        for sample, (parent_customers, parent_tables) in enumerate(totals.parent_sizes):
            customers, tables = (
                np.append(array, 0)
                for array in block.arrays(BundleKind.PARENT_SEATING, 2, sample)
            )
            weights = (
                customers
                - parent_prior.discount * tables
                + parent_prior.new_table(parent_tables) / (totals.types + 1)
            )
            self._parent[:, sample] = weights / (
                parent_prior.strength + parent_customers
            )
            self._new_table[:, sample] = prior.new_table(
                np.append(*block.arrays(BundleKind.CONTEXT_TABLES, 1, sample), 0)
            )
            discounted -= (
                prior.discount
                * block.arrays(BundleKind.TABLES, 1, sample)[0]
                / n_samples
            )

        singletons = np.cumsum(*block.arrays(BundleKind.SINGLE, 1))
        repeated = np.cumsum(deltas)
        insert_idx = np.searchsorted(singletons, repeated)
        self._cells = np.insert(singletons, insert_idx, repeated)
        self._discounted = np.append(
            np.insert(
                np.full(len(singletons), 1 - prior.discount), insert_idx, discounted
            ),
            0,
        )

    def predict(self, context_idx: np.ndarray, word_idx: np.ndarray) -> np.ndarray:
        """Return each word's predictive probability given its context, averaged over the Gibbs samples."""
        cells = np.where(
            (context_idx < 0) | (word_idx < 0), -1, context_idx * self._width + word_idx
        )
        discounted = self._discounted.take(_lookup_indices(cells, self._cells))
        backoff = np.einsum(
            "ij,ij->i",
            self._new_table.take(context_idx, axis=0),
            self._parent.take(word_idx, axis=0),
        )
        return (discounted + backoff / self._parent.shape[1]) / self._normalisers.take(
            context_idx
        )


def _lookup_indices(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_keys, values)
    return np.where(sorted_keys.take(indices, mode="clip") == values, indices, -1)


def _sum_by_key(chunks: Iterable[list[np.ndarray]]) -> list[np.ndarray]:
    """Reduce a stream of keys and values to sorted distinct keys and their sums. Memory scales with key cardinality."""

    def merge_pending(pending: list[list[np.ndarray]]) -> list[np.ndarray]:
        keys, *values = map(np.concatenate, zip(*pending, strict=True))
        pending.clear()
        order = np.argsort(keys, kind="stable")
        starts = find_run_starts(keys := keys[order])
        return [
            keys[starts],
            *(np.add.reduceat(column[order], starts) for column in values),
        ]

    pending, n_pending = [], 0
    for chunk in chunks:
        pending.append(chunk)
        n_pending += len(chunk[0])
        if n_pending >= _ENTRIES_PER_MERGE:
            pending, n_pending = [merge_pending(pending)], 0
    return merge_pending(pending)


def _compute_marginals(
    setup: ModelConfig,
    block: int,
    kind: BundleKind,
    shape: tuple[int, int],
    cells: np.ndarray,
    tables: np.ndarray | None,
) -> Iterator[pa.RecordBatch]:
    """Sum a block's table counts (one per cell if ``None``) by context and by word, and emit them to its stripes."""
    stripes = divmod(block, setup.stripes)
    indices = np.divmod(cells, max(shape[_DISH], 1))
    for axis in (_CONTEXT, _DISH):
        yield make_bundle(
            stripes[axis],
            kind,
            np.bincount(indices[axis], tables, shape[axis]).astype(np.int64),
            number=axis,
        )

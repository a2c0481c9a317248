"""A convolutional text classifier in NumPy, based on Kim, "Convolutional Neural Networks for Sentence Classification".

A word's embedding is the sum of hashed embeddings for the word, its prefixes and its suffix, so the model generalizes
to unseen forms of a known stem. Filters of several widths are convolved over the full text and max-pooled, and a
logistic layer produces the score. A bad phrase therefore has the same effect regardless of text length. K-max pooling
(Kalchbrenner et al., 2014) also keeps the second highest activation, to distinguish one ambiguous word from several.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallydock.llm.words import (
    TokenizedTexts,
    hash_strings,
    sizes_to_offsets,
    concat_ranges,
    get_string_buffers,
)

_PREFIX_BYTES = (4, 5, 6)
_SUFFIX_BYTES = 4
# Hash each feature to two embedding rows so that a single collision does not make two features identical.
_ROW_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_POSITIONS_PER_STEP = 1 << 14
_WEIGHT_STEPS = 128
_SATURATION_LOGIT = 30.0
_COMMON_WORD_THRESHOLD = 20
_ATTRIBUTION_ROUNDS = 4
# Pseudocount of negative examples per embedding row, which downweights rows seen only once or twice.
_ATTRIBUTION_SMOOTHING = 10


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters."""

    bucket_bits: int = 20
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 4
    peaks: int = 2
    steps: int = 400
    batch_texts: int = 64
    learning_rate: float = 0.02
    embedding_rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class _EncodedBatch:
    """Texts concatenated as word IDs, with padding around each. ``rows`` holds each word's embedding row indices.

    The padding ID equals the vocabulary size. The filter positions for text ``i`` start at ``offsets[i]``.
    """

    rows: np.ndarray
    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, bucket_bits: int, max_width: int) -> _EncodedBatch:
        tokenized = TokenizedTexts.alphanumeric(texts)
        lengths = np.diff(tokenized.offsets)
        offsets = sizes_to_offsets(lengths + max_width)
        word_ids = np.full(offsets[-1] + max_width, len(tokenized.vocabulary), np.int32)
        word_ids[concat_ranges(offsets[:-1] + max_width, lengths)] = tokenized.ids
        return cls(
            _hash_to_embedding_rows(tokenized.vocabulary, bucket_bits),
            word_ids,
            offsets,
        )


def _hash_to_embedding_rows(words: pa.Array, bucket_bits: int) -> np.ndarray:
    data, offsets = get_string_buffers(words)
    word_hashes = hash_strings(words)
    lengths = np.diff(offsets)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    byte_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_affix(starts: np.ndarray, size: int, tag: int) -> np.ndarray:
        affixes = byte_windows[np.maximum(starts, 0)] & np.uint64((1 << 8 * size) - 1)
        mixed = (
            np.where(lengths >= size, affixes, word_hashes) ^ np.uint64(tag << 56)
        ) * _ROW_MULTIPLIERS[0]
        return mixed ^ mixed >> np.uint64(32)

    features = [word_hashes, hash_affix(offsets[1:] - _SUFFIX_BYTES, _SUFFIX_BYTES, 0)]
    features += [hash_affix(offsets[:-1], size, size) for size in _PREFIX_BYTES]
    shift = np.uint64(64 - bucket_bits)
    return np.array(
        [
            feature * factor >> shift
            for feature in features
            for factor in _ROW_MULTIPLIERS
        ],
        np.int32,
    )


@dataclass(frozen=True)
class ConvNet:
    """Parameters of the convolutional classifier.

    ``filters[tap, filter]`` holds the weights for the word at offset ``tap``, and is zero beyond the filter's width.
    ``weights[rank, filter]`` is the output weight for a filter's highest activation, its second highest, and so on.
    """

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each text. Texts must be non-null and are not truncated."""
        batch = _EncodedBatch.of(
            texts, len(self.embeddings).bit_length() - 1, len(self.filters)
        )
        top_values, _ = self._pool(batch, self._word_vectors(batch))
        return self._chance(np.maximum(top_values + self.filter_bias, 0))

    def gradients(
        self, batch: _EncodedBatch, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the mean log loss gradients: four dense gradients, then sparse embedding row indices and values."""
        vectors = self._word_vectors(batch)
        top_values, positions = self._pool(batch, vectors)
        pooled = np.maximum(top_values + self.filter_bias, 0)
        logit_grads = (self._chance(pooled) - labels) / len(labels)
        pool_grads = logit_grads[:, None, None] * self.weights * (pooled > 0)

        # Gradients flow only to words in the windows selected by pooling.
        word_ids = np.stack(
            [batch.words[positions + tap] for tap in range(len(self.filters))]
        )
        filter_grads = np.einsum("npf,tnpfd->tfd", pool_grads, vectors[word_ids])
        dense_grads = [
            filter_grads,
            pool_grads.sum(axis=(0, 1)),
            np.tensordot(logit_grads, pooled, 1),
            logit_grads.sum(),
        ]
        active_mask = (word_ids < batch.rows.shape[1]) & (pooled > 0)
        unique_ids, word_grads = _sum_by_key(
            word_ids[active_mask],
            np.einsum("npf,tfd->tnpfd", pool_grads, self.filters)[active_mask],
        )
        return dense_grads, *_sum_by_key(
            batch.rows[:, unique_ids].ravel(), np.tile(word_grads, (len(batch.rows), 1))
        )

    def _chance(self, pooled: np.ndarray) -> np.ndarray:
        logits = (pooled * self.weights).reshape(len(pooled), -1).sum(
            axis=1, dtype=np.float64
        ) + self.bias
        return 1 / (1 + np.exp(-np.clip(logits, -_SATURATION_LOGIT, _SATURATION_LOGIT)))

    def _word_vectors(self, batch: _EncodedBatch) -> np.ndarray:
        vectors = np.zeros(
            (batch.rows.shape[1] + 1, self.embeddings.shape[1]), np.float32
        )
        for rows in batch.rows:
            vectors[:-1] += self.embeddings.take(rows, axis=0)
        return vectors

    def _pool(
        self, batch: _EncodedBatch, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convolve in chunks and return the top-k activations and their positions, indexed by text, rank and filter."""
        k = len(self.weights)
        top_values = np.full(
            (len(batch.offsets) - 1, *self.weights.shape), -np.inf, np.float32
        )
        top_positions = np.zeros(top_values.shape, np.int64)
        for start in range(0, batch.offsets[-1], _POSITIONS_PER_STEP):
            chunk_size = min(_POSITIONS_PER_STEP, batch.offsets[-1] - start)
            inputs = vectors.take(
                batch.words[start : start + chunk_size + len(self.filters)], axis=0
            )
            activations = sum(
                weights @ inputs[tap : tap + chunk_size].T
                for tap, weights in enumerate(self.filters)
            )
            next_text, end_text = np.searchsorted(
                batch.offsets, [start + 1, start + chunk_size]
            )
            text_slice = slice(next_text - 1, end_text)
            values, positions = _k_max_pool(
                activations, np.maximum(batch.offsets[text_slice] - start, 0), k
            )

            # Merge with earlier results, since the first text may have started in a previous chunk.
            values = np.hstack([top_values[text_slice], values])
            positions = np.hstack([top_positions[text_slice], start + positions])
            top_indices = np.argsort(-values, axis=1, kind="stable")[:, :k]
            top_values[text_slice], top_positions[text_slice] = np.take_along_axis(
                values, top_indices, 1
            ), np.take_along_axis(positions, top_indices, 1)
        return top_values, top_positions


def _k_max_pool(
    activations: np.ndarray, starts: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` values and positions per segment in ``starts``, setting them to -inf in place."""
    top_values = np.zeros((len(starts), k, len(activations)), np.float32)
    positions = np.zeros(top_values.shape, np.int64)
    lengths = np.diff(starts, append=activations.shape[1])
    for rank in range(k):
        maxima = np.maximum.reduceat(activations, starts, axis=1)
        rows, cols = np.divmod(
            np.flatnonzero(activations == np.repeat(maxima, lengths, axis=1)),
            activations.shape[1],
        )
        (
            top_values[:, rank],
            positions[np.searchsorted(starts, cols, "right") - 1, rank, rows],
        ) = (maxima.T, cols)
        activations[np.arange(len(activations)), positions[:, rank]] = -np.inf
    return top_values, positions


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.stack(
        [np.bincount(inverse, column) for column in values.T], axis=1
    )


def train(
    texts: pa.Array, labels: np.ndarray, training: TrainingConfig = TrainingConfig()
) -> ConvNet:
    """Fit a network to texts with binary labels. Given one class it always predicts that class, and given none, 0."""
    if not 0 < labels.sum() < len(labels):
        zero_params = [
            np.zeros(shape, np.float32) for shape in ((2, 1), (1, 1, 1), 1, (1, 1))
        ]
        return ConvNet(
            *zero_params,
            np.array(_SATURATION_LOGIT if labels.any() else -_SATURATION_LOGIT),
        )

    rng = np.random.default_rng(training.seed)
    widths = np.repeat(training.widths, training.filters_per_width)
    filter_mask = (np.arange(widths.max())[:, None] < widths)[:, :, None]
    batch_indices = np.array_split(
        rng.permutation(len(labels)), -(-len(labels) // training.batch_texts)
    )
    batches = [
        (
            _EncodedBatch.of(texts.take(indices), training.bucket_bits, widths.max()),
            labels[indices],
        )
        for indices in batch_indices
    ]
    net = _initialize_network(batches, filter_mask, training, rng)
    dense_params = [net.filters, net.filter_bias, net.weights, net.bias]
    first_moments = [np.zeros_like(p) for p in dense_params]
    second_moments = [np.zeros_like(p) for p in dense_params]
    squared_grad_sums = np.full(len(net.embeddings), 1e-4, np.float32)
    for step in range(1, training.steps + 1):
        dense_grads, rows, row_grads = net.gradients(*batches[step % len(batches)])
        dense_grads[0] *= filter_mask
        # Use Adam for the dense parameters and Adagrad for the few embedding rows that a batch touches.
        lr_scale = min(1, 2 * (1 - step / training.steps))
        for param, grad, first_moment, second_moment in zip(
            dense_params, dense_grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-6)
            )
            param -= lr_scale * training.learning_rate * update
        squared_grad_sums[rows] += (row_grads**2).sum(axis=1)
        net.embeddings[rows] -= (
            lr_scale
            * training.embedding_rate
            * row_grads
            / np.sqrt(squared_grad_sums[rows])[:, None]
        )

    # Quantize to a coarse binary grid so that sums are exact and a text's score does not depend on its batch.
    for param in (net.embeddings, net.filters):
        param *= _WEIGHT_STEPS
        np.round(param, out=param)
        param /= _WEIGHT_STEPS
    return net


def _initialize_network(
    batches: list[tuple[_EncodedBatch, np.ndarray]],
    filter_mask: np.ndarray,
    training: TrainingConfig,
    rng: np.random.Generator,
) -> ConvNet:
    """Initialize a network whose filters respond to the words most predictive of the positive class.

    Max pooling propagates gradients to only a few words, so random initialization tends to overfit to rare ones.
    Instead, each positive example distributes one unit of attribution across its embedding rows, over a few rounds
    that favor rows with consistently high attribution. These scores initialize the first embedding dimension, and
    frequent rows get a small amount of noise in the other dimensions.
    """
    doc_freqs = np.zeros(1 << training.bucket_bits, np.float32)
    positive_rows = []
    for batch, labels in batches:
        for word_ids, label in zip(
            np.split(batch.words, batch.offsets[1:-1]), labels, strict=True
        ):
            rows = batch.rows[:, np.unique(word_ids)[:-1]]
            doc_freqs[rows] += 1
            positive_rows += [np.unique(rows)] if label else []
    attribution = np.full(len(doc_freqs), 0.01, np.float32)
    for _ in range(_ATTRIBUTION_ROUNDS):
        row_weights = np.zeros_like(attribution)
        for rows in positive_rows:
            row_weights[rows] += 1 / (attribution[rows].sum() + 0.01)
        attribution *= row_weights / (doc_freqs + _ATTRIBUTION_SMOOTHING)

    embeddings = np.zeros((len(doc_freqs), training.dimensions), np.float32)
    embeddings[doc_freqs >= _COMMON_WORD_THRESHOLD] = rng.normal(
        0, 0.01, ((doc_freqs >= _COMMON_WORD_THRESHOLD).sum(), training.dimensions)
    )
    embeddings[:, 0] = 3 * np.sqrt(attribution)
    filters = rng.normal(0, 0.1, (*filter_mask.shape[:2], training.dimensions))
    filters[:, :, 0] += 1 / filter_mask.sum(axis=(0, 2))
    weights = rng.normal(2, 0.5, (training.peaks, filter_mask.shape[1])) / (
        training.peaks * filter_mask.shape[1]
    )
    bias = (
        np.log(len(positive_rows) / sum((labels == 0).sum() for _, labels in batches))
        - 1
    )
    dense_params = filters * filter_mask, np.full(filter_mask.shape[1], 0.1), weights
    return ConvNet(
        embeddings,
        *(param.astype(np.float32) for param in dense_params),
        np.array(bias),
    )

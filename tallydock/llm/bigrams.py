"""Tokenize texts into words and bigrams, and route them to the stripes and blocks of ``language_model``.

Words are represented by 64-bit hashes, and a stripe is a hash range. Each bigram has one value: its count or its
document id. Blocks receive bigrams in hash order, so that their lookups access memory sequentially.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from tallydock.llm.bundles import STREAM_KIND, Bundle, make_bundle
from tallydock.llm.words import (
    TokenizedTexts,
    hash_strings,
    find_run_starts,
    iter_text_batches,
)

# Sentinel for both the initial context and the end of a text. Words never contain spaces, so it cannot match one.
BOUNDARY = " "

_TEXT_BYTES = 16 << 20
_RELAYED_BIGRAMS = 1 << 21


class EncodedBigrams(NamedTuple):
    """Wire format for bigrams: run-length encoded contexts, and dictionary-encoded words and values."""

    contexts: np.ndarray
    runs: np.ndarray
    words: np.ndarray
    word_choices: np.ndarray
    values: np.ndarray
    value_choices: np.ndarray


@dataclass(frozen=True)
class BigramRoute:
    """Routing table of destination task keys for bigrams, which senders select round-robin.

    With very many blocks, a batch of texts has only a few bigrams per block. It then sends one bundle per context
    stripe to that stripe's ``relays``, which buffer many batches before splitting by block. ``copies`` lists all the
    task keys of each replicated block.
    """

    stripes: int
    relays: Mapping[int, range]
    copies: Mapping[int, list[int]]

    def to_block(self, block: int, sequence_number: int) -> int:
        keys = self.copies.get(block, [block])
        return keys[sequence_number % len(keys)]

    def to_relay(self, stripe: int, sequence_number: int) -> int:
        return self.relays[stripe][sequence_number % len(self.relays[stripe])]


def emit_words(
    stripes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the word counts of each batch of texts, partitioned by stripe."""
    for batch in iter_text_batches(batches, _TEXT_BYTES):
        tokens = _TokenBatch(batch["text"], stripes)
        counts = np.bincount(tokens.words)
        word_ids = np.flatnonzero(counts)
        for indices in np.split(word_ids, find_run_starts(tokens.stripe[word_ids])[1:]):
            yield make_bundle(
                tokens.stripe[indices[0]],
                STREAM_KIND,
                tokens.hashes[indices],
                counts[indices],
            )


def emit_bigrams(
    route: BigramRoute, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit every bigram with its ``doc_id`` or, if that column is absent, each batch's distinct bigrams with counts."""
    partition_id = TaskContext.get().partitionId()
    get_task_key = route.to_relay if route.relays else route.to_block
    for sequence_number, batch in enumerate(
        iter_text_batches(batches, _TEXT_BYTES), partition_id
    ):
        tokens = _TokenBatch(batch["text"], route.stripes)
        for group, contexts, words, text_indices in tokens.in_groups(
            route.stripes if route.relays else 1
        ):
            if "doc_id" in batch.column_names:
                text_indices, value_indices = _dictionary_encode(text_indices)
                values = batch["doc_id"].to_numpy()[text_indices]
            else:
                run_starts = find_run_starts(contexts << 32 | words)
                values, value_indices = _dictionary_encode(
                    np.diff(run_starts, append=len(words))
                )
                contexts = contexts[run_starts]
                words = words[run_starts]
            (contexts, run_lengths), (words, word_indices) = _run_length_encode(
                contexts
            ), _dictionary_encode(words)
            encoded = EncodedBigrams(
                tokens.hashes[contexts],
                run_lengths,
                tokens.hashes[words],
                word_indices,
                values,
                value_indices,
            )
            yield make_bundle(
                get_task_key(group, sequence_number),
                STREAM_KIND,
                *encoded,
                number=partition_id,
            )


def relay(
    route: BigramRoute, key: int, bundles: Iterator[Bundle]
) -> Iterator[pa.RecordBatch]:
    """Coalesce small bundles into bounded chunks and forward their bigrams to the destination blocks."""
    sequence_number = key
    while chunk := _read_next_chunk(bundles):
        contexts, words, values = map(np.concatenate, zip(*chunk, strict=True))
        blocks = _hash_to_stripe(
            contexts, route.stripes
        ) * route.stripes + _hash_to_stripe(words, route.stripes)
        sort_order = np.lexsort((words, contexts, blocks))
        for indices in np.split(sort_order, find_run_starts(blocks[sort_order])[1:]):
            encoded = EncodedBigrams(
                *_run_length_encode(contexts[indices]),
                *_dictionary_encode(words[indices]),
                *_dictionary_encode(values[indices]),
            )
            yield make_bundle(
                route.to_block(int(blocks[indices[0]]), sequence_number),
                STREAM_KIND,
                *encoded,
                number=key,
            )
        sequence_number += 1


def _read_next_chunk(bundles: Iterator[Bundle]) -> list[tuple[np.ndarray, ...]]:
    chunk, bigram_count = [], 0
    while bigram_count < _RELAYED_BIGRAMS and (bundle := next(bundles, None)):
        encoded = EncodedBigrams(*bundle.arrays())
        chunk.append(
            (
                np.repeat(encoded.contexts, encoded.runs),
                encoded.words[encoded.word_choices],
                encoded.values[encoded.value_choices],
            )
        )
        bigram_count += len(encoded.word_choices)
    return chunk


class _TokenBatch:
    """A batch of tokenized texts, stored as indices into the sorted ``hashes``. Each text ends with ``BOUNDARY``."""

    def __init__(self, texts: pa.Array, stripes: int) -> None:
        tokenized = TokenizedTexts.from_lists(
            pc.ascii_split_whitespace(pc.ascii_lower(texts))
        )
        hashes = np.append(
            hash_strings(tokenized.vocabulary), hash_strings(pa.array([BOUNDARY]))
        )
        self.hashes, hash_indices = np.unique(hashes, return_inverse=True)
        self.words = hash_indices.astype(np.int32).take(
            np.insert(tokenized.ids, tokenized.offsets[1:], len(tokenized.vocabulary))
        )
        self.stripe = _hash_to_stripe(self.hashes, stripes)
        self._sizes = np.diff(tokenized.offsets) + 1
        self._stripes = stripes

    def in_groups(
        self, blocks_per_group: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the group id and the context, word and text indices for each group of consecutive blocks.

        Bigrams are sorted by block, context, word and text.
        """
        stripe_starts = np.searchsorted(self.stripe, np.arange(self._stripes))
        local_indices = np.arange(len(self.hashes)) - stripe_starts[self.stripe]
        word_bits = int(local_indices.max()).bit_length()
        text_bits = len(self._sizes).bit_length()
        block_shift = 2 * word_bits + text_bits
        word_mask = (1 << word_bits) - 1
        # Bit-pack the block, context, word and text indices into one integer key, which is much faster to sort.
        context_keys = (
            self.stripe * self._stripes << block_shift
            | local_indices << word_bits + text_bits
        )
        word_keys = self.stripe << block_shift | local_indices << text_bits
        keys = context_keys.take(np.roll(self.words, 1)) + word_keys.take(self.words)
        keys += np.repeat(np.arange(len(self._sizes), dtype=np.int32), self._sizes)
        keys.sort()
        for group_keys in np.split(
            keys, find_run_starts((keys >> block_shift) // blocks_per_group)[1:]
        ):
            blocks = group_keys >> block_shift
            context_stripe = int(blocks[0]) // self._stripes
            contexts = stripe_starts[context_stripe] + (
                group_keys >> word_bits + text_bits & word_mask
            )
            words = stripe_starts.take(blocks - context_stripe * self._stripes) + (
                group_keys >> text_bits & word_mask
            )
            yield int(blocks[0]) // blocks_per_group, contexts, words, group_keys & (
                1 << text_bits
            ) - 1


def _hash_to_stripe(hashes: np.ndarray, stripes: int) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.int64) * stripes >> 32


def _run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    run_starts = find_run_starts(values)
    return values[run_starts], np.diff(run_starts, append=len(values))


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input's index into them. Narrow signed ranges skip the sort."""
    min_value = values.min()
    if values.dtype.kind == "u" or int(values.max()) - int(min_value) > 8 * len(values):
        return np.unique(values, return_inverse=True)
    is_present = np.bincount(values - min_value) > 0
    return min_value + np.flatnonzero(is_present), (np.cumsum(is_present) - 1).take(
        values - min_value
    )

"""Words, word shingles and MinHash functions of a batch of texts, as arrays. Used inside tasks."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SHINGLE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of ``sizes`` starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for ``size`` steps, for each start in turn."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(
        np.append(np.ones(min(len(values), 1), bool), values[1:] != values[:-1])
    )


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of non-null ``texts`` end to end, and the offsets that delimit each text."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    wide = texts.cast(pa.large_binary())
    first = np.frombuffer(wide.buffers()[1], np.int64, wide.offset + 1)[-1]
    return np.frombuffer(wide.buffers()[2], np.uint8, offsets[-1], first), offsets


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Cut ``texts`` into runs of at most ``max_bytes``. A longer text is a run of its own, and is never cut."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """``batches`` joined and cut by the size of their ``text``, which bounds the working memory of a task."""

    def joined(pending: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = pending[0] if len(pending) == 1 else pa.concat_batches(pending)
        pending.clear()
        return (whole[span] for span in iter_text_slices(whole["text"], max_bytes))

    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if (
            pending
            and sum(each["text"].nbytes for each in (*pending, batch)) > max_bytes
        ):
            yield from joined(pending)
        pending.append(batch)
    if pending:
        yield from joined(pending)
    # The worker lives on, and its next task may need this memory outside Arrow.
    pa.default_memory_pool().release_unused()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every process."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def minhash_multipliers(count: int) -> np.ndarray:
    """Fixed odd numbers. Multiplying by one permutes the 32-bit shingle hashes, which makes a MinHash function."""
    return np.array(
        [xxhash.xxh32_intdigest(b"minhash", seed) | 1 for seed in range(count)],
        np.uint32,
    )


def binomial_quantile(trials: int, chance: float, tolerance: float) -> int:
    """The lowest ``m`` such that ``m`` or fewer successes in ``trials`` are at least as likely as ``tolerance``."""
    below = 0.0
    for successes in range(trials):
        below += (
            math.comb(trials, successes)
            * chance**successes
            * (1 - chance) ** (trials - successes)
        )
        if below >= tolerance:
            return successes
    return trials


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts. Text ``i`` is ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``.

    A *shingle* is a run of ``width`` words. A shorter text has one shingle of all its words; one without words has
    none.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array) -> TokenizedTexts:
        """From one list of strings per text. Empty strings are not words."""
        flat = lists.flatten()
        is_word = pc.binary_length(flat).to_numpy() > 0
        offsets = sizes_to_offsets(lists.value_lengths().to_numpy())
        encoded = flat.dictionary_encode()
        skipped = np.searchsorted(np.flatnonzero(~is_word), offsets)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets - skipped
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> TokenizedTexts:
        """Lower-cased runs of anything but white space."""
        # Arrow decodes one character beyond trailing white space, and does not split there if it finds stray bytes.
        guarded = pa.concat_arrays(
            [pc.utf8_lower(texts), pa.array(["end"], texts.type)]
        )
        return cls.from_lists(pc.utf8_split_whitespace(guarded)[:-1])

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> TokenizedTexts:
        """Lower-cased runs of letters, marks and digits, so that punctuation makes no difference."""
        return cls.between_spaces(
            pc.replace_substring_regex(texts, r"[^\pL\pM\pN\s]+", " ")
        )

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The 64-bit hash of every shingle in text order, and the offsets that delimit each text."""
        ids, starts, offsets = self._windows(width)
        words = np.append(hash_strings(self.vocabulary), np.uint64(0))[ids]
        hashes = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for shift in range(width):
            hashes += words[shift : shift + len(hashes)]
            hashes *= _SHINGLE_MULTIPLIER
        return hashes[starts], offsets

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Each text's distinct shingles as sorted numbers, which are equal exactly when the words are."""
        ids, starts, offsets = self._windows(width)
        rows = np.stack([ids[starts + shift] for shift in range(width)], axis=1)
        buffers = [None, pa.py_buffer(rows.ravel())]
        shingles = pa.Array.from_buffers(
            pa.binary(rows.itemsize * width), len(rows), buffers
        )
        numbers = shingles.dictionary_encode().indices.to_numpy()
        return [
            np.unique(numbers[start:end])
            for start, end in zip(offsets[:-1], offsets[1:], strict=True)
        ]

    def _windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word ids with short texts padded to ``width``, where each shingle starts, and each text's shingles."""
        sizes = np.diff(self.offsets)
        padding = np.where(sizes > 0, np.maximum(width - sizes, 0), 0)
        ids = np.insert(
            self.ids, np.repeat(self.offsets[1:], padding), len(self.vocabulary)
        )
        counts = np.maximum(sizes + padding - width + 1, 0)
        return (
            ids,
            concat_ranges(sizes_to_offsets(sizes + padding)[:-1], counts),
            sizes_to_offsets(counts),
        )

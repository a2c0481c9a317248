"""Benchmark decontamination using a size-partitioned MinHash containment search.

The *containment* of a benchmark item in a document is the fraction of the item's distinct word shingles that also occur
in the document. The MinHash of a long document carries almost no information about a short item, so, following Zhu et
al., "LSH Ensemble" (2016), only sets of similar size are compared. Items are partitioned by size into powers of two,
and for each partition a document is split into windows of that many shingles.

The shingle that produces an item's MinHash value occurs in the document with probability equal to the containment. If
it does, it is also the minimum of its window with probability at least 1/2, since the window is no larger than the
item. This holds regardless of document length and shingle position. Pairs with enough matching MinHash values are then
verified by computing their exact containment.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.execution import (
    prepare_session,
    save,
    text_checksum,
    sanitize_text,
    anti_join_documents,
)
from tallydock.llm.words import (
    TokenizedTexts,
    binomial_quantile,
    minhash_multipliers,
    sizes_to_offsets,
    concat_ranges,
    iter_text_batches,
    iter_text_slices,
)
from tallydock.operators.joins import lookup_join, union_all

MATCH_SCHEMA = "doc_id long, item_id long, shared_shingles long, item_shingles long, containment double"
TOLERANCE = 1e-9
BLOCK_BYTES = 128 << 20

_BATCH_BYTES = 3 << 20
_MIN_HASHES = 64
_INDEX_BYTES_PER_HASH = 8
_MAX_FILTER_BITS = 22


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    tolerance: float = TOLERANCE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document (``doc_id``, ``text``) and benchmark item (``item_id``, ``text``) it contains.

    ``containment`` is exact and at least ``threshold``; the false negative probability per pair is below ``tolerance``.
    Shingles are ``width`` words long and ignore case and punctuation. The corpus is never shuffled: items are indexed
    in blocks of about ``block_bytes``, and each index is broadcast for one scan of the corpus.

    Null, empty and blank texts never match. An item shorter than one shingle only matches a document consisting of
    exactly the same words. Long texts are not truncated. Duplicate rows produce a single pair, null ids are returned
    as null, the result is empty if either input is empty, and extra columns are ignored.
    """
    config = _SearchConfig.derive(threshold, width, tolerance)
    prepare_session(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), sanitize_text())

    def find_matches(index: Broadcast) -> DataFrame:
        return docs.mapInArrow(partial(_scan_batches, index), MATCH_SCHEMA)

    return _scan_blocks(
        _split_items_into_blocks(items, config, block_bytes), config, find_matches
    ).distinct()


def build_contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return a ``contaminated`` flag, the match count ``n_items`` and the best match for each row of ``docs``.

    The best match has the highest ``containment``, with ties broken by the lowest ``item_id``. Clean documents get a
    ``containment`` of 0 and a null ``item_id``. Rows with a null id cannot be identified and are dropped.
    """
    best_matches = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.max("containment").alias("containment"),
        F.min_by("item_id", F.struct(-F.col("containment"), "item_id")).alias(
            "item_id"
        ),
    )
    report = lookup_join(
        docs.select("doc_id").dropna(), best_matches, ["doc_id"]
    ).fillna(0, ["n_items", "containment"])
    return report.select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "containment",
        "item_id",
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    tolerance: float = TOLERANCE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` in which ``find_benchmark_items`` finds an item, preserving all columns.

    Each row is evaluated on its own text, so a clean row is kept even if its id is null or not unique. The first block
    of items is applied as a filter during the corpus scan, without a join. Rows matching any remaining blocks are
    materialized first and removed with an anti join.
    """
    config = _SearchConfig.derive(threshold, width, tolerance)
    prepare_session(docs.sparkSession)
    first_block, *remaining_blocks = _split_items_into_blocks(
        items, config, block_bytes
    )

    def find_contaminated_rows(index: Broadcast) -> DataFrame:
        return (
            docs.select("doc_id", "text")
            .filter(_contains_item(index))
            .select("doc_id", text_checksum())
        )

    filtered_docs = (
        anti_join_documents(
            docs, _scan_blocks(remaining_blocks, config, find_contaminated_rows)
        )
        if remaining_blocks
        else docs
    )
    return filtered_docs.filter(~_contains_item(_broadcast_index(first_block, config)))


def _split_items_into_blocks(
    items: DataFrame, config: _SearchConfig, block_bytes: int
) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into blocks with an index size of about ``block_bytes`` each."""
    items = save(
        items.select(F.col("item_id").cast("long"), sanitize_text()).distinct(), "items"
    )
    (total_bytes,) = items.agg(
        F.sum(F.octet_length("text") + len(config.multipliers) * _INDEX_BYTES_PER_HASH)
    ).first()
    n_blocks = 1 + (total_bytes or 0) // block_bytes
    return [
        items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        for block in range(n_blocks)
    ]


def _broadcast_index(block: DataFrame, config: _SearchConfig) -> Broadcast:
    return block.sparkSession.sparkContext.broadcast(
        _ItemIndex(block.toArrow(), config)
    )


def _scan_blocks(
    blocks: list[DataFrame],
    config: _SearchConfig,
    scan: Callable[[Broadcast], DataFrame],
) -> DataFrame:
    """Run ``scan`` for each block and union the materialized results. Executors hold only one index at a time."""

    def scan_and_save(block: DataFrame) -> DataFrame:
        index = _broadcast_index(block, config)
        try:
            return save(scan(index), "matches")
        finally:
            index.destroy()

    return union_all(map(scan_and_save, blocks))


def _contains_item(index: Broadcast) -> Column:
    @F.arrow_udf("boolean")
    def contains_item(texts: pa.Array) -> pa.Array:
        has_match = np.zeros(len(texts), bool)
        indexed_batch = pa.record_batch(
            {"doc_id": np.arange(len(texts)), "text": texts}
        )
        for matches in _scan_batches(index, iter([indexed_batch])):
            has_match[matches["doc_id"].to_numpy()] = True
        return pa.array(has_match)

    return contains_item(sanitize_text())


@dataclass(frozen=True)
class _SearchConfig:
    threshold: float
    width: int
    multipliers: np.ndarray
    least_hits: int

    @classmethod
    def derive(cls, threshold: float, width: int, tolerance: float) -> _SearchConfig:
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle at least one word"
            )
        n_hashes = max(
            _MIN_HASHES,
            1 + math.floor(math.log(tolerance) / math.log(1 - threshold / 2)),
        )
        return cls(
            threshold,
            width,
            minhash_multipliers(n_hashes),
            binomial_quantile(n_hashes, threshold / 2, tolerance),
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, offsets = TokenizedTexts.alphanumeric(texts).shingle_hashes(self.width)
        return (hashes >> np.uint64(32)).astype(np.uint32), offsets


class _IndexPartition:
    """MinHash values of the items with ``window`` to ``2 * window`` shingles, sorted per hash function."""

    def __init__(
        self,
        window: int,
        item_indices: np.ndarray,
        shingle_sets: list[np.ndarray],
        multipliers: np.ndarray,
    ) -> None:
        hashes = np.concatenate(shingle_sets)
        starts = sizes_to_offsets([len(shingles) for shingles in shingle_sets])[:-1]
        minhashes = np.stack(
            [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        self._window = window
        self._multipliers = multipliers
        self._items = np.stack(
            [item_indices[np.argsort(row)].astype(np.int32) for row in minhashes]
        )
        self._minima = np.sort(minhashes, axis=1)
        self._filter_bits = min(_MAX_FILTER_BITS, len(item_indices).bit_length() + 8)

    def hits(self, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """For each hash function, yield ``document << 32 | item`` for pairs where a window's MinHash equals the item's."""
        window_counts = -(-np.diff(offsets) // self._window)
        doc_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = (
            offsets[doc_indices]
            + concat_ranges(np.zeros_like(window_counts), window_counts) * self._window
        )
        height = min(self._window, int(np.diff(offsets).max()))
        # The dense layout has one column per window and pads short windows with their last shingle. It is the fastest
        # option unless the matrix is mostly padding.
        is_dense = height * len(starts) <= 2 * len(hashes)
        if is_dense:
            hashes = hashes[
                np.minimum(
                    starts + np.arange(height)[:, None], offsets[doc_indices + 1] - 1
                )
            ]
        prefilter = np.zeros(1 << self._filter_bits, bool)
        bit_mask = np.uint32((1 << self._filter_bits) - 1)
        for multiplier, item_minhashes, item_indices in zip(
            self._multipliers, self._minima, self._items, strict=True
        ):
            window_minhashes = (
                (hashes * multiplier).min(axis=0)
                if is_dense
                else np.minimum.reduceat(hashes * multiplier, starts)
            )
            prefilter[item_minhashes & bit_mask] = True
            candidate_windows = np.flatnonzero(
                prefilter.take(window_minhashes & bit_mask)
            )
            prefilter.fill(False)
            probes = np.unique(
                doc_indices[candidate_windows] << 32
                | window_minhashes[candidate_windows]
            )
            lo, hi = (
                np.searchsorted(item_minhashes, probes.astype(np.uint32), side)
                for side in ("left", "right")
            )
            yield np.repeat(probes >> 32 << 32, hi - lo) | item_indices[
                concat_ranges(lo, hi - lo)
            ]


class _ItemIndex:
    """MinHash index over one block of items, partitioned by shingle count."""

    def __init__(self, items: pa.Table, config: _SearchConfig) -> None:
        self._search = config
        self._ids = items["item_id"].combine_chunks()
        self._texts = items["text"].combine_chunks()
        shingle_sets = []
        for text_slice in iter_text_slices(self._texts, _BATCH_BYTES):
            hashes, offsets = config.shingles(self._texts[text_slice])
            shingle_sets += [
                np.unique(item_hashes)
                for item_hashes in np.split(hashes, offsets[1:-1])
            ]
        windows = np.array(
            [1 << len(shingles).bit_length() >> 1 for shingles in shingle_sets]
        )
        self._partitions = []
        for window in np.unique(windows[windows > 0]).tolist():
            item_indices = np.flatnonzero(windows == window)
            self._partitions.append(
                _IndexPartition(
                    window,
                    item_indices,
                    [shingle_sets[i] for i in item_indices],
                    config.multipliers,
                )
            )

    def candidates(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the document and item row indices of the pairs with enough matching MinHash values."""
        hashes, offsets = self._search.shingles(texts)
        hits = [np.zeros(0, np.int64)]
        for partition in self._partitions if len(hashes) else ():
            hits.extend(partition.hits(hashes, offsets))
        pairs, hit_counts = np.unique(np.concatenate(hits), return_counts=True)
        return np.divmod(pairs[hit_counts >= self._search.least_hits], 1 << 32)

    def verify(
        self, batch: pa.RecordBatch, doc_indices: np.ndarray, item_indices: np.ndarray
    ) -> pa.RecordBatch:
        """Return the candidate pairs whose exact containment meets the threshold."""
        (unique_docs, doc_inverse), (unique_items, item_inverse) = (
            np.unique(indices, return_inverse=True)
            for indices in (doc_indices, item_indices)
        )
        texts = pa.concat_arrays(
            [self._texts.take(unique_items), batch["text"].take(unique_docs)]
        )
        shingle_sets = TokenizedTexts.alphanumeric(texts).shingle_sets(
            self._search.width
        )
        pairs = [
            (shingle_sets[item], shingle_sets[len(unique_items) + doc])
            for item, doc in zip(item_inverse, doc_inverse, strict=True)
        ]
        item_sizes = np.array([len(item) for item, _ in pairs])
        shared_counts = np.array(
            [
                (doc.take(doc.searchsorted(item), mode="clip") == item).sum()
                for item, doc in pairs
            ]
        )
        columns = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "item_id": self._ids.take(item_indices),
            "shared_shingles": shared_counts,
            "item_shingles": item_sizes,
            "containment": shared_counts / item_sizes,
        }
        return pa.record_batch(columns).filter(
            shared_counts / item_sizes >= self._search.threshold
        )


def _scan_batches(
    index: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches, _BATCH_BYTES):
        doc_indices, item_indices = index.value.candidates(batch["text"])
        if len(doc_indices):
            yield index.value.verify(batch, doc_indices, item_indices)

"""Self-join of documents on the Jaccard similarity of their word shingles, with Bayesian candidate pruning.

Implements BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search" (2012):

1. Documents with the same word sequence are deduplicated into one *text*, which gets a MinHash signature.
2. Texts whose signatures match on a band share an LSH *bucket* and become candidates.
3. Candidate signatures are compared a few values at a time, and a pair is pruned once a match is too improbable.
4. Full text is fetched only for the remaining candidates, which are verified exactly.

Pairs are never materialized as rows, because n near-duplicates produce O(n^2) pairs. Each candidate is assigned to one
*block* of bounded size, and two blocks that share a bucket form a *tile*. Every pair belongs to exactly one tile, which
outputs only a link count and a neighbour per text. This spreads a very large cluster over many small tasks without
capping its size.

Deduplication needs clusters (connected components) but not link counts. It first links the texts of large buckets
within a few random blocks, then skips the tiles inside each large cluster found this way. The ``settled`` column
identifies these known clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.execution import (
    broadcast_if_small,
    semi_join_documents,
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
    get_string_buffers,
    iter_text_batches,
)
from tallydock.operators.components import connected_components
from tallydock.operators.joins import with_match_flag, lookup_join, union_all
from tallydock.runtime import repartition_by_hash

SIGNATURE_VALUES = 256
VALUES_PER_ROUND = 32
TOLERANCE = 1e-8
BLOCK_TEXTS = 512

_VALUE = np.dtype("<u2")
_BATCH_BYTES = 3 << 20
_SHINGLES_PER_TEXT = 1000
_MATRIX_COLUMNS = 4096
_LARGE_BUCKET_BLOCKS = 4
_TRIALS_PER_TEXT = 2
_TILE_KEY = ("low_block", "high_block")
_ROW_KEY = ("doc_id", "checksum")
_ROW_KEY_TYPE = "struct<doc_id: long, checksum: long>"


@dataclass(frozen=True)
class SimilarityCriteria:
    """Similarity threshold and shingle width, with the LSH banding and pruning parameters derived for them."""

    threshold: float
    width: int
    band_values: int
    least_matches: tuple[int, ...]

    @classmethod
    def derive(
        cls, threshold: float, width: int, tolerance: float
    ) -> SimilarityCriteria:
        """Choose the largest band size whose false negative probability at the threshold is at most ``tolerance``.

        Under a uniform prior, m matches among n values give the similarity a Beta(m + 1, n - m + 1) posterior. Its
        mass above the threshold equals the probability of at most m successes in n + 1 trials, which determines the
        minimum number of matches required after each round.
        """
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle at least one word"
            )
        band_sizes = [
            n
            for n in range(1, VALUES_PER_ROUND)
            if (1 - threshold**n) ** (SIGNATURE_VALUES // n) <= tolerance
        ]
        if not band_sizes:
            raise ValueError(
                f"{SIGNATURE_VALUES} MinHash values cannot find {threshold} within {tolerance}"
            )
        prefix_lengths = range(VALUES_PER_ROUND, SIGNATURE_VALUES + 1, VALUES_PER_ROUND)
        min_matches = tuple(
            min(n, binomial_quantile(n + 1, threshold, tolerance))
            for n in prefix_lengths
        )
        return cls(threshold, width, max(band_sizes), min_matches)


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    tolerance: float = TOLERANCE,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for each row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked when their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``threshold``. Text is lowercased and split on whitespace; a text shorter than ``width`` words has one shingle.
    ``n_links`` counts a document's links, including exact duplicates. ``class_id`` is the lowest id in its connected
    component. The false negative probability per link is on the order of ``tolerance``, and there are no false
    positives. ``block_texts`` only affects task size.

    A null, empty or blank text has no shingles and forms a singleton cluster. Long texts are not truncated. Identical
    rows count as exact duplicates, while rows that share only an id are separate documents. Rows with a null id are
    dropped, empty input produces an empty result, and extra columns are ignored.
    """
    corpus = _CorpusIndex(docs, SimilarityCriteria.derive(threshold, width, tolerance))
    home_buckets = _assign_home_buckets(corpus.buckets).withColumn(
        "settled", F.lit(None).cast("long")
    )
    links = corpus.links(_assign_tiles(corpus.buckets, home_buckets, block_texts))
    text_clusters = (
        corpus.texts.join(
            links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left"
        )
        .join(_find_class_representatives(links), "holder", "left")
        .selectExpr(
            "digest",
            "coalesce(leader, holder) AS leader",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    return lookup_join(
        corpus.signed.select("doc_id", "digest"), text_clusters, ["digest"]
    ).selectExpr(
        "doc_id",
        "coalesce(leader.doc_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    tolerance: float = TOLERANCE,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Keep only the document with the lowest id in each ``jaccard_join`` cluster, preserving all columns.

    The cost of a large cluster of mutual near-duplicates scales with its size rather than its number of pairs.

    Identical rows are reduced to one, and rows that share only an id are each evaluated on their own text. Rows with a
    null id and texts without words are never removed as duplicates of other documents.
    """
    corpus = _CorpusIndex(docs, SimilarityCriteria.derive(threshold, width, tolerance))
    representatives = corpus.texts.join(
        _find_redundant_texts(corpus, block_texts), "holder", "left_anti"
    ).select("holder.*")
    doc_keys = with_match_flag(
        corpus.signed.groupBy(*_ROW_KEY, "shingles").count(),
        representatives,
        _ROW_KEY,
        "leads",
    )
    doc_keys = save(
        doc_keys.withColumn("stays", F.expr("leads OR shingles = 0")).filter(
            "NOT stays OR count > 1"
        ),
        "copies",
    )
    unique_docs = anti_join_documents(docs, doc_keys)
    keys_to_deduplicate = doc_keys.filter("stays")
    if keys_to_deduplicate.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        semi_join_documents(docs, keys_to_deduplicate).dropDuplicates(
            ["doc_id", "text"]
        )
    )


class _CorpusIndex:
    """Materialized document signatures (``signed``), distinct ``texts`` and their shared LSH ``buckets``."""

    def __init__(self, docs: DataFrame, criteria: SimilarityCriteria) -> None:
        prepare_session(docs.sparkSession)
        docs = docs.filter(F.isnotnull("doc_id")).select(
            F.col("doc_id").cast("long"), sanitize_text(), text_checksum()
        )
        self._docs, self._criteria = docs, criteria
        schema = (
            "doc_id long, checksum long, digest binary, shingles long, signature binary"
        )
        self.signed = save(
            docs.mapInArrow(partial(_compute_signatures, criteria.width), schema),
            "signatures",
        )
        self.texts = save(_deduplicate_texts(self.signed), "texts")
        self.buckets = _find_shared_buckets(self.texts, criteria)

    def links(self, tiles: DataFrame) -> DataFrame:
        """Prune and verify ``tiles``, returning the ``links`` count and lowest ``neighbour`` per tile and linked text."""
        criteria = self._criteria
        tile_rows = self.texts.select("key", "signature").join(tiles, "key")
        tile_rows = repartition_by_hash(
            tile_rows.select("key", "signature", F.inline("tiles")), *_TILE_KEY
        )
        schema = "key long, low_block long, high_block long, is_low boolean"
        candidates = save(
            tile_rows.groupBy(*_TILE_KEY).applyInArrow(
                lambda tile: _prune_tile(tile, criteria), schema
            ),
            "survivors",
        )

        tile_rows = repartition_by_hash(
            _with_texts(candidates, self.texts, self._docs), *_TILE_KEY
        )
        schema = (
            f"key long, holder {_ROW_KEY_TYPE}, neighbour {_ROW_KEY_TYPE}, links long"
        )
        return save(
            tile_rows.groupBy(*_TILE_KEY).applyInArrow(
                lambda tile: _verify_tile(tile, criteria), schema
            ),
            "links",
        )


def _find_class_representatives(*link_dfs: DataFrame) -> DataFrame:
    """Map each text's ``holder`` to its cluster representative (``leader``), omitting the representatives themselves."""
    edges = union_all(links.select("holder", "neighbour") for links in link_dfs)
    return connected_components(edges.distinct()).toDF("holder", "leader")


def _find_redundant_texts(corpus: _CorpusIndex, block_texts: int) -> DataFrame:
    """Return the texts that are not cluster representatives, skipping comparisons within known large clusters."""
    home_buckets = _assign_home_buckets(corpus.buckets)
    large_buckets = corpus.buckets.filter(
        F.col("members") > _LARGE_BUCKET_BLOCKS * block_texts
    )
    if large_buckets.isEmpty():
        home_buckets = home_buckets.withColumn("settled", F.lit(None).cast("long"))
        return _find_class_representatives(
            corpus.links(_assign_tiles(corpus.buckets, home_buckets, block_texts))
        )
    known_clusters = _find_class_representatives(
        corpus.links(_sample_trial_tiles(large_buckets, block_texts))
    )
    members = corpus.texts.select("key", "holder").join(known_clusters, "holder")
    cluster_sizes = members.groupBy("leader").agg(
        F.min("key").alias("settled"), F.count("*").alias("size")
    )
    large_cluster_members = lookup_join(
        members, cluster_sizes.filter(F.col("size") > block_texts), ["leader"], "inner"
    ).select("key", "settled")
    home_buckets = home_buckets.join(large_cluster_members, "key", "left").withColumn(
        "home", F.coalesce("settled", "home")
    )
    return _find_class_representatives(
        corpus.links(_assign_tiles(corpus.buckets, home_buckets, block_texts)),
        known_clusters.toDF("holder", "neighbour"),
    )


def _compute_signatures(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each text's 128-bit digest and MinHash signature.

    Only the low bits of each MinHash value are stored, which is sufficient for comparison.
    """
    multipliers = minhash_multipliers(SIGNATURE_VALUES)
    for batch in iter_text_batches(batches, _BATCH_BYTES):
        hashes, offsets = TokenizedTexts.between_spaces(batch["text"]).shingle_hashes(
            width
        )
        sizes, hashes32 = np.diff(offsets), (hashes >> np.uint64(32)).astype(np.uint32)
        starts = offsets[:-1][sizes > 0]
        signatures = np.zeros((len(batch), SIGNATURE_VALUES), _VALUE)
        signatures[sizes > 0] = np.stack(
            [
                np.minimum.reduceat(hashes32 * multiplier, starts)
                for multiplier in multipliers
            ],
            1,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "checksum": batch["checksum"],
                "digest": [
                    xxhash.xxh3_128_digest(doc_hashes)
                    for doc_hashes in np.split(hashes, offsets[1:-1])
                ],
                "shingles": sizes,
                "signature": [signature.tobytes() for signature in signatures],
            }
        )


def _deduplicate_texts(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct text that has words, with its lowest document key (``holder``).

    Each row also gets a compact surrogate ``key``, which is only stable once the result is materialized.
    """
    first_value_aggs = [
        F.min_by(name, "doc_id").alias(name) for name in ("shingles", "signature")
    ]
    texts = signatures.filter("shingles > 0").groupBy("digest")
    texts = texts.agg(
        F.min(F.struct(*_ROW_KEY)).alias("holder"),
        F.count("*").alias("copies"),
        *first_value_aggs,
    )
    return texts.withColumn("key", F.monotonically_increasing_id())


def _find_shared_buckets(texts: DataFrame, criteria: SimilarityCriteria) -> DataFrame:
    """Return one row per text and LSH bucket, with the bucket size (``members``), excluding singleton buckets."""
    band_bytes = criteria.band_values * _VALUE.itemsize
    starts = [
        1 + band * band_bytes
        for band in range(SIGNATURE_VALUES // criteria.band_values)
    ]
    bands = texts.withColumn("start", F.explode(F.lit(starts)))
    bands = bands.select(
        "key",
        "shingles",
        F.xxhash64("start", F.substring("signature", "start", band_bytes)),
    )
    bands = bands.toDF("key", "shingles", "bucket")
    shared_buckets = save(
        bands.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1"),
        "bucket-sizes",
    )
    return save(bands.join(broadcast_if_small(shared_buckets), "bucket"), "buckets")


def _assign_home_buckets(buckets: DataFrame) -> DataFrame:
    """Select each candidate's largest bucket as its ``home``.

    Blocks are built within a home bucket, so similar texts are co-located in a small number of tiles.
    """
    return buckets.groupBy("key", "shingles").agg(
        F.max(F.struct("members", "bucket"))["bucket"].alias("home")
    )


def _with_blocks(home_buckets: DataFrame, block_texts: int) -> DataFrame:
    """Add a ``block`` column splitting each home bucket into groups of about ``block_texts`` texts (fewer if long)."""
    load = F.greatest(F.count("*"), F.sum("shingles") / _SHINGLES_PER_TEXT)
    split_counts = home_buckets.groupBy("home").agg(
        F.ceil(load / block_texts).alias("splits")
    )
    block = F.xxhash64("home", F.pmod(F.xxhash64("key", "home"), "splits"))
    return lookup_join(home_buckets, split_counts, ["home"], "inner").withColumn(
        "block", block
    )


def _sample_trial_tiles(large_buckets: DataFrame, block_texts: int) -> DataFrame:
    """Assign each text a few single-block ``tiles``, each from a randomly chosen bucket.

    The tiles overlap, which connects the members of a cluster transitively.
    """
    trials = large_buckets.withColumn(
        "trial", F.explode(F.lit(list(range(_TRIALS_PER_TEXT))))
    )
    home_bucket = F.xxhash64(
        "trial", F.max_by("bucket", F.xxhash64("key", "bucket", "trial"))
    ).alias("home")
    blocks = _with_blocks(
        trials.groupBy("key", "shingles", "trial").agg(home_bucket), block_texts
    )
    return blocks.selectExpr(
        "key",
        "array(struct(block AS low_block, block AS high_block, true AS is_low)) AS tiles",
    )


def _assign_tiles(
    buckets: DataFrame, home_buckets: DataFrame, block_texts: int
) -> DataFrame:
    """Build each candidate's ``tiles`` by pairing its block with every block that occurs in one of its buckets.

    Pairs of texts in the same known cluster (``settled``) do not generate tiles.
    """
    blocks = _with_blocks(home_buckets, block_texts).select("key", "block", "settled")
    assignments = save(buckets.select("key", "bucket").join(blocks, "key"), "blocks")
    blocks_by_bucket = assignments.groupBy(
        "bucket", F.col("settled").alias("theirs")
    ).agg(F.collect_set("block").alias("others"))
    other_blocks = F.array_distinct(F.flatten(F.collect_list("others"))).alias("others")
    return (
        lookup_join(assignments, blocks_by_bucket, ["bucket"], "inner")
        .filter("(settled = theirs) IS NOT TRUE")
        .groupBy("key", "block")
        .agg(other_blocks)
        .selectExpr(
            "key",
            """transform(others, other -> struct(
                least(block, other) AS low_block, greatest(block, other) AS high_block, block <= other AS is_low
            )) AS tiles""",
        )
    )


def _with_texts(candidates: DataFrame, texts: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each candidate tile row to its full text, read from the first document with that text (``holder``)."""
    tiles = candidates.groupBy("key").agg(
        F.collect_list(F.struct(*_TILE_KEY, "is_low")).alias("tiles")
    )
    texts_to_fetch = save(texts.drop("digest", "shingles").join(tiles, "key"), "wanted")
    fetched_texts = (
        semi_join_documents(docs, texts_to_fetch.select("holder.*"))
        .select(F.struct(*_ROW_KEY).alias("holder"), "text")
        .distinct()
    )
    return texts_to_fetch.join(fetched_texts, "holder").select(
        "key", "holder", "copies", "signature", "text", F.inline("tiles")
    )


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    criteria: SimilarityCriteria,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare pairs of signature rows round by round, keeping those that may still reach the threshold."""
    matches = np.zeros(len(left), np.int16)
    for round_index, min_matches in enumerate(criteria.least_matches):
        values = signatures[
            :, round_index * VALUES_PER_ROUND : (round_index + 1) * VALUES_PER_ROUND
        ]
        matches += (values[left] == values[right]).sum(axis=1, dtype=np.int16)
        keep_mask = matches >= min_matches
        left = left[keep_mask]
        right = right[keep_mask]
        matches = matches[keep_mask]
    return left, right


def _find_candidate_pairs(
    tile: pa.Table, criteria: SimilarityCriteria
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the tile's pairs that remain after pruning."""
    if tile["low_block"][0] == tile["high_block"][0]:
        left, right = np.triu_indices(len(tile), 1)
    else:
        is_low = tile["is_low"].to_numpy()
        left, right = np.nonzero(np.outer(is_low, ~is_low))
    signatures = (
        get_string_buffers(tile["signature"].combine_chunks())[0]
        .view(_VALUE)
        .reshape(len(tile), -1)
    )
    return prune_candidate_pairs(signatures, left, right, criteria)


def _prune_tile(tile: pa.Table, criteria: SimilarityCriteria) -> pa.Table:
    is_candidate = (
        np.bincount(
            np.concatenate(_find_candidate_pairs(tile, criteria)), minlength=len(tile)
        )
        > 0
    )
    return tile.select(["key", *_TILE_KEY, "is_low"]).filter(is_candidate)


def _verify_tile(tile: pa.Table, criteria: SimilarityCriteria) -> pa.Table:
    """Verify a tile's candidate pairs using exact Jaccard similarity.

    For each linked text, return the number of documents it links to and the lowest document key in its connected
    component within the tile.
    """
    tile = tile.take(
        np.argsort(tile["holder"].combine_chunks().field("doc_id").to_numpy())
    )
    left, right = _find_candidate_pairs(tile, criteria)
    shingle_sets = TokenizedTexts.between_spaces(
        tile["text"].combine_chunks()
    ).shingle_sets(criteria.width)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shared_counts = _count_shared_shingles(shingle_sets)[left, right]
    is_similar = (
        shared_counts / (sizes[left] + sizes[right] - shared_counts)
        >= criteria.threshold
    )
    src = np.concatenate([left[is_similar], right[is_similar]])
    dst = np.concatenate([right[is_similar], left[is_similar]])

    link_counts = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(
        np.int64
    )
    labels = np.arange(len(tile))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    doc_keys = tile["holder"]
    result = pa.table(
        {
            "key": tile["key"],
            "holder": doc_keys,
            "neighbour": doc_keys.take(labels),
            "links": link_counts,
        }
    )
    return result.filter(link_counts > 0)


def _count_shared_shingles(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    Only the off-diagonal entries are meaningful.
    """
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    shingles = np.concatenate(shingle_sets)
    is_shared = np.bincount(shingles) > 1
    entries = np.flatnonzero(is_shared[shingles])
    entries = entries[np.argsort(shingles[entries])]
    set_indices = set_indices[entries]
    columns = (np.cumsum(is_shared) - 1)[shingles[entries]]
    shared_counts = np.zeros((len(shingle_sets), len(shingle_sets)))
    n_columns = int(is_shared.sum())
    for start in range(0, n_columns, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        matrix = np.zeros(
            (len(shingle_sets), min(_MATRIX_COLUMNS, n_columns - start)), np.float32
        )
        matrix[set_indices[chunk], columns[chunk] - start] = 1
        shared_counts += matrix @ matrix.T
    return shared_counts

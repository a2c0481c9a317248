"""Exact top-k inner product search using the threshold algorithm of Fagin, Lotem and Naor (2001).

Queries and candidates are hash-partitioned into bounded blocks, and each (query block, candidate block) pair is
processed in one task. The task sorts its candidates once per dimension, and each query scans those lists best-first
until no unseen candidate can enter its top k. The per-block results are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.execution import prepare_session, save
from tallydock.operators.ordering import top_n_per_group
from tallydock.runtime import repartition_by_hash

_INT64_INFO = np.iinfo(np.int64)
_TILE_KEY = ("query_block", "candidate_block")


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)`` for each component of ``embedding``.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block_size: int = 2048,
    candidate_block_size: int = 8192,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` highest inner products per query.

    Both inputs need ``vec_id`` and an integer ``vector``. A query never matches the candidate with its own id, and
    ties are broken by lowest id. Shorter vectors, including empty ones, are zero-padded. Scores are clipped to the
    int64 range. Block sizes affect task size but not the results.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the minimum vector. The
    result is empty if either input is empty. Extra columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_session(queries.sparkSession)
    queries = save(_vectors(queries), "queries")
    candidates = save(_vectors(candidates), "candidates")
    num_blocks = dict(
        zip(
            _TILE_KEY,
            (
                1 + queries.count() // query_block_size,
                1 + candidates.count() // candidate_block_size,
            ),
        )
    )

    def assign_tiles(df: DataFrame, block_col: str, other_col: str) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks[block_col])).cast("int")
        return df.withColumn(block_col, block).withColumn(
            other_col, F.explode(F.sequence(F.lit(0), F.lit(num_blocks[other_col] - 1)))
        )

    query_tiles = assign_tiles(queries, *_TILE_KEY)
    candidate_tiles = assign_tiles(candidates, *reversed(_TILE_KEY))
    tiles = (
        repartition_by_hash(query_tiles, *_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .cogroup(repartition_by_hash(candidate_tiles, *_TILE_KEY).groupBy(*_TILE_KEY))
    )
    matches = tiles.applyInArrow(
        lambda left, right: _search(left, right, k),
        "query_id long, vec_id long, score long",
    )
    top_matches = top_n_per_group(
        matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


class SortedLists:
    """Row indices of a matrix, sorted by each dimension in both descending and ascending order."""

    def __init__(self, vectors: np.ndarray) -> None:
        ascending = np.argsort(vectors.T, axis=1)
        self._vectors = vectors
        self._lists = np.concatenate([ascending[:, ::-1], ascending])

    def top(
        self, query: np.ndarray, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the indices of the top ``k`` rows that are not ``excluded``, their scores and the scan depth.

        Each iteration scans deeper into the lists and scores the newly seen rows. The last values read give an upper
        bound on the score of any unseen row. The scan stops when that bound is strictly below the k-th score, since
        a row with an equal score could still win the tie-break.
        """
        num_rows, num_dims = self._vectors.shape
        dimensions = np.flatnonzero(query) if query.any() else np.arange(1)
        list_indices = dimensions + num_dims * (query[dimensions] < 0)
        unseen = ~excluded
        top_rows = np.zeros(0, np.int64)
        scores = np.zeros(0, query.dtype)
        depth = 0
        while unseen.any():
            start = depth
            depth = min(num_rows, max(k, 3 * depth))
            scanned = np.zeros(num_rows, bool)
            scanned[self._lists[list_indices, start:depth]] = True
            new_rows = np.flatnonzero(scanned & unseen)
            unseen[new_rows] = False
            top_rows = np.append(top_rows, new_rows)
            scores = np.append(scores, _clip_to_int64(self._vectors[new_rows] @ query))
            keep_idx = (
                np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                if len(top_rows) > k
                else slice(None)
            )
            top_rows = top_rows[keep_idx]
            scores = scores[keep_idx]
            order = np.lexsort((top_rows, -scores))[:k]
            top_rows, scores = top_rows[order], scores[order]
            upper_bound = (
                self._vectors[self._lists[list_indices, depth - 1], dimensions]
                @ query[dimensions]
            )
            if len(top_rows) == k and max(upper_bound, _INT64_INFO.min) < scores[-1]:
                break
        return top_rows, scores, depth


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        np.clip(scores, _INT64_INFO.min, _INT64_INFO.max)
        if scores.dtype == object
        else scores
    )


def _vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_df = typed_df.filter(
        F.isnotnull("vec_id") & F.forall("vector", lambda x: x.isNotNull())
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _search(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    candidate_ids = candidates["vec_id"].to_numpy()
    query_matrix, candidate_matrix = _to_matrices(
        queries["vector"].combine_chunks(), candidates["vector"].combine_chunks()
    )
    index = SortedLists(candidate_matrix)
    matches = [np.zeros((3, 0), np.int64)]
    for query_id, query in zip(queries["vec_id"].to_numpy(), query_matrix, strict=True):
        top_rows, scores, _ = index.top(query, k, candidate_ids == query_id)
        matches.append(
            np.array(
                [np.full(len(top_rows), query_id), candidate_ids[top_rows], scores],
                np.int64,
            )
        )
    return pa.table(
        list(np.concatenate(matches, axis=1)), ["query_id", "vec_id", "score"]
    )


def _to_matrices(*vector_arrays: pa.ListArray) -> list[np.ndarray]:
    """Zero-pad vectors into equal-width matrices, using Python ints if inner products could overflow int64."""
    vector_lengths = [vectors.value_lengths().to_numpy() for vectors in vector_arrays]
    num_dims = max(int(lengths.max(initial=1)) for lengths in vector_lengths)
    matrices, score_bound = [], num_dims
    for vectors, lengths in zip(vector_arrays, vector_lengths, strict=True):
        matrix = np.zeros((len(vectors), num_dims), np.int64)
        matrix[np.arange(num_dims) < lengths[:, None]] = vectors.flatten().to_numpy()
        score_bound *= max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        matrices.append(matrix)
    return (
        [matrix.astype(object) for matrix in matrices]
        if score_bound >= _INT64_INFO.max
        else matrices
    )

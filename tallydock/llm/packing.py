"""Pack tokenised documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

The packing plan depends only on piece lengths. Spark builds a length histogram of at most ``capacity`` rows, a single
plan is computed from it, and the n-th piece of each length is joined to the n-th slot of that length. This packs the
whole corpus as one bin-packing problem, so no space is wasted at partition boundaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallydock.llm.bin_completion import PackingPlan, plan_bins
from tallydock.llm.execution import (
    broadcast_if_small,
    save,
    get_shuffle_partitions,
    sanitize_text,
)
from tallydock.llm.tokenizer import BATCH_BYTES, Tokenizer
from tallydock.llm.words import sizes_to_offsets, concat_ranges, iter_text_batches

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``), append ``end_id``, and split each into pieces of ``capacity`` tokens.

    Only the first piece of a document can be shorter. Each row has the ``piece`` index, its token offset in the
    document (``start``), its ``length``, and its token ``ids`` as little-endian unsigned 32-bit integers.

    A null or empty text produces one piece containing only ``end_id``. Long texts are not truncated. Duplicate rows
    and null ids are treated as ordinary documents. Empty input produces no rows, and other columns are ignored.
    """
    tokenizer = Tokenizer.load(docs.sparkSession, tokenizer_file)
    texts_df = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    return texts_df.mapInArrow(
        partial(_chunk_batches, tokenizer, capacity, end_id), PIECE_SCHEMA
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int, max_steps: int = 100_000
) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset``, leaving no gaps.

    ``max_steps`` only limits the search for a better packing than best fit; every piece is always assigned. Pieces of
    equal length are ordered by ``doc_id`` and ``piece``, and duplicate rows each get their own slot. Pieces with a null
    or zero length are dropped, and a piece longer than ``capacity`` raises ``ValueError``. Other columns are
    preserved, but existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    spark = pieces_df.sparkSession
    saved_df = save(
        pieces_df.filter(F.col("length") > 0).drop("sequence_id", "offset"), "pieces"
    )
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(get_shuffle_partitions(spark)))
    salted_df = saved_df.select(
        F.struct("*").alias("row"), "length", salt.alias("salt")
    )

    # Rank pieces within salted groups, then add each group's cumulative offset to get a global rank per length.
    group_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    groups_df = save(
        salted_df.groupBy("length", "salt").count().withColumn("before", group_offset),
        "piece-groups",
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    ranked_df = salted_df.withColumn("place", local_rank).join(
        groups_df, ["length", "salt"]
    )
    ranked_df = ranked_df.withColumn("rank", F.col("before") + F.col("place"))

    histogram = dict(
        groups_df.groupBy("length").sum("count").limit(capacity + 1).collect()
    )
    slots_df = broadcast_if_small(
        _build_slot_table(spark, plan_bins(histogram, capacity, max_steps))
    )
    assigned_df = ranked_df.join(slots_df, "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    return assigned_df.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, plus ``doc_ids`` and ``offsets`` for an attention mask.

    The number of tokens collected per group is bounded by the sequence capacity.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _chunk_batches(
    tokenizer: Tokenizer, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches, BATCH_BYTES):
        encoded = tokenizer.encode(batch["text"])
        token_counts = encoded.value_lengths().to_numpy()
        ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(token_counts), end_id
        ).astype("<u4", copy=False)
        piece_counts = token_counts // capacity + 1
        doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        end = (token_counts % capacity + 1)[doc_idx] + piece_idx * capacity
        length = np.minimum(end, capacity)
        buffers = [
            None,
            pa.py_buffer((4 * sizes_to_offsets(length)).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids": pa.Array.from_buffers(pa.binary(), len(length), buffers),
            }
        )


def _build_slot_table(spark: SparkSession, plan: PackingPlan) -> DataFrame:
    """Build one row per bin pattern and piece length, with its rank range and its first sequence id and offset."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, n_bins in sorted(plan.fillings.items(), reverse=True):
        offset = 0
        for length, per_bin in pattern:
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + per_bin * n_bins,
                    per_bin,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += per_bin * n_bins
            offset += per_bin * length
        sequence_id += n_bins
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), _SLOT_COLUMNS))

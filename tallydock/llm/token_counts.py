"""Cached token counting, so that each distinct text is encoded once per tokenizer."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm.execution import broadcast_if_small, save, sanitize_text
from tallydock.llm.tokenizer import BATCH_BYTES, Tokenizer
from tallydock.llm.words import iter_text_batches
from tallydock.operators.joins import lookup_join
from tallydock.sources.files import Folder

TOKEN_CACHE_SCHEMA = "content_digest binary, n_tokens long, tokenizer_digest string"

_CACHE_KEY = ["tokenizer_digest", "content_digest"]


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``cache_hit`` for each row of ``docs`` (``doc_id``, ``text``).

    Counts are cached as Parquet in ``cache_dir``, which need not exist yet, keyed by the SHA-256 of the normalised
    text and the tokenizer's version digest. One representative document is encoded per cache miss, and the new counts
    are appended. Each cached row is valid on its own, so interrupted or repeated appends are safe.

    Default normalisation only replaces null text with an empty string and repairs invalid UTF-8, since anything more
    could change the count. If the corpus will be transformed before training, pass that step as ``normalise`` to
    measure the transformed text.

    Empty texts have 0 tokens and long texts are not truncated. Duplicate rows and null ids are preserved. Empty input
    produces no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.load(spark, tokenizer_file)
    texts_df = docs.select(
        "doc_id", sanitize_text(normalise(sanitize_text()) if normalise else "text")
    ).withColumns(
        {
            "tokenizer_digest": F.lit(tokenizer.digest),
            "content_digest": F.unhex(F.sha2("text", 256)),
        }
    )
    texts_df = texts_df.withColumn("holder", F.xxhash64("doc_id", "content_digest"))
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    digests_df = save(
        texts_df.select("doc_id", "holder", n_bytes, *_CACHE_KEY), "digests"
    )

    distinct_df = digests_df.groupBy(*_CACHE_KEY).agg(F.min("holder").alias("holder"))
    lookup_df = save(
        distinct_df.join(
            read_cached_counts(spark, cache_dir, tokenizer.digest), _CACHE_KEY, "left"
        ),
        "cached-counts",
    )
    misses_df = broadcast_if_small(
        lookup_df.filter(F.isnull("n_tokens")).select("holder")
    )
    uncached_df = texts_df.join(misses_df, "holder", "left_semi").select(
        "text", *_CACHE_KEY
    )
    new_counts_df = save(
        uncached_df.mapInArrow(
            partial(_count_batch_tokens, tokenizer), TOKEN_CACHE_SCHEMA
        ).distinct(),
        "fresh-counts",
    )
    new_counts_df.write.mode("append").partitionBy("tokenizer_digest").parquet(
        cache_dir
    )

    hits_df = lookup_df.filter(F.isnotnull("n_tokens")).select(
        "content_digest", "n_tokens", F.lit(True).alias("cache_hit")
    )
    counts_df = hits_df.unionByName(
        new_counts_df.select(
            "content_digest", "n_tokens", F.lit(False).alias("cache_hit")
        )
    )
    return lookup_join(digests_df, counts_df, ["content_digest"]).select(
        "doc_id", "n_bytes", "n_tokens", "cache_hit"
    )


def read_cached_counts(
    spark: SparkSession, cache_dir: str, tokenizer_digest: str
) -> DataFrame:
    """Read a tokenizer's cached counts, deduplicated by content digest. Other tokenizers' partitions are pruned."""
    paths = [cache_dir] if Folder(spark, cache_dir).exists("") else []
    cached_df = (
        spark.read.schema(TOKEN_CACHE_SCHEMA)
        .parquet(*paths)
        .filter(F.col("tokenizer_digest") == tokenizer_digest)
    )
    return cached_df.groupBy(*_CACHE_KEY).agg(F.min("n_tokens").alias("n_tokens"))


def _count_batch_tokens(
    tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches, BATCH_BYTES):
        counts = tokenizer.encode(batch["text"]).value_lengths()
        yield pa.record_batch(
            [batch["content_digest"], counts, batch["tokenizer_digest"]],
            ["content_digest", "n_tokens", "tokenizer_digest"],
        )

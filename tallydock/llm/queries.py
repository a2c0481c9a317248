"""Queries that run the corpus operators with production parameters on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm import (
    decontamination,
    jaccard,
    language_model,
    packing,
    sharding,
    top_k,
    toxicity,
    url_filters,
)
from tallydock.llm.token_counts import count_tokens
from tallydock.llm.tokenizer import get_tokenizer_path
from tallydock.runtime import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
NUM_SHARDS = 24
RECORD_OVERHEAD = 8
TOXICITY_THRESHOLD = 0.3

# Each rule is (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which can be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the held-out fold, assigning folds by the CRC-32 of ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard.jaccard_join(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 1,024-token sequences and return the sequence id and offset of each piece."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Chunk and pack ``docs``, replacing each piece's token ids with a checksum."""
    pieces_df = packing.chunk_documents(
        docs, get_tokenizer_path(TOKENIZER_FILE), SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's five-word shingles, and identify the item."""
    docs = read_table(spark, data_dir, "documents")
    matches_df = decontamination.find_benchmark_items(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.build_contamination_report(docs, matches_df)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for each quantised embedding whose id is divisible by 50."""
    vectors_df = top_k.quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k.top_k_search(
        vectors_df.filter(F.col("vec_id") % 50 == 0), vectors_df, k=5
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to 24 shards of similar byte size, co-locating identical texts, and return a manifest."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + RECORD_OVERHEAD
    docs = read_table(spark, data_dir, "documents")
    sharded_df = sharding.assign_shards(
        docs, NUM_SHARDS, key=F.xxhash64(text), size=size, row_id=F.col("doc_id")
    )
    return sharding.write_shards(
        sharded_df, output_dir or new_scratch_path(spark, "shards")
    ).select(
        "doc_id",
        size.alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to the rules for its redirects and canonical links."""
    pages_df = read_table(spark, data_dir, "pages")
    rules_df = url_filters.build_rule_table(spark, URL_RULES)
    return url_filters.classify_pages(
        pages_df, rules_df, url_filters.infer_redirects(pages_df)
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on ``docs`` with the labels in ``data_dir``, holding out one of four folds."""
    return toxicity.fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out(4))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction at 0.3, and rejection flag at its language's threshold."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.classify_toxicity(
        docs, train_toxicity_model(spark, docs, data_dir)
    ).select(
        "doc_id",
        is_held_out(4).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the sequence limit, using a new cache by default."""
    docs = read_table(spark, data_dir, "documents")
    counts_df = count_tokens(
        docs,
        get_tokenizer_path(TOKENIZER_FILE),
        cache_dir or new_scratch_path(spark, "token-cache"),
    )
    over_limit = (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit, "cache_hit")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity under a model trained with one of seven folds held out."""
    docs = read_table(spark, data_dir, "documents")
    model = language_model.fit_language_model(docs.filter(~is_held_out(7)))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.totals.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )

"""Score documents for toxicity with a convolutional classifier and filter them using per-language thresholds.

The network is trained on a bounded sample of the labelled documents, and the rest are used to calibrate the
thresholds. Scores depend only on the text; the language only determines the threshold.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.llm.convnet import ConvNet, TrainingConfig, train
from tallydock.llm.execution import (
    broadcast_if_small,
    prepare_session,
    save,
    sanitize_text,
)
from tallydock.llm.words import TokenizedTexts, minhash_multipliers, iter_text_slices

DEFAULT_THRESHOLD = 0.5

_BATCH_BYTES = 3 << 20
_CALIBRATION_SPLIT_MODULUS = 5
_THRESHOLD_STEPS = 100
_SHINGLE_WIDTH = 5
_NUM_MINHASHES = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A broadcast network, sized by its ``TrainingConfig``, and a lookup table of ``language`` and ``threshold``."""

    network: Broadcast
    thresholds: DataFrame


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 8000,
    sample_bytes: int = 16 << 20,
    least_examples: int = 20,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``, ``lang``) and ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    The training sample is capped at ``sample_documents`` untruncated texts and ``sample_bytes`` per class. A fifth of
    the labelled texts are always held out. Each language with at least ``least_examples`` of each class outside the
    sample gets the threshold that maximizes F1 on those examples; other languages use ``DEFAULT_THRESHOLD``.

    Rows with a null id or a null or invalid label are ignored. Null text is treated as empty. Duplicate texts count
    once, as toxic if any copy is labelled toxic. With no toxic examples (e.g. empty input), the model rejects nothing.
    Extra columns are ignored.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    valid_labels = broadcast_if_small(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    labelled = docs.select(
        "doc_id", sanitize_text(), F.col("lang").cast("string")
    ).join(valid_labels, "doc_id")
    labelled = save(
        labelled.withColumns(
            {"draw": F.xxhash64("text"), "size": F.octet_length("text")}
        ),
        "labelled",
    )

    sample_keys, class_counts = _sample_training_data(
        labelled, sample_documents, sample_bytes
    )
    sample_keys_df = F.broadcast(spark.createDataFrame(sample_keys))
    sample = labelled.select("draw", "text").join(sample_keys_df, "draw").distinct()
    network_bc = spark.sparkContext.broadcast(
        _fit_network(sample, class_counts, training)
    )
    pa.default_memory_pool().release_unused()
    holdout = labelled.join(sample_keys_df, "draw", "left_anti").withColumn(
        "score", _score_text(network_bc, F.col("text"))
    )
    return ToxicityModel(
        network_bc, save(calibrate_thresholds(holdout, least_examples), "thresholds")
    )


def classify_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``threshold`` and ``rejected`` for each row, without shuffling ``docs``.

    Texts are scored untruncated, and null text is treated as empty. Null or unknown languages use the default
    threshold. Scores at or above the threshold are rejected. Duplicate rows and null ids are preserved, and extra
    columns are ignored.
    """
    return _with_toxicity_predictions(
        docs.select("doc_id", "text", "lang"), model
    ).select("row.doc_id", "score", "threshold", "rejected")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the documents that ``classify_toxicity`` rejects, preserving all columns."""
    return (
        _with_toxicity_predictions(docs, model)
        .filter(~F.col("rejected"))
        .select("row.*")
    )


def calibrate_thresholds(scored: DataFrame, least_examples: int) -> DataFrame:
    """Compute a ``threshold`` per ``language`` from rows of ``lang``, ``score`` and ``toxic``.

    Runs a grid search in steps of 0.01 to maximize F1. Ties go to the threshold closest to the default.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    ).alias("step")
    histogram = scored.groupBy(
        F.col("lang").alias("language"), score_bin, "toxic"
    ).count()
    grid = histogram.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    )

    def count_docs(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("count")).otherwise(0))

    f1 = F.try_divide(
        2 * count_docs("toxic = 1 AND step >= cut"),
        count_docs("toxic = 1") + count_docs("step >= cut"),
    )
    minority_count = F.least(count_docs("toxic = 1"), count_docs("toxic = 0"))
    grid = grid.groupBy("language", "cut").agg(
        f1.alias("f1"), minority_count.alias("examples")
    )
    threshold = F.col("cut") / _THRESHOLD_STEPS
    sort_key = F.struct("f1", -F.abs(threshold - DEFAULT_THRESHOLD), "cut")
    eligible = grid.filter(
        F.isnotnull("language") & (F.col("examples") >= least_examples)
    )
    return eligible.groupBy("language").agg(
        F.max_by(threshold, sort_key).alias("threshold")
    )


def _with_toxicity_predictions(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    score = _score_text(model.network, F.col("text"))
    scored = docs.select(
        F.struct("*").alias("row"), F.col("lang").alias("language"), score
    )
    joined = scored.join(
        broadcast_if_small(model.thresholds), "language", "left"
    ).fillna(DEFAULT_THRESHOLD, "threshold")
    return joined.withColumn("rejected", F.col("score") >= F.col("threshold"))


def _score_text(network_bc: Broadcast, text: Column) -> Column:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [
            network_bc.value.score(texts[span])
            for span in iter_text_slices(texts, _BATCH_BYTES)
        ]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    # Marked nondeterministic only to stop Spark from inlining the UDF into a filter and scoring every text twice.
    return score.asNondeterministic()(sanitize_text(text)).alias("score")


def _sample_training_data(
    labelled: DataFrame, documents: int, size: int
) -> tuple[pa.Table, np.ndarray]:
    """Return the hash (``draw``) and label of each sampled text, and the number of distinct texts per class."""
    texts = save(
        labelled.groupBy("draw", "size").agg(F.max("toxic").alias("toxic")),
        "labelled-texts",
    )
    eligible = texts.filter(
        (F.pmod("draw", F.lit(_CALIBRATION_SPLIT_MODULUS)) > 0)
        & (F.col("size") <= size)
    )
    samples = []
    for label in (0, 1):
        candidates = (
            eligible.filter(F.col("toxic") == label)
            .orderBy("draw")
            .limit(documents)
            .toArrow()
        )
        samples.append(
            candidates.filter(np.cumsum(candidates["size"].to_numpy()) <= size).select(
                ["draw", "toxic"]
            )
        )
    return pa.concat_tables(samples), np.array(
        texts.selectExpr("count_if(toxic = 0)", "count_if(toxic = 1)").first()
    )


def _fit_network(
    sample: DataFrame, class_counts: np.ndarray, training: TrainingConfig
) -> ConvNet:
    table = sample.toArrow().sort_by("draw")
    table = table.filter(
        _near_dedup_mask(table["text"].combine_chunks(), table["toxic"].to_numpy())
    )
    texts = table["text"].combine_chunks()
    labels = table["toxic"].to_numpy()
    del table
    pa.default_memory_pool().release_unused()
    network = train(texts, labels, training)
    # Correct the bias for the known log-odds shift caused by sampling the classes at different rates.
    sampling_rates = (np.bincount(labels, minlength=2) + 1) / (class_counts + 1)
    return dataclasses.replace(
        network, bias=network.bias - np.log(sampling_rates[1] / sampling_rates[0])
    )


def _near_dedup_mask(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return a mask that is False for texts sharing an LSH band (two MinHashes) with an earlier text of their class.

    Without deduplication, rare words repeated across a cluster of near-duplicates would appear predictive.
    """
    multipliers = minhash_multipliers(2 * _NUM_MINHASHES)
    seen_bands = set()
    is_first = np.ones(len(texts), bool)
    for span in iter_text_slices(texts, _BATCH_BYTES):
        hashes, offsets = TokenizedTexts.alphanumeric(texts[span]).shingle_hashes(
            _SHINGLE_WIDTH
        )
        for row, row_hashes in enumerate(
            np.split((hashes >> np.uint64(32)).astype(np.uint32), offsets[1:-1]),
            span.start,
        ):
            signature = np.outer(multipliers, row_hashes).min(
                axis=1, initial=np.iinfo(np.uint32).max
            )
            bands = {(labels[row], band) for band in signature.view(np.uint64).tolist()}
            is_first[row] = seen_bands.isdisjoint(bands)
            seen_bands |= bands
    return is_first

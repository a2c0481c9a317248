"""Tests for the toxicity classifier. The "insults" are synthetic nonsense words."""

from __future__ import annotations

from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallydock.llm import convnet, queries, toxicity
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df

FAST_TRAINING_CONFIG = convnet.TrainingConfig(bucket_bits=16, steps=150)


def generate_examples(rng, count):
    labels = np.array([rng.random() < 0.3 for _ in range(count)], int)
    insults = [
        f"Zorblag{rng.choice(['', 's', 'ish'])}!" if label else "" for label in labels
    ]
    return [
        f"{generate_text(rng, rng.randrange(40))} {insult} {generate_text(rng, 5)}"
        for insult in insults
    ], labels


def make_docs_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string, lang string")
    )


def make_labels_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "doc_id long, toxic int"))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(14)
    shapes = [(64, 3), (3, 4, 3), (4,), (2, 4), ()]
    net = convnet.ConvNet(*(np.array(rng.normal(0.1, 0.2, shape)) for shape in shapes))
    texts = pa.array(["one two three four", "", "five", "two two six"])
    labels = np.array([1, 0, 0, 1])
    dense_grads, row_indices, row_grads = net.gradients(
        convnet._EncodedBatch.of(texts, 6, 3), labels
    )
    embedding_grads = np.zeros(shapes[0])
    embedding_grads[row_indices] = row_grads

    def compute_loss():
        return -np.log(np.abs(1 - labels - net.score(texts))).mean()

    for parameter, gradient in zip(
        vars(net).values(), [embedding_grads, *dense_grads], strict=True
    ):
        perturbation = rng.normal(0, 1e-4, parameter.shape)
        baseline_loss = compute_loss()
        parameter += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=0.05, abs=2e-7
        )
        parameter -= perturbation


def test_network_generalises_and_does_not_truncate_long_texts():
    rng = Random(15)
    texts, labels = generate_examples(rng, 400)
    net = convnet.train(pa.array(texts), labels, FAST_TRAINING_CONFIG)
    texts, labels = generate_examples(rng, 200)
    scores = net.score(pa.array(texts))
    assert ((scores > 0.5) == labels).all()
    assert scores.tolist() == [net.score(pa.array([text]))[0] for text in texts]
    long_text = "abc de " * 100_000
    scores = net.score(
        pa.array(["", long_text, f"{long_text} zorblag", "an unseen zorblagging form"])
    )
    assert (scores > 0.5).tolist() == [False, False, True, True]


def test_wide_filters_learn_toxic_phrase_of_non_toxic_words():
    rng = Random(16)
    labels = np.arange(1200) % 2
    phrases = [
        rng.choice(["grim {} wok", "wok grim {}"]) if not label else "grim wok {}"
        for label in labels
    ]
    texts = pa.array(
        [
            f"{rng.choice('abcdef')} {phrase.format(rng.choice('abcdef'))} g h"
            for phrase in phrases
        ]
    )
    net = convnet.train(texts[:1000], labels[:1000], FAST_TRAINING_CONFIG)
    assert ((net.score(texts[1000:]) > 0.5) == labels[1000:]).all()


def test_thresholds_are_calibrated_by_language(spark):
    rows = [
        ("low", 0.2, 1),
        ("low", 0.1, 0),
        ("high", 0.9, 1),
        ("high", 0.705, 0),
        (None, 0.2, 1),
        (None, 0.1, 0),
    ] * 2
    scored_df = make_df(
        spark,
        [*rows, ("rare", 0.2, 1), ("rare", 0.1, 0)],
        "lang string, score double, toxic int",
    )
    assert_same_rows(
        toxicity.calibrate_thresholds(scored_df, least_examples=2),
        [("low", 0.2), ("high", 0.71)],
    )


def test_handles_edge_case_rows_and_caps_training_sample(spark):
    texts, labels = generate_examples(Random(17), 600)
    edge_cases = [
        (600, None, None),
        (601, "", "xx"),
        (None, "zorblag", "en"),
        (602, "zorblag", None),
    ]
    edge_cases += [(603, "abc", "en")] * 2
    docs_df = make_docs_df(
        spark, [*((i, text, "en") for i, text in enumerate(texts)), *edge_cases]
    )
    labels_df = make_labels_df(
        spark,
        [
            *enumerate(labels.tolist()),
            (0, int(labels[0])),
            (600, 0),
            (601, None),
            (None, 1),
            (603, 7),
        ],
    )
    with mock.patch.object(toxicity, "train", wraps=convnet.train) as train_spy:
        model = toxicity.fit_toxicity_model(
            docs_df, labels_df, sample_documents=100, training=FAST_TRAINING_CONFIG
        )
    assert np.bincount(train_spy.call_args.args[1]).tolist() == [100, 100]
    assert [row.language for row in model.thresholds.collect()] == ["en"]

    actual = toxicity.classify_toxicity(docs_df, model).collect()
    expected = [
        *enumerate(labels == 1),
        *((doc_id, text == "zorblag") for doc_id, text, _ in edge_cases),
    ]
    assert_same_rows([(row.doc_id, row.rejected) for row in actual], expected)
    assert all(0 <= row.score <= 1 for row in actual)
    assert_same_rows(
        toxicity.drop_toxic(docs_df, model),
        docs_df.where(~F.coalesce(F.col("text").ilike("%zorblag%"), F.lit(False))),
    )


def test_model_fitted_on_empty_data_rejects_nothing(spark):
    docs_df = make_docs_df(spark, [(1, "zorblag", "en")])
    model = toxicity.fit_toxicity_model(docs_df.limit(0), make_labels_df(spark, []))
    assert [
        toxicity.drop_toxic(df, model).count() for df in (docs_df, docs_df.limit(0))
    ] == [1, 0]


def test_query_is_accurate_on_held_out_documents(spark, folders):
    scores_df = queries.toxicity_scores(spark, folders["large"])
    holdout_pdf = (
        scores_df.where("held_out")
        .join(queries.read_table(spark, folders["large"], "labels"), "doc_id")
        .toPandas()
    )
    for is_flagged in (holdout_pdf.predicted == 1, holdout_pdf.rejected):
        assert (
            is_flagged[holdout_pdf.toxic == 1].mean() >= 0.93
            and is_flagged[holdout_pdf.toxic == 0].mean() <= 0.01
        )

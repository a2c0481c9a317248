"""Tests for the corpus pipeline. A made-up nonsense word stands in for toxic language."""

from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from tallydock.llm import execution
from tests.llm.support import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df


def write_data_dir(spark, data_dir, docs, labels, items):
    tables = {
        "documents": with_conflicting_columns(
            make_df(spark, docs, "doc_id long, text string, lang string")
        ),
        "labels": make_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": make_df(spark, items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("broadcast_bytes", [-1, execution.BROADCAST_BYTES])
def test_each_stage_returns_expected_documents_with_and_without_broadcasts(
    shuffling, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(execution, "BROADCAST_BYTES", broadcast_bytes)
    rng = Random(23)
    item_text = generate_text(rng, 20)
    base_text = generate_text(rng, 200)
    texts = {
        doc_id: generate_text(rng, 30) + " zorblag" * (doc_id < 40)
        for doc_id in range(150)
    }
    texts |= {
        200: f"{base_text} zorblag",
        201: base_text,
        202: replace_random_words(rng, base_text, 1),
        203: base_text,
    }
    texts |= {
        204: f"{generate_text(rng, 300)} {item_text}",
        205: None,
        206: "",
        207: "ab cd " * 50_000,
    }
    rows = [
        (doc_id, text, "en" if doc_id % 2 else None)
        for doc_id, text in [*texts.items(), (149, texts[149])]
    ]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(5, 140)]
    data_dir = write_data_dir(
        shuffling, tmp_path, [*rows, (None, "ab", None)], labels, [(1, item_text)]
    )

    docs_df = shuffling.read.parquet(f"{data_dir}/documents.parquet")
    remaining_ids = [*texts, 149, None]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [[*range(40), 200], [149, 202, 203], [204]]
    ):
        filtered_df = execution.save(stage(shuffling, docs_df, data_dir), "stage")
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert filtered_df.dtypes == docs_df.dtypes
        assert_same_rows(filtered_df.select("doc_id"), zip(remaining_ids))
        docs_df = filtered_df
    pieces_df = corpus_pipeline.pack_sequences(shuffling, docs_df, data_dir)
    assert_same_rows(pieces_df.filter("piece = 0").select("doc_id"), zip(remaining_ids))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_dir(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )

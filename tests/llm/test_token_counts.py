from __future__ import annotations

import hashlib
from random import Random

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from tallydock.llm import queries, token_counts, tokenizer
from tallydock.llm.tokenizer import get_tokenizer_path
from tests.llm.support import make_documents_df, generate_text
from tests.support import assert_same_rows, make_df


def load_reference_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        ).encode
    model = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: model.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_ids_match_reference_on_adversarial_text_with_cache_overflow(
    spark, name, monkeypatch
):
    monkeypatch.setattr(tokenizer, "_MEMO_BYTES", 20_000)
    fragments = [
        *"      \n\n\n\t\r\x00\x0b\x1c\x7f\x85\xa0\u1680\u2003\u2028\u3000.,;:!?'\"-é日😀07"
    ]
    fragments += ["the", "'s", "<|endoftext|>"]
    rng = Random(18)
    encoder = tokenizer.Tokenizer.load(spark, get_tokenizer_path(name))
    reference_encode = load_reference_encoder(name)
    for batch_size in (1, 0, 2_000, 2_000, 2_000):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(14)))
            for _ in range(batch_size)
        ]
        assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == [
            reference_encode(text) for text in texts
        ]


def test_cache_serves_hits_and_appends_only_distinct_misses(shuffling, tmp_path):
    cache_path = str(tmp_path / "cache")
    tokenizer_path = get_tokenizer_path(queries.TOKENIZER_FILE)
    encode = load_reference_encoder(queries.TOKENIZER_FILE)

    def build_expected(rows, cache_hit):
        return [
            (doc_id, len((text or "").encode()), len(encode(text or "")), cache_hit)
            for doc_id, text in rows
        ]

    initial_rows = [
        (1, None),
        (2, ""),
        (None, "é b"),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(Random(19), 200_000)),
    ]
    initial_rows += [(i, "a common text") for i in range(10, 200)]
    assert_same_rows(
        token_counts.count_tokens(
            make_documents_df(shuffling, initial_rows), tokenizer_path, cache_path
        ),
        build_expected(initial_rows, False),
    )
    assert shuffling.read.parquet(cache_path).count() == 5

    new_rows = [(5, "new"), (6, "new"), (7, "twice ")]
    result_df = token_counts.count_tokens(
        make_documents_df(shuffling, initial_rows + new_rows),
        tokenizer_path,
        cache_path,
    )
    assert_same_rows(
        result_df, build_expected(initial_rows, True) + build_expected(new_rows, False)
    )
    assert shuffling.read.parquet(cache_path).count() == 7


def test_cached_count_is_used_only_for_matching_tokenizer(spark, tmp_path):
    cache_path = str(tmp_path / "cache")
    docs_df = make_documents_df(spark, [(1, "THE")])
    digest = tokenizer.Tokenizer.load(
        spark, get_tokenizer_path(queries.TOKENIZER_FILE)
    ).digest
    # Seed the cache with a fake count of 999 to verify that the text is not re-encoded.
    seed_df = make_df(
        spark,
        [(hashlib.sha256(b"the").digest(), 999, digest)] * 2,
        token_counts.TOKEN_CACHE_SCHEMA,
    )
    seed_df.write.partitionBy("tokenizer_digest").parquet(cache_path)
    for name, expected in {
        queries.TOKENIZER_FILE: (1, 3, 999, True),
        "piece_bpe_32k.model": (1, 3, 1, False),
    }.items():
        assert token_counts.count_tokens(
            docs_df, get_tokenizer_path(name), cache_path, normalise=F.lower
        ).collect() == [expected]


def test_cache_is_usable_after_empty_input(spark, tmp_path):
    for rows in ([], [(1, "a")]):
        result_df = token_counts.count_tokens(
            make_documents_df(spark, rows),
            get_tokenizer_path(queries.TOKENIZER_FILE),
            str(tmp_path / "cache"),
        )
        assert result_df.count() == len(rows)


def test_query_matches_reference_tokenizer(spark, folders):
    encode = load_reference_encoder(queries.TOKENIZER_FILE)
    docs = queries.read_table(spark, folders["medium"], "documents").collect()
    expected = [
        (
            row.doc_id,
            len(row.text.encode()),
            count := len(encode(row.text)),
            count > 1024,
            False,
        )
        for row in docs
    ]
    assert_same_rows(queries.token_counts(spark, folders["medium"]), expected)

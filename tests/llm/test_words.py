from __future__ import annotations

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallydock.llm.words import TokenizedTexts, iter_text_slices
from tests.llm.support import shingles

TEXT_FRAGMENTS = [*"ab c  \n\t\x0b\x1c\x85\xa0\u2003\u3000.,É日😀7", "ab ", "c "]


def generate_batches(seed):
    rng = Random(seed)
    for _ in range(1_500):
        yield [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25)))
            for _ in range(rng.randrange(1, 5))
        ]


@pytest.mark.parametrize(
    ("split", "pattern"),
    [
        (TokenizedTexts.between_spaces, r"\S+"),
        (TokenizedTexts.alphanumeric, r"[^\W_]+"),
    ],
    ids=["spaces", "letters"],
)
def test_tokenization_matches_regex_at_any_batch_position(split, pattern):
    for texts in generate_batches(24):
        tokenized = split(pa.array(["skipped", *texts])[1:])
        actual = [
            tokenized.vocabulary.take(ids).to_pylist()
            for ids in np.split(tokenized.ids, tokenized.offsets[1:-1])
        ]
        assert actual == [re.findall(pattern, text.lower()) for text in texts]


def test_shingle_hashes_and_ids_preserve_intersection_sizes():
    for texts in generate_batches(25):
        tokenized = TokenizedTexts.between_spaces(pa.array(texts))
        hashes, offsets = tokenized.shingle_hashes(3)
        expected = [shingles(text.lower().split(), 3) for text in texts]
        for actual in (np.split(hashes, offsets[1:-1]), tokenized.shingle_sets(3)):
            assert [len(np.intersect1d(a, b)) for a in actual for b in actual] == [
                len(a & b) for a in expected for b in expected
            ]


def test_oversized_text_gets_separate_slice():
    slices = iter_text_slices(pa.array(["a", "bb", "", "c" * 9, "d"]), max_bytes=3)
    assert list(slices) == [slice(0, 3), slice(3, 4), slice(4, 5)]

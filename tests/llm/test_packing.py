from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from functools import cache
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallydock.llm import packing, queries
from tallydock.llm.bin_completion import best_fit_decreasing, plan_bins
from tallydock.llm.tokenizer import get_tokenizer_path
from tests.llm.support import make_documents_df, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df


def min_bin_count(sizes, capacity):
    @cache
    def search(index, residuals):
        if index == len(sizes):
            return len(residuals)
        choices = [
            (*residuals[:n], residual - sizes[index], *residuals[n + 1 :])
            for n, residual in enumerate((*residuals, capacity))
        ]
        return min(
            search(index + 1, tuple(sorted(choice)))
            for choice in choices
            if min(choice) >= 0
        )

    return search(0, ())


def assert_valid_packing(patterns, histogram, capacity):
    packed_counts = Counter()
    for pattern, num_bins in patterns.items():
        assert (
            num_bins > 0
            and 0 < sum(size * count for size, count in pattern) <= capacity
        )
        packed_counts.update({size: count * num_bins for size, count in pattern})
    assert packed_counts == histogram


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER_FILE))
    for doc_id, text in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            queries.EOS_TOKEN_ID,
        ]
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def assert_contiguous(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_bin_completion_is_optimal_even_when_best_fit_is_not():
    rng, num_improved = Random(4), 0
    for _ in range(400):
        capacity = rng.randint(10, 40)
        low, high = rng.choice([(1, capacity), (capacity // 5, capacity // 2)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(1, 10))]
        plan = plan_bins(Counter(sizes), capacity, 10**6)
        assert_valid_packing(plan.fillings, Counter(sizes), capacity)
        assert plan.bins == plan.lower_bound == min_bin_count(sizes, capacity)
        num_improved += plan.bins < plan.best_fit_bins
    assert num_improved > 5


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = Random(5)
    for _ in range(50):
        sizes, residuals = [rng.randint(1, 20) for _ in range(200)], []
        for size in sorted(sizes, reverse=True):
            residual = min(
                (residual for residual in residuals if residual >= size), default=None
            )
            if residual is None:
                residuals.append(30 - size)
            else:
                residuals[residuals.index(residual)] -= size
        patterns = best_fit_decreasing(Counter(sizes), 30).elements()
        assert sorted(
            30 - sum(size * count for size, count in pattern) for pattern in patterns
        ) == sorted(residuals)


@pytest.mark.parametrize("max_steps", [0, 20_000])
def test_packs_billions_of_items_regardless_of_search_limit(max_steps):
    rng = Random(6)
    histogram = Counter({size: rng.randint(1, 10**8) for size in range(150, 520)})
    plan = plan_bins(histogram, 1024, max_steps)
    assert_valid_packing(plan.fillings, histogram, 1024)
    assert plan.lower_bound <= plan.bins <= plan.best_fit_bins
    assert (plan.bins < plan.best_fit_bins) == (max_steps > 0)


def test_sequences_preserve_all_tokens_of_edge_case_documents(shuffling):
    rng = Random(7)
    rows = [(doc_id, generate_text(rng, rng.randrange(30))) for doc_id in range(60)]
    rows += [
        (60, None),
        (61, ""),
        (None, "no id"),
        (62, "twice"),
        (62, "twice"),
        (63, generate_text(rng, 5_000)),
    ]
    rows += [(64 + extra, " the" * (30 + extra)) for extra in range(3)]
    pieces_df = packing.chunk_documents(
        make_documents_df(shuffling, rows),
        get_tokenizer_path(queries.TOKENIZER_FILE),
        32,
        queries.EOS_TOKEN_ID,
    )
    packed_df = packing.pack_pieces(with_conflicting_columns(pieces_df), 32)
    actual = packed_df.collect()
    assert_same_rows(
        [(*row[:4], bytes(row.ids)) for row in actual], expected_pieces(rows, 32)
    )
    assert (
        assert_contiguous(actual, 32)
        == plan_bins(Counter(row.length for row in actual), 32, 100_000).bins
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


def test_handles_empty_tables_and_invalid_piece_lengths(spark):
    assert queries.build_packing_manifest(make_documents_df(spark, [])).collect() == []
    pieces_df = make_df(
        spark,
        [(1, 0, None), (2, 0, 0), (3, None, 9)],
        "doc_id long, piece int, length long",
    )
    assert packing.pack_pieces(pieces_df, 9).collect() == [(3, None, 9, 0, 0)]
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.pack_pieces(pieces_df, 8)


def test_query_returns_all_pieces_with_near_optimal_packing(spark, folders):
    rows = (
        queries.read_table(spark, folders["medium"], "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.packed_pieces(spark, folders["medium"]).collect()
    assert_same_rows(
        [row[:5] for row in actual],
        [
            (*metadata, zlib.crc32(token_bytes))
            for *metadata, token_bytes in expected_pieces(rows, 1024)
        ],
    )
    best_fit = plan_bins(Counter(row.length for row in actual), 1024, max_steps=0)
    assert (
        assert_contiguous(actual, 1024) <= best_fit.bins <= 1.005 * best_fit.lower_bound
    )

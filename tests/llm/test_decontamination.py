from __future__ import annotations

import re
from random import Random

import pytest

from tallydock.llm import decontamination, queries, statements
from tests.llm.support import (
    assert_matches_statement,
    make_documents_df,
    replace_random_words,
    generate_text,
    shingles,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_final_plan, make_df


def make_items_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "item_id long, text string"))


def brute_force_overlaps(docs, items, threshold):
    def to_shingle_sets(rows):
        return [
            (key, shingles(re.findall(r"[^\W_]+", (text or "").lower())))
            for key, text in rows
        ]

    docs, items = to_shingle_sets(docs), to_shingle_sets(items)
    return {
        (doc_id, item_id, len(item & doc), len(item), len(item & doc) / len(item))
        for doc_id, doc in docs
        for item_id, item in items
        if item and len(item & doc) / len(item) >= threshold
    }


@pytest.mark.parametrize(
    ("threshold", "block_bytes"), [(0.8, 1 << 20), (0.8, 12_000), (0.3, 1 << 20)]
)
def test_overlaps_match_brute_force(spark, threshold, block_bytes):
    rng = Random(8)
    item_texts = [
        generate_text(rng, num_words)
        for num_words in (5, 6, 9, 14, 20, 36, 37, 70, 300, 2_000)
    ]
    items = [
        *enumerate(item_texts),
        (3, item_texts[3]),
        (None, item_texts[2]),
        (20, None),
        (21, ""),
        (22, "just three words"),
    ]
    doc_texts = [
        None,
        "",
        "Just three WORDS!",
        "not just three words but more",
        generate_text(rng, 200),
    ]
    for text in item_texts:
        words = text.split()
        segments = [
            " ".join(words[: len(words) // 2 + 2]),
            generate_text(rng, 700),
            " ".join(words[len(words) // 2 - 2 :]),
        ]
        doc_texts += [
            text,
            " ".join(segments),
            f"{generate_text(rng, 50)}\n“{text.upper().replace(' ', ', ')}”",
        ]
        doc_texts += [
            f"{generate_text(rng, 80)} {replace_random_words(rng, text, num_edits)} {generate_text(rng, 9)}"
            for num_edits in (1, 2)
        ]
        doc_texts += [" ".join(words[: 4 + (len(words) - 4) * 4 // 5])]
    docs = [
        *enumerate(doc_texts),
        (-1, f"{generate_text(rng, 300_000)} {item_texts[1]}"),
        (None, item_texts[0]),
        (5, doc_texts[5]),
    ]
    matches_df = decontamination.find_benchmark_items(
        make_documents_df(spark, docs),
        make_items_df(spark, items),
        threshold,
        block_bytes=block_bytes,
    )
    assert_same_rows(matches_df, brute_force_overlaps(docs, items, threshold))


def test_report_matches_filter_and_breaks_ties_by_lowest_item_id(spark):
    item_text = generate_text(Random(9), 12)
    docs_df = make_documents_df(
        spark,
        [
            (1, f"see {item_text}"),
            (2, "clean"),
            (2, "clean"),
            (3, None),
            (None, item_text),
        ],
    )
    items_df = make_items_df(spark, [(8, item_text), (7, item_text)])
    report_df = decontamination.build_contamination_report(
        docs_df, decontamination.find_benchmark_items(docs_df, items_df)
    )
    assert_same_rows(
        report_df,
        [
            (1, True, 2, 1.0, 7),
            *((doc_id, False, 0, 0.0, None) for doc_id in (2, 2, 3)),
        ],
    )
    assert_same_rows(
        decontamination.decontaminate(docs_df, items_df), docs_df.filter("doc_id > 1")
    )


@pytest.mark.parametrize("block_bytes", [1_500, decontamination.BLOCK_BYTES])
def test_keeps_clean_rows_sharing_an_id_with_contaminated_rows(shuffling, block_bytes):
    rng = Random(10)
    items = [(item_id, generate_text(rng, 15)) for item_id in range(8)]
    doc_ids = [None, *range(7)]
    clean_rows = [
        *((doc_id, generate_text(rng, 40)) for doc_id in doc_ids),
        (0, None),
        (1, ""),
    ]
    contaminated_rows = [
        (doc_id, f"{generate_text(rng, 30)} {text}")
        for doc_id, (_, text) in zip(doc_ids, items, strict=True)
    ]
    docs_df = make_documents_df(shuffling, clean_rows + contaminated_rows * 2)
    clean_df = decontamination.decontaminate(
        docs_df, make_items_df(shuffling, items), block_bytes=block_bytes
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_filter_scans_corpus_once_and_removes_flagged_documents(shuffling, folders):
    docs_df, items_df = (
        queries.read_table(shuffling, folders["medium"], name)
        for name in ("documents", "benchmark")
    )
    clean_df = decontamination.decontaminate(docs_df, items_df)
    plan = get_final_plan(clean_df)
    assert (
        plan.count("FileScan"),
        plan.count("ArrowEvalPython"),
        plan.count("Exchange"),
    ) == (1, 1, 0)
    report_df = queries.benchmark_contamination(shuffling, folders["medium"])
    assert_same_rows(
        clean_df.select("doc_id"), report_df.filter("NOT contaminated").select("doc_id")
    )


def test_empty_tables(spark):
    rows = [(1, "a b c d e f")]
    assert (
        decontamination.decontaminate(
            make_documents_df(spark, rows), make_items_df(spark, [])
        ).count()
        == 1
    )
    assert (
        decontamination.decontaminate(
            make_documents_df(spark, []), make_items_df(spark, rows)
        ).count()
        == 0
    )


def test_query_matches_reference_sql(spark, folders):
    result_df = queries.benchmark_contamination(spark, folders["medium"])
    assert_matches_statement(
        result_df, statements.BENCHMARK_CONTAMINATION_SQL, folders["medium"]
    )

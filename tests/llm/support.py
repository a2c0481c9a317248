"""Helpers for the corpus tests. All generated text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_final_plan, make_df, open_duckdb

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row key count size score rank salt part position range length language threshold rejected digest checksum holder
    address host path rule verdict layout turns toxic draw class_id n_tokens item_id a.b
""".split()


def generate_text(rng: Random, num_words: int) -> str:
    """Generate random text that is very unlikely to share shingles with any other text."""
    return " ".join(
        "".join(rng.choices("abcdefghij", k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id`` and ``text``, plus columns with conflicting names."""
    return with_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_columns).repartition(3)


def shingles(words: list[str], width: int = 5) -> set[tuple[str, ...]]:
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def assert_matches_statement(
    result_df: DataFrame, statement: str, data_dir: str
) -> None:
    expected = open_duckdb(data_dir).execute(statement)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(result_df, expected.fetchall())


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", get_final_plan(df))

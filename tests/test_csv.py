"""Tests for the CSV reader. The malformed lines are synthetic test data."""

from __future__ import annotations

import csv
import gzip
import re
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tallydock.operators.constraints import IntegrityError
from tallydock.plans.csv_exports import flat_export_rebuild
from tallydock.sources.csv import (
    CsvLayout,
    split_archive,
    with_split_metadata,
    parse_lines,
    read_csv,
    write_parts,
)
from tests.support import assert_same_rows, get_final_plan, make_df

SCHEMA = (
    StructType()
    .add("id", "long")
    .add("price", "decimal(6,2)")
    .add("day", "date")
    .add("land", "string")
)
LAYOUT = CsvLayout(SCHEMA, defaults={"land": "Ghana"})
HEADER = "id,price,day,land"


def test_fields_are_parsed_strictly(spark, tmp_path):
    valid = {
        '3.0, -1.005 , 2024-02-29 ," x ""y"", z"': (
            3,
            Decimal("-1.01"),
            date(2024, 2, 29),
            ' x "y", z',
        ),
        '"N/A",nan,"",None': (None, None, None, None),
        "+007,9999.994,, NA": (7, Decimal("9999.99"), None, " NA"),
    }
    rejected = {
        "3.5,9999.995,2025-02-29,x": ("bad_value", "day,id,price"),
        "9223372036854775808,1e2,2025-01-01,x": ("bad_value", "id,price"),
        HEADER: ("bad_value", "day,id,price"),
        "1,2,2025-01-01": ("malformed", None),
        "1,2,2025-01-01,x,": ("malformed", None),
        '1,2,2025-01-01,"x': ("malformed", None),
        '1,2,2025-01-01,x"y': ("malformed", None),
        '1,2,2025-01-01,"x"y': ("malformed", None),
        " ": ("malformed", None),
    }
    lines = [HEADER, "", *valid, *rejected]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    parsed = read_csv(spark, str(tmp_path), LAYOUT)
    assert_same_rows(parsed.rows.select(*SCHEMA.names), valid.values())
    expected = [
        ("a.csv", line_no, line, *reason)
        for line_no, (line, reason) in enumerate(rejected.items(), len(valid) + 3)
    ]
    assert_same_rows(parsed.rejects, expected)


def test_columns_are_mapped_by_each_files_header(spark, tmp_path):
    (tmp_path / "b+1 %.csv").write_bytes('\ufeff"notes","id"\r\nhello,2\r\n'.encode())
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"land,ID,id\n,9,1\n"))
    df = read_csv(spark, str(tmp_path), LAYOUT).rows.select(
        "file_name", "line_no", "id", "land"
    )
    assert_same_rows(df, [("a.csv.gz", 2, 1, None), ("b+1 %.csv", 4, 2, "Ghana")])


def test_supports_custom_date_format(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "day\n31/12/2025\n2025-12-31\n31/02/2025\n1/2/2025 x\n"
    )
    parsed = read_csv(spark, str(tmp_path), replace(LAYOUT, date_format="dd/MM/yyyy"))
    assert [row.day for row in parsed.rows.collect()] == [date(2025, 12, 31)]
    assert parsed.rejects.count() == 3


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,land\n1,"' + 'a"",' * 100_000 + '"\n')
    assert read_csv(spark, str(tmp_path), LAYOUT).rows.first().land == 'a",' * 100_000


@pytest.mark.parametrize("broadcast_limit", [0, 1_000])
def test_line_numbers_are_preserved_across_input_splits(
    shuffling, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("tallydock.sources.csv._MAX_BROADCAST_SPLITS", broadcast_limit)
    for file_name, first_id in (("a.csv", 2), ("b.csv", 3_003)):
        (tmp_path / file_name).write_text(
            "\n".join(["id", *map(str, range(first_id, first_id + 3_000))])
        )
    shuffling.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    df = read_csv(shuffling, str(tmp_path), LAYOUT).rows
    assert df.count() == 6_000
    assert df.filter("id != line_no").isEmpty()


def test_large_archived_file_is_restored_as_ordered_parts(spark, tmp_path):
    lines = [(-5, "big.csv", "id"), *((n * n, "big.csv", str(n)) for n in range(500))]
    archive_df = make_df(
        spark, lines, "line_no bigint, file_name string, line_text string"
    ).repartition(4)
    write_parts(split_archive(archive_df, lines_per_part=40), str(tmp_path / "files"))
    assert len(list(tmp_path.rglob("part-*"))) == 13
    df = (
        read_csv(spark, str(tmp_path / "files"), LAYOUT)
        .rows.orderBy("line_no")
        .select("file_name", "id")
    )
    assert df.collect() == [("big.csv", n) for n in range(500)]


@pytest.mark.parametrize("lines_per_part", [7, 40, 1_000])
def test_line_numbers_are_independent_of_part_size(spark, tmp_path, lines_per_part):
    lines = [
        (n, "a/b=c %.csv", {1: "id", 41: "id", 96: "x"}.get(n, str(n)))
        for n in range(1, 121)
    ]
    archive_df = make_df(
        spark, lines, "line_no bigint, file_name string, line_text string"
    )
    write_parts(split_archive(archive_df, lines_per_part), str(tmp_path / "files"))
    parsed = read_csv(spark, str(tmp_path / "files"), LAYOUT)
    assert_same_rows(
        parsed.rejects.select("file_name", "file_line"),
        [("a/b=c %.csv", 41), ("a/b=c %.csv", 96)],
    )
    assert parsed.rows.filter("id = line_no").count() == 117


def test_same_named_files_in_different_folders_are_distinct(spark, tmp_path):
    names = [
        "north/q1.csv",
        "south/q1.csv",
        "south/file_name=q2.csv/0",
        "south/file_name=q2.csv/1",
    ]
    for index, name in enumerate(names):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(f"id\n{index}\n")
    expected = list(zip([*names[:2], "south/q2.csv", "south/q2.csv"], range(4)))
    for path, rows in {
        tmp_path: expected,
        tmp_path / "*": expected,
        tmp_path / names[0]: [("q1.csv", 0)],
    }.items():
        assert_same_rows(
            read_csv(spark, str(path), LAYOUT).rows.select("file_name", "id"), rows
        )


@pytest.mark.parametrize("hidden", ["_late.csv", ".late.csv", "_old/late.csv"])
def test_hidden_data_file_raises_integrity_error(spark, tmp_path, hidden):
    (tmp_path / "_old").mkdir()
    for name in ("a.csv", "_SUCCESS", ".DS_Store"):
        (tmp_path / name).write_text("id\n1\n")
    assert read_csv(spark, str(tmp_path), LAYOUT).rows.count() == 1
    (tmp_path / hidden).write_text("id\n2\n")
    with pytest.raises(IntegrityError, match=hidden):
        read_csv(spark, str(tmp_path), LAYOUT)


def test_raw_text_is_not_sorted_or_shuffled(shuffling, tmp_path):
    (tmp_path / "a.csv").write_text("id\n1\n")
    with parse_lines(
        with_split_metadata(shuffling.read.text(str(tmp_path))), str(tmp_path), LAYOUT
    ) as parsed:
        plan = parsed.lines._jdf.queryExecution().executedPlan().toString()
    parse_plan, count_plan, *_ = plan.split("FileScan text")
    assert not re.search("Sort|Exchange", parse_plan)
    assert not re.search(
        "Sort|Exchange", count_plan.rpartition("ObjectHashAggregate")[2]
    )


def test_rebuilt_export_is_readable_by_standard_csv_reader(spark, folders, tmp_path):
    for _ in range(2):
        export_df = flat_export_rebuild(
            spark, folders["awkward"], str(tmp_path / "flat")
        )
    assert "Join" not in get_final_plan(export_df)
    actual = []
    for path in max(tmp_path.glob("flat/*")).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file, strict=True)
        assert header == export_df.columns
        actual += rows
    assert_same_rows(
        actual,
        (
            ["" if value is None else str(value) for value in row]
            for row in export_df.collect()
        ),
    )

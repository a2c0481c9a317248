"""A strict reader for CSV files with varying layouts, and a writer for standard CSV.

Spark's CSV reader applies one header to every file, supports a single null token and tolerates malformed quoting.
This module reads files as splittable text and parses them with column expressions instead: each file's columns are
mapped from its own header, and an unparseable line is rejected with a reason rather than converted to nulls.

Each record is one line, quoted as in RFC 4180. A file's name is its path relative to the input directory. A large
file may be split into part files, each repeating the header, in a directory named ``file_name=<name>``. Parts are
ordered by path, and their lines are numbered as if they formed a single file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)
from pyspark.sql.window import Window, WindowSpec

from tallydock.operators.constraints import IntegrityError
from tallydock.operators.joins import lookup_join
from tallydock.runtime import default_settings, materialize, persisted, new_scratch_path
from tallydock.schema import LINE_NO
from tallydock.sources.files import Folder

FILE_NAME = "file_name"

# Files may land in top-level directories such as arrival=3, which are excluded from the file name.
ARRIVAL = "arrival"

# Field values that are parsed as null.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# Matches one quoted or unquoted field and its trailing comma. \G stops matching at the first malformed field.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'
_INTEGER_PATTERN = r"\A *([+-]?[0-9]+)(?:\.0+)? *\z"
_NUMBER_PATTERN = r"\A *([+-]?[0-9]+(?:\.[0-9]+)?) *\z"
_ISO_DATE_PATTERN = r"\A *((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}) *\z"

# Spark's file listing skips these paths. Among them, only marker files are known to contain no data.
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)(\.|_[^/=]*(/|$))|\._COPYING_(/|$)")
_MARKER_FILE_PATTERN = re.compile(
    r"(^|/)(_SUCCESS|_started_\d+|_committed_\d+|\.DS_Store|\.[^/]*\.crc)$"
)

_SPLIT_KEY = ["path", "split_start"]
_MAX_BROADCAST_SPLITS = 2_000_000
_MAX_BROADCAST_LAYOUTS = 100_000


@dataclass(frozen=True)
class CsvLayout:
    """Schema and parsing options. ``defaults`` fill string columns missing from a header; dates default to ISO."""

    schema: StructType
    defaults: Mapping[str, str] = field(default_factory=dict)
    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    date_format: str | None = None


@dataclass(frozen=True)
class ParsedLines:
    """All input lines, each with a ``status`` of header, empty, parsed, malformed or bad_value.

    ``line_no`` is sequential across all files in name order, and ``file_line`` restarts at 1 in each file.
    """

    lines: DataFrame
    layout: CsvLayout

    @staticmethod
    def is_rejected() -> Column:
        return F.col("status").isin("malformed", "bad_value")

    @property
    def rows(self) -> DataFrame:
        """The successfully parsed lines, as typed rows."""
        return self.lines.filter(F.col("status") == "parsed").select(
            FILE_NAME, LINE_NO, *self.layout.schema.names
        )

    @property
    def rejects(self) -> DataFrame:
        """The raw lines that failed to parse, with the rejection reason and the invalid columns."""
        rejected_df = self.lines.filter(self.is_rejected())
        return rejected_df.select(
            FILE_NAME,
            "file_line",
            "line_text",
            F.col("status").alias("reason"),
            "bad_columns",
        )


def read_csv(spark: SparkSession, folder: str, layout: CsvLayout) -> ParsedLines:
    """Parse all files under ``folder`` once and materialize the result in the shared scratch directory.

    Raises ``IntegrityError`` if ``skipped_files`` reports any files, to avoid loading a partial export.
    """
    if skipped := skipped_files(spark, folder):
        raise IntegrityError(
            f"{len(skipped)} files in {folder} have hidden names and cannot be read: {skipped[:10]}"
        )
    text_df = spark.read.text(folder, recursiveFileLookup=True)
    # Both passes of parse_lines must use the same input splits, even if executors are added or removed in between.
    split_settings = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    with default_settings(spark, split_settings), parse_lines(
        with_split_metadata(text_df), folder, layout
    ) as parsed:
        return ParsedLines(materialize(parsed.lines, "csv"), layout)


def skipped_files(spark: SparkSession, folder: str) -> list[str]:
    """List non-empty, non-marker files that Spark skips, e.g. because a path component starts with ``_`` or ``.``."""
    files = Folder(spark, folder).filled_files()
    return sorted(
        file
        for file in files
        if _HIDDEN_PATH_PATTERN.search(file) and not _MARKER_FILE_PATTERN.search(file)
    )


def with_split_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file path and split offset to each line of a batch or streaming text scan."""
    return text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


@contextmanager
def parse_lines(
    located: DataFrame, folder: str, layout: CsvLayout
) -> Iterator[ParsedLines]:
    """Parse ``with_split_metadata`` output for files under ``folder``. The result is valid only in the ``with`` block.

    The first pass finds each file's header and counts the lines per split. The second pass joins in one narrow row per
    split and the few distinct layouts. Both are broadcast when small enough, to avoid sorting or shuffling the text.
    """
    lines = located.withColumn("position", F.monotonically_increasing_id())
    with persisted(_describe_splits(lines, folder, layout)) as splits:
        num_splits, num_layouts = splits.agg(
            F.count("*"), F.approx_count_distinct("layout")
        ).first()
        offsets = splits.drop("header_width", "slots")
        layouts = splits.select("layout", "header_width", "slots").distinct()
        lines_with_offsets = (
            lines.withColumn("split", F.xxhash64(*_SPLIT_KEY))
            .join(
                (
                    F.broadcast(offsets)
                    if num_splits <= _MAX_BROADCAST_SPLITS
                    else offsets
                ),
                "split",
                "left",
            )
            .filter(F.col("position") >= F.col("first_position"))
        )
        lines_with_layouts = lookup_join(
            lines_with_offsets,
            F.broadcast(layouts) if num_layouts <= _MAX_BROADCAST_LAYOUTS else layouts,
            ["layout"],
        )
        yield ParsedLines(_parse_lines(lines_with_layouts, layout), layout)


def _describe_splits(lines: DataFrame, folder: str, layout: CsvLayout) -> DataFrame:
    """Return each split's offsets from scan position to line number, and the column indexes from its file's header."""
    is_first_split = F.col("split_start") == 0
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        F.min("position").alias("first_position"),
        F.count("*").alias("line_count"),
        F.min_by(F.when(is_first_split, F.col("line_text")), "position").alias(
            "first_line"
        ),
        # collect_set makes Spark use object hash aggregation. The string aggregate alone would make it sort every line.
        F.collect_set(is_first_split)[0].alias("has_header"),
    )
    file_window = Window.partitionBy(FILE_NAME).orderBy(*_SPLIT_KEY)
    folder_window = Window.orderBy(FILE_NAME, *_SPLIT_KEY)
    has_repeated_header = (
        F.col("has_header") & (F.row_number().over(file_window) > 1)
    ).cast("int")

    def compute_line_offset(window: WindowSpec) -> Column:
        return (
            F.sum("line_count").over(window)
            - F.col("line_count")
            - F.col("first_position")
            + 1
        )

    def find_column_index(name: Column) -> Column:
        return (F.array_position("header", name) - 1).cast("int")

    splits_with_offsets = (
        splits.withColumn(
            FILE_NAME,
            _relative_file_name("path", Folder(lines.sparkSession, folder).path),
        )
        .withColumn("skipped", has_repeated_header)
        .withColumn("first_position", F.col("first_position") + F.col("skipped"))
        .withColumn("line_count", F.col("line_count") - F.col("skipped"))
        .select(
            F.xxhash64(*_SPLIT_KEY).alias("split"),
            FILE_NAME,
            "first_position",
            compute_line_offset(folder_window).alias("folder_offset"),
            compute_line_offset(file_window).alias("file_offset"),
            F.last("first_line", ignorenulls=True).over(file_window).alias("line_text"),
        )
    )
    return (
        _with_fields(splits_with_offsets, width="header_width")
        .withColumn("header", F.transform("fields", _unquote))
        .withColumn("slots", F.transform(F.lit(layout.schema.names), find_column_index))
        .withColumn("layout", F.xxhash64("header_width", "slots"))
        .drop("line_text", "fields", "header")
    )


def _relative_file_name(path_column: str, folder: str) -> Column:
    """Return the path relative to ``folder``, or to its prefix before any glob. All parts of a file share one name."""

    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    uri_prefix_pattern = r"^[^/]*(?://[^/]*)?"
    depth = (
        re.split(r"/[^/]*[*?\[{]", re.sub(uri_prefix_pattern, "", folder))[0]
        .rstrip("/")
        .count("/")
    )
    relative_path = percent_decode(
        F.regexp_replace(
            path_column,
            rf"{uri_prefix_pattern}(?:/[^/]+){{0,{depth}}}/(?:{ARRIVAL}=\d+/)?",
            "",
        )
    )
    parent_path, name = (
        F.regexp_extract(relative_path, rf"(?s)^(.*/)?{FILE_NAME}=([^/]+)/", group)
        for group in (1, 2)
    )
    return F.when(name != "", F.concat(parent_path, percent_decode(name))).otherwise(
        relative_path
    )


def _with_fields(lines: DataFrame, width: str) -> DataFrame:
    """Split ``line_text`` into still-quoted ``fields``, and add a field count that is null if quoting is malformed."""
    tokenized_df = lines.withColumn(
        "fields",
        F.regexp_extract_all(
            F.concat("line_text", F.lit(",")), F.lit(_FIELD_PATTERN), 1
        ),
    )
    return tokenized_df.withColumn(
        width,
        F.when(
            F.array_join("fields", ",") == F.col("line_text"), F.array_size("fields")
        ),
    )


def _unquote(value: Column) -> Column:
    inner = F.substring(value, F.lit(2), F.length(value) - 2)
    return F.when(
        value.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(value)


def _try_cast(text: Column, data_type: DataType, date_format: str | None) -> Column:
    """Cast ``text`` to ``data_type``, returning null for invalid values."""
    if isinstance(data_type, DateType) and date_format:
        return F.try_to_date(F.trim(text), date_format)
    for type_class, pattern in (
        (IntegralType, _INTEGER_PATTERN),
        (NumericType, _NUMBER_PATTERN),
        (DateType, _ISO_DATE_PATTERN),
    ):
        if isinstance(data_type, type_class):
            return F.regexp_extract(text, pattern, 1).try_cast(data_type.simpleString())
    return text.try_cast(data_type.simpleString())


def _parse_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    null_tokens = [
        variant for token in layout.missing_tokens for variant in (token, f'"{token}"')
    ]

    def extract_field(field_index: Column, default: Column) -> Column:
        value = F.get("fields", field_index)
        return F.when(field_index < 0, default).when(
            ~value.isin(null_tokens), _unquote(value)
        )

    defaults = F.array(
        *(
            F.lit(layout.defaults.get(name)).cast("string")
            for name in layout.schema.names
        )
    )
    raw_values = {
        name: F.get("texts", index) for index, name in enumerate(layout.schema.names)
    }
    non_string_columns = sorted(
        column.name
        for column in layout.schema
        if not isinstance(column.dataType, StringType)
    )
    cast_failures = F.array(
        *(
            F.when(F.isnotnull(raw_values[name]) & F.isnull(name), name)
            for name in non_string_columns
        )
    )
    status = (
        F.when(F.col("file_line") == 1, "header")
        .when(F.col("line_text") == "", "empty")
        .when(F.expr("(width = header_width) IS NOT TRUE"), "malformed")
        .when(F.col("bad_columns") != "", "bad_value")
        .otherwise("parsed")
    )
    validated_df = (
        _with_fields(lines, width="width")
        .withColumns(
            {
                "texts": F.zip_with("slots", defaults, extract_field),
                "file_line": F.expr("position + file_offset"),
            }
        )
        .withColumns(
            {
                f.name: _try_cast(raw_values[f.name], f.dataType, layout.date_format)
                for f in layout.schema
            }
        )
        .withColumn("bad_columns", F.array_join(F.array_compact(cast_failures), ","))
        .withColumn("status", status)
    )
    return validated_df.select(
        FILE_NAME,
        (F.col("position") + F.col("folder_offset")).alias(LINE_NO),
        "file_line",
        "status",
        F.when(ParsedLines.is_rejected(), F.col("line_text")).alias("line_text"),
        F.when(F.col("status") == "bad_value", F.col("bad_columns")).alias(
            "bad_columns"
        ),
        *layout.schema.names,
    )


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files to a new directory with headers, ISO dates and RFC 4180 quoting. Whitespace is preserved."""
    df.write.csv(
        folder,
        header=True,
        escape='"',
        dateFormat="yyyy-MM-dd",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def split_archive(archive: DataFrame, lines_per_part: int = 500_000) -> DataFrame:
    """Split archived files, stored as rows of ``file_name``, ``line_no`` and ``line_text``, into parts with headers.

    Each part covers an equal range of its file's line numbers, so a very large file is written by many tasks.
    """
    file_stats = archive.groupBy(FILE_NAME).agg(
        F.min(LINE_NO).alias("first_line_no"),
        F.max(LINE_NO).alias("last_line_no"),
        F.ceil(F.count("*") / lines_per_part).alias("part_count"),
    )
    first_line_no = F.col("first_line_no").cast("decimal(20,0)")
    offset = F.col(LINE_NO) - first_line_no
    span = F.col("last_line_no") - first_line_no + 1
    part_index = F.call_function("div", offset * F.col("part_count").cast("int"), span)
    target_parts = F.when(
        offset == 0, F.sequence(F.lit(0), F.col("part_count") - 1)
    ).otherwise(F.array(part_index))
    parts_df = lookup_join(
        archive, materialize(file_stats, "files"), [FILE_NAME], "inner"
    ).withColumn("part", F.explode(target_parts))
    return parts_df.select(
        FILE_NAME,
        F.lpad(F.col("part").cast("string"), 10, "0").alias("part"),
        LINE_NO,
        "line_text",
    )


def write_parts(
    parts_df: DataFrame, folder: str, *outer_partition_columns: str
) -> None:
    """Write ``split_archive`` output as CSV to a new directory, partitioned first by ``outer_partition_columns``."""
    partition_columns = [*outer_partition_columns, FILE_NAME, "part"]
    sorted_df = parts_df.repartition(*partition_columns).sortWithinPartitions(
        *partition_columns, LINE_NO
    )
    sorted_df.select(*partition_columns, "line_text").write.partitionBy(
        *partition_columns
    ).text(folder)


def restore_files(archive: DataFrame) -> str:
    """Restore the original contents of archived files to a new scratch directory and return its path."""
    folder = new_scratch_path(archive.sparkSession, "exports")
    write_parts(split_archive(archive), folder)
    return folder

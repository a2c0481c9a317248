"""Table definitions: columns, value constraints, keys and year partitions.

Parquet enforces none of these. ``operators.constraints`` and ``operators.admission`` build validation jobs from them.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

LINE_NO = "line_no"
PARTITION = "partition_name"
DEFAULT_PARTITION = "default"


@dataclass(frozen=True)
class Field:
    """A column and its value constraints. Bounds are inclusive, and lengths are measured in code points."""

    name: str
    data_type: DataType
    required: bool = True
    max_length: int | None = None
    minimum: int | None = None
    allowed: tuple[str, ...] = ()
    default: str | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A reference to the same-named columns of ``parent``, enforced only when all key columns are non-null."""

    name: str
    columns: tuple[str, ...]
    parent: str


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The first key column is the record ID; ``amount`` is the monetary column for control totals."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    unique_name: str | None = None
    partition_date: str | None = None
    amount: str | None = None

    @property
    def id(self) -> str:
        return self.key[0]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def defaults(self) -> dict[str, str]:
        return {
            field.name: field.default
            for field in self.fields
            if field.default is not None
        }


def group_by_dependency_level(specs: Iterable[TableSpec]) -> list[list[TableSpec]]:
    """Group tables by their foreign key depth within ``specs``, which must list parents before children."""
    specs = list(specs)
    depth: dict[str, int] = {}
    for spec in specs:
        depth[spec.name] = 1 + max(
            (depth.get(fk.parent, -1) for fk in spec.foreign_keys), default=-1
        )
    return [
        [spec for spec in specs if depth[spec.name] == level]
        for level in sorted(set(depth.values()))
    ]


@dataclass(frozen=True)
class YearPartitions:
    """One partition per declared calendar year (e.g. ``y2025``), plus a default partition for all other dates."""

    years: tuple[int, ...]

    @property
    def names(self) -> list[str]:
        return [*(self.name_of(year) for year in self.years), DEFAULT_PARTITION]

    def name_of(self, year: int) -> str:
        return f"y{year}" if year in self.years else DEFAULT_PARTITION

    def with_year(self, year: int) -> YearPartitions:
        return YearPartitions(tuple(sorted({*self.years, year})))

    def route(self, date_column: str) -> Column:
        """Return an expression for each row's partition name."""
        year = F.year(date_column)
        partition_name = F.concat(F.lit("y"), year.cast("string"))
        return F.when(year.isin(list(self.years)), partition_name).otherwise(
            DEFAULT_PARTITION
        )

    def overlapping(self, start: date, end: date) -> list[str]:
        """Return the partitions that overlap the date range from ``start`` (inclusive) to ``end`` (exclusive)."""
        if end <= start:
            return []
        last_date = end - timedelta(days=1)
        return sorted(
            {self.name_of(year) for year in range(start.year, last_date.year + 1)}
        )

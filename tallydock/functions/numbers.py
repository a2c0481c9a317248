"""Exact decimal ratios, null-safe totals and labelled bucketing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(28,2)"
RATE_TYPE = "decimal(18,2)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def ratio(
    numerator: Column | str,
    denominator: Column | str,
    factor: int = 1,
    data_type: str = RATE_TYPE,
) -> Column:
    """Return ``factor * numerator / denominator``, rounded half away from zero to two decimal places.

    The result is null unless the denominator is positive. Doubles round 23/160 incorrectly, and high-precision
    decimal division rounds to six places first, so the remainder is subtracted to make the division exact.
    """
    dividend = _to_column(numerator).cast(TOTAL_TYPE)
    divisor = _to_column(denominator).cast(TOTAL_TYPE)
    adjusted_dividend = F.abs(dividend) * (200 * factor) + divisor
    magnitude = (adjusted_dividend - adjusted_dividend % (divisor * 2)) / (
        divisor * 200
    )
    return F.when(
        divisor > 0, magnitude.cast(data_type) * F.signum(dividend).cast("tinyint")
    ).cast(data_type)


def ratio_sql(numerator: str, denominator: str, factor: int = 1) -> str:
    """Build the SQL equivalent of ``ratio`` for two integer expressions, for use in a view."""
    hundredths = f"(abs({numerator}) * {200 * factor} + {denominator}) div nullif(2 * {denominator}, 0)"
    return f"CAST({hundredths} * tinyint(sign({numerator})) * 0.01 AS {RATE_TYPE})"


def percentage(
    part: Column | str, total: Column | str, data_type: str = RATE_TYPE
) -> Column:
    """Return ``100 * part / total`` to two decimal places, or null unless ``total`` is positive."""
    return ratio(part, total, 100, data_type)


def money_or_zero(amount: Column | str) -> Column:
    """Cast a monetary total to its reporting type, replacing null with 0.00."""
    return F.coalesce(_to_column(amount).cast(TOTAL_TYPE), F.lit(0).cast(TOTAL_TYPE))


def money_sum(amount: Column | str) -> Column:
    """Sum a monetary column, returning 0.00 if there are no non-null values."""
    return money_or_zero(F.sum(amount))


def count_sum(count: Column | str) -> Column:
    """Sum a count column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(count), F.lit(0))


def truncated_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, truncating toward zero: -50 divided by 24 is -2."""
    return F.call_function("div", _to_column(value).cast("bigint"), F.lit(divisor))


def floor_to_multiple(value: Column | str, step: int) -> Column:
    """Round an integer ``value`` down to the nearest multiple of ``step``."""
    bigint_value = _to_column(value).cast("bigint")
    return bigint_value - F.pmod(bigint_value, F.lit(step))


@dataclass(frozen=True)
class Bands:
    """Labelled buckets defined by ascending ``edges``. Each edge is the inclusive lower bound of the next bucket."""

    edges: tuple[int, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if (
            not self.edges
            or len(self.labels) != len(self.edges) + 1
            or list(self.edges) != sorted(set(self.edges))
        ):
            raise ValueError("Bands need ascending edges and one label more than edges")

    def label(self, value: Column | str) -> Column:
        """Return the label of the bucket containing ``value``, or null if ``value`` is null."""
        value = _to_column(value)
        label = F.when(value >= self.edges[-1], self.labels[-1])
        for edge, name in zip(self.edges, self.labels):
            label = label.when(value < edge, name)
        return label

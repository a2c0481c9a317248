"""Date and time components of an offset measured in elapsed hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydock.functions.numbers import truncated_div

HOURS_PER_DAY = 24


def day_number(hours: str) -> Column:
    """Return whole days elapsed, zero-based and truncated toward zero: 50 gives 2, and -50 gives -2."""
    return truncated_div(hours, HOURS_PER_DAY).cast("int")


def hour_of_day(hours: str) -> Column:
    """Return the remainder in hours after ``day_number``, with the sign of ``hours``."""
    return (F.col(hours) % HOURS_PER_DAY).cast("int")


def as_interval(hours: str) -> Column:
    """Convert hours to an interval that can be added to a date or timestamp."""
    return F.make_dt_interval(hours=hours)

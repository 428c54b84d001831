"""Calendar arithmetic on dates, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(day: Column | str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(day, "week")


def months_apart(start: Column | str, end: Column | str) -> Column:
    """Count month boundaries from ``start`` to ``end``, e.g. 31 January to 1 February is 1."""
    return F.months_between(month_start(end), month_start(start)).cast("int")


def is_active_on(start: Column, end: Column, day: Column) -> Column:
    """Return whether ``day`` is in the interval ``[start, end)``. A null end means open-ended."""
    return (start <= day) & (end.isNull() | (end > day))

"""Aggregation and clamping helpers with null handling suited to reporting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38, 10)"


def total(column: str) -> Column:
    """Sum the non-null values of a column, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_money(column: str) -> Column:
    """Sum like ``total``, using exact decimal arithmetic so ties do not depend on row order."""
    return F.coalesce(F.sum(F.col(column).cast(MONEY_TYPE)).cast("double"), F.lit(0.0))


def count_where(condition: Column, weight_column: str) -> Column:
    """Count the rows matching a condition, weighted by ``weight_column``."""
    return F.coalesce(F.sum(F.when(condition, F.col(weight_column))), F.lit(0))


def has_multiple_values(column: str) -> Column:
    """Return whether a group has at least two distinct values.

    Checking the variance is unreliable, as floating-point error can make it nonzero for a constant.
    """
    return F.min(column) < F.max(column)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)

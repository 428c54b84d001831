"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one buffer that cannot spill.
This module counts values first and uses cumulative counts to find the sorted positions that
each value occupies. A quantile is then a plain sum over one or two of those rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywright.operators.reshape import aggregate, to_long
from tallywright.operators.windows import Windowed

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


@dataclass(frozen=True)
class Distribution:
    """A frequency table with one row per group and distinct ``value``.

    ``occurrences`` is the value's count, ``through`` the inclusive cumulative count, and
    ``value_count`` the group's total count. Rows with a null value or key are excluded.
    """

    values: Windowed

    @classmethod
    def of(cls, df: DataFrame, column: str, by: Sequence[str]) -> Distribution:
        """Build the distribution of a column for each group."""
        non_null_df = df.withColumn("value", F.col(column).cast("double")).dropna(
            subset=[*by, "value"]
        )
        counts_df = aggregate(non_null_df, [*by, "value"], occurrences=F.count("*"))
        values = (
            Windowed.over(counts_df, by)
            .with_running_totals(["value"], through=F.col("occurrences"))
            .with_group_values(value_count=F.max("through"))
        )
        return cls(values)

    @classmethod
    def of_each(
        cls, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> Distribution:
        """Build the distributions of several columns, adding ``variable`` as a grouping key."""
        return cls.of(to_long(df, columns, keep=by), "value", ["variable", *by])

    def annotate(self, **aggregates: Column) -> Distribution:
        """Add group-level aggregates to each row for use in later aggregations."""
        return Distribution(self.values.with_group_values(**aggregates))

    def summarize(self, **measures: Column) -> DataFrame:
        """Aggregate to one row per group."""
        return aggregate(self.values.frame, self.values.by, **measures)


def quantile(p: float, lowest: str = "value_count") -> Column:
    """Return a ``Distribution`` aggregate for the value at zero-based position ``p * (n - 1)``.

    ``lowest`` names the column that holds ``n``. If ``n`` is less than the group's size, the
    quantile is computed over only the ``n`` smallest values.
    """
    position = f"({float(p)!r}D * ({lowest} - 1))"
    distance = (
        f"greatest(through - occurrences - {position}, {position} - (through - 1), 0)"
    )
    return F.expr(f"sum(CASE WHEN {distance} < 1 THEN value * (1 - {distance}) END)")


def quartiles() -> dict[str, Column]:
    """Return the ``q1``, ``median`` and ``q3`` aggregates for a ``Distribution``."""
    return {name: quantile(p) for name, p in QUARTILES.items()}


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Collect each column's quantiles to the driver. They are ``None`` if it has no values."""
    summary_df = Distribution.of_each(df, columns).summarize(
        quantiles=F.array(*map(quantile, probabilities))
    )
    quantiles_by_column = dict(summary_df.collect())
    return {
        name: quantiles_by_column.get(name, [None] * len(probabilities))
        for name in columns
    }


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the median of each column, or ``None`` if it has no non-null values."""
    return {
        name: values[0] for name, values in column_quantiles(df, columns, [0.5]).items()
    }


def group_medians(
    df: DataFrame, column: str, by: Sequence[str], output_col: str
) -> DataFrame:
    """Return the median as ``output_col`` for each group that has non-null values."""
    return Distribution.of(df, column, by).summarize(**{output_col: quantile(0.5)})

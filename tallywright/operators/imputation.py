"""Imputation of missing numeric values. All-null columns and groups stay null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywright.operators.joins import Lookup
from tallywright.operators.quantiles import column_medians, group_medians


def fill_nulls(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Fill nulls with a value per column. Columns become doubles to avoid truncating the value."""
    return df.withColumns(
        {
            name: F.coalesce(name, F.lit(value).cast("double"))
            for name, value in values.items()
        }
    )


def fill_with_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in each column with its exact median."""
    return fill_nulls(df, column_medians(df, columns))


def fill_with_group_median(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Fill nulls in a column with the exact group median. Rows with a null key are unchanged."""
    medians = Lookup(group_medians(df, column, by, "_median"), by)
    return (
        medians.attach_to(df)
        .withColumn(column, F.coalesce(column, "_median"))
        .drop("_median")
    )

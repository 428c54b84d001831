"""Helpers to aggregate, pivot, unpivot and union DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate(
    df: DataFrame, by: Sequence[Column | str], /, **measures: Column
) -> DataFrame:
    """Group and aggregate, aliasing each measure by its keyword. An empty ``by`` gives one row."""
    return df.groupBy(*by).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )


def to_long(
    df: DataFrame,
    variables: Sequence[str],
    keep: Sequence[str] = (),
    value_type: str = "double",
) -> DataFrame:
    """Unpivot ``variables`` into ``variable`` and ``value``, retaining the ``keep`` columns.

    This allows any number of variables to be processed with one scan and one shuffle.
    """
    stack_args = ", ".join(
        f"'{name}', CAST(`{name}` AS {value_type})" for name in variables
    )
    return df.select(
        *keep, F.expr(f"stack({len(variables)}, {stack_args}) AS (variable, value)")
    )


def to_wide(
    df: DataFrame, key: str, position_col: str, value_col: str, names: Sequence[str]
) -> DataFrame:
    """Pivot to one row per key. Column ``names[i]`` holds the value at position ``i``, or null."""
    wide_df = (
        df.groupBy(key)
        .pivot(position_col, list(range(len(names))))
        .agg(F.max(value_col))
    )
    return wide_df.toDF(key, *names)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, adding a leading column that identifies the source."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def merge_single_row_frames(*dfs: DataFrame) -> DataFrame:
    """Merge DataFrames with disjoint columns and at most one row each into exactly one row."""
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return aggregate(union_df, [], **{name: F.max(name) for name in union_df.columns})

"""Exact distinct counts for skewed tables with many small groups and a few large ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywright.operators.joins import has_hot_key
from tallywright.operators.reshape import aggregate

_IS_FIRST = "_is_first"


def aggregate_with_distinct_count(
    df: DataFrame, by: Sequence[str], column: str, alias: str, /, **measures: Column
) -> DataFrame:
    """Run ``aggregate``, adding the count of distinct non-null values in ``column`` as ``alias``.

    ``count_distinct`` shuffles by group and value, and then again by group. Only hot keys need
    that to avoid skew. Other groups are shuffled once and counted in sorted order, which uses less
    memory than hashing their values. ``df`` is scanned three times, so it should be materialized.
    """
    is_hot = has_hot_key(df, by)
    hot_groups = aggregate(
        df.where(is_hot), by, **{alias: F.count_distinct(column)}, **measures
    )

    previous = F.lag(column).over(Window.partitionBy(*by).orderBy(column))
    is_first = F.isnotnull(column) & ~F.equal_null(column, previous)
    flagged = df.where(~is_hot).withColumn(_IS_FIRST, is_first)
    return aggregate(flagged, by, **{alias: F.count_if(_IS_FIRST)}, **measures).union(
        hot_groups
    )

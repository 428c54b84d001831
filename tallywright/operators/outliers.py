"""Outlier fences from the interquartile range (IQR)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywright.functions.numbers import count_where
from tallywright.operators.joins import Lookup
from tallywright.operators.quantiles import QUARTILES, Distribution, quantile
from tallywright.operators.reshape import aggregate

WHISKER_IQRS = 1.5
SKETCH_ACCURACY = 10_000

# Round whisker fences so that floating-point error cannot flag a boundary value as an outlier.
_FENCE_DECIMALS = 6


def upper_fences(
    df: DataFrame, column: str, by: Sequence[str], iqrs: float
) -> DataFrame:
    """Compute each group's ``upper_fence`` (Q3 + ``iqrs`` * IQR) and ``inlier_median`` up to it."""
    fence = _fence("q3", iqrs)
    return (
        Distribution.of(df, column, by)
        .annotate(q1=quantile(0.25), q3=quantile(0.75))
        .annotate(inliers=F.max(F.when(F.col("value") <= fence, F.col("through"))))
        .summarize(
            upper_fence=F.max(fence), inlier_median=quantile(0.5, lowest="inliers")
        )
    )


def estimated_upper_fences(
    df: DataFrame, column: str, by: Sequence[str], iqrs: float
) -> DataFrame:
    """Compute ``value_count``, approximate quartiles, ``upper_fence`` and ``outliers`` per group.

    The input is read twice and only sketches and counts are shuffled. The quartiles have a
    relative rank error of at most ``1 / SKETCH_ACCURACY``, and both counts are exact.
    """
    non_null_df = df.select(*by, column).dropna()
    approx_quartiles = F.percentile_approx(
        column, list(QUARTILES.values()), SKETCH_ACCURACY
    )
    fences_df = aggregate(
        non_null_df,
        by,
        **{name: approx_quartiles[index] for index, name in enumerate(QUARTILES)},
    ).withColumn("upper_fence", _fence("q3", iqrs))
    return aggregate(
        Lookup(fences_df, by).attach_to(non_null_df),
        by,
        value_count=F.count("*"),
        **{name: F.max(name) for name in (*QUARTILES, "upper_fence")},
        outliers=F.count_if(F.col(column) > F.col("upper_fence")),
    )


def box_summary(
    df: DataFrame, variables: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute box plot statistics per variable and group: quartiles, whiskers and outlier count.

    A whisker extends from its quartile to the furthest value within 1.5 IQR of the box.
    """
    is_inlier = F.col("value").between(
        F.round(_fence("q1", -WHISKER_IQRS), _FENCE_DECIMALS),
        F.round(_fence("q3", WHISKER_IQRS), _FENCE_DECIMALS),
    )
    inlier_value = F.when(is_inlier, F.col("value"))
    return (
        Distribution.of_each(df, variables, by)
        .annotate(q1=quantile(0.25), q3=quantile(0.75))
        .summarize(
            value_count=F.max("value_count"),
            q1=F.max("q1"),
            median=quantile(0.5),
            q3=F.max("q3"),
            whisker_low=F.min(F.least(inlier_value, "q1")),
            whisker_high=F.max(F.greatest(inlier_value, "q3")),
            outliers=count_where(~is_inlier, "occurrences"),
        )
    )


def _fence(quartile: str, iqrs: float) -> Column:
    return F.col(quartile) + iqrs * (F.col("q3") - F.col("q1"))

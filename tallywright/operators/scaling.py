"""Standardization and min-max scaling of numeric columns."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywright.operators.reshape import aggregate


@dataclass(frozen=True, eq=False)
class Moments:
    """Summary statistics used for standardization. Each array has one entry per column."""

    counts: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    minima: np.ndarray
    maxima: np.ndarray

    @classmethod
    def of(cls, columns: np.ndarray) -> Moments:
        """Compute the moments of in-memory columns, treating NaN as missing."""
        masked = np.ma.masked_invalid(columns)
        return cls(
            masked.count(axis=1),
            masked.mean(axis=1).filled(0),
            masked.var(axis=1).filled(0),
            masked.min(axis=1).filled(np.inf),
            masked.max(axis=1).filled(-np.inf),
        )

    @property
    def deviations(self) -> np.ndarray:
        """Population standard deviations, exactly 0 for a column that is constant or all null."""
        return np.where(self.minima < self.maxima, np.sqrt(self.variances), 0.0)

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two groups of rows."""
        counts = self.counts + other.counts
        weight = other.counts / np.maximum(counts, 1)
        mean_delta = other.means - self.means
        within_variance = (1 - weight) * self.variances + weight * other.variances
        return Moments(
            counts,
            self.means + weight * mean_delta,
            within_variance + weight * (1 - weight) * mean_delta**2,
            np.minimum(self.minima, other.minima),
            np.maximum(self.maxima, other.maxima),
        )


def collect_moments_by_group(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> dict[Hashable, Moments]:
    """Collect each group's moments to the driver. The caller must ensure there are few groups."""
    stats_sql = ", ".join(
        f"array(count({x}), zeroifnull(avg({x})), zeroifnull(var_pop({x})), "
        f"coalesce(min({x}), double('inf')), coalesce(max({x}), double('-inf')))"
        for x in (f"double(`{name}`)" for name in columns)
    )
    stats_rows = aggregate(
        df, [group_col], figures=F.expr(f"array({stats_sql})")
    ).collect()
    return {key: Moments(*np.array(column_stats).T) for key, column_stats in stats_rows}


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace columns with their z-scores. A column that is constant or all null becomes 0."""
    z_scores = dict.fromkeys(columns, F.lit(0.0))
    for moments in collect_moments_by_group(
        df.withColumn("_all", F.lit(0)), "_all", columns
    ).values():
        for name, mean, stddev in zip(columns, moments.means, moments.deviations):
            if stddev:
                z_scores[name] = (F.col(name) - float(mean)) / float(stddev)
    return df.withColumns(z_scores)


def min_max_scale(
    df: DataFrame, input_col: str, output_col: str, low: float = 0, high: float = 1
) -> DataFrame:
    """Add a column scaled linearly to [``low``, ``high``], or null if the input is constant."""
    min_value, span = df.agg(
        F.min(input_col), F.max(input_col) - F.min(input_col)
    ).first()
    normalized = (
        (F.col(input_col) - min_value) / span if span else F.lit(None).cast("double")
    )
    return df.withColumn(output_col, low + (high - low) * normalized)

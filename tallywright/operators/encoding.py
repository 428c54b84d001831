"""Feature encodings that are robust to outliers and high cardinality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywright.functions.labels import map_values
from tallywright.operators.joins import Lookup
from tallywright.operators.quantiles import Distribution
from tallywright.operators.reshape import aggregate


def percentile_rank_lookup(df: DataFrame, column: str, output_col: str) -> Lookup:
    """Map each value of a ``double`` column to the fraction of rows below it. Ties count half."""
    distribution_df = Distribution.of(df, column, []).values.frame
    rank_expr = f"(through - occurrences / 2) / value_count AS {output_col}"
    return Lookup(distribution_df.selectExpr(f"value AS {column}", rank_expr), [column])


class CrossFittedRates:
    """Cross-fitted target encoding of a 0/1 ``label`` for models that each hold out one ``fold``.

    A row's rate excludes both the model's held-out fold and the row's own fold. This prevents
    target leakage from the held-out labels and from the row's own label.
    """

    def __init__(self, df: DataFrame, folds: int):
        self._df = df
        self._folds = range(folds)
        counts_by_fold = {
            fold: counts for fold, *counts in self._counts_by("fold").collect()
        }
        self._counts = {fold: counts_by_fold.get(fold, (0, 0)) for fold in self._folds}

    def overall(self, held_out: int) -> Column:
        """Return the smoothed positive rate, excluding the held-out fold and the row's own fold."""

        def smoothed_rate(row_fold: int) -> float:
            counts = [
                self._counts[fold]
                for fold in self._folds
                if fold not in (held_out, row_fold)
            ]
            row_count, positives = map(sum, zip((0, 0), *counts))
            return (positives + 0.5) / (row_count + 1)

        return map_values(
            "fold", {row_fold: smoothed_rate(row_fold) for row_fold in self._folds}
        )

    def effects(self, key: str, prior_weight: float) -> Lookup:
        """Build a lookup of each non-null key's log-odds offset from the overall rate.

        Column ``KEY_N`` holds the offset with fold N held out. Every key gets its own effect,
        shrunk towards 0 by ``prior_weight`` pseudo-observations at the overall rate.
        """
        counts_df = self._counts_by(key, "fold")

        def compute_effect(held_out: int) -> Column:
            row_count, positives = (
                F.sum(count).over(Window.partitionBy(key)) - count
                for count in (
                    F.expr(f"IF(fold = {held_out}, 0, {c})") for c in ("n", "positives")
                )
            )
            prior_rate = self.overall(held_out)
            smoothed_rate = (positives + prior_weight * prior_rate) / (
                row_count + prior_weight
            )
            return log_odds(smoothed_rate) - log_odds(prior_rate)

        effects = [
            compute_effect(held_out).alias(f"{key}_{held_out}")
            for held_out in self._folds
        ]
        return Lookup(counts_df.select(key, "fold", *effects), [key, "fold"])

    def _counts_by(self, *keys: str) -> DataFrame:
        return aggregate(self._df, keys, n=F.count("*"), positives=F.sum("label"))


def log_odds(rate: Column) -> Column:
    """Convert a probability to log-odds."""
    return F.log(rate / (1 - rate))

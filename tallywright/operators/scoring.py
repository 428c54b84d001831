"""Quantile binning and rule-based scoring."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywright.functions.labels import flag
from tallywright.operators.windows import with_rank
from tallywright.sources.checkpoints import materialize

# Maximum rank error of an approximate cut point, as a fraction of the row count.
QUANTILE_ERROR = 0.004


def count_cut_points_below(
    value: Column, cut_points: Sequence[Column | float | None]
) -> Column:
    """Count the cut points strictly below ``value``, so that ties get the same score."""
    return sum((flag(value > cut_point) for cut_point in cut_points), F.lit(0))


def rank_bin(rank: Column, row_count: Column, num_bins: int) -> Column:
    """Return the 1-based quantile bin of a unique rank between 1 and ``row_count``.

    This differs from ``ntile``, which assigns remainder rows to the first bins: here, six ranks
    in four bins map to 1, 1, 2, 3, 4, 4.
    """
    bin_number = F.ceil(num_bins * (rank - 1) / F.greatest(row_count - 1, F.lit(1)))
    return F.greatest(bin_number, F.lit(1)).cast("int")


def approx_cut_points(
    df: DataFrame,
    order_by: Sequence[str],
    probabilities: Sequence[float],
    row_count: int,
) -> list[Column]:
    """Return approximate quantiles of a unique composite sort key, as structs.

    Spark's quantile sketches only support numeric values. Instead, each partition is sorted and
    sampled at a fixed interval derived from ``row_count``, and only the sample is shuffled and
    ranked. The error in each rank, and in the total count, is under one interval per partition.
    """
    interval = max(
        int(QUANTILE_ERROR / 2 * row_count / max(df.rdd.getNumPartitions(), 1)), 1
    )
    sorted_df = df.select(*order_by).sortWithinPartitions(*order_by)
    indexed_df = sorted_df.withColumn("_position", F.monotonically_increasing_id())
    sample_df = materialize(
        indexed_df.where(F.col("_position") % interval == 0).select(*order_by)
    )
    sample_size = sample_df.count()
    ranks = (
        [int(p * (sample_size - 1)) + 1 for p in probabilities] if sample_size else []
    )
    quantiles_df = with_rank(sample_df, "_position", order_by).where(
        F.col("_position").isin(ranks)
    )
    rows_by_rank = {row["_position"]: row for row in quantiles_df.collect()}
    return [
        F.struct(*[F.lit(rows_by_rank[rank][c]).alias(c) for c in order_by])
        for rank in ranks
    ]


def scorecard(rules: Sequence[tuple[Column, float]], base_score: float = 0.0) -> Column:
    """Return the base score plus the points of every matching rule. Null conditions add nothing.

    Points are summed as decimals, so different rules with the same total give the same score.
    """
    scores = [
        F.when(rule, Decimal(str(points))).otherwise(Decimal(0))
        for rule, points in rules
    ]
    return sum(scores, F.lit(Decimal(str(base_score)))).cast("double")

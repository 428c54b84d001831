"""Distributed exact bootstrap of the mean.

Each group's distinct values are hash-partitioned into blocks of bounded size. The draws of each
resample are first allocated across the blocks, and each block then samples from its own values.
This is equivalent to drawing ``n`` values with replacement from the whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tallywright.operators.reshape import aggregate
from tallywright.operators.windows import Windowed

VALUES_PER_BLOCK = 1000
# Sampling one value's multinomial count costs about as much as sampling this many individual rows.
REPEATS_WORTH_COUNTING = 10


def resampled_means(
    value_counts: DataFrame, by: Sequence[str], resamples: int, seed: int
) -> DataFrame:
    """Return the ``mean`` of each group for each numbered ``resample``.

    The input has one row per group and distinct ``value``, with its ``occurrences``. Sampling
    depends only on those rows and the seed, so it is deterministic across reruns and task retries.
    """
    spark = value_counts.sparkSession
    block_values = (
        Windowed.over(value_counts, by)
        .with_group_values(distinct_values=F.count("*"))
        .frame.selectExpr(
            *value_counts.columns,
            f"pmod(xxhash64(value), ceil(distinct_values / {VALUES_PER_BLOCK})) AS block",
        )
    )
    block_stats = (
        Windowed.over(
            aggregate(block_values, [*by, "block"], block_rows=F.sum("occurrences")), by
        )
        .with_running_totals(["block"], block_end=F.col("block_rows"))
        .with_group_values(group_rows=F.sum("block_rows"))
        .frame.withColumn(
            "group_seed", F.shiftrightunsigned(F.xxhash64(F.lit(seed), *by), 1)
        )
    )
    schema = StructType(
        [
            *(value_counts.schema[name] for name in by),
            StructField("resample", IntegerType()),
            StructField("part_of_mean", DoubleType()),
        ]
    )
    # The input is small but compute-heavy, so adaptive execution must not coalesce the partitions.
    num_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), max(block_stats.count(), 1)
    )
    partial_means = (
        block_values.join(block_stats, [*by, "block"])
        .repartition(num_partitions, "block", *by)
        .groupBy("block", *by)
        .applyInPandas(_make_block_resampler(list(by), resamples), schema)
    )
    # Sum as decimals so that the result is identical regardless of block order.
    mean = F.sum(F.col("part_of_mean").cast("decimal(38, 18)")).cast("double")
    return aggregate(partial_means, [*by, "resample"], mean=mean)


def _make_block_resampler(
    by: list[str], resamples: int
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the task function. It is self-contained, so executors need not import this package."""

    def count_draws_before(position, group_rows, group_seed):
        """Count the draws in each resample that fall in the group's first ``position`` rows.

        The row range is bisected repeatedly, with a binomial split of the draws at each step. Each
        split is seeded by its range, so all blocks compute the same splits without coordination.
        """
        preceding = np.zeros(resamples, np.int64)
        in_range = np.full(resamples, group_rows)
        low, high = 0, group_rows
        while low < position < high:
            middle = (low + high) // 2
            rng = np.random.default_rng([group_seed, 0, low, high])
            left = rng.binomial(in_range, (middle - low) / (high - low))
            if position < middle:
                in_range, high = left, middle
            else:
                preceding = preceding + left
                in_range = in_range - left
                low = middle
        return preceding + in_range if position == high else preceding

    def sum_draws(values, occurrences, draw_counts, rng):
        """Sum each resample's draws, using multinomial or row sampling, whichever is cheaper."""
        if occurrences.mean() > REPEATS_WORTH_COUNTING:
            return (
                rng.multinomial(draw_counts, occurrences / occurrences.sum()) * values
            ).sum(axis=1)
        rows = np.repeat(values, occurrences)
        return np.array(
            [rows[rng.integers(len(rows), size=count)].sum() for count in draw_counts]
        )

    def resample_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("value")
        size, end, group_rows, group_seed = (
            int(block[name].iloc[0])
            for name in ("block_rows", "block_end", "group_rows", "group_seed")
        )
        draw_counts = count_draws_before(
            end, group_rows, group_seed
        ) - count_draws_before(end - size, group_rows, group_seed)
        rng = np.random.default_rng([group_seed, 1, end])
        values = block["value"].to_numpy()
        occurrences = block["occurrences"].to_numpy()
        totals = sum_draws(values, occurrences, draw_counts, rng)
        return pd.DataFrame(
            {
                **{name: block[name].iloc[0] for name in by},
                "resample": np.arange(resamples, dtype=np.int32),
                "part_of_mean": totals / group_rows,
            }
        )

    return resample_block

"""Ranks, running totals and group aggregates that distribute large groups across tasks.

A native Spark window sorts each window partition in a single task. These functions instead
range-partition the rows by the sort key, compute results within each partition, and offset them
by the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallywright.operators.joins import Lookup
from tallywright.operators.reshape import aggregate
from tallywright.sources.checkpoints import materialize, materialize_and_sum
from tallywright.sources.local import create_local_dataframe

MAX_WINDOW_ROWS_CONF_KEY = "spark.tallywright.maxWindowRows"
DEFAULT_MAX_WINDOW_ROWS = 100_000

_RANGE = "_range"
_IS_EXTRA = "_is_extra"

Order = Sequence[Column | str]


def with_running_totals(
    df: DataFrame, by: Sequence[str], order_by: Order, **measures: Column
) -> DataFrame:
    """Add the running sum of each measure within the ``by`` groups, which can be of any size.

    ``order_by`` must be unique within a group.
    """
    # Range boundaries are sampled, so materialize to keep them stable across both reads.
    partitioned_df = materialize(
        df.withColumns(measures)
        .repartitionByRange(*by, *order_by)
        .withColumn(_RANGE, F.spark_partition_id())
    )
    # Each partition starts with an offset row per group: the total of the preceding partitions.
    preceding = (
        Window.partitionBy(*by)
        .orderBy(_RANGE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = aggregate(
        partitioned_df,
        [*by, _RANGE],
        **{name: F.sum(F.sum(name)).over(preceding) for name in measures},
    ).withColumn(_IS_EXTRA, F.lit(True))
    cumulative_window = running_window(
        [*by, _RANGE], [F.asc_nulls_last(_IS_EXTRA), *order_by]
    )
    return (
        partitioned_df.unionByName(offsets_df, allowMissingColumns=True)
        # Hash partitioning on the range ID would give some tasks several ranges and others none.
        .repartitionById(max(partitioned_df.rdd.getNumPartitions(), 1), _RANGE)
        .withColumns({name: F.sum(name).over(cumulative_window) for name in measures})
        .where(F.isnull(_IS_EXTRA))
        .drop(_RANGE, _IS_EXTRA)
    )


def with_rank(df: DataFrame, output_col: str, order_by: Order) -> DataFrame:
    """Add a global 1-based row number using a single shuffle. ``order_by`` must be unique."""
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _RANGE: F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    # IDs are consecutive within a partition, so one offset per partition converts them to ranks.
    stats = sorted(
        partitioned_df.groupBy(_RANGE).agg(F.count("*"), F.max(output_col)).collect()
    )
    max_ranks = accumulate(row_count for _, row_count, _ in stats)
    offsets = [
        (range_id, rank - max_id)
        for (range_id, _, max_id), rank in zip(stats, max_ranks)
    ]
    offsets_df = create_local_dataframe(
        df.sparkSession, offsets, f"{_RANGE} int, _shift bigint"
    )
    rank = (F.col(output_col) + F.col("_shift")).alias(output_col)
    return partitioned_df.join(F.broadcast(offsets_df), _RANGE).select(
        *df.columns, rank
    )


def running_window(by: Sequence[str], order_by: Order) -> WindowSpec:
    """Return a native cumulative window, for groups that are known to be small."""
    window = Window.partitionBy(*by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class Windowed:
    """Window calculations on an aggregated DataFrame, per group or globally if there are no keys.

    The DataFrame is materialized once and its group sizes are checked. Native windows are used if
    no group exceeds ``spark.tallywright.maxWindowRows`` rows, and their distributed equivalents
    otherwise. Group keys must not be null.
    """

    frame: DataFrame
    by: tuple[str, ...]
    groups_are_small: bool

    @classmethod
    def over(cls, df: DataFrame, by: Sequence[str] = ()) -> Windowed:
        """Materialize the DataFrame and choose a window strategy based on its largest group."""
        limit = df.sparkSession.conf.get(
            MAX_WINDOW_ROWS_CONF_KEY, str(DEFAULT_MAX_WINDOW_ROWS)
        )
        materialized_df, max_group_size = materialize_and_sum(df, F.lit(1))
        if by and max_group_size > int(limit):
            group_sizes_df = aggregate(materialized_df, by, rows=F.count("*"))
            max_group_size = group_sizes_df.selectExpr("zeroifnull(max(rows))").first()[
                0
            ]
        return cls(materialized_df, tuple(by), max_group_size <= int(limit))

    def with_group_values(self, *subgroup_keys: str, **aggregates: Column) -> Windowed:
        """Add group aggregates to each row, optionally also grouping by ``subgroup_keys``."""
        keys = [*self.by, *subgroup_keys]
        if self.groups_are_small:
            window = Window.partitionBy(*keys)
            return self._adding(
                {name: expr.over(window) for name, expr in aggregates.items()}
            )
        aggregated_df = aggregate(self.frame, keys, **aggregates)
        if not keys:
            global_df = materialize(aggregated_df)
            return self._adding(
                {name: global_df.select(name).scalar() for name in aggregates}
            )
        lookup = Lookup(aggregated_df, keys)
        joined_df = lookup.attach_to(self.frame)
        # Later steps read the result several times, so materialize it if the join needs a shuffle.
        return replace(
            self, frame=joined_df if lookup.fits_broadcast else materialize(joined_df)
        )

    def with_running_totals(self, order_by: Order, **measures: Column) -> Windowed:
        """Add the running sum of each measure. ``order_by`` must be unique within a group."""
        if self.groups_are_small:
            window = running_window(self.by, order_by)
            sums = {
                name: F.sum(measure).over(window) for name, measure in measures.items()
            }
            return self._adding(sums)
        totals_df = with_running_totals(self.frame, self.by, order_by, **measures)
        return replace(self, frame=materialize(totals_df))

    def with_rank(self, output_col: str, order_by: Order) -> Windowed:
        """Add a 1-based ``int`` row number within each group. ``order_by`` must be unique."""
        ranked = self.with_running_totals(order_by, **{output_col: F.lit(1)})
        return ranked._adding({output_col: F.col(output_col).cast("int")})

    def _adding(self, columns: dict[str, Column]) -> Windowed:
        return replace(self, frame=self.frame.withColumns(columns))

"""Fill calendar gaps and split DataFrames by time range."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywright.sources.checkpoints import materialize


def fill_calendar(
    totals: DataFrame,
    period_column: str,
    unit: Literal["day", "month"],
    by: Sequence[str] = (),
    through: date | None = None,
) -> DataFrame:
    """Return one row per group and period, filling missing totals with 0.

    All groups span from the earliest period of any group to the latest, or to ``through``. Months
    are represented by their first day. A window over the result holds one row per period, so its
    size is bounded by the date range rather than the data volume.
    """
    totals = materialize(totals)
    start, max_period = totals.agg(F.min(period_column), F.max(period_column)).first()
    end = through or max_period
    if start is None or start > end:
        return totals.limit(0)
    periods = F.explode(
        F.sequence(F.lit(start), F.lit(end), F.expr(f"INTERVAL 1 {unit}"))
    )
    date_spine = totals.groupBy(*by).count().select(*by, periods.alias(period_column))
    return date_spine.join(totals, [*by, period_column], "left").fillna(0)


def split_by_time(df: DataFrame, column: str, num_splits: int) -> list[DataFrame]:
    """Split rows into equal intervals of a non-null date or timestamp column, oldest first."""
    epoch_seconds = F.unix_seconds(F.col(column).cast("timestamp"))
    min_seconds, max_seconds = df.agg(
        F.min(epoch_seconds), F.max(epoch_seconds)
    ).first()
    if min_seconds is None:
        return []
    interval = (max_seconds - min_seconds) // num_splits + 1
    starts = range(min_seconds, max_seconds + 1, interval)
    return [
        df.where(epoch_seconds.between(start, start + interval - 1)) for start in starts
    ]

"""Nearest-value join that avoids generating all candidate pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywright.operators.joins import Lookup
from tallywright.operators.reshape import aggregate
from tallywright.operators.windows import Windowed


def nearest_join(
    df: DataFrame, candidates_df: DataFrame, by: Sequence[str], on: str
) -> DataFrame:
    """Add ``nearest``: the candidate with matching ``by`` and the closest ``on``, or null if none.

    ``nearest`` is a struct of the candidate's other columns, which also break ties, and its ``on``.
    Nulls never match. The distinct values of both sides are sorted together, so a running count
    identifies the preceding and following candidate for each value. ``df`` is read twice.
    """
    keys = [*by, on]
    payload_cols = [name for name in candidates_df.columns if name not in keys]
    packed_df = candidates_df.select(
        *keys, F.struct(*payload_cols, on).alias("nearest")
    )
    union_df = packed_df.unionByName(df.select(keys), allowMissingColumns=True)
    ranked_df = (
        Windowed.over(
            aggregate(union_df.dropna(subset=keys), keys, nearest=F.min("nearest")), by
        )
        .with_running_totals([on], _place=F.isnotnull("nearest").cast("int"))
        .frame
    )
    rank_lookup = Lookup(
        ranked_df.where("nearest IS NOT NULL").drop(on), [*by, "_place"]
    )
    adjacent_df = ranked_df.selectExpr(
        *keys, "explode(array(_place, _place + 1)) AS _place"
    )
    closest = F.min(F.struct(F.abs(F.col(on) - F.col("nearest")[on]), "nearest"))[
        "nearest"
    ]
    matches_df = aggregate(
        rank_lookup.attach_to(adjacent_df, "inner"), keys, nearest=closest
    )
    return Lookup(matches_df, keys).attach_to(df)

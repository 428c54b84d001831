"""Helpers for grouped operations on skewed data, where one group may dominate the table."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywright.operators.reshape import aggregate

# 8 MB of ids. Larger id sets use a shuffle join.
MAX_BROADCAST_IDS = 1_000_000

# Column holding a 64-bit mask of the salts present in each group.
SALTS = "_salts"
_SALT = "_salt"
_SALT_COUNT = 64


class SaltedGroups:
    """Joins group aggregates back to their rows, using salting to avoid skewed tasks.

    Rows are hashed across 64 salts. Group aggregates are combined map-side and then replicated
    only for the salts present in the group, so small groups cost no more than in a plain join.
    Adaptive query execution (AQE) splits a salt further if it is still too large.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str]):
        self._keys = list(keys)
        self._rows = rows.withColumn(
            _SALT, F.pmod(F.hash(*spread_by), F.lit(_SALT_COUNT))
        )

    def agg(self, *extra_keys: str, **figures: Column) -> DataFrame:
        """Aggregate by the group keys and any ``extra_keys``, adding the ``SALTS`` bitmask."""
        salt_mask = F.expr(f"bit_or(shiftleft(1L, {_SALT}))")
        return aggregate(
            self._rows, [*self._keys, *extra_keys], **figures, **{SALTS: salt_mask}
        )

    def attach(self, groups: DataFrame) -> DataFrame:
        """Inner join the rows to a DataFrame derived from ``agg``, dropping unmatched rows."""
        present_salts = F.expr(
            f"""IF(bit_count({SALTS}) = 1 AND {SALTS} > 0, array(bit_count({SALTS} - 1)),
            filter(sequence(0, {_SALT_COUNT - 1}), salt -> getbit({SALTS}, salt) = 1))"""
        )
        replicated = groups.withColumn(_SALT, F.explode(present_salts)).drop(SALTS)
        return self._rows.join(replicated, [*self._keys, _SALT]).drop(_SALT)


def filter_by_ids(
    df: DataFrame, column: str, ids: DataFrame, how: str = "semi"
) -> DataFrame:
    """Filter rows with a ``semi`` or ``anti`` join to a materialized single-column DataFrame."""
    hinted_ids = (
        F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids.hint("merge")
    )
    return df.join(hinted_ids, df[column] == hinted_ids[0], how)


def without_tiny_tasks(df: DataFrame, needed: int) -> DataFrame:
    """Coalesce to ``needed`` partitions or one per core, whichever is larger.

    The session's shuffle partition count is tuned for text data. Much smaller intermediate tables
    would be written as that many small files wherever AQE does not coalesce them.
    """
    return df.coalesce(max(needed, df.sparkSession.sparkContext.defaultParallelism))


def assign_block(member_col: str, blocks: Column) -> Column:
    """Hash each group member to a zero-based block index."""
    return F.pmod(F.xxhash64(member_col), blocks)


def explode_block_pairs(rows: DataFrame, num_partner_blocks: Column) -> DataFrame:
    """Replicate each row for every block pair ``low <= high`` that includes its ``block``.

    Each row is paired with the first ``num_partner_blocks`` blocks of its group. A task compares
    one block pair (a tile) at a time.
    """
    paired = rows.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partner_blocks - 1))
    )
    pair_cols = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return paired.withColumns(pair_cols).drop("partner")


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], chunk_size: int = 2048
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch sorted input on group boundaries, so many small groups can be processed at once.

    Yields each table with its group offsets. The last offset is the table's length.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            table = pa.Table.from_batches([*pending, batch.slice(start, chunk_size)])
            values = np.stack([table[key].to_numpy() for key in keys])
            offsets = np.flatnonzero(
                np.r_[True, (values[:, 1:] != values[:, :-1]).any(axis=0)]
            )
            if offsets[-1]:
                yield table.slice(0, offsets[-1]), offsets
            pending = table.slice(offsets[-1]).to_batches()
    if pending:
        table = pa.Table.from_batches(pending)
        yield table, np.array([0, len(table)])

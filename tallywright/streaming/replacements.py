"""Convert a stream of versioned upserts into a changelog of retractions and insertions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_KEYS_PER_BUCKET = 256
_MIN_BUCKETS = 2048


def to_changelog(
    stream_df: DataFrame,
    key: str,
    version: Sequence[str],
    value: str,
    expected_keys: int = 0,
) -> DataFrame:
    """When a key's version increases, emit its old value with ``sign`` -1 and its new value with 1.

    The latest version of each key is kept in state, so stale and duplicate rows are ignored.
    Each Python call costs as much as processing hundreds of rows, so state is grouped into hash
    buckets, and a micro-batch touches only the buckets containing its keys. ``expected_keys``
    determines the bucket count. It is not a limit, but must not change across restarts. Versions
    and values must be non-null.
    """
    columns = [key, *version, value]
    updates_df = stream_df.select(columns)
    num_buckets = max(expected_keys // _KEYS_PER_BUCKET, _MIN_BUCKETS)

    def keep_latest_per_key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Keep each key's latest version per batch to reduce shuffle skew from hot keys."""
        for batch in batches:
            yield batch.sort_values(list(version)).drop_duplicates(key, keep="last")

    def upsert_state(
        _, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        existing = {row[0]: row for row in zip(*state.get)} if state.exists else {}
        upserts = {}
        for batch in batches:
            for row in zip(*(batch[name].tolist() for name in columns)):
                latest = upserts.get(row[0]) or existing.get(row[0])
                if latest is None or row[1:-1] > latest[1:-1]:
                    upserts[row[0]] = row
        if upserts:
            state.update(tuple(map(list, zip(*(existing | upserts).values()))))
            changes = [(row[-1], 1) for row in upserts.values()]
            changes += [
                (existing[row_key][-1], -1)
                for row_key in upserts
                if row_key in existing
            ]
            yield pd.DataFrame(changes, columns=[value, "sign"])

    return (
        updates_df.mapInPandas(keep_latest_per_key, updates_df.schema)
        .withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(num_buckets)))
        .groupBy("_bucket")
        .applyInPandasWithState(
            upsert_state,
            f"{updates_df.select(value).schema.toDDL()}, sign bigint",
            updates_df.select(
                [F.array(name).alias(name) for name in columns]
            ).schema.toDDL(),
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )

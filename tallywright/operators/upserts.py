"""Batch upserts and incremental aggregation on plain Parquet directories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywright.functions.numbers import total
from tallywright.operators.duplicates import latest_per_key
from tallywright.operators.reshape import aggregate
from tallywright.sources import filesystem
from tallywright.sources.batches import BatchedTable
from tallywright.sources.checkpoints import stage

INITIAL_BATCH = -1


class KeyedTable:
    """A merge-on-read table that resolves each key to the row with the highest version.

    An upsert writes only the changed rows, so its cost does not grow with the table. Reads merge
    the latest snapshot with subsequent changes. Once those reach ``fold_at`` times the snapshot's
    size in bytes, they are compacted into a new snapshot, which bounds write amplification. The
    previous snapshot is retained for readers, and older data written by this instance is removed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: str,
        version: Sequence[str],
        fold_at: float = 1.0,
    ):
        self.key = key
        self.version = list(version)
        self.fold_at = fold_at
        self._snapshots = BatchedTable(
            spark, filesystem.join(path, "snapshots"), schema
        )
        self._changes = BatchedTable(spark, filesystem.join(path, "changes"), schema)

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot if no snapshot exists. Keys must be unique."""
        if self._snapshots.last_batch() is None:
            self._snapshots.write(df, INITIAL_BATCH)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert rows as ``batch_id``, which defaults to the next batch. Keys must be unique."""
        if batch_id is None:
            batch_id = max(self._unfolded(), default=self._folded_through()) + 1
        if batch_id == 0 and self._snapshots.last_batch(before=batch_id) is None:
            # There is no earlier data to merge with, so write the batch directly as a snapshot.
            self._snapshots.write(df, batch_id)
            return
        self._changes.write(df, batch_id)
        snapshot_id = self._snapshots.last_batch()
        snapshot_bytes = self._snapshots.size_of(
            [] if snapshot_id is None else [snapshot_id]
        )
        delta_ids = self._unfolded()
        if (
            len(delta_ids) > 1
            and self._changes.size_of(delta_ids) >= self.fold_at * snapshot_bytes
        ):
            self._snapshots.write_version(self.read(), batch_id)
            self._changes.expire(before=delta_ids[0])

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in a materialized DataFrame."""
        snapshot_df = self._snapshots.read_last()
        changes_df = self._changes.read(self._unfolded())
        if keys is not None:
            return self._latest(
                self._match(snapshot_df.union(changes_df), keys, "semi")
            )
        # For small change sets, Spark broadcasts the keys and avoids shuffling the snapshot.
        upserted_df = self._latest(
            self._match(snapshot_df, changes_df, "semi").union(changes_df)
        )
        return self._match(snapshot_df, changes_df, "anti").union(upserted_df)

    def news_among(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key, skipping keys stored at the same or a higher version."""
        incoming_df = stage(self._latest(df))
        version = F.struct(*self.version)
        stored_df = self.read(keys=incoming_df).select(
            self.key, version.alias("_stored")
        )
        is_newer = F.isnull("_stored") | (version > F.col("_stored"))
        return stage(
            incoming_df.join(stored_df, self.key, "left")
            .where(is_newer)
            .select(df.columns)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, self.version)

    def _match(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return df.join(keys.select(self.key), self.key, how).select(df.columns)

    def _folded_through(self) -> int:
        snapshot_id = self._snapshots.last_batch()
        return INITIAL_BATCH if snapshot_id is None else snapshot_id

    def _unfolded(self) -> list[int]:
        return self._changes.batches(after=self._folded_through())


class RunningTotals:
    """Persisted sums per group. Each batch adds to the previous totals and writes a new version.

    Updates are idempotent because a replayed batch starts from the same previous version.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, by: Sequence[str]):
        self.by = list(by)
        self._versions = BatchedTable(spark, path, schema)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Add a batch with the table's columns to the totals. Null amounts are ignored."""
        schema = self._versions.schema
        typed_df = df.select(
            [F.col(field.name).cast(field.dataType) for field in schema]
        )
        combined_df = self._versions.read_last(before=batch_id).union(typed_df)
        sums = {name: total(name) for name in schema.names if name not in self.by}
        self._versions.write_version(aggregate(combined_df, self.by, **sums), batch_id)

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._versions.read_last()

"""Tables maintained by streaming queries that resume from a checkpoint on restart."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallywright.sources import filesystem
from tallywright.sources.batches import BatchedTable
from tallywright.sources.local import create_local_dataframe

# Defaults that the session config can override: keep state on disk, upload only each batch's
# changelog, and skip the extra key lookup per write that the row count metric requires.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SETTINGS_LOCK = threading.Lock()


@dataclass(frozen=True)
class LiveTable:
    """A streaming DataFrame with its micro-batch writer and a reader for the stored result.

    On restart Spark may replay the last micro-batch with the same batch ID, so ``write_batch``
    must be idempotent and overwrite any previous attempt.
    """

    folder: str
    stream: DataFrame
    output_mode: str
    write_batch: Callable[[DataFrame, int], object]
    read: Callable[[], DataFrame]

    @classmethod
    def of_totals(
        cls,
        table_dir: str,
        agg_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> LiveTable:
        """Snapshot a small streaming aggregate after each micro-batch. Reads return the latest."""
        spark = agg_df.sparkSession
        schema = transform(create_local_dataframe(spark, [], agg_df.schema)).schema
        snapshots = BatchedTable(spark, filesystem.join(table_dir, "versions"), schema)
        return cls(
            table_dir,
            agg_df,
            "complete",
            write_batch=lambda df, batch_id: snapshots.write_version(
                transform(df), batch_id
            ),
            read=snapshots.read_last,
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``, or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
            .option("checkpointLocation", filesystem.join(self.folder, "checkpoint"))
            .foreachBatch(self.write_batch)
        )
        with _SETTINGS_LOCK, _use_state_store_settings(self.stream.sparkSession):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all new input since the last run and return the stored result."""
        self.start().awaitTermination()
        return self.read()


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults.

    A query copies the session config at startup, so it is safe to restore it right afterwards.
    """
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

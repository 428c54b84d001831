"""Parquet tables with idempotent batch writes that tolerate failures between or during writes."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywright.sources import filesystem
from tallywright.sources.local import create_local_dataframe

_BATCH_PREFIX = "batch="
# Always overwrite the whole batch and write a _SUCCESS marker, regardless of session config.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    **filesystem.SUCCESS_MARKER_OPTIONS,
}


class BatchedTable:
    """A table partitioned by batch ID. Concurrent writers are not supported.

    A batch is committed once Spark writes its ``_SUCCESS`` marker. Rewriting a batch overwrites
    it, so retrying an interrupted step never duplicates rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._written: set[int] = set()

    def batches(self, after: float = -math.inf, before: float = math.inf) -> list[int]:
        """Return the committed batch IDs between two exclusive bounds, in ascending order."""
        return [
            n for n in self._started() if after < n < before and self._is_complete(n)
        ]

    def last_batch(self, before: float = math.inf) -> int | None:
        """Return the latest committed batch ID below ``before``, without checking older batches."""
        newest_first = reversed(self._started())
        return next(
            (n for n in newest_first if n < before and self._is_complete(n)), None
        )

    def write(
        self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a batch, overwriting any previous attempt."""
        writer = df.select(self.schema.names).write.options(**_WRITE_OPTIONS)
        writer.partitionBy(*partition_by).parquet(
            self._folder(batch_id), mode="overwrite"
        )
        self._written.add(batch_id)

    def expire(self, before: int) -> None:
        """Delete batches with IDs below ``before``, but only those written by this instance."""
        for batch_id in [
            written_id for written_id in self._written if written_id < before
        ]:
            filesystem.delete_managed_dir(self.spark, self._folder(batch_id))
            self._written.remove(batch_id)

    def write_version(self, df: DataFrame, batch_id: int) -> None:
        """Write a full snapshot, retaining the previous one for readers and batch retries."""
        self.write(df, batch_id)
        if (previous_id := self.last_batch(before=batch_id)) is not None:
            self.expire(before=previous_id)

    def size_of(self, batch_ids: Sequence[int]) -> int:
        """Return the total size of the given batches in bytes."""
        return sum(
            filesystem.size_of(self.spark, self._folder(batch_id))
            for batch_id in batch_ids
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, defaulting to all committed batches."""
        paths = list(
            map(self._folder, self.batches() if batch_ids is None else batch_ids)
        )
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(self.schema.names)

    def read_last(self, before: float = math.inf) -> DataFrame:
        """Read the latest committed batch, for tables where each batch is a full snapshot."""
        latest_id = self.last_batch(before)
        return self.read([] if latest_id is None else [latest_id])

    def _started(self) -> list[int]:
        names = filesystem.list_names(self.spark, self.path)
        batch_dirs = [name for name in names if name.startswith(_BATCH_PREFIX)]
        return sorted(int(name.removeprefix(_BATCH_PREFIX)) for name in batch_dirs)

    def _is_complete(self, batch_id: int) -> bool:
        return filesystem.is_complete(self.spark, self._folder(batch_id))

    def _folder(self, batch_id: int) -> str:
        return filesystem.join(self.path, f"{_BATCH_PREFIX}{batch_id}")

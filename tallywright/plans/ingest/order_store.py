"""Incremental, idempotent loading of landed files into a deduplicated orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tallywright.functions.dates import month_start
from tallywright.functions.numbers import total
from tallywright.operators.calendar import split_by_time
from tallywright.operators.duplicates import latest_per_key
from tallywright.operators.joins import Lookup
from tallywright.operators.reshape import aggregate
from tallywright.plans.ingest.landing import Feed
from tallywright.plans.ingest.lines import parse_lines
from tallywright.sources import filesystem
from tallywright.sources.batches import BatchedTable
from tallywright.sources.checkpoints import materialize
from tallywright.sources.schemas import ORDERS

_INITIAL_LOAD = 0
_ORDER_SCHEMA = StructType([*ORDERS.schema, StructField("order_month", DateType())])
_QUARANTINE_SCHEMA = (
    "file_name string, line_no bigint, reason string, line string, load int"
)
_LEDGER_SCHEMA = "file_name string, export_date date, fingerprint bigint, load int"


class OrderStore:
    """Orders partitioned by month, with a quarantine table and a ledger of loaded files.

    Each load writes one batch to all three tables. The ledger is written last and acts as the
    commit log, so a partial load is invisible to readers and is retried by the next run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._orders = BatchedTable(
            spark, filesystem.join(path, "orders"), _ORDER_SCHEMA
        )
        self._quarantine = BatchedTable(
            spark, filesystem.join(path, "quarantine"), _QUARANTINE_SCHEMA
        )
        self._ledger = BatchedTable(
            spark, filesystem.join(path, "loaded_files"), _LEDGER_SCHEMA
        )

    def initialize(self, orders_df: DataFrame) -> None:
        """Write the deduplicated orders as the initial load, unless already initialized."""
        if not self._ledger.batches():
            self._write_orders(orders_df.distinct(), _INITIAL_LOAD)
            self._ledger.write(self.loaded_files(), _INITIAL_LOAD)

    def load(self, feed: Feed, num_batches: int = 1) -> None:
        """Merge files that are new or have changed since they were last loaded.

        Rows already loaded from a changed file are skipped. A backlog can be processed in several
        batches, oldest files first, so that a failure loses only the current batch.
        """
        join_keys = ["file_name", "fingerprint"]
        pending_df = materialize(
            feed.files().join(self.loaded_files(), join_keys, "left_anti")
        )
        for files_df in split_by_time(pending_df, "export_date", num_batches):
            parsed = parse_lines(feed.lines(files_df), ORDERS)
            batch_id = max(self._ledger.batches(), default=_INITIAL_LOAD) + 1
            self._write_orders(
                self._not_yet_stored(parsed.records.drop("line_id")), batch_id
            )
            self._quarantine.write(
                parsed.rejected.withColumn("load", F.lit(batch_id)), batch_id
            )
            self._ledger.write(files_df.withColumn("load", F.lit(batch_id)), batch_id)

    def orders(self) -> DataFrame:
        """Return the committed order rows, including ``order_month``."""
        return self._orders.read(self._ledger.batches())

    def quarantine(self) -> DataFrame:
        """Return the malformed lines from the latest load of each file."""
        join_keys = ["file_name", "load"]
        latest = Lookup(self.loaded_files().select(join_keys), join_keys)
        return latest.attach_to(
            self._quarantine.read(self._file_loads()), "inner"
        ).drop("load")

    def loaded_files(self) -> DataFrame:
        """Return one row per loaded file, with its latest batch ID in ``load``."""
        return latest_per_key(self._ledger.read(), "file_name", ["load"])

    def monthly_counts(self) -> DataFrame:
        """Return monthly counts of rows, rows added from files, distinct orders and units."""
        incremental_df = self._orders.read(self._file_loads())
        added_counts_df = aggregate(
            incremental_df, ["order_month"], added_rows=F.count("*")
        )
        monthly_df = aggregate(
            self.orders(),
            ["order_month"],
            row_count=F.count("*"),
            order_count=F.count_distinct("order_id"),
            units=total("quantity"),
        )
        return (
            monthly_df.join(added_counts_df, "order_month", "left")
            .fillna(0)
            .select("order_month", "row_count", "added_rows", "order_count", "units")
        )

    def _file_loads(self) -> list[int]:
        return [
            batch_id for batch_id in self._ledger.batches() if batch_id != _INITIAL_LOAD
        ]

    def _not_yet_stored(self, incoming_df: DataFrame) -> DataFrame:
        """Return distinct rows not yet in the table, reading only the affected month partitions."""
        months = incoming_df.select(month_start("order_date")).distinct().collect()
        stored_df = self.orders().where(
            F.col("order_month").isin([row[0] for row in months])
        )
        return incoming_df.distinct().subtract(stored_df.drop("order_month"))

    def _write_orders(self, orders_df: DataFrame, batch_id: int) -> None:
        output_df = orders_df.withColumn("order_month", month_start("order_date"))
        # Rebalance to write few files per month while splitting months too large for one task.
        self._orders.write(
            output_df.hint("rebalance", "order_month"), batch_id, ["order_month"]
        )

"""Current-state subscription table, maintained from the change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywright.operators.upserts import KeyedTable
from tallywright.sources.schemas import SUBSCRIPTION_UPDATES, SUBSCRIPTIONS


class SubscriptionStore:
    """The latest state of each account, determined by ``changed_at`` and then ``update_id``.

    Rows retain their change timestamp and deletes are stored as tombstones, so a late-arriving or
    duplicate change never overwrites a newer one or restores a deleted account.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self.states = KeyedTable(
            spark,
            table_dir,
            SUBSCRIPTION_UPDATES.schema.toNullable(),
            key="customer_id",
            version=["changed_at", "update_id"],
        )

    def initialize(self, subscriptions: DataFrame) -> None:
        """Seed the table from a snapshot with one row per account, unless already initialized."""
        null_cdc_columns = {
            field.name: F.lit(None).cast(field.dataType)
            for field in SUBSCRIPTION_UPDATES.schema
            if field.name not in SUBSCRIPTIONS.columns
        }
        self.states.initialize(subscriptions.distinct().withColumns(null_cdc_columns))

    def apply(self, updates: DataFrame) -> None:
        """Merge inserts, updates and deletes. Skip the write if all are duplicates or stale."""
        new_changes = self.states.news_among(updates)
        if not new_changes.isEmpty():
            self.states.upsert(new_changes)

    def accounts(self) -> DataFrame:
        """Return the current accounts, excluding deleted ones."""
        existing = self.states.read().where("change_type IS DISTINCT FROM 'delete'")
        return existing.select(SUBSCRIPTIONS.columns)

"""Ingestion jobs that read landed CSV files, the change feed and their base tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywright.operators.calendar import split_by_time
from tallywright.plans.ingest import lines
from tallywright.plans.ingest.landing import open_feed, read_lines
from tallywright.plans.ingest.order_store import OrderStore
from tallywright.plans.ingest.subscription_history import SubscriptionHistory
from tallywright.plans.ingest.subscription_store import SubscriptionStore
from tallywright.sources import schemas
from tallywright.sources.csv_files import read_csv, write_csv
from tallywright.sources.outputs import JobOutputs
from tallywright.sources.tables import read_table

FEEDS = {
    "orders": schemas.ORDERS,
    "subscriptions": schemas.SUBSCRIPTIONS,
    "employees": schemas.EMPLOYEES,
}


def orders_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest landed order files into a typed table and quarantine malformed lines."""
    return _ingest_feed(spark, data_dir, output_dir, "orders")


def subscriptions_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest landed subscription files into a typed table and quarantine malformed lines."""
    return _ingest_feed(spark, data_dir, output_dir, "subscriptions")


def employees_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest landed employee files into a typed table and quarantine malformed lines."""
    return _ingest_feed(spark, data_dir, output_dir, "employees")


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each feed from all its values, for files without a schema."""
    return lines.infer_types(read_lines(spark, data_dir))


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each landed file for empty, ragged and duplicate lines to detect broken exports."""
    return lines.audit_files(read_lines(spark, data_dir))


def customers_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export customers to CSV with a header and return the rows read back from the export."""
    path = JobOutputs(spark, output_dir).path("customers_export")
    write_csv(read_table(spark, data_dir, schemas.CUSTOMERS), path)
    return read_csv(spark, path, schemas.CUSTOMERS)


def orders_incremental_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Merge landed order files into the orders table and return monthly counts."""
    store = OrderStore(spark, JobOutputs(spark, output_dir).path("order_store"))
    store.initialize(read_table(spark, data_dir, schemas.ORDERS))
    store.load(open_feed(spark, data_dir, "orders"), runs)
    return store.monthly_counts()


def subscriptions_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Apply the change feed to the subscriptions table in batches and return current accounts."""
    store = SubscriptionStore(
        spark, JobOutputs(spark, output_dir).path("subscription_store")
    )
    _apply_changes(spark, data_dir, store, batches)
    return store.accounts()


def subscription_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Update and return the SCD Type 2 history of each account's plan, price and cancellation."""
    history = SubscriptionHistory(
        spark, JobOutputs(spark, output_dir).path("subscription_history")
    )
    _apply_changes(spark, data_dir, history, batches)
    return history.periods()


def _apply_changes(
    spark: SparkSession,
    data_dir: str,
    store: SubscriptionStore | SubscriptionHistory,
    batches: int,
) -> None:
    store.initialize(read_table(spark, data_dir, schemas.SUBSCRIPTIONS))
    updates_df = read_table(spark, data_dir, schemas.SUBSCRIPTION_UPDATES)
    for batch_df in split_by_time(updates_df, "changed_at", batches):
        store.apply(batch_df)


def _ingest_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: str
) -> DataFrame:
    outputs = JobOutputs(spark, output_dir)
    parsed = lines.parse_lines(open_feed(spark, data_dir, feed).lines(), FEEDS[feed])
    outputs.table(f"{feed}_rejected_lines", parsed.rejected)
    return outputs.table(f"{feed}_ingested", parsed.records)

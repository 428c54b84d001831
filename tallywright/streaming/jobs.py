"""Streaming jobs. Each processes all available input files and returns the stored result.

When rerun with the same output directory, a job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywright.sources import schemas
from tallywright.sources.outputs import JobOutputs
from tallywright.sources.tables import read_table, stream_table
from tallywright.streaming import marketing, shop, subscriptions


def stream_order_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate orders, enrich them with country, and route sales, returns and invalid rows."""
    return shop.order_intake(
        stream_table(spark, data_dir, schemas.ORDERS),
        read_table(spark, data_dir, schemas.CUSTOMERS),
        JobOutputs(spark, output_dir).path("live_order_intake"),
    ).catch_up()


def stream_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh_fences: bool = False,
) -> DataFrame:
    """Update cleaned revenue by month and category, handling late and duplicate orders.

    Price outlier bounds are computed on the first run. ``refresh_fences`` recomputes them and
    rebuilds the table from all orders.
    """
    table_dir = JobOutputs(spark, output_dir).path("live_monthly_revenue")
    shop.prepare_price_rules(
        read_table(spark, data_dir, schemas.ORDERS), table_dir, refresh_fences
    )
    return shop.monthly_revenue(
        stream_table(spark, data_dir, schemas.ORDERS), table_dir
    ).catch_up()


def stream_customer_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each customer's first and last order date, order count and total units."""
    return shop.customer_activity(
        stream_table(spark, data_dir, schemas.ORDERS),
        JobOutputs(spark, output_dir).path("live_customer_activity"),
    ).catch_up()


def stream_channel_roi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update weekly spend, revenue and return on ad spend (ROAS) per channel."""
    return marketing.weekly_channel_returns(
        stream_table(spark, data_dir, schemas.CAMPAIGN_DAYS),
        JobOutputs(spark, output_dir).path("live_channel_returns"),
    ).catch_up()


def stream_ab_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the running checkout A/B test: arm sizes, traffic split, lift and z-statistic."""
    return marketing.experiment_monitor(
        stream_table(spark, data_dir, schemas.EXPERIMENT),
        JobOutputs(spark, output_dir).path("live_experiment"),
    ).catch_up()


def stream_mrr_by_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update active account counts and MRR per plan from the change feed."""
    return subscriptions.mrr_by_plan(
        stream_table(spark, data_dir, schemas.SUBSCRIPTION_UPDATES),
        read_table(spark, data_dir, schemas.SUBSCRIPTIONS),
        JobOutputs(spark, output_dir).path("live_mrr_by_plan"),
    ).catch_up()

"""Live tables built from the order stream. Duplicate rows are dropped across micro-batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywright.functions.dates import month_start
from tallywright.functions.labels import first_matching_label
from tallywright.functions.numbers import MONEY_TYPE
from tallywright.operators.joins import Lookup
from tallywright.operators.reshape import aggregate
from tallywright.operators.upserts import KeyedTable, RunningTotals
from tallywright.plans.shop.cleaning import (
    PriceRules,
    deduplicate_sales,
    is_return,
    is_sale,
    fit_price_rules,
    standardize_country,
    with_revenue,
)
from tallywright.sources import filesystem
from tallywright.sources.batches import BatchedTable
from tallywright.sources.checkpoints import materialize
from tallywright.streaming.live_table import LiveTable
from tallywright.streaming.repeats import deduplicate_stream

# Output table for each route.
ROUTE_TABLES = {"sale": "sales", "return": "returns", "unusable": "unusable"}


def order_intake(orders: DataFrame, customers: DataFrame, output_dir: str) -> LiveTable:
    """Deduplicate orders, add the customer's country and append each row to its ``route`` table."""
    country_lookup = Lookup(
        customers.select("customer_id", standardize_country().alias("country")),
        ["customer_id"],
    )
    route = first_matching_label(
        {"return": is_return(), "sale": is_sale()}, default="unusable"
    )
    deduped_orders = deduplicate_stream(orders)
    schema = f"{deduped_orders.schema.toDDL()}, route string, country string"
    tables = {
        name: BatchedTable(
            orders.sparkSession, filesystem.join(output_dir, table), schema
        )
        for name, table in ROUTE_TABLES.items()
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        orders_df = materialize(batch_df)
        enriched_df = materialize(
            country_lookup.narrowed_to(orders_df).attach_to(orders_df)
        )
        routed_df = enriched_df.withColumn("route", route)
        for name, table in tables.items():
            table.write(routed_df.where(F.col("route") == name), batch_id)

    def read() -> DataFrame:
        return reduce(DataFrame.union, [table.read() for table in tables.values()])

    return LiveTable(output_dir, deduped_orders, "append", write_batch, read)


def prepare_price_rules(
    order_history: DataFrame, output_dir: str, refresh: bool = False
) -> None:
    """Fit the price outlier bounds for ``monthly_revenue`` on past orders, unless already stored.

    New bounds also change the revenue of earlier months, so after a ``refresh`` the stream
    reprocesses all orders into a new directory, leaving the previous totals in place.
    """
    rules_table = _price_rules(order_history.sparkSession, output_dir)
    if refresh or not rules_table.batches():
        rules_table.write(
            fit_price_rules(deduplicate_sales(order_history)),
            max(rules_table.batches(), default=0) + 1,
        )


def monthly_revenue(orders: DataFrame, output_dir: str) -> LiveTable:
    """Maintain row count, units and revenue per month and category using the stored price rules."""
    rules_table = _price_rules(orders.sparkSession, output_dir)
    if not rules_table.batches():
        raise FileNotFoundError(
            f"Prepare price rules in {output_dir} before starting the stream"
        )
    versioned_dir = filesystem.join(
        output_dir, f"under_rules_{rules_table.last_batch()}"
    )
    rules = PriceRules(rules_table.read_last())
    totals = RunningTotals(
        orders.sparkSession,
        filesystem.join(versioned_dir, "versions"),
        f"order_month date, product_category string, row_count long, units long, revenue {MONEY_TYPE}",
        by=["order_month", "product_category"],
    )
    derived_cols = {
        "order_month": month_start("order_date"),
        "row_count": F.lit(1),
        "units": F.col("quantity"),
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.add(
            with_revenue(rules.repair(materialize(batch_df))).withColumns(derived_cols),
            batch_id,
        )

    def read() -> DataFrame:
        return totals.read().withColumn("revenue", F.col("revenue").cast("double"))

    sales = deduplicate_stream(orders.where(is_sale()))
    return LiveTable(versioned_dir, sales, "append", write_batch, read)


def customer_activity(orders: DataFrame, output_dir: str) -> LiveTable:
    """Maintain each customer's first and last order date, distinct order count and total units."""
    sales = orders.where(is_sale() & F.isnotnull("customer_id"))
    # Streaming does not support distinct counts, and an ID set would keep growing for a hot key.
    # Count each order on its first occurrence instead, which partitions the state by order.
    deduped_sales = deduplicate_stream(sales).select(
        "customer_id", "order_date", "quantity"
    )
    distinct_orders = deduplicate_stream(sales.select("customer_id", "order_id"))
    activity = aggregate(
        deduped_sales.unionByName(distinct_orders, allowMissingColumns=True),
        ["customer_id"],
        first_order_date=F.min("order_date"),
        last_order_date=F.max("order_date"),
        frequency=F.count("order_id"),
        units=F.sum("quantity"),
    )
    table = KeyedTable(
        orders.sparkSession,
        filesystem.join(output_dir, "customers"),
        f"{activity.schema.toDDL()}, as_of_batch long",
        key="customer_id",
        version=["as_of_batch"],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            batch_df.withColumn("as_of_batch", F.lit(batch_id).cast("long")), batch_id
        )

    def read() -> DataFrame:
        return table.read().drop("as_of_batch")

    return LiveTable(output_dir, activity, "update", write_batch, read)


def _price_rules(spark: SparkSession, output_dir: str) -> BatchedTable:
    return BatchedTable(
        spark, filesystem.join(output_dir, "price_rules"), PriceRules.SCHEMA
    )

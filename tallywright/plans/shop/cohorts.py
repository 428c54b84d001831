"""Purchase retention analysis by monthly signup cohort.

These reports count distinct buyers, so they read the raw orders without prior deduplication or
price imputation. Guest orders and orders with no matching customer record are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywright.functions.dates import month_start, months_apart
from tallywright.operators.joins import Lookup
from tallywright.operators.reshape import aggregate, to_wide
from tallywright.operators.windows import Windowed, running_window
from tallywright.plans.shop.cleaning import is_sale

# HyperLogLog sketches with 2^14 registers estimate distinct buyers with a standard error below 1%.
SKETCH_BITS = 14

_COHORT_PERIOD_KEYS = ["cohort_month", "period_number"]


def purchase_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count distinct buyers per cohort and month since signup, relative to the baseline period.

    The baseline is the earliest period of any cohort. ``retention`` is therefore not a share of
    signups: it can exceed 1, and is null for a cohort that has no buyers in the baseline period.
    """
    counts = (
        Windowed.over(
            aggregate(
                _customer_purchase_months(orders, customers),
                _COHORT_PERIOD_KEYS,
                customers=F.count("*"),
            )
        )
        .with_group_values(baseline_period=F.min("period_number"))
        .with_group_values(
            "cohort_month",
            baseline=F.expr(
                "max(IF(period_number = baseline_period, customers, NULL))"
            ),
        )
    )
    return counts.frame.selectExpr(
        *_COHORT_PERIOD_KEYS, "customers", "customers / baseline AS retention"
    )


def retention_matrix(
    retention: DataFrame, num_cohorts: int = 12, num_periods: int = 7
) -> DataFrame:
    """Pivot the earliest cohorts and periods of ``purchase_retention`` to one column per period."""
    # The unpartitioned window is safe because the input has only one row per cohort and month.
    position = F.dense_rank().over(Window.orderBy("period_number")) - 1
    period_columns = [f"period_{index}" for index in range(num_periods)]
    indexed = retention.withColumn("position", position)
    pivoted = to_wide(indexed, "cohort_month", "position", "retention", period_columns)
    return pivoted.orderBy("cohort_month").limit(num_cohorts)


def second_purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute buyer counts, repeat rate and median days to second purchase per cohort.

    Only a purchase on a later day counts as a repeat.
    """
    # Each window partition holds distinct dates and each cohort's median buffer holds distinct
    # day gaps, so both are bounded by the date range.
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    first_purchases = (
        _select_sales(orders)
        .distinct()
        .select(
            "customer_id",
            F.row_number().over(customer_window).alias("purchase_no"),
            F.datediff(F.lead("order_date").over(customer_window), "order_date").alias(
                "days_to_next"
            ),
        )
        .where("purchase_no = 1")
    )
    return aggregate(
        _assign_cohorts(customers).join(first_purchases, "customer_id", "left"),
        ["cohort_month"],
        signups=F.count("*"),
        buyers=F.count("purchase_no"),
        repeat_buyers=F.count("days_to_next"),
        repeat_rate=F.try_divide(F.count("days_to_next"), F.count("purchase_no")),
        median_days_to_second=F.median("days_to_next"),
    )


def estimate_distinct_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate each cohort's per-period and cumulative distinct buyers with HyperLogLog.

    Sales are aggregated directly into sketches, so only the sketches are shuffled unless the
    customer table is too large to broadcast.
    """
    sales = Lookup(_assign_cohorts(customers), ["customer_id"]).attach_to(
        _select_sales(orders), "inner"
    )
    sketches = aggregate(
        sales.withColumn("period_number", months_apart("cohort_month", "order_date")),
        _COHORT_PERIOD_KEYS,
        row_count=F.count("*"),
        sketch=F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_BITS),
    )
    running_sketch = F.hll_union_agg("sketch").over(
        running_window(["cohort_month"], ["period_number"])
    )
    return sketches.select(
        *_COHORT_PERIOD_KEYS,
        "row_count",
        F.hll_sketch_estimate("sketch").alias("buyers"),
        F.hll_sketch_estimate(running_sketch).alias("buyers_to_date"),
    )


def _select_sales(orders: DataFrame) -> DataFrame:
    return orders.where(is_sale()).select("customer_id", "order_date").dropna()


def _assign_cohorts(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id", month_start("signup_date").alias("cohort_month")
    )


def _customer_purchase_months(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per customer and purchase month, deduplicating first to avoid join skew."""
    month = month_start("order_date").alias("order_month")
    return (
        _select_sales(orders)
        .select("customer_id", month)
        .distinct()
        .join(_assign_cohorts(customers), "customer_id")
        .withColumn("period_number", months_apart("cohort_month", "order_month"))
    )

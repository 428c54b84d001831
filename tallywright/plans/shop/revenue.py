"""Revenue reports over cleaned orders.

Revenue is summed over all rows, while order counts use distinct ``order_id`` values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywright.functions import formatting
from tallywright.functions.dates import month_start
from tallywright.functions.numbers import sum_money
from tallywright.operators.calendar import fill_calendar
from tallywright.operators.joins import Lookup
from tallywright.operators.reshape import aggregate, merge_single_row_frames
from tallywright.operators.windows import Windowed
from tallywright.plans.shop.cleaning import standardize_country
from tallywright.plans.shop.rfm import AT_RISK, CHAMPIONS


def aggregate_sales(orders: DataFrame, group_by: Sequence[Column | str]) -> DataFrame:
    """Compute ``revenue``, ``order_count`` and average order value (``aov``) per group."""
    totals = aggregate(
        orders,
        group_by,
        revenue=sum_money("revenue"),
        order_count=F.count_distinct("order_id"),
    )
    return totals.withColumn("aov", F.try_divide("revenue", "order_count"))


def overall(orders: DataFrame) -> DataFrame:
    """Return total revenue, order count and average order value as a single row."""
    return aggregate_sales(orders, []).toDF("total_revenue", "total_orders", "aov")


def by_month(orders: DataFrame) -> DataFrame:
    """Aggregate sales by ``order_month``. Months without orders are omitted."""
    return aggregate_sales(orders, [_order_month()])


def by_category(orders: DataFrame) -> DataFrame:
    """Compute each category's revenue, share of total revenue and rank."""
    totals = aggregate(orders, ["product_category"], revenue=sum_money("revenue"))
    ranked = (
        Windowed.over(totals)
        .with_rank("revenue_rank", [F.desc("revenue"), "product_category"])
        .with_group_values(all_revenue=F.sum("revenue"))
    )
    share = F.try_divide("revenue", "all_revenue").alias("revenue_share")
    return ranked.frame.select("product_category", "revenue", share, "revenue_rank")


def by_calendar_day(orders: DataFrame) -> DataFrame:
    """Compute gap-filled daily sales over the order date range, with revenue lagged by a week."""
    daily = fill_calendar(
        aggregate_sales(orders, ["order_date"]).drop("aov"), "order_date", "day"
    )
    weekday_window = Window.partitionBy("weekday").orderBy("order_date")
    return daily.select(
        "order_date", F.weekday("order_date").alias("weekday"), "order_count", "revenue"
    ).withColumn("revenue_week_before", F.lag("revenue").over(weekday_window))


def category_growth(orders: DataFrame) -> DataFrame:
    """Compute each category's monthly revenue, month-over-month growth and running total."""
    totals = _by_month_and_category(orders)
    monthly = fill_calendar(totals, "order_month", "month", ["product_category"])
    category_window = Window.partitionBy("product_category").orderBy("order_month")
    return (
        monthly.withColumn("previous_revenue", F.lag("revenue").over(category_window))
        .withColumn("growth", F.try_divide("revenue", "previous_revenue") - 1)
        .withColumn("running_revenue", F.sum("revenue").over(category_window))
    )


def by_country_and_channel(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate buyers and sales by the customer's standardized country and acquisition channel."""
    group_keys = ["country", "acquisition_channel"]
    customer_dim = customers.withColumn("country", standardize_country()).select(
        "customer_id", *group_keys
    )
    joined = Lookup(customer_dim.dropna(), ["customer_id"]).attach_to(
        orders.select("customer_id", "order_id", "revenue"), "inner"
    )
    return aggregate(
        joined,
        group_keys,
        buyers=F.count_distinct("customer_id"),
        order_count=F.count_distinct("order_id"),
        revenue=sum_money("revenue"),
    ).withColumn("aov", F.try_divide("revenue", "order_count"))


def monthly_dashboard(orders: DataFrame) -> DataFrame:
    """Return monthly KPIs in long format, with ``metric``, ``label`` and ``display`` text."""
    top_categories = aggregate(
        _by_month_and_category(orders),
        ["order_month"],
        top_category=F.expr("min_by(product_category, (-revenue, product_category))"),
        top_revenue=F.max("revenue"),
    )
    formatted_metrics = {
        "total_revenue": formatting.format_gbp(F.col("revenue")),
        "total_orders": formatting.number(F.col("order_count")),
        "average_order_value": formatting.format_gbp(F.col("aov"), 2),
        "top_revenue_category": F.col("top_category"),
        "top_category_share": formatting.format_percent(
            F.try_divide("top_revenue", "revenue")
        ),
    }
    return (
        by_month(orders)
        .join(top_categories, "order_month")
        .withColumns(formatted_metrics)
        .unpivot("order_month", list(formatted_metrics), "metric", "display")
        .withColumn("label", formatting.format_title(F.col("metric")))
        .select("order_month", "metric", "label", "display")
    )


def summarize_kpis(
    totals: DataFrame, categories: DataFrame, segments: DataFrame
) -> DataFrame:
    """Combine ``overall``, ``by_category`` and ``rfm.segment_summary`` results into one KPI row."""
    champion_count = F.sum(
        F.when(F.col("segment") == CHAMPIONS, F.col("customers")).otherwise(0)
    )
    return merge_single_row_frames(
        totals,
        categories.where("revenue_rank = 1").selectExpr(
            "product_category AS top_category"
        ),
        aggregate(segments, [], champions_pct=champion_count / F.sum("customers")),
        segments.where(F.col("segment") == AT_RISK).selectExpr(
            "customers AS at_risk_customers", "total_monetary AS at_risk_value"
        ),
    ).fillna(0, ["at_risk_customers", "at_risk_value"])


def _order_month() -> Column:
    return month_start("order_date").alias("order_month")


def _by_month_and_category(orders: DataFrame) -> DataFrame:
    return aggregate(
        orders, ["product_category", _order_month()], revenue=sum_money("revenue")
    )

"""Shop jobs that read ``shop_orders`` and ``shop_customers`` from an input directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywright.concurrency import run_concurrently
from tallywright.functions import formatting
from tallywright.operators.reshape import union_with_label
from tallywright.operators.sampling import sample_fixed_size, sample_fraction
from tallywright.plans.shop import cleaning, cohorts, repeat_purchases, revenue, rfm
from tallywright.sources.checkpoints import materialize
from tallywright.sources.outputs import JobOutputs, mark_small_report
from tallywright.sources.schemas import CUSTOMERS, ORDERS
from tallywright.sources.tables import read_table

SAMPLE_SEED = 42
MID_YEAR_CUTOFF = date(2024, 6, 30)


def ecommerce_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end shop pipeline, write all outputs and return the headline KPIs."""
    out = JobOutputs(spark, output_dir)
    raw_customers = read_table(spark, data_dir, CUSTOMERS)
    audited = cleaning.AuditedOrders(read_table(spark, data_dir, ORDERS))
    logs = {
        ORDERS.name: audited.log(),
        CUSTOMERS.name: cleaning.audit_customers(raw_customers),
    }
    quality_log = mark_small_report(union_with_label("table_name", logs))
    orders, customers, *_ = run_concurrently(
        spark,
        lambda: out.table("orders_clean", audited.clean()),
        lambda: out.table("customers_clean", cleaning.clean_customers(raw_customers)),
        lambda: out.table("orders_quarantine", audited.quarantine()),
        lambda: out.export("quality_log", quality_log, ["table_name", "metric"]),
    )

    def write_segments() -> DataFrame:
        segments = rfm.segment_customers(orders)
        summary, _ = run_concurrently(
            spark,
            lambda: out.report(
                "segment_summary", rfm.segment_summary(segments), ["value_rank"]
            ),
            lambda: out.export("customer_segments", segments),
        )
        return summary

    def write_cohorts() -> None:
        retention = mark_small_report(cohorts.purchase_retention(orders, customers))
        retention = out.report(
            "cohort_retention", retention, ["cohort_month", "period_number"]
        )
        out.export(
            "retention_matrix", cohorts.retention_matrix(retention), ["cohort_month"]
        )

    totals, categories, segments, *_ = run_concurrently(
        spark,
        lambda: materialize(revenue.overall(orders)),
        lambda: out.report(
            "category_revenue", revenue.by_category(orders), ["revenue_rank"]
        ),
        write_segments,
        write_cohorts,
        lambda: out.export(
            "monthly_revenue",
            mark_small_report(revenue.by_month(orders)),
            ["order_month"],
        ),
    )
    kpis = out.report("headline", revenue.summarize_kpis(totals, categories, segments))
    out.summary(
        "summary",
        kpis,
        {
            "Clean revenue": formatting.format_gbp(F.col("total_revenue")),
            "Orders": formatting.number(F.col("total_orders")),
            "Average order value": formatting.format_gbp(F.col("aov"), 2),
            "Best-selling category": F.col("top_category"),
            "Champions among buyers": formatting.format_percent(F.col("champions_pct")),
            "At Risk customers": formatting.number(F.col("at_risk_customers")),
            "Past revenue of At Risk customers": formatting.format_gbp(
                F.col("at_risk_value")
            ),
        },
    )
    return kpis


def shop_orders_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned orders and an audit log of dropped, flagged and imputed row counts."""
    out = JobOutputs(spark, output_dir)
    audited = cleaning.AuditedOrders(read_table(spark, data_dir, ORDERS))
    log, cleaned = audited.log(), audited.clean()
    written_orders, _ = run_concurrently(
        spark,
        lambda: out.table("orders_clean", cleaned),
        lambda: out.export("orders_log", log),
    )
    return written_orders


def shop_customers_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the customer table with country names standardized and missing ages imputed."""
    cleaned = cleaning.clean_customers(read_table(spark, data_dir, CUSTOMERS))
    return JobOutputs(spark, output_dir).table("customers_clean", cleaned)


def shop_orders_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sales and quarantined orders to separate tables, and return the quarantined rows."""
    out = JobOutputs(spark, output_dir)
    audited = cleaning.AuditedOrders(read_table(spark, data_dir, ORDERS))
    out.table("orders_kept", audited.sales())
    return out.table("orders_quarantine", audited.quarantine())


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unit return rate per category. The revenue reports exclude returns."""
    return cleaning.return_rates(read_table(spark, data_dir, ORDERS))


def shop_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List price outliers with their upper fence and replacement price, for finance to review."""
    return cleaning.price_outliers(read_table(spark, data_dir, ORDERS))


def approx_price_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price quartiles and outlier fence from a quantile sketch."""
    return cleaning.estimate_price_fences(read_table(spark, data_dir, ORDERS))


def order_fraction_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample a reproducible fraction of order IDs for audit, keeping all rows for each."""
    return sample_fraction(
        read_table(spark, data_dir, ORDERS), "order_id", fraction, seed
    )


def customer_exact_sample(
    spark: SparkSession, data_dir: str, size: int = 500, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Draw a reproducible fixed-size sample of customers."""
    return sample_fixed_size(
        read_table(spark, data_dir, CUSTOMERS), "customer_id", size, seed
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, order count and average order value by month."""
    return revenue.by_month(_read_clean_orders(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product categories by revenue and compute their share of the total."""
    return revenue.by_category(_read_clean_orders(spark, data_dir))


def daily_revenue_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue for every calendar day and for the same weekday of the previous week."""
    return revenue.by_calendar_day(_read_clean_orders(spark, data_dir))


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's monthly revenue, month-over-month growth and running total."""
    return revenue.category_growth(_read_clean_orders(spark, data_dir))


def revenue_by_country_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by country and acquisition channel."""
    customers = read_table(spark, data_dir, CUSTOMERS)
    return revenue.by_country_and_channel(
        _read_clean_orders(spark, data_dir), customers
    )


def monthly_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format monthly sales KPIs for a dashboard."""
    return revenue.monthly_dashboard(_read_clean_orders(spark, data_dir))


def purchase_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each signup cohort's buyers in each month since signup."""
    return cohorts.purchase_retention(*_read_orders_and_customers(spark, data_dir))


def purchase_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot purchase retention for the first twelve cohorts and seven periods into a wide table."""
    return cohorts.retention_matrix(purchase_cohort_retention(spark, data_dir))


def second_purchase_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyer counts, repeat rate and median days to second purchase per signup cohort."""
    return cohorts.second_purchases(*_read_orders_and_customers(spark, data_dir))


def approx_cohort_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each signup cohort's per-period and cumulative distinct buyers with HyperLogLog."""
    return cohorts.estimate_distinct_buyers(
        *_read_orders_and_customers(spark, data_dir)
    )


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary value."""
    return rfm.customer_metrics(_read_clean_orders(spark, data_dir))


def rfm_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and segment every buyer, and write the result as CSV."""
    segments = rfm.segment_customers(_read_clean_orders(spark, data_dir))
    JobOutputs(spark, output_dir).export("customer_segments", segments)
    return segments


def rfm_segment_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the size and value of each customer segment as CSV, most valuable first."""
    summary = rfm.segment_summary(
        rfm.segment_customers(_read_clean_orders(spark, data_dir))
    )
    return JobOutputs(spark, output_dir).report(
        "segment_summary", summary, ["value_rank"]
    )


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer using approximate quartiles to avoid a global sort."""
    return rfm.with_estimated_scores(rfm_metrics(spark, data_dir))


def at_risk_winback_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the At Risk customers by historical revenue, for a win-back campaign."""
    segments = rfm.segment_customers(_read_clean_orders(spark, data_dir))
    return rfm.winback_list(segments, read_table(spark, data_dir, CUSTOMERS))


def rfm_segment_migration(
    spark: SparkSession, data_dir: str, cutoff: date = MID_YEAR_CUTOFF
) -> DataFrame:
    """Count customer transitions between segments since a cutoff date."""
    return rfm.segment_migration(_read_clean_orders(spark, data_dir), cutoff)


def customer_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank buyers by revenue and compute the cumulative share for Pareto analysis."""
    return rfm.revenue_pareto(_read_clean_orders(spark, data_dir))


def rfm_learned_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five groups by RFM metrics to cross-check the rule-based segments."""
    return rfm.cluster_customers(rfm_metrics(spark, data_dir))


def repeat_purchase_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = MID_YEAR_CUTOFF,
    horizon_days: int = 180,
) -> DataFrame:
    """Write each customer's repeat purchase probability and the model's evaluation metrics."""
    out = JobOutputs(spark, output_dir)
    forecasts = repeat_purchases.forecast(
        read_table(spark, data_dir, ORDERS), cutoff, horizon_days
    )
    out.export(
        "repeat_purchase_accuracy", repeat_purchases.evaluate_forecasts(forecasts)
    )
    return out.table("repeat_purchase_scores", repeat_purchases.scores(forecasts))


def _read_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_orders(read_table(spark, data_dir, ORDERS))


def _read_orders_and_customers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, ORDERS), read_table(spark, data_dir, CUSTOMERS)

"""Subscription jobs that read ``saas_subscriptions`` from the input directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywright.concurrency import run_concurrently
from tallywright.functions import formatting
from tallywright.plans.subscriptions import (
    accounts,
    factors,
    hazard,
    retention,
    revenue,
    risk,
)
from tallywright.plans.subscriptions.accounts import OBSERVATION_END
from tallywright.sources.outputs import JobOutputs, mark_small_report, significant_tests
from tallywright.sources.schemas import SUBSCRIPTIONS
from tallywright.sources.tables import read_table

SNAPSHOT_DAY = date(2024, 6, 30)
BACKTEST_CUTOFF = date(2023, 12, 31)


def saas_churn_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    until: date = OBSERVATION_END,
) -> DataFrame:
    """Run the full subscription analysis, write all outputs and return the summary KPIs."""
    out = JobOutputs(spark, output_dir)
    raw_df = read_table(spark, data_dir, SUBSCRIPTIONS)
    accounts_df = out.table("subscriptions_clean", accounts.clean_accounts(raw_df))

    def write_cohort_reports() -> None:
        retention_df = mark_small_report(retention.cohort_retention(accounts_df, until))
        retention_df = out.report(
            "cohort_retention", retention_df, ["cohort_month", "month_offset"]
        )
        out.export(
            "retention_matrix",
            retention.retention_matrix(retention_df),
            ["cohort_month"],
        )

    cleaning_metrics, trend, ltv, categorical_results, engagement_results, *_ = (
        run_concurrently(
            spark,
            lambda: out.report(
                "quality_log", accounts.compute_cleaning_metrics(raw_df, accounts_df)
            ),
            lambda: _write_trend(out, accounts_df, until),
            lambda: _write_lifetime_value(out, accounts_df, until),
            lambda: _write_categorical_tests(out, accounts_df),
            lambda: _write_engagement_tests(out, accounts_df),
            lambda: out.export(
                "engagement_boxes",
                factors.engagement_boxes(accounts_df),
                ["variable", "is_churned"],
            ),
            write_cohort_reports,
        )
    )
    kpis = out.report(
        "headline", revenue.summarize_kpis(accounts_df, cleaning_metrics, trend)
    )
    ltv_label = F.concat_ws(" ", "plan", formatting.format_gbp(F.col("estimated_ltv")))
    out.summary(
        "summary",
        kpis,
        {
            "Accounts": formatting.number(F.col("accounts")),
            "Recurring revenue in the latest month": formatting.format_gbp(
                F.col("current_mrr")
            ),
            "Customers lost in an average month": formatting.format_percent(
                F.col("avg_logo_churn"), 2
            ),
            "Accounts that have ever churned": formatting.format_percent(
                F.col("overall_churn_rate")
            ),
        },
        {
            "Churn differs by": significant_tests(categorical_results),
            "Churned accounts differ in": significant_tests(engagement_results),
            "Top ten lifetime values": ltv.where("ltv_rank <= 10").select(
                "ltv_rank", ltv_label
            ),
        },
    )
    return kpis


def subscriptions_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned subscription table and a log of duplicate and missing NPS counts."""
    out = JobOutputs(spark, output_dir)
    raw_df = read_table(spark, data_dir, SUBSCRIPTIONS)
    accounts_df = out.table("subscriptions_clean", accounts.clean_accounts(raw_df))
    out.export(
        "subscriptions_log", accounts.compute_cleaning_metrics(raw_df, accounts_df)
    )
    return accounts_df


def mrr_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    until: date = OBSERVATION_END,
) -> DataFrame:
    """Compute monthly active customers, recurring revenue and churn, and write them as CSV."""
    return _write_trend(
        JobOutputs(spark, output_dir), _read_clean_accounts(spark, data_dir), until
    )


def mrr_movement_by_plan(
    spark: SparkSession, data_dir: str, until: date = OBSERVATION_END
) -> DataFrame:
    """Split each plan's monthly change in recurring revenue into new and churned MRR."""
    return revenue.movement_by_plan(_read_clean_accounts(spark, data_dir), until)


def ltv_by_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    until: date = OBSERVATION_END,
) -> DataFrame:
    """Estimate customer lifetime and lifetime value per plan, and write the results as CSV."""
    return _write_lifetime_value(
        JobOutputs(spark, output_dir), _read_clean_accounts(spark, data_dir), until
    )


def subscription_cohort_retention(
    spark: SparkSession, data_dir: str, until: date = OBSERVATION_END
) -> DataFrame:
    """Compute each signup cohort's retention rate for each of its first 13 months."""
    return retention.cohort_retention(_read_clean_accounts(spark, data_dir), until)


def cohort_revenue_retention(
    spark: SparkSession, data_dir: str, until: date = OBSERVATION_END
) -> DataFrame:
    """Compute the share of each signup cohort's recurring revenue retained in each month."""
    return retention.revenue_retention(_read_clean_accounts(spark, data_dir), until)


def subscription_retention_matrix(
    spark: SparkSession, data_dir: str, until: date = OBSERVATION_END
) -> DataFrame:
    """Pivot retention for the first twelve cohorts and seven months into a wide table."""
    return retention.retention_matrix(
        subscription_cohort_retention(spark, data_dir, until)
    )


def subscription_survival_curve(
    spark: SparkSession, data_dir: str, until: date = OBSERVATION_END
) -> DataFrame:
    """Estimate each plan's churn hazard and survival by month of tenure."""
    return retention.survival_curve(_read_clean_accounts(spark, data_dir), until=until)


def churn_hazard_drivers(
    spark: SparkSession, data_dir: str, until: date = OBSERVATION_END
) -> DataFrame:
    """Estimate each engagement signal's monthly churn hazard ratio, stratified by plan."""
    return hazard.fit_hazard_ratios(_read_clean_accounts(spark, data_dir), until)


def mrr_forecast_backtest(
    spark: SparkSession, data_dir: str, until: date = OBSERVATION_END
) -> DataFrame:
    """Backtest a 12-month recurring revenue forecast from each month-end against actuals."""
    return hazard.backtest_forecast(_read_clean_accounts(spark, data_dir), until)


def active_subscriptions_as_of(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return a snapshot of the subscriptions that were active on ``day``."""
    active = accounts.filter_active_on(_read_clean_accounts(spark, data_dir), day)
    return active.select("customer_id", "signup_date", "plan", "mrr", "tenure_days")


def subscriptions_right_censor(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Return a right-censored snapshot of subscriptions as of ``cutoff``, for backtesting."""
    return accounts.snapshot_as_of(
        _read_clean_accounts(spark, data_dir), cutoff
    ).select(
        "customer_id",
        "signup_date",
        "plan",
        "churn_date",
        "is_churned",
        "months_observed",
    )


def subscription_month_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    until: date = OBSERVATION_END,
) -> DataFrame:
    """Write one row per account and active month-end, as a base table for revenue reports."""
    panel = accounts.build_monthly_panel(_read_clean_accounts(spark, data_dir), until)
    return JobOutputs(spark, output_dir).table("account_months", panel)


def churn_rate_by_group(
    spark: SparkSession, data_dir: str, until: date = OBSERVATION_END
) -> DataFrame:
    """Compare churn by plan, acquisition channel and whether an NPS score was given."""
    return factors.rates_by_group(_read_clean_accounts(spark, data_dir), until)


def churn_chi_square(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test churn against plan and acquisition channel, and write the results as CSV."""
    return _write_categorical_tests(
        JobOutputs(spark, output_dir), _read_clean_accounts(spark, data_dir)
    )


def churn_welch_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare engagement between churned and active accounts, and write the results as CSV."""
    return _write_engagement_tests(
        JobOutputs(spark, output_dir), _read_clean_accounts(spark, data_dir)
    )


def engagement_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of logins, tickets and NPS for churned and active accounts."""
    return factors.engagement_boxes(_read_clean_accounts(spark, data_dir))


def churn_outreach_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rule-based monthly churn risk score per active subscription, for outreach."""
    return risk.outreach_scores(_read_clean_accounts(spark, data_dir))


def churn_risk_scores(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Fit a churn model on plan, channel, tenure and engagement; score accounts out of sample."""
    return risk.predict_churn_risk(_read_clean_accounts(spark, data_dir), folds)


def churn_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Evaluate the churn model with k-fold cross-validation."""
    return risk.cross_validate(_read_clean_accounts(spark, data_dir), folds)


def _read_clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.clean_accounts(read_table(spark, data_dir, SUBSCRIPTIONS))


def _write_trend(out: JobOutputs, accounts_df: DataFrame, until: date) -> DataFrame:
    return out.report(
        "monthly_trend", revenue.monthly_trend(accounts_df, until), ["month"]
    )


def _write_lifetime_value(
    out: JobOutputs, accounts_df: DataFrame, until: date
) -> DataFrame:
    return out.report(
        "lifetime_value", revenue.lifetime_value(accounts_df, until=until), ["ltv_rank"]
    )


def _write_categorical_tests(out: JobOutputs, accounts_df: DataFrame) -> DataFrame:
    return out.report(
        "churn_chi_square",
        mark_small_report(factors.categorical_tests(accounts_df)),
        ["variable"],
    )


def _write_engagement_tests(out: JobOutputs, accounts_df: DataFrame) -> DataFrame:
    return out.report(
        "churn_welch_tests",
        mark_small_report(factors.engagement_tests(accounts_df)),
        ["variable"],
    )

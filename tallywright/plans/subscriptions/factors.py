"""Univariate analysis of churn factors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywright.functions.tails import significance_columns
from tallywright.operators.contingency import chi_square_tests
from tallywright.operators.means import welch_tests
from tallywright.operators.outliers import box_summary
from tallywright.operators.profiling import rates_by_label
from tallywright.plans.subscriptions.accounts import OBSERVATION_END, months_observed

# Columns analyzed as potential churn factors.
CATEGORICAL_FACTORS = ("plan", "acquisition_channel")
ENGAGEMENT_METRICS = ("avg_logins_per_month", "support_tickets_opened", "nps_score")


def rates_by_group(accounts: DataFrame, until: date = OBSERVATION_END) -> DataFrame:
    """Compute churn rates per account and per customer-month, by plan, channel and NPS response."""
    rates = rates_by_label(
        accounts.withColumn(
            "nps_answered", F.expr("IF(nps_score IS NULL, 'No', 'Yes')")
        ),
        [*CATEGORICAL_FACTORS, "nps_answered"],
        F.col("is_churned"),
        customer_months=months_observed(until),
    )
    return rates.selectExpr(
        "variable",
        "label",
        "rows AS accounts",
        "events AS churned",
        "rate AS churn_rate",
        "events / customer_months AS monthly_churn_rate",
        "overall_rate",
    )


def categorical_tests(accounts: DataFrame) -> DataFrame:
    """Run chi-square tests of independence between churn and each categorical factor."""
    results = chi_square_tests(accounts, CATEGORICAL_FACTORS, "is_churned")
    return results.withColumns(significance_columns(decimals=5))


def engagement_tests(accounts: DataFrame) -> DataFrame:
    """Compare each engagement metric between churned and active accounts with Welch's t-test."""
    column_mapping = {
        "n1": "n_churned",
        "n2": "n_active",
        "mean1": "mean_churned",
        "mean2": "mean_active",
    }
    results = welch_tests(accounts, ENGAGEMENT_METRICS, F.col("is_churned"))
    return results.withColumnsRenamed(column_mapping).withColumns(
        significance_columns(decimals=5)
    )


def engagement_boxes(accounts: DataFrame) -> DataFrame:
    """Compute box plot statistics of each engagement metric for churned and active accounts."""
    return box_summary(accounts, ENGAGEMENT_METRICS, ["is_churned"])

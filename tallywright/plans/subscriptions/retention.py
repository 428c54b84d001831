"""Cohort retention and survival analysis. Accounts are pre-aggregated before exploding by month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywright.functions.dates import month_start, months_apart
from tallywright.functions.numbers import count_where, sum_money
from tallywright.operators.reshape import aggregate, to_wide
from tallywright.operators.windows import running_window
from tallywright.plans.subscriptions.accounts import OBSERVATION_END, snapshot_as_of

_COHORT_PERIOD_KEYS = ["cohort_month", "month_offset"]


def cohort_retention(
    accounts: DataFrame, until: date = OBSERVATION_END, max_offset: int = 12
) -> DataFrame:
    """Compute each signup cohort's retention rate at the end of each observed month."""
    return aggregate(
        _cohort_months(accounts, until, max_offset),
        _COHORT_PERIOD_KEYS,
        cohort_size=F.sum("accounts"),
        retained=count_where(F.col("still_subscribed"), "accounts"),
    ).selectExpr("*", "retained / cohort_size AS retained_pct")


def revenue_retention(
    accounts: DataFrame, until: date = OBSERVATION_END, max_offset: int = 12
) -> DataFrame:
    """Compute retention like ``cohort_retention``, weighting accounts by recurring revenue."""
    cohort_months = _cohort_months(accounts, until, max_offset)
    return aggregate(
        cohort_months.selectExpr("*", "IF(still_subscribed, mrr, 0) AS kept_mrr"),
        _COHORT_PERIOD_KEYS,
        cohort_mrr=sum_money("mrr"),
        retained_mrr=sum_money("kept_mrr"),
    ).withColumn("retained_share", F.try_divide("retained_mrr", "cohort_mrr"))


def retention_matrix(
    retention: DataFrame, num_cohorts: int = 12, num_offsets: int = 7
) -> DataFrame:
    """Pivot the earliest cohorts and months of ``cohort_retention`` to one column per month."""
    offset_columns = [f"offset_{index}" for index in range(num_offsets)]
    pivoted = to_wide(
        retention, "cohort_month", "month_offset", "retained_pct", offset_columns
    )
    return pivoted.orderBy("cohort_month").limit(num_cohorts)


def survival_curve(
    accounts: DataFrame, group_col: str = "plan", until: date = OBSERVATION_END
) -> DataFrame:
    """Compute Kaplan-Meier estimates of each group's hazard and survival by month of tenure.

    Active accounts are right-censored: they stay in the risk set through their last observed month.
    """
    duration_counts = aggregate(
        snapshot_as_of(accounts.dropna(subset=group_col), until),
        [group_col, "months_observed"],
        accounts=F.count("*"),
        lost=F.count_if("is_churned"),
    )
    at_risk_window = running_window([group_col], [F.desc("months_observed")])
    previous_duration = F.lag("months_observed", default=0).over(
        Window.partitionBy(group_col).orderBy("months_observed")
    )
    # Fill gaps between observed durations, where the risk set is constant and no account churns.
    monthly_hazards = (
        duration_counts.withColumn("at_risk", F.sum("accounts").over(at_risk_window))
        .withColumn("previous", previous_duration)
        .withColumn(
            "tenure_month", F.expr("explode(sequence(previous + 1, months_observed))")
        )
        .withColumn("churned", F.expr("IF(tenure_month = months_observed, lost, 0)"))
        .selectExpr(
            group_col,
            "tenure_month",
            "at_risk",
            "churned",
            "churned / at_risk AS hazard",
        )
    )
    survival = F.product(1 - F.col("hazard")).over(
        running_window([group_col], ["tenure_month"])
    )
    return monthly_hazards.withColumn("survival", survival)


def _cohort_months(accounts: DataFrame, until: date, max_offset: int) -> DataFrame:
    """Aggregate accounts by cohort and churn month, then explode to one row per observed month."""
    by_churn_month = aggregate(
        accounts,
        [
            month_start("signup_date").alias("cohort_month"),
            months_apart("signup_date", "churn_date").alias("churn_offset"),
        ],
        accounts=F.count("*"),
        mrr=sum_money("mrr"),
    )
    return (
        by_churn_month.withColumn(
            "month_offset", F.explode(F.lit(list(range(max_offset + 1))))
        )
        .where(F.col("month_offset") <= months_apart("cohort_month", F.lit(until)))
        .selectExpr(
            "*",
            "churn_offset IS NULL OR churn_offset > month_offset AS still_subscribed",
        )
    )

"""Monthly recurring revenue (MRR) and lifetime value.

Balances are cumulative sums of monthly signups and churn, so accounts are scanned once and
never cross joined with months. Amounts stay decimal until the final cast, so a plan whose
accounts have all churned closes at exactly 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywright.functions.dates import month_start
from tallywright.functions.numbers import MONEY_TYPE, sum_money
from tallywright.operators.calendar import fill_calendar
from tallywright.operators.reshape import aggregate, merge_single_row_frames
from tallywright.operators.windows import Windowed
from tallywright.plans.subscriptions.accounts import OBSERVATION_END, months_observed

# An account whose churn date precedes its signup was never active and does not affect balances.
_VALID_DATE_ORDER = "(churn_date IS NULL OR churn_date >= signup_date)"


def monthly_trend(accounts: DataFrame, until: date = OBSERVATION_END) -> DataFrame:
    """Compute month-end active customers and MRR, and the monthly logo churn rate.

    ``churned`` counts every churn date in the month, including accounts that signed up in the
    same month and are therefore not counted in ``opening``.
    """
    # This unpartitioned window holds only one row per month.
    month_window = Window.orderBy("month")
    balances = _monthly_movements(accounts, [], until).select(
        "month",
        F.sum(F.expr("opened - closed")).over(month_window).alias("active_customers"),
        F.sum(F.expr("new_mrr - churned_mrr"))
        .over(month_window)
        .cast("double")
        .alias("mrr"),
        "churned",
        F.sum("signups").over(month_window).alias("signups_so_far"),
    )
    return (
        balances.where("signups_so_far > 0")
        .drop("signups_so_far")
        .withColumn("opening", F.lag("active_customers").over(month_window))
        .withColumn("logo_churn_rate", F.try_divide("churned", "opening"))
    )


def movement_by_plan(accounts: DataFrame, until: date = OBSERVATION_END) -> DataFrame:
    """Compute opening, new, churned and closing MRR and the MRR churn rate per plan and month."""
    valid_accounts = accounts.where(f"plan IS NOT NULL AND {_VALID_DATE_ORDER}")
    net_change = F.expr("new_mrr - churned_mrr")
    closing_mrr = F.sum(net_change).over(Window.partitionBy("plan").orderBy("month"))
    mrr_columns = ("opening_mrr", "new_mrr", "churned_mrr", "closing_mrr")
    return (
        _monthly_movements(valid_accounts, ["plan"], until)
        .withColumns(
            {"opening_mrr": closing_mrr - net_change, "closing_mrr": closing_mrr}
        )
        .select("plan", "month", *[F.col(name).cast("double") for name in mrr_columns])
        .withColumn("mrr_churn_rate", F.try_divide("churned_mrr", "opening_mrr"))
    )


def lifetime_value(
    accounts: DataFrame, by: str = "plan", until: date = OBSERVATION_END
) -> DataFrame:
    """Estimate customer lifetime and lifetime value (LTV) per group, and rank groups by LTV.

    The churn rate is churn per observed customer-month. Using the share of churned accounts
    instead would bias the estimate in favor of groups with newer accounts.
    """
    group_metrics = aggregate(
        accounts.dropna(subset=by),
        [by],
        churned=F.count_if("is_churned"),
        customer_months=F.sum(months_observed(until)),
        avg_mrr=F.try_divide(sum_money("mrr"), F.count("mrr")),
    ).selectExpr("*", "churned / customer_months AS monthly_churn_rate")
    estimates = group_metrics.selectExpr(
        "*",
        "try_divide(1, monthly_churn_rate) AS avg_lifetime_months",
        "try_divide(avg_mrr, monthly_churn_rate) AS estimated_ltv",
    )
    return (
        Windowed.over(estimates)
        .with_rank("ltv_rank", [F.desc("estimated_ltv"), by])
        .frame
    )


def summarize_kpis(
    accounts: DataFrame, cleaning_metrics: DataFrame, trend: DataFrame
) -> DataFrame:
    """Build a single row of KPIs from ``compute_cleaning_metrics`` and ``monthly_trend`` output."""
    return merge_single_row_frames(
        cleaning_metrics.selectExpr(
            "raw_rows", "clean_rows AS accounts", "nps_missing AS missing_nps"
        ),
        aggregate(
            trend,
            [],
            current_mrr=F.zeroifnull(F.max_by("mrr", "month")),
            avg_logo_churn=F.avg("logo_churn_rate"),
        ),
        aggregate(
            accounts, [], overall_churn_rate=F.avg(F.col("is_churned").cast("int"))
        ),
    )


def _monthly_movements(
    accounts: DataFrame, by: Sequence[str], until: date
) -> DataFrame:
    """Aggregate signups and churn per group for every month. ``month`` is the month-end date."""
    events = accounts.selectExpr(
        *by,
        f"{_VALID_DATE_ORDER} AS counts",
        f"CAST(mrr AS {MONEY_TYPE}) AS mrr",
        "stack(2, true, signup_date, false, churn_date) AS (is_signup, day)",
    ).where("day IS NOT NULL")
    monthly_totals = aggregate(
        events,
        [*by, month_start("day").alias("month")],
        signups=F.expr("count_if(is_signup)"),
        churned=F.expr("count_if(NOT is_signup)"),
        opened=F.expr("count_if(counts AND is_signup)"),
        closed=F.expr("count_if(counts AND NOT is_signup)"),
        new_mrr=F.expr("sum(IF(counts AND is_signup, mrr, NULL))"),
        churned_mrr=F.expr("sum(IF(counts AND NOT is_signup, mrr, NULL))"),
    )
    gap_filled = fill_calendar(monthly_totals, "month", "month", by, through=until)
    return gap_filled.withColumn("month", F.last_day("month"))

"""Account cleaning and point-in-time snapshots.

An account is active from its signup date up to, but not including, its churn date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywright.functions.dates import is_active_on, months_apart
from tallywright.operators.duplicates import deduplicate_profiles
from tallywright.operators.reshape import aggregate, merge_single_row_frames

OBSERVATION_END = date(2024, 12, 31)


def clean_accounts(subscriptions: DataFrame) -> DataFrame:
    """Deduplicate account profiles, keeping the lowest ``customer_id`` for each.

    Nulls are not imputed. Low-usage accounts give a Net Promoter Score (NPS) less often, so a
    missing ``nps_score`` is a signal that imputation would hide.
    """
    return deduplicate_profiles(subscriptions, "customer_id").drop("copies")


def compute_cleaning_metrics(
    subscriptions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return a one-row summary of row counts, duplicates removed and NPS nulls after cleaning."""
    counts = merge_single_row_frames(
        aggregate(subscriptions, [], raw_rows=F.count("*")),
        aggregate(accounts, [], clean_rows=F.count("*"), with_nps=F.count("nps_score")),
    )
    return counts.selectExpr(
        "raw_rows",
        "raw_rows - clean_rows AS duplicates_removed",
        "clean_rows - with_nps AS nps_missing",
        "try_divide(clean_rows - with_nps, clean_rows) AS nps_missing_share",
        "clean_rows",
    )


def audit_accounts(subscriptions: DataFrame) -> DataFrame:
    """Unpivot the counts from ``compute_cleaning_metrics`` into ``metric`` and ``row_count``."""
    metrics = compute_cleaning_metrics(subscriptions, clean_accounts(subscriptions))
    return metrics.drop("nps_missing_share").unpivot([], None, "metric", "row_count")


def months_observed(until: date) -> Column:
    """Count calendar months from signup to churn (``until`` if active), with a minimum of 1."""
    return F.greatest(
        months_apart("signup_date", F.coalesce("churn_date", F.lit(until))), F.lit(1)
    )


def filter_active_on(accounts: DataFrame, as_of_date: date) -> DataFrame:
    """Filter to accounts active on ``as_of_date`` and add their ``tenure_days``."""
    active = accounts.where(
        is_active_on(F.col("signup_date"), F.col("churn_date"), F.lit(as_of_date))
    )
    return active.withColumn(
        "tenure_days", F.datediff(F.lit(as_of_date), "signup_date")
    )


def snapshot_as_of(accounts: DataFrame, cutoff: date) -> DataFrame:
    """Return accounts as of ``cutoff``, excluding later signups and right-censoring later churn."""
    censored_churn_date = F.when(F.col("churn_date") <= cutoff, F.col("churn_date"))
    return (
        accounts.where(F.col("signup_date") <= cutoff)
        .withColumn("churn_date", censored_churn_date)
        .withColumn("is_churned", F.isnotnull("churn_date"))
        .withColumn("months_observed", months_observed(cutoff))
    )


def build_monthly_panel(
    accounts: DataFrame, until: date = OBSERVATION_END
) -> DataFrame:
    """Return one row per account for each month-end on which it is active, through ``until``.

    Exploding a month sequence per account avoids both a range join and a shuffle.
    """
    # The number of active month-ends equals the month boundaries crossed from signup to end_date.
    end_date = F.least("churn_date", F.date_add(F.lit(until), 1))
    churns_next_month = months_apart("month", "churn_date").eqNullSafe(1)
    return (
        accounts.withColumn("month_ends", months_apart("signup_date", end_date))
        .where("month_ends > 0")
        .withColumn("month_offset", F.expr("explode(sequence(0, month_ends - 1))"))
        .withColumn("month", F.last_day(F.add_months("signup_date", "month_offset")))
        .withColumn("churns_next_month", churns_next_month)
        .select(
            "customer_id", "month", "plan", "mrr", "month_offset", "churns_next_month"
        )
    )

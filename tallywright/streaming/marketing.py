"""Live tables for campaign performance and A/B test monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywright.functions.dates import week_start
from tallywright.functions.numbers import sum_money, total
from tallywright.operators.proportions import z_test
from tallywright.operators.reshape import aggregate
from tallywright.plans.marketing.experiment import arm_counts
from tallywright.streaming.live_table import LiveTable
from tallywright.streaming.repeats import deduplicate_stream


def weekly_channel_returns(campaign_days_df: DataFrame, table_dir: str) -> LiveTable:
    """Build a live table of spend, conversions, revenue, CAC and ROAS by week and channel.

    The median is unknown while rows are still arriving, so null spend is counted, not imputed.
    """
    weekly_df = aggregate(
        deduplicate_stream(campaign_days_df.where("channel IS NOT NULL")),
        [week_start("report_date").alias("week_start"), "channel"],
        missing_spend_rows=F.count_if(F.isnull("spend")),
        total_spend=sum_money("spend"),
        total_conversions=total("conversions"),
        total_revenue=sum_money("revenue"),
    )
    ratios = {
        "cac": F.try_divide("total_spend", "total_conversions"),
        "roas": F.try_divide("total_revenue", "total_spend"),
    }
    return LiveTable.of_totals(table_dir, weekly_df.withColumns(ratios))


def experiment_monitor(users_df: DataFrame, table_dir: str) -> LiveTable:
    """Build a live table of arm sizes, traffic split, lift and z-test statistics.

    There is no significance flag, because stopping at the first small p-value (peeking) would
    inflate the false positive rate.
    """

    def compute_metrics(counts_df: DataFrame) -> DataFrame:
        return z_test(counts_df).selectExpr(
            *counts_df.columns,
            "try_divide(n2, n1 + n2) AS treatment_share",
            "abs_lift",
            "z_stat",
            "bround(p_value, 4) AS p_value",
        )

    return LiveTable.of_totals(table_dir, arm_counts(users_df), compute_metrics)

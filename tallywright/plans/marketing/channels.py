"""Cleaning of daily campaign metrics and ranking of channels by return on ad spend (ROAS).

Channel and campaign ratios are computed as ratios of sums. Averaging daily ratios would let a day
with near-zero spend dominate the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywright.functions.numbers import count_where, sum_money, total
from tallywright.operators.duplicates import count_copies
from tallywright.operators.imputation import fill_with_group_median
from tallywright.operators.profiling import count_metrics, dedup_counts
from tallywright.operators.reshape import aggregate
from tallywright.operators.windows import Windowed
from tallywright.sources.checkpoints import stage


def deduplicate_campaign_days(campaign_days: DataFrame) -> DataFrame:
    """Deduplicate rows, count occurrences in ``copies`` and stage the result for reuse."""
    return stage(count_copies(campaign_days))


def impute_spend(deduplicated_days: DataFrame) -> DataFrame:
    """Impute null spend in ``deduplicate_campaign_days`` output with the channel median."""
    return fill_with_group_median(
        deduplicated_days.drop("copies"), "spend", ["channel"]
    )


def audit_campaign_days(deduplicated_days: DataFrame) -> DataFrame:
    """Return row, duplicate and null-spend counts for ``deduplicate_campaign_days`` output."""
    return count_metrics(
        deduplicated_days,
        **dedup_counts(),
        spend_missing=F.count_if(F.isnull("spend")),
        clean_rows=F.count("*"),
    )


def audit_campaign_days_with_imputation(deduplicated_days: DataFrame) -> DataFrame:
    """Return the ``audit_campaign_days`` metrics plus the number of imputed spend values.

    Imputation requires a non-null channel with at least one non-null spend.
    """
    channel_counts = aggregate(
        deduplicated_days,
        ["channel"],
        copies=F.sum("copies"),
        days=F.count("*"),
        known=F.count("spend"),
    ).selectExpr("*", "days - known AS missing")
    return count_metrics(
        channel_counts,
        raw_rows=total("copies"),
        duplicates_removed=total("copies") - total("days"),
        spend_missing=total("missing"),
        spend_filled=count_where(
            F.expr("channel IS NOT NULL AND known > 0"), "missing"
        ),
        clean_rows=total("days"),
    )


def funnel_ratios() -> dict[str, Column]:
    """Return CTR, conversion rate, cost per conversion and ROAS expressions, null if undefined."""
    return {
        "ctr": F.try_divide("clicks", "impressions"),
        "cvr": F.try_divide("conversions", "clicks"),
        "cac": F.try_divide("spend", "conversions"),
        "roas": F.try_divide("revenue", "spend"),
    }


def aggregate_performance(days: DataFrame, group_cols: list[str]) -> DataFrame:
    """Aggregate spend, conversions, revenue and funnel ratios by group, excluding null channels."""
    totals = aggregate(
        days.where("channel IS NOT NULL"),
        group_cols,
        spend=sum_money("spend"),
        conversions=total("conversions"),
        revenue=sum_money("revenue"),
        impressions=total("impressions"),
        clicks=total("clicks"),
    )
    renames = {name: f"total_{name}" for name in ("spend", "conversions", "revenue")}
    with_ratios = totals.withColumns(funnel_ratios())
    return with_ratios.drop("impressions", "clicks").withColumnsRenamed(renames)


def channel_summary(days: DataFrame) -> DataFrame:
    """Return each channel's totals, funnel ratios, break-even flag, and ROAS and CAC ranks."""
    channels = aggregate_performance(days, ["channel"]).withColumn(
        "breaks_even", F.col("roas") >= 1
    )
    return (
        Windowed.over(channels)
        .with_rank("roas_rank", _roas_sort_order())
        .with_rank("cac_rank", [F.asc_nulls_last("cac"), "channel"])
        .frame
    )


def top_channels_daily_revenue(
    days: DataFrame, top_n: int = 3, summary: DataFrame | None = None
) -> DataFrame:
    """Return daily revenue for the ``top_n`` channels by ROAS, ranked from ``summary`` if given."""
    top_channels = (
        (summary or aggregate_performance(days, ["channel"]))
        .orderBy(*_roas_sort_order())
        .limit(top_n)
    )
    top_channel_days = days.join(
        F.broadcast(top_channels.select("channel")), "channel", "left_semi"
    )
    return aggregate(
        top_channel_days, ["report_date", "channel"], revenue=sum_money("revenue")
    )


def get_top_campaigns(days: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each channel's ``top_n`` paid campaigns by ROAS, along with the channel's ROAS."""
    # Spark applies a limit on the row number before the shuffle, so no task gets a whole channel.
    roas_window = Window.partitionBy("channel").orderBy(F.desc("roas"), "campaign_id")
    top_campaigns = (
        aggregate_performance(days, ["channel", "campaign_id"])
        .where("total_spend > 0")
        .withColumn("campaign_rank", F.row_number().over(roas_window))
        .where(F.col("campaign_rank") <= top_n)
    )
    channel_roas = aggregate_performance(days, ["channel"]).selectExpr(
        "channel", "roas AS channel_roas"
    )
    return top_campaigns.join(channel_roas, "channel").select(
        "channel",
        "campaign_id",
        "total_spend",
        "total_revenue",
        "roas",
        "channel_roas",
        "campaign_rank",
    )


def _roas_sort_order() -> list[Column | str]:
    return [F.desc_nulls_last("roas"), "channel"]

"""Marketing jobs that read ``channel_performance``, ``ab_test`` and ``events`` from a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywright.concurrency import run_concurrently
from tallywright.functions import formatting
from tallywright.operators.reshape import union_with_label, to_long
from tallywright.plans.marketing import attribution, budget, channels, experiment
from tallywright.sources.outputs import JobOutputs, mark_small_report
from tallywright.sources.schemas import CAMPAIGN_DAYS, EVENTS, EXPERIMENT
from tallywright.sources.tables import read_table

_CHANNEL_FINDINGS = ("total_spend", "total_conversions", "total_revenue", "cac", "roas")
_ARM_FINDINGS = ("users", "conversions", "conversion_rate")
_TEST_FINDINGS = ("abs_lift", "relative_lift", "ci_low", "ci_high", "z_stat", "p_value")


def marketing_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full marketing study, write all outputs and return the findings in long format."""
    out = JobOutputs(spark, output_dir)
    users = read_table(spark, data_dir, EXPERIMENT)
    deduplicated_days = _read_deduplicated_days(spark, data_dir)
    days = channels.impute_spend(deduplicated_days)

    def write_channel_reports() -> DataFrame:
        channel_summary = _write_channel_summary(out, days)
        trend = channels.top_channels_daily_revenue(days, summary=channel_summary)
        out.export(
            "top_channel_trend", mark_small_report(trend), ["report_date", "channel"]
        )
        return channel_summary

    summary, arm_summary, test_result, *_ = run_concurrently(
        spark,
        write_channel_reports,
        lambda: _write_arm_summary(out, users),
        lambda: _write_test(out, users),
        lambda: out.export(
            "quality_log",
            channels.audit_campaign_days_with_imputation(deduplicated_days),
            ["metric"],
        ),
        lambda: out.export(
            "conversion_by_device",
            experiment.conversion_by_segment(users),
            ["device", "arm"],
        ),
    )
    findings = {
        "channel": _unpivot_metrics(summary, F.col("channel"), _CHANNEL_FINDINGS),
        "arm": _unpivot_metrics(arm_summary, F.col("arm"), _ARM_FINDINGS),
        "test": _unpivot_metrics(test_result, F.lit("checkout"), _TEST_FINDINGS),
    }
    return out.report(
        "findings", union_with_label("section", findings), ["section", "name", "metric"]
    )


def channel_funnel_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the daily campaign metrics and add CTR, CVR, CAC and ROAS to each row."""
    return _read_clean_days(spark, data_dir).withColumns(channels.funnel_ratios())


def channel_roi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank channels by ROAS and cost per conversion, and write the summary as CSV."""
    return _write_channel_summary(
        JobOutputs(spark, output_dir), _read_clean_days(spark, data_dir)
    )


def top_channel_trend(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return daily revenue for the top channels by ROAS."""
    return channels.top_channels_daily_revenue(_read_clean_days(spark, data_dir), top)


def top_campaigns_per_channel(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return each channel's top campaigns by ROAS."""
    return channels.get_top_campaigns(_read_clean_days(spark, data_dir), top)


def channel_budget_reallocation(
    spark: SparkSession,
    data_dir: str,
    max_change: float = 0.3,
    min_elasticity: float = budget.MIN_ELASTICITY,
    max_elasticity: float = budget.MAX_ELASTICITY,
    default_elasticity: float = budget.DEFAULT_ELASTICITY,
) -> DataFrame:
    """Fit spend elasticities and propose a budget reallocation that maximizes expected revenue."""
    elasticities = min_elasticity, max_elasticity, default_elasticity
    return budget.propose_budget(
        _read_deduplicated_days(spark, data_dir), max_change, *elasticities
    )


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to channels using last-touch, first-touch and linear models."""
    return attribution.attribute_conversions(read_table(spark, data_dir, EVENTS))


def ab_arm_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each experiment arm's conversion rate with its 95% margin of error as CSV."""
    return _write_arm_summary(
        JobOutputs(spark, output_dir), read_table(spark, data_dir, EXPERIMENT)
    )


def ab_z_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test whether the new checkout changed conversion, and write the result and a summary."""
    return _write_test(
        JobOutputs(spark, output_dir), read_table(spark, data_dir, EXPERIMENT)
    )


def ab_conversion_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates by device and experiment arm."""
    return experiment.conversion_by_segment(read_table(spark, data_dir, EXPERIMENT))


def ab_device_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the effect of the new checkout differs between devices."""
    return experiment.device_interaction(read_table(spark, data_dir, EXPERIMENT))


def ab_traffic_balance(
    spark: SparkSession, data_dir: str, planned_share: float = 0.5
) -> DataFrame:
    """Check each device for sample ratio mismatch between the experiment arms."""
    return experiment.traffic_balance(
        read_table(spark, data_dir, EXPERIMENT), planned_share
    )


def ab_power_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per device whether the experiment has enough users to detect a small lift."""
    return experiment.power_check(read_table(spark, data_dir, EXPERIMENT))


def ab_bootstrap_lift(
    spark: SparkSession, data_dir: str, resamples: int = 1000
) -> DataFrame:
    """Compute bootstrap confidence intervals for the lift in conversion and session duration."""
    return experiment.bootstrap_lift(
        read_table(spark, data_dir, EXPERIMENT), resamples=resamples
    )


def _read_deduplicated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.deduplicate_campaign_days(
        read_table(spark, data_dir, CAMPAIGN_DAYS)
    )


def _read_clean_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.impute_spend(_read_deduplicated_days(spark, data_dir))


def _write_channel_summary(out: JobOutputs, days: DataFrame) -> DataFrame:
    return out.report("channel_summary", channels.channel_summary(days), ["roas_rank"])


def _write_arm_summary(out: JobOutputs, users: DataFrame) -> DataFrame:
    return out.report("arm_summary", experiment.arm_summary(users), ["arm"])


def _write_test(out: JobOutputs, users: DataFrame) -> DataFrame:
    test_result = out.report("checkout_test", experiment.conversion_test(users))
    ci_bounds = [
        formatting.format_percent(F.col(bound), 2) for bound in ("ci_low", "ci_high")
    ]
    out.summary(
        "checkout_verdict",
        test_result,
        {
            "Control converts": _format_conversion(arm=1),
            "Treatment converts": _format_conversion(arm=2),
            "Lift in points": formatting.format_percent(F.col("abs_lift"), 2),
            "Its 95% interval": F.concat(ci_bounds[0], F.lit(" to "), ci_bounds[1]),
            "Lift relative to control": formatting.format_percent(
                F.col("relative_lift")
            ),
            "z": formatting.number(F.col("z_stat"), 3),
            "p": formatting.number(F.col("p_value"), 4),
            "Significant at 0.05": F.when(F.col("significant"), "yes").otherwise("no"),
        },
    )
    return test_result


def _unpivot_metrics(
    df: DataFrame, name_col: Column, metrics: tuple[str, ...]
) -> DataFrame:
    unpivoted = to_long(df.withColumn("name", name_col), metrics, ["name"])
    return unpivoted.withColumnRenamed("variable", "metric")


def _format_conversion(arm: int) -> Column:
    counts = [formatting.number(F.col(f"{prefix}{arm}")) for prefix in "xn"]
    return F.format_string(
        "%s (%s of %s users)", formatting.format_percent(F.col(f"p{arm}"), 2), *counts
    )

"""Analysis of the checkout A/B test. The input has one row per user and needs no cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywright.functions.tails import normal_two_sided_p_value, significance_columns
from tallywright.operators import proportions
from tallywright.operators.bootstrap import resampled_means
from tallywright.operators.reshape import aggregate, to_long
from tallywright.operators.windows import Windowed
from tallywright.sources.checkpoints import materialize
from tallywright.sources.local import create_local_dataframe

CONTROL, TREATMENT = "control", "treatment"
OUTCOMES = ("converted", "session_duration_sec")
TARGET_LIFTS_PCT = (2, 5, 10)
# Stricter than the alpha for effect tests, because this check runs routinely and on every device.
IMBALANCE_ALPHA = 0.001


def arm_summary(users: DataFrame) -> DataFrame:
    """Return users, conversions and the conversion rate with its 95% margin of error per arm."""
    margin = proportions.rate_margin_of_error(F.col("conversion_rate"), F.col("users"))
    return _aggregate_conversions(users, ["arm"]).withColumn("margin", margin)


def conversion_by_segment(users: DataFrame, segment: str = "device") -> DataFrame:
    """Return conversion rates by segment and arm, with the lift over the segment's control arm."""
    rates = _aggregate_conversions(users.dropna(subset=segment), [segment, "arm"])
    with_control_rate = Windowed.over(rates, [segment]).with_group_values(
        control_rate=F.max(_value_for_arm(CONTROL, "conversion_rate"))
    )
    return with_control_rate.frame.selectExpr(
        *rates.columns, "conversion_rate - control_rate AS lift_over_control"
    )


def arm_counts(users: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count users and conversions for control (``n1``, ``x1``) and treatment (``n2``, ``x2``)."""
    in_control, in_treatment = (F.col("arm") == arm for arm in (CONTROL, TREATMENT))
    converted = F.col("converted") == 1
    return aggregate(
        _filter_experiment_arms(users).dropna(subset=["arm", *group_cols]),
        group_cols,
        n1=F.count_if(in_control),
        x1=F.count_if(in_control & converted),
        n2=F.count_if(in_treatment),
        x2=F.count_if(in_treatment & converted),
    )


def conversion_test(users: DataFrame) -> DataFrame:
    """Run a two-proportion z-test on conversion and return one row with lift and significance."""
    test_result = proportions.z_test(arm_counts(users))
    arm_cols = ["n1", "x1", "p1", "n2", "x2", "p2"]
    lift_cols = ["abs_lift", "relative_lift", "ci_low", "ci_high"]
    return test_result.select(*arm_cols, *lift_cols, "z_stat", "p_value").withColumns(
        significance_columns(decimals=4)
    )


def device_interaction(users: DataFrame) -> DataFrame:
    """Test for heterogeneity of lift across devices and return a single row."""
    test_result = proportions.heterogeneity_test(arm_counts(users, ["device"]))
    return test_result.withColumnRenamed("strata", "devices").withColumns(
        significance_columns(decimals=5)
    )


def traffic_balance(users: DataFrame, planned_share: float = 0.5) -> DataFrame:
    """Test each device for sample ratio mismatch (SRM) against the planned treatment share.

    A significant result means assignment is broken for that device and the arms are not comparable.
    """
    standard_error = proportions.rate_margin_of_error(
        F.lit(planned_share), F.expr("n1 + n2"), z=1
    )
    return (
        arm_counts(users, ["device"])
        .selectExpr("device", "n1", "n2", "n2 / (n1 + n2) AS treatment_share")
        .withColumn(
            "z_stat",
            F.try_divide(F.col("treatment_share") - planned_share, standard_error),
        )
        .withColumn("p_value", normal_two_sided_p_value(F.col("z_stat")))
        .withColumns(significance_columns(decimals=5, level=IMBALANCE_ALPHA))
    )


def power_check(
    users: DataFrame, lifts_pct: Sequence[int] = TARGET_LIFTS_PCT
) -> DataFrame:
    """Compare the smaller arm with the required sample size for each device and relative lift."""
    required_per_arm = proportions.required_sample_size(
        F.col("control_rate"), F.col("lift_pct") / 100
    )
    return (
        arm_counts(users, ["device"])
        .withColumn("lift_pct", F.explode(F.lit(list(lifts_pct))))
        .withColumn("control_rate", F.try_divide("x1", "n1"))
        .select(
            "device",
            "lift_pct",
            "control_rate",
            required_per_arm.alias("needed_per_arm"),
            F.least("n1", "n2").alias("smaller_arm"),
        )
        .withColumn("enough", F.expr("coalesce(smaller_arm >= needed_per_arm, false)"))
    )


def bootstrap_lift(
    users: DataFrame,
    outcomes: Sequence[str] = OUTCOMES,
    resamples: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Return treatment mean minus control mean per outcome, with a 95% percentile bootstrap CI."""
    values = to_long(_filter_experiment_arms(users), outcomes, ["arm"]).dropna()
    value_counts = materialize(
        aggregate(values, ["variable", "arm", "value"], occurrences=F.count("*"))
    )
    arm_stats = aggregate(
        value_counts,
        ["variable", "arm"],
        n=F.sum("occurrences"),
        mean=F.expr("sum(value * occurrences) / sum(occurrences)"),
    )
    mean_diff = F.max(_value_for_arm(TREATMENT, "mean")) - F.max(
        _value_for_arm(CONTROL, "mean")
    )
    observed = aggregate(
        arm_stats,
        ["variable"],
        n_control=F.max(_value_for_arm(CONTROL, "n")),
        n_treatment=F.max(_value_for_arm(TREATMENT, "n")),
        lift=mean_diff,
    )
    bootstrap_means = resampled_means(
        value_counts, ["variable", "arm"], resamples, seed
    )
    # Each percentile aggregates only one row per resample.
    intervals = aggregate(
        aggregate(bootstrap_means, ["variable", "resample"], lift=mean_diff),
        ["variable"],
        ci_low=F.percentile("lift", 0.025),
        ci_high=F.percentile("lift", 0.975),
    )
    return (
        create_local_dataframe(
            users.sparkSession, [(name,) for name in outcomes], "variable string"
        )
        .join(observed.join(intervals, "variable"), "variable", "left")
        .fillna(0, ["n_control", "n_treatment"])
        .withColumnRenamed("variable", "metric")
    )


def _aggregate_conversions(users: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return aggregate(
        users,
        group_cols,
        users=F.count("*"),
        conversions=F.sum("converted"),
        conversion_rate=F.avg("converted"),
    )


def _filter_experiment_arms(users: DataFrame) -> DataFrame:
    return users.where(F.col("arm").isin(CONTROL, TREATMENT))


def _value_for_arm(arm: str, column: str) -> Column:
    return F.when(F.col("arm") == arm, F.col(column))

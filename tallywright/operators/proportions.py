"""Statistical inference on conversion rates.

The two-arm functions take counts: users ``n1`` and conversions ``x1`` of the control arm, and
``n2`` and ``x2`` of the treatment arm. Statistics with a zero denominator are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywright.functions.tails import (
    Z_95,
    chi_square_p_value,
    normal_two_sided_p_value,
)
from tallywright.operators.reshape import aggregate
from tallywright.operators.windows import Windowed

Z_POWER_80 = 0.8416


def rate_margin_of_error(rate: Column, trials: Column, z: float = Z_95) -> Column:
    """Return the half-width of the normal-approximation confidence interval for a rate."""
    return z * F.sqrt(F.try_divide(rate * (1 - rate), trials))


def with_lift(counts_df: DataFrame) -> DataFrame:
    """Add the rates ``p1`` and ``p2``, ``abs_lift`` and its unpooled ``lift_variance``."""
    rates_df = counts_df.selectExpr(
        "*", "try_divide(x1, n1) AS p1", "try_divide(x2, n2) AS p2"
    )
    return rates_df.selectExpr(
        "*",
        "p2 - p1 AS abs_lift",
        "try_divide(p1 * (1 - p1), n1) + try_divide(p2 * (1 - p2), n2) AS lift_variance",
    )


def z_test(counts_df: DataFrame, z: float = Z_95) -> DataFrame:
    """Add the lift, its confidence interval and a two-sided two-proportion z-test.

    The test pools the variance under the null hypothesis of equal rates. The interval is unpooled.
    """
    margin = z * F.sqrt("lift_variance")
    pooled_stderr = F.expr(
        "sqrt(pooled * (1 - pooled) * (try_divide(1, n1) + try_divide(1, n2)))"
    )
    test_cols = {
        "relative_lift": F.try_divide("abs_lift", "p1"),
        "ci_low": F.col("abs_lift") - margin,
        "ci_high": F.col("abs_lift") + margin,
        "z_stat": F.try_divide("abs_lift", pooled_stderr),
    }
    return (
        with_lift(counts_df)
        .selectExpr("*", "try_divide(x1 + x2, n1 + n2) AS pooled")
        .withColumns(test_cols)
        .withColumn("p_value", normal_two_sided_p_value(F.col("z_stat")))
        .drop("pooled", "lift_variance")
    )


def heterogeneity_test(counts_df: DataFrame) -> DataFrame:
    """Run Cochran's Q test for equal lift across strata, given one row of counts per stratum.

    Returns ``strata``, ``pooled_lift``, ``q_stat``, ``dof`` and ``p_value``. Strata with a missing
    arm or zero variance cannot be weighted and are excluded.
    """
    lifts_df = with_lift(counts_df).where("lift_variance > 0")
    weighted = Windowed.over(lifts_df).with_group_values(
        lift_sum=F.expr("sum(abs_lift / lift_variance)"),
        weight=F.expr("sum(1 / lift_variance)"),
    )
    is_testable = F.count("*") > 1
    return aggregate(
        weighted.frame.selectExpr("*", "lift_sum / weight AS pooled"),
        [],
        strata=F.count("*"),
        pooled_lift=F.max("pooled"),
        q_stat=F.when(
            is_testable, F.expr("sum(pow(abs_lift - pooled, 2) / lift_variance)")
        ),
        dof=F.when(is_testable, F.count("*") - 1),
    ).withColumn("p_value", chi_square_p_value(F.col("q_stat"), F.col("dof")))


def required_sample_size(rate: Column, relative_lift: Column) -> Column:
    """Return the users per arm needed to detect a lift at two-sided alpha 0.05 with power 0.8.

    The result is null if the effect size is zero or the target rate would exceed 1.
    """
    target_rate = rate * (1 + relative_lift)
    numerator = (Z_95 + Z_POWER_80) ** 2 * (
        rate * (1 - rate) + target_rate * (1 - target_rate)
    )
    return F.when(
        target_rate <= 1, F.ceil(F.try_divide(numerator, F.pow(target_rate - rate, 2)))
    )

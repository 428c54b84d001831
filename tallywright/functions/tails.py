"""Tail probabilities (p-values) of test statistics.

Spark SQL has no distribution functions, so these call the Apache Commons Math library that ships
with Spark. The calls use reflection and are intended for aggregated rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNIFICANCE_LEVEL = 0.05
Z_95 = 1.96

# Above this threshold, the normal approximation is more accurate than the computed beta function.
_NORMAL_APPROX_DOF = 1e8


def normal_two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value of a chi-square statistic."""
    return _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)


def student_t_two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of ``t`` under Student's t-distribution."""
    exact = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t * t), dof / 2, F.lit(0.5)
    )
    return F.when(dof > _NORMAL_APPROX_DOF, normal_two_sided_p_value(t)).otherwise(
        exact
    )


def significance_columns(
    decimals: int, level: float = SIGNIFICANCE_LEVEL
) -> dict[str, Column]:
    """Return ``withColumns`` expressions that round ``p_value`` and add ``significant``.

    Significance is evaluated on the unrounded p-value.
    """
    return {
        "p_value": F.bround("p_value", decimals),
        "significant": F.coalesce(F.col("p_value") < level, F.lit(False)),
    }


def _call_special_function(class_name: str, method: str, *arguments: Column) -> Column:
    result = F.try_reflect(
        F.lit(f"org.apache.commons.math3.special.{class_name}"),
        F.lit(method),
        *[argument.cast("double") for argument in arguments],
    )
    # try_reflect returns null for both null arguments and failures. Failures must raise instead.
    all_non_null = F.size(F.array_compact(F.array(*arguments))) == len(arguments)
    error = F.raise_error(f"{method} could not compute a tail probability")
    return F.when(
        all_non_null, F.coalesce(F.nanvl(result.cast("double"), F.lit(None)), error)
    )

"""Welch's t-tests and correlations, computed for all numeric variables in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywright.functions.numbers import clamp, has_multiple_values
from tallywright.functions.tails import student_t_two_sided_p_value
from tallywright.operators.reshape import aggregate, to_long
from tallywright.sources.local import create_local_dataframe


def welch_tests(
    df: DataFrame, variables: Sequence[str], in_first_group: Column
) -> DataFrame:
    """Run Welch's two-sided t-test per variable, comparing ``in_first_group`` rows with the rest.

    Returns ``n1``, ``n2``, ``mean1``, ``mean2``, ``t_stat``, ``dof`` and ``p_value``. Nulls are
    excluded per variable, and rows with a null condition belong to neither group. The test result
    is null if a group has fewer than two values or both groups have zero variance.
    """
    long_df = to_long(
        df.withColumn("_first", in_first_group), variables, ["_first"]
    ).selectExpr(
        "variable",
        "IF(_first, value, NULL) AS value1",
        "IF(NOT _first, value, NULL) AS value2",
    )
    stats_df = aggregate(
        long_df,
        ["variable"],
        n1=F.count("value1"),
        n2=F.count("value2"),
        mean1=F.avg("value1"),
        mean2=F.avg("value2"),
        v1=_variance_of_mean("value1"),
        v2=_variance_of_mean("value2"),
    )
    test_cols = {
        "t_stat": F.expr("try_divide(mean1 - mean2, sqrt(v1 + v2))"),
        "dof": F.expr(
            "IF(v1 + v2 > 0, pow(v1 + v2, 2) / (v1 * v1 / (n1 - 1) + v2 * v2 / (n2 - 1)), NULL)"
        ),
    }
    variables_df = create_local_dataframe(
        df.sparkSession, [(name,) for name in variables], "variable string"
    )
    return (
        variables_df.join(
            stats_df.withColumns(test_cols).drop("v1", "v2"), "variable", "left"
        )
        .fillna(0, ["n1", "n2"])
        .withColumn(
            "p_value", student_t_two_sided_p_value(F.col("t_stat"), F.col("dof"))
        )
    )


def correlation_matrix(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation ``corr`` for each pair of ``var_x`` and ``var_y``.

    Uses the ``pair_count`` rows where both are non-null, and is null if either is constant there.
    """
    pairs_df = (
        df.select(F.array(*variables).cast("array<double>").alias("values"))
        .select("values", F.posexplode("values").alias("j", "y"))
        .select(
            "j", "y", F.posexplode(F.slice("values", 1, F.col("j") + 1)).alias("i", "x")
        )
        .dropna()
    )
    pearson = F.expr(
        "IF(i = j, 1, try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y))))"
    )
    upper_triangle_df = aggregate(
        pairs_df,
        ["i", "j"],
        pair_count=F.count("*"),
        corr=F.when(
            has_multiple_values("x") & has_multiple_values("y"),
            clamp(pearson, -1.0, 1.0),
        ),
    )
    cells = [
        (x, y, min(i, j), max(i, j))
        for (i, x), (j, y) in product(enumerate(variables), repeat=2)
    ]
    matrix_df = create_local_dataframe(
        df.sparkSession, cells, "var_x string, var_y string, i int, j int"
    )
    return (
        matrix_df.join(upper_triangle_df, ["i", "j"], "left")
        .drop("i", "j")
        .fillna(0, ["pair_count"])
    )


def _variance_of_mean(column: str) -> Column:
    variance = F.when(has_multiple_values(column), F.var_samp(column)).otherwise(0.0)
    return F.when(F.count(column) > 1, variance / F.count(column))

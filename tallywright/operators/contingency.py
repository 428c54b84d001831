"""Contingency tables and chi-square tests of categorical variables against a categorical outcome.

Nulls are handled per variable: a row is excluded from a variable's table only if that variable or
the outcome is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywright.functions.tails import chi_square_p_value
from tallywright.operators.joins import Lookup
from tallywright.operators.reshape import aggregate, to_long
from tallywright.operators.windows import Windowed
from tallywright.sources.local import create_local_dataframe


def crosstab(df: DataFrame, variables: Sequence[str], outcome: str) -> DataFrame:
    """Return ``observed`` and ``expected`` counts per variable, label and outcome.

    Empty cells are included.
    """
    cells = _observed_cells(df, variables, outcome)
    labels = cells.select("variable", "label", "label_rows").distinct()
    outcomes = cells.select(
        "variable", outcome, "outcome_rows", "table_rows"
    ).distinct()
    join_keys = ["variable", "label", outcome]
    return (
        Lookup(outcomes, ["variable"])
        .attach_to(labels)
        .join(cells.select(*join_keys, "observed"), join_keys, "left")
        .select(
            *join_keys,
            F.zeroifnull("observed").alias("observed"),
            _expected_count().alias("expected"),
        )
    )


def chi_square_tests(
    df: DataFrame, variables: Sequence[str], outcome: str, yates: bool = True
) -> DataFrame:
    """Run Pearson's test of independence per variable, returning ``chi2``, ``dof`` and ``p_value``.

    With ``yates``, 2x2 tables get Yates' continuity correction. A table that is empty or has a
    single row or column cannot be tested: its statistic is 0 and its p-value is 1.
    """
    table_stats = aggregate(
        _observed_cells(df, variables, outcome).withColumn(
            "expected", _expected_count()
        ),
        ["variable"],
        cells=F.count("*"),
        # Cell proportions sum to 1 per label and per outcome, so these sums are distinct counts.
        labels=F.expr("bigint(rint(sum(observed / label_rows)))"),
        outcomes=F.expr("bigint(rint(sum(observed / outcome_rows)))"),
        occupied_part=F.expr("sum(pow(observed - expected, 2) / expected)"),
        # An empty cell contributes its expected count, so the full grid is never needed.
        empty_part=F.expr("max(table_rows) - sum(expected)"),
        gap=F.expr("max(abs(observed - expected))"),
    )
    chi2 = F.expr("occupied_part + IF(cells < labels * outcomes, empty_part, 0)")
    dof = F.expr("(labels - 1) * (outcomes - 1)")
    if yates:
        # All four cells have the same |observed - expected|, so the correction is a single factor.
        chi2 *= F.when(
            dof == 1, F.expr("IF(gap > 0.5, pow(1 - 0.5 / gap, 2), 0)")
        ).otherwise(1)
    test_stats = table_stats.select("variable", chi2.alias("chi2"), dof.alias("dof"))

    variable_names = create_local_dataframe(
        df.sparkSession, [(name,) for name in variables], "variable string"
    )
    p_value = chi_square_p_value(F.col("chi2"), F.col("dof"))
    return (
        variable_names.join(test_stats, "variable", "left")
        .fillna(0)
        .withColumn("p_value", F.when(F.col("dof") > 0, p_value).otherwise(1.0))
    )


def _observed_cells(df: DataFrame, variables: Sequence[str], outcome: str) -> DataFrame:
    unpivoted = (
        to_long(df, variables, [outcome], "string")
        .withColumnRenamed("value", "label")
        .dropna()
    )
    cells = aggregate(unpivoted, ["variable", "label", outcome], observed=F.count("*"))
    row_count = F.sum("observed")
    return (
        Windowed.over(cells, ["variable"])
        .with_group_values(table_rows=row_count)
        .with_group_values("label", label_rows=row_count)
        .with_group_values(outcome, outcome_rows=row_count)
        .frame
    )


def _expected_count() -> Column:
    return F.expr("double(label_rows) * outcome_rows / table_rows")

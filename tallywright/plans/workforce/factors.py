"""Univariate analysis of attrition factors on cleaned staff records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywright.functions.labels import map_values
from tallywright.functions.tails import significance_columns
from tallywright.operators import contingency, means
from tallywright.operators.joins import Lookup
from tallywright.operators.profiling import rates_by_label
from tallywright.operators.quantiles import column_medians, group_medians
from tallywright.operators.reshape import aggregate, union_with_label, to_long
from tallywright.operators.scaling import min_max_scale
from tallywright.operators.scoring import scorecard
from tallywright.plans.workforce.cleaning import has_left
from tallywright.sources.checkpoints import stage

# Input columns for each analysis.
RATE_GROUPS = ("overtime", "job_satisfaction", "department")
CATEGORICAL_FACTORS = ("overtime", "department", "job_level")
NUMERIC_FACTORS = (
    "job_satisfaction",
    "work_life_balance",
    "monthly_income",
    "years_since_last_promotion",
    "distance_from_home_km",
    "years_at_company",
)
CORRELATED_VARIABLES = (
    "age",
    "monthly_income",
    "years_at_company",
    "years_since_last_promotion",
    "distance_from_home_km",
    "job_satisfaction",
    "work_life_balance",
    "environment_satisfaction",
    "training_times_last_year",
)

# Monthly base pay of each job level.
BASE_INCOME = {1: 2800.0, 2: 4200.0, 3: 6000.0, 4: 8500.0, 5: 12000.0}
# Income below this fraction of the company median counts as low pay.
LOW_PAY_RATIO = 0.7


def overall_rate(staff: DataFrame) -> DataFrame:
    """Return the headcount and overall attrition rate as a single row."""
    rate = F.try_divide(F.count_if(has_left()), F.count("*"))
    return aggregate(staff, [], employees=F.count("*"), attrition_rate=rate)


def rates_by_group(staff: DataFrame) -> DataFrame:
    """Compute the attrition rate per group, alongside the company-wide rate."""
    rounded_satisfaction = F.bround("job_satisfaction", 1).cast("decimal(38, 1)")
    labelled = staff.withColumn("job_satisfaction", rounded_satisfaction)
    return rates_by_label(labelled, RATE_GROUPS, has_left()).withColumnsRenamed(
        {"rows": "employees", "events": "leavers", "rate": "attrition_rate"}
    )


def crosstab(staff: DataFrame) -> DataFrame:
    """Cross-tabulate each categorical factor by attrition, with observed and expected counts."""
    return contingency.crosstab(staff, CATEGORICAL_FACTORS, "attrition")


def categorical_tests(staff: DataFrame) -> DataFrame:
    """Run a chi-square test of independence between attrition and each categorical factor."""
    tests = contingency.chi_square_tests(staff, CATEGORICAL_FACTORS, "attrition")
    return tests.withColumns(significance_columns(decimals=5))


def numeric_tests(staff: DataFrame) -> DataFrame:
    """Run Welch's t-test on each numeric factor by attrition, excluding unknown outcomes."""
    known_outcomes = staff.where(F.col("attrition").isin("Yes", "No"))
    return (
        means.welch_tests(known_outcomes, NUMERIC_FACTORS, has_left())
        .drop("n1", "n2")
        .withColumnsRenamed(
            {"mean1": "mean_attrition_yes", "mean2": "mean_attrition_no"}
        )
        .withColumns(significance_columns(decimals=5))
    )


def correlations(staff: DataFrame) -> DataFrame:
    """Compute the correlation matrix of the numeric variables."""
    return means.correlation_matrix(staff, CORRELATED_VARIABLES)


def findings(
    overall: DataFrame,
    categorical: DataFrame,
    numeric: DataFrame,
    drivers: DataFrame,
    top_n: int = 3,
) -> DataFrame:
    """Union the overall metrics, significant test statistics and top-ranked coefficients."""
    sections = {
        "overall": to_long(overall, overall.columns),
        "chi_square": categorical.where("significant").select("variable", "chi2"),
        "welch": numeric.where("significant").select("variable", "t_stat"),
        "logistic": drivers.where(F.col("driver_rank") <= top_n).select(
            "feature", "coefficient"
        ),
    }
    return union_with_label(
        "section", {name: df.toDF("name", "value") for name, df in sections.items()}
    )


def rule_scores(staff: DataFrame) -> DataFrame:
    """Compute each employee's rule-based attrition risk score, raw and min-max scaled to [0, 1]."""
    median_income = column_medians(staff, ["monthly_income"])["monthly_income"]
    # Each rule is a (condition, risk points) pair.
    rules = [
        (F.col("job_satisfaction") <= 2, 1.3),
        (F.col("work_life_balance") <= 2, 1.0),
        (F.col("overtime") == "Yes", 1.1),
        (F.col("years_since_last_promotion") >= 5, 0.9),
        (F.col("distance_from_home_km") >= 20, 0.6),
        (F.col("monthly_income") < LOW_PAY_RATIO * F.lit(median_income), 0.8),
        (F.col("years_at_company") <= 1, 0.7),
        (F.col("job_level") >= 4, -0.5),
    ]
    scores = staff.select("employee_id", scorecard(rules).alias("risk_points"))
    return min_max_scale(scores, "risk_points", "risk_scaled")


def compare_pay(staff: DataFrame) -> DataFrame:
    """Compare each employee's pay with their job level's base pay and their peer group median."""
    peer_keys = ["department", "job_level"]
    base_income = map_values("job_level", BASE_INCOME).alias("base_income")
    pay = stage(staff.select("employee_id", *peer_keys, "monthly_income", base_income))
    peer_medians = Lookup(
        group_medians(pay, "monthly_income", peer_keys, "peer_median"), peer_keys
    )
    return peer_medians.attach_to(pay).withColumns(
        {
            "base_ratio": F.try_divide("monthly_income", "base_income"),
            "peer_ratio": F.try_divide("monthly_income", "peer_median"),
        }
    )

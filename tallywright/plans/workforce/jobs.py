"""Workforce jobs that read ``hr_employees`` from an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywright.concurrency import run_concurrently
from tallywright.functions import formatting
from tallywright.plans.ingest.landing import open_feed
from tallywright.plans.ingest.lines import parse_lines
from tallywright.plans.workforce import cleaning, factors, matching, model
from tallywright.sources import filesystem
from tallywright.sources.checkpoints import materialize, stage
from tallywright.sources.outputs import JobOutputs, mark_small_report, significant_tests
from tallywright.sources.schemas import EMPLOYEES
from tallywright.sources.tables import read_table

_MODEL = "attrition_model"


def attrition_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full attrition study, write all outputs and return the findings."""
    out = JobOutputs(spark, output_dir)
    deduplicated = stage(_read_deduplicated_staff(spark, data_dir))
    staff = out.table("staff_clean", cleaning.impute_missing_values(deduplicated))
    drivers, categorical, numeric, overall, *_ = run_concurrently(
        spark,
        lambda: _write_drivers(out, staff),
        lambda: _write_categorical_tests(out, staff),
        lambda: _write_numeric_tests(out, staff),
        lambda: materialize(factors.overall_rate(staff)),
        lambda: out.export("quality_log", cleaning.staff_log(deduplicated)),
        lambda: out.export(
            "attrition_rates",
            factors.rates_by_group(staff),
            ["variable", F.desc("attrition_rate"), "label"],
        ),
        lambda: out.export(
            "correlations",
            mark_small_report(factors.correlations(staff)),
            ["var_x", "var_y"],
        ),
    )
    results = overall, categorical, numeric, drivers
    findings, _ = run_concurrently(
        spark,
        lambda: out.report(
            "findings",
            mark_small_report(factors.findings(*results)),
            ["section", "name"],
        ),
        lambda: _write_summary(out, *results),
    )
    return findings


def employees_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned staff table and a log of removed rows and imputed values."""
    out = JobOutputs(spark, output_dir)
    deduplicated = stage(_read_deduplicated_staff(spark, data_dir))
    out.export("staff_log", cleaning.staff_log(deduplicated))
    return out.table("staff_clean", cleaning.impute_missing_values(deduplicated))


def attrition_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare attrition by overtime, job satisfaction and department with the company-wide rate."""
    return factors.rates_by_group(_read_clean_staff(spark, data_dir))


def attrition_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each categorical factor by attrition, with observed and expected counts."""
    return factors.crosstab(_read_deduplicated_staff(spark, data_dir))


def attrition_chi_square(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test attrition against overtime, department and job level, and write the results as CSV."""
    return _write_categorical_tests(
        JobOutputs(spark, output_dir), _read_deduplicated_staff(spark, data_dir)
    )


def attrition_welch_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare six numeric factors between leavers and stayers, and write the results as CSV."""
    return _write_numeric_tests(
        JobOutputs(spark, output_dir), _read_clean_staff(spark, data_dir)
    )


def hr_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the nine numeric staff variables."""
    return factors.correlations(_read_clean_staff(spark, data_dir))


def attrition_rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each employee's attrition risk with a rule-based scorecard."""
    return factors.rule_scores(_read_clean_staff(spark, data_dir))


def pay_versus_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employee's pay with their job level's base pay and their peer group median."""
    return factors.compare_pay(_read_deduplicated_staff(spark, data_dir))


def promotion_gap_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stalled_years: int = 4,
) -> DataFrame:
    """Match employees with no recent promotion to their nearest peer, and compare attrition."""
    out = JobOutputs(spark, output_dir)
    matched = matching.match_stalled_employees(
        _read_deduplicated_staff(spark, data_dir), stalled_years
    )
    pairs = out.table("promotion_pairs", matched)
    out.export("promotion_comparison", matching.compare_pairs(pairs))
    return pairs


def hr_standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the attrition model's label and feature z-scores for each employee."""
    return model.standardize_features(_read_clean_staff(spark, data_dir))


def attrition_logistic_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the attrition model's ten features by coefficient magnitude, and write them as CSV."""
    return _write_drivers(
        JobOutputs(spark, output_dir), _read_clean_staff(spark, data_dir)
    )


def attrition_risk_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the attrition model, and write a risk score for every current employee."""
    out = JobOutputs(spark, output_dir)
    deduplicated = stage(_read_deduplicated_staff(spark, data_dir))
    return out.table(
        "attrition_risk",
        model.score_current_staff(deduplicated, _fit_and_save(out, deduplicated)),
    )


def landed_staff_risk_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the current employees in landing zone files with the saved attrition model.

    If the output directory has no complete model, first fit one on the staff table and save it.
    Malformed lines are quarantined.
    """
    out = JobOutputs(spark, output_dir)
    if not filesystem.is_complete(spark, out.path(_MODEL)):
        _fit_and_save(out, stage(_read_deduplicated_staff(spark, data_dir)))
    parsed = parse_lines(open_feed(spark, data_dir, "employees").lines(), EMPLOYEES)
    out.table("employees_rejected_lines", parsed.rejected)
    saved_model = model.load_model(spark, out.path(_MODEL))
    risk_scores = model.score_current_staff(
        parsed.records.drop("line_id").distinct(), saved_model
    )
    return out.table("landed_staff_risk", risk_scores)


def attrition_drivers_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one attrition model per department to compare drivers across departments."""
    return model.drivers_by_department(_read_clean_staff(spark, data_dir))


def attrition_driver_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select statistically significant attrition drivers by backward elimination."""
    return model.select_drivers(_read_clean_staff(spark, data_dir))


def attrition_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Evaluate the attrition model with k-fold cross-validation."""
    return model.cross_validate(_read_clean_staff(spark, data_dir), folds)


def _read_deduplicated_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.deduplicate_staff(read_table(spark, data_dir, EMPLOYEES))


def _read_clean_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_staff(read_table(spark, data_dir, EMPLOYEES))


def _fit_and_save(
    out: JobOutputs, deduplicated: DataFrame
) -> model.AttritionModel | None:
    fitted_model = model.AttritionModel.fit(deduplicated)
    model.save_model(out.spark, fitted_model, out.path(_MODEL))
    return fitted_model


def _write_categorical_tests(out: JobOutputs, staff: DataFrame) -> DataFrame:
    return out.report(
        "attrition_chi_square",
        mark_small_report(factors.categorical_tests(staff)),
        ["variable"],
    )


def _write_numeric_tests(out: JobOutputs, staff: DataFrame) -> DataFrame:
    sort_order = [F.asc_nulls_last("p_value"), "variable"]
    return out.report(
        "attrition_welch_tests",
        mark_small_report(factors.numeric_tests(staff)),
        sort_order,
    )


def _write_drivers(out: JobOutputs, staff: DataFrame) -> DataFrame:
    return out.report(
        "attrition_drivers",
        mark_small_report(model.rank_drivers(staff)),
        ["driver_rank"],
    )


def _write_summary(
    out: JobOutputs,
    overall: DataFrame,
    categorical: DataFrame,
    numeric: DataFrame,
    drivers: DataFrame,
) -> None:
    coefficient_text = formatting.number(F.col("coefficient"), 3)
    effect_text = F.format_string(
        "%s %s (%s)", "feature", "direction", coefficient_text
    )
    metric_lines = {
        "Employees": formatting.number(F.col("employees")),
        "Attrition rate": formatting.format_percent(F.col("attrition_rate")),
    }
    list_sections = {
        "Attrition differs by": significant_tests(categorical),
        "Leavers differ in": significant_tests(numeric),
        "Strong factor": drivers.where("driver_rank <= 3").select(
            "driver_rank", effect_text
        ),
    }
    out.summary("summary", overall, metric_lines, list_sections)

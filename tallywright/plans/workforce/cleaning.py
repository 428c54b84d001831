"""Staff record cleaning: deduplicate profiles, then impute two columns with their medians."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywright.operators.duplicates import deduplicate_profiles
from tallywright.operators.imputation import fill_nulls
from tallywright.operators.profiling import count_metrics, dedup_counts
from tallywright.operators.quantiles import column_medians
from tallywright.sources.checkpoints import stage

IMPUTED_COLUMNS = ("job_satisfaction", "distance_from_home_km")


def has_left() -> Column:
    """Return whether the employee has left, or null if ``attrition`` is null."""
    return F.col("attrition") == "Yes"


def deduplicate_staff(employees: DataFrame) -> DataFrame:
    """Keep one row per profile, with its lowest employee ID and its row count in ``copies``."""
    return deduplicate_profiles(employees, "employee_id")


def fill_values(deduplicated: DataFrame) -> dict[str, float | None]:
    """Compute the company-wide medians used to impute job satisfaction and distance from home."""
    return column_medians(deduplicated, IMPUTED_COLUMNS)


def impute_missing_values(deduplicated: DataFrame) -> DataFrame:
    """Impute nulls in ``deduplicate_staff`` output. Stage the input first, as it is read twice."""
    return fill_nulls(deduplicated.drop("copies"), fill_values(deduplicated))


def clean_staff(employees: DataFrame) -> DataFrame:
    """Deduplicate profiles and impute missing job satisfaction and distance from home."""
    return impute_missing_values(stage(deduplicate_staff(employees)))


def staff_log(deduplicated: DataFrame) -> DataFrame:
    """Count removed duplicates and values to impute, given ``deduplicate_staff`` output."""
    return count_metrics(
        deduplicated,
        **dedup_counts(),
        job_satisfaction_missing=F.count_if(F.isnull("job_satisfaction")),
        distance_missing=F.count_if(F.isnull("distance_from_home_km")),
        clean_rows=F.count("*"),
    )

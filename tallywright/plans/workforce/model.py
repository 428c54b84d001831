"""Logistic regression model that predicts attrition from ten features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywright.functions.hashing import assign_fold
from tallywright.functions.labels import flag
from tallywright.functions.tails import Z_95
from tallywright.operators.evaluation import classification_metrics
from tallywright.operators.imputation import fill_nulls
from tallywright.operators.logistic import (
    LogisticModel,
    LogisticRegression,
    fit_coefficients_by_group,
    probability,
)
from tallywright.operators.scaling import standardize
from tallywright.plans.workforce import cleaning
from tallywright.sources import filesystem
from tallywright.sources.checkpoints import stage
from tallywright.sources.local import create_local_dataframe

LABEL = "attrition_flag"
# Model features.
FEATURES = (
    "job_satisfaction",
    "work_life_balance",
    "environment_satisfaction",
    "overtime_flag",
    "years_since_last_promotion",
    "distance_from_home_km",
    "monthly_income",
    "years_at_company",
    "job_level",
    "training_times_last_year",
)
# Direction labels for positive and non-positive coefficients.
RAISES_RISK = "increases attrition risk"
LOWERS_RISK = "decreases attrition risk"

_REGRESSION = LogisticRegression(LABEL, FEATURES)
# Coefficients equal to this many decimals are tied, as any difference is floating-point error.
_TIE_DECIMALS = 10


def with_flags(staff: DataFrame) -> DataFrame:
    """Add binary attrition and overtime flags. Any value but ``Yes``, including null, maps to 0."""
    flags = {
        LABEL: flag(cleaning.has_left()),
        "overtime_flag": flag(F.col("overtime") == "Yes"),
    }
    return staff.withColumns(flags)


def standardize_features(staff: DataFrame) -> DataFrame:
    """Return each employee's label and feature z-scores."""
    return standardize(
        with_flags(staff).select("employee_id", LABEL, *FEATURES), FEATURES
    )


def rank_drivers(staff: DataFrame) -> DataFrame:
    """Rank features by absolute standardized coefficient and label each effect's direction."""
    model = _REGRESSION.fit(with_flags(staff))
    coefficients = model.coefficients if model else {}
    ranked = sorted(
        coefficients.items(), key=lambda c: (-round(abs(c[1]), _TIE_DECIMALS), c[0])
    )
    return create_local_dataframe(
        staff.sparkSession,
        [
            (
                feature,
                coefficient,
                RAISES_RISK if coefficient > 0 else LOWERS_RISK,
                rank,
            )
            for rank, (feature, coefficient) in enumerate(ranked, start=1)
        ],
        "feature string, coefficient double, direction string, driver_rank int",
    )


def drivers_by_department(staff: DataFrame) -> DataFrame:
    """Fit a model for each department that has both label classes and return the coefficients."""
    drivers = fit_coefficients_by_group(_REGRESSION, with_flags(staff), "department")
    return drivers.withColumnsRenamed({"rows": "employees", "positives": "leavers"})


def select_drivers(staff: DataFrame) -> DataFrame:
    """Run backward elimination and return each feature's elimination round or final coefficient."""
    model, dropped = _REGRESSION.eliminate(with_flags(staff), min_strength=Z_95)
    rows = [
        (
            (name, dropped.index(name) + 1, None)
            if name in dropped
            else (name, None, coefficient)
        )
        for name, coefficient in (model.coefficients if model else {}).items()
    ]
    return create_local_dataframe(
        staff.sparkSession,
        rows,
        "feature string, dropped_round int, coefficient double",
    )


def cross_validate(staff: DataFrame, folds: int = 5) -> DataFrame:
    """Compute log-loss and AUC for each fold, using a model fitted on the other folds."""
    features = stage(
        with_flags(staff).select(
            assign_fold("employee_id", folds).alias("fold"), LABEL, *FEATURES
        )
    )
    predictions = _REGRESSION.score_out_of_fold(features, "fold", "log_odds")
    metrics = classification_metrics(predictions, LABEL, "log_odds", ["fold"])
    return metrics.withColumnsRenamed({"rows": "employees", "positives": "leavers"})


@dataclass(frozen=True)
class AttritionModel:
    """The fitted imputation medians, scaling parameters and weights used to score staff records."""

    fill_values: dict[str, float | None]
    regression: LogisticModel

    SCHEMA = (
        "fill_values map<string, double>, features array<string>, means array<double>, "
        "deviations array<double>, weights array<double>, employees bigint, leavers bigint"
    )

    @classmethod
    def fit(cls, deduplicated: DataFrame) -> AttritionModel | None:
        """Fit on ``deduplicate_staff`` output. Return ``None`` unless both classes are present."""
        medians = cleaning.fill_values(deduplicated)
        regression = _REGRESSION.fit(with_flags(fill_nulls(deduplicated, medians)))
        return cls(medians, regression) if regression else None

    def score(self, employees: DataFrame) -> DataFrame:
        """Add ``attrition_risk`` to staff records, imputing nulls with the training medians."""
        features = with_flags(fill_nulls(employees, self.fill_values))
        return features.withColumn(
            "attrition_risk", probability(self.regression.log_odds())
        )


def save_model(spark: SparkSession, model: AttritionModel | None, path: str) -> None:
    """Overwrite the saved model with a single-row Parquet table, or an empty one for ``None``."""
    rows = []
    if model:
        fit = model.regression
        scaling_and_weights = (
            fit.means.tolist(),
            fit.deviations.tolist(),
            fit.weights.tolist(),
        )
        rows = [
            (
                model.fill_values,
                fit.features,
                *scaling_and_weights,
                fit.rows,
                fit.positives,
            )
        ]
    model_df = create_local_dataframe(spark, rows, AttritionModel.SCHEMA)
    model_df.write.options(**filesystem.SUCCESS_MARKER_OPTIONS).parquet(
        path, mode="overwrite"
    )


def load_model(spark: SparkSession, path: str) -> AttritionModel | None:
    """Load the model written by ``save_model``, or return ``None`` if the table is empty."""
    model_row = spark.read.parquet(path).first()
    if model_row is None:
        return None
    fill_values, features, *scaling_and_weights, employees, leavers = model_row
    arrays = map(np.array, scaling_and_weights)
    return AttritionModel(
        fill_values, LogisticModel(tuple(features), *arrays, employees, leavers)
    )


def score_current_staff(
    deduplicated: DataFrame, model: AttritionModel | None
) -> DataFrame:
    """Score employees whose ``attrition`` is ``No``. Return no rows if ``model`` is ``None``."""
    current_staff = deduplicated.where(F.col("attrition") == "No")
    empty_scores = current_staff.limit(0).withColumn(
        "attrition_risk", F.lit(None).cast("double")
    )
    scores = model.score(current_staff) if model else empty_scores
    return scores.select("employee_id", "department", "attrition_risk")

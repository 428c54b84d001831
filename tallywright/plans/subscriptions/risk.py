"""Churn risk scoring with a rule-based scorecard and a logistic regression model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywright.concurrency import run_concurrently
from tallywright.functions.hashing import assign_fold
from tallywright.functions.labels import flag
from tallywright.functions.numbers import clamp
from tallywright.operators.encoding import (
    CrossFittedRates,
    log_odds,
    percentile_rank_lookup,
)
from tallywright.operators.evaluation import classification_metrics
from tallywright.operators.logistic import LogisticRegression, probability
from tallywright.operators.scoring import scorecard
from tallywright.sources.checkpoints import stage

# Baseline monthly churn risk, and the bounds that the rule-based score is clamped to.
BASE_RISK = 0.028
MIN_RISK, MAX_RISK = 0.005, 0.2

# A plan's or channel's churn rate is smoothed with a prior of this many average accounts.
PRIOR_ACCOUNTS = 20

# Model features. The churn date is excluded to prevent target leakage.
_FEATURES = (
    "tenure_rank",
    "log_tenure_rank",
    "logins_rank",
    "log_logins_rank",
    "logins_unknown",
    "log_mrr",
    "log_tickets",
    "nps",
    "nps_unanswered",
    "plan_effect",
    "channel_effect",
)


def outreach_scores(accounts: DataFrame) -> DataFrame:
    """Compute the rule-based monthly churn risk and MRR at risk for each active account."""
    # Each rule is a (condition, monthly risk adjustment) pair.
    rules = [
        (F.col("avg_logins_per_month") < 3, 0.035),
        (F.col("nps_score") < 0, 0.03),
        (F.col("support_tickets_opened") >= 3, 0.02),
        (F.col("plan") == "Enterprise", -0.018),
        (F.col("acquisition_channel") == "Sales-led", -0.012),
    ]
    return (
        accounts.where("churn_date IS NULL")
        .withColumn("points", scorecard(rules, BASE_RISK))
        .withColumn("monthly_risk", clamp(F.col("points"), MIN_RISK, MAX_RISK))
        .selectExpr(
            "customer_id", "mrr", "monthly_risk", "mrr * monthly_risk AS mrr_at_risk"
        )
    )


def out_of_fold_log_odds(accounts: DataFrame, folds: int = 5) -> DataFrame:
    """Predict each account's churn ``log_odds`` with a model fitted on the other folds.

    Every plan and channel is target encoded, regardless of cardinality. Tenure and logins are
    converted to percentile ranks so that a single outlier cannot dominate the feature's scale.
    """
    base_features = stage(_build_base_features(accounts, folds))
    rates = CrossFittedRates(base_features, folds)
    encoded_features = stage(_with_encodings(base_features, rates))

    def build_features(model_id: int) -> DataFrame:
        effects = {
            f"{name}_effect": F.col(f"{name}_{model_id}")
            for name in ("plan", "channel")
        }
        return encoded_features.withColumns({"model": F.lit(model_id), **effects})

    training = reduce(DataFrame.union, map(build_features, range(folds))).where(
        "fold <> model"
    )
    models = LogisticRegression("label", _FEATURES).fit_each(training, "model")

    def score_fold(fold: int) -> DataFrame:
        # Single-class training data produces no model, so fall back to the overall rate.
        score = (
            models[fold].log_odds() if fold in models else log_odds(rates.overall(fold))
        )
        holdout = build_features(fold).where("fold = model")
        return holdout.select(
            "customer_id", "is_churned", "label", "fold", score.alias("log_odds")
        )

    return reduce(DataFrame.union, map(score_fold, range(folds)))


def predict_churn_risk(accounts: DataFrame, folds: int = 5) -> DataFrame:
    """Return the out-of-fold probability that each account has churned."""
    predictions = out_of_fold_log_odds(accounts, folds)
    risk = probability(F.col("log_odds")).alias("churn_risk")
    return predictions.select("customer_id", "is_churned", risk)


def cross_validate(accounts: DataFrame, folds: int = 5) -> DataFrame:
    """Compute log-loss and AUC per fold for the ``predict_churn_risk`` model."""
    predictions = out_of_fold_log_odds(accounts, folds)
    metrics = classification_metrics(predictions, "label", "log_odds", ["fold"])
    return metrics.withColumnsRenamed({"rows": "accounts", "positives": "churned"})


def _build_base_features(accounts: DataFrame, folds: int) -> DataFrame:
    return accounts.select(
        "customer_id",
        "is_churned",
        F.col("is_churned").cast("int").alias("label"),
        assign_fold("customer_id", folds).alias("fold"),
        (-F.unix_date("signup_date")).cast("double").alias("seniority"),
        F.col("avg_logins_per_month").alias("logins"),
        flag(F.isnull("avg_logins_per_month")).alias("logins_unknown"),
        F.log1p("mrr").alias("log_mrr"),
        F.log1p("support_tickets_opened").alias("log_tickets"),
        F.col("nps_score").alias("nps"),
        flag(F.isnull("nps_score")).alias("nps_unanswered"),
        # Hash the categories to get null-safe join keys.
        F.xxhash64("plan").alias("plan"),
        F.xxhash64("acquisition_channel").alias("channel"),
    )


def _with_encodings(features: DataFrame, rates: CrossFittedRates) -> DataFrame:
    """Add percentile ranks and the per-fold target encodings ``plan_N`` and ``channel_N``."""
    lookups = run_concurrently(
        features.sparkSession,
        lambda: percentile_rank_lookup(features, "seniority", "tenure_rank"),
        lambda: percentile_rank_lookup(features, "logins", "logins_rank"),
        lambda: rates.effects("plan", PRIOR_ACCOUNTS),
        lambda: rates.effects("channel", PRIOR_ACCOUNTS),
    )
    encoded = reduce(
        lambda df, lookup: lookup.attach_to(df, read_once=True), lookups, features
    )
    return encoded.withColumns(
        {f"log_{name}": F.log(name) for name in ("tenure_rank", "logins_rank")}
    )

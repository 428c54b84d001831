"""Repeat purchase prediction using logistic regression on customer order history."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywright.operators.evaluation import classification_metrics
from tallywright.operators.logistic import LogisticRegression, probability
from tallywright.operators.reshape import aggregate, merge_single_row_frames
from tallywright.plans.shop.cleaning import is_sale
from tallywright.sources.checkpoints import stage

_DAYS_PER_YEAR = 365
# Point-in-time customer features. ``days_ago`` is the age of an order on the snapshot date.
_FEATURES = {
    "recency": "min(days_ago)",
    "tenure": "max(days_ago)",
    "orders": "count(days_ago)",
    "orders_in_a_year": f"count_if(days_ago < {_DAYS_PER_YEAR})",
    "orders_in_a_quarter": "count_if(days_ago < 91)",
}
# Floating-point sums depend on task order, so scores are rounded to keep them reproducible.
_SCORE_DECIMALS = 6


def forecast(orders: DataFrame, cutoff: date, horizon_days: int = 180) -> DataFrame:
    """Return purchase ``log_odds`` and the actual ``bought`` outcome per buyer as of the cutoff.

    The model is trained on two earlier snapshots whose labels were known at the cutoff: the latest
    one, and the latest one in the same season. Orders after the cutoff only affect ``bought``.
    """
    seasonal_lag = math.ceil(horizon_days / _DAYS_PER_YEAR) * _DAYS_PER_YEAR
    snapshot_dates = sorted(
        {cutoff - timedelta(lag) for lag in (0, horizon_days, seasonal_lag)}
    )
    features = stage(_build_labeled_features(orders, snapshot_dates, horizon_days))
    train_df = features.where(F.col("day") < cutoff)
    if model := LogisticRegression("label", list(_FEATURES)).fit(train_df):
        log_odds = F.round(model.log_odds(), _SCORE_DECIMALS)
    else:
        smoothed_log_odds = (
            "ln((count_if(label = 1) + 0.5D) / (count_if(label = 0) + 0.5D))"
        )
        log_odds = F.lit(train_df.selectExpr(smoothed_log_odds).first()[0])
    test_df = features.where(F.col("day") == cutoff)
    return test_df.select(
        "customer_id", F.expr("label = 1 AS bought"), log_odds.alias("log_odds")
    )


def scores(forecasts: DataFrame) -> DataFrame:
    """Convert the log-odds from ``forecast`` to purchase probabilities."""
    buy_probability = probability(F.col("log_odds")).alias("buy_probability")
    return forecasts.select("customer_id", "bought", buy_probability)


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return a single row with expected and actual buyer counts, log loss and AUC."""
    labeled = forecasts.withColumn("label", F.col("bought").cast("int"))
    metrics = classification_metrics(labeled, "label", "log_odds")
    return merge_single_row_frames(
        metrics.withColumnsRenamed({"rows": "customers", "positives": "buyers"}),
        aggregate(scores(forecasts), [], expected_buyers=F.sum("buy_probability")),
    )


def _build_labeled_features(
    orders: DataFrame, snapshot_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build features and a ``label`` for each snapshot date and customer who had bought by then."""
    sales = (
        orders.where(is_sale()).select("customer_id", "order_id", "order_date").dropna()
    )
    sales_with_offsets = (
        sales.distinct()
        .withColumn("day", F.explode(F.lit(snapshot_dates)))
        .withColumn("days_later", F.datediff("order_date", "day"))
        .withColumn("days_ago", F.expr("IF(days_later <= 0, -days_later, NULL)"))
    )
    return aggregate(
        sales_with_offsets,
        ["customer_id", "day"],
        label=F.max(F.col("days_later").between(1, horizon_days).cast("int")),
        **{name: F.log1p(F.expr(agg_expr)) for name, agg_expr in _FEATURES.items()},
    ).where("recency IS NOT NULL")

"""Monthly churn rate models: hazard ratio estimation and constant-rate forecast backtesting."""

from __future__ import annotations

from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywright.functions.dates import month_start, months_apart
from tallywright.functions.labels import flag
from tallywright.functions.numbers import MONEY_TYPE
from tallywright.operators import newton
from tallywright.operators.reshape import aggregate
from tallywright.plans.subscriptions.accounts import OBSERVATION_END, months_observed
from tallywright.sources.checkpoints import materialize
from tallywright.sources.local import create_local_dataframe

# Binary churn signals used as model features, mapped to their SQL predicates.
SIGNALS = {
    "low_logins": "avg_logins_per_month < 3",
    "negative_nps": "nps_score < 0",
    "no_survey": "nps_score IS NULL",
    "many_tickets": "support_tickets_opened >= 3",
    "sales_led": "acquisition_channel = 'Sales-led'",
}


def fit_hazard_ratios(accounts: DataFrame, until: date = OBSERVATION_END) -> DataFrame:
    """Estimate each signal's churn hazard ratio using L2-regularized Poisson regression.

    Every plan with at least one churn event has its own baseline hazard. Given the coefficients,
    the optimal baseline is the plan's churn count divided by its weighted exposure, so only the
    five coefficients are optimized, regardless of the number of plans.
    """
    signal_groups = aggregate(
        accounts.dropna(subset="plan"),
        [
            "plan",
            *(
                flag(F.expr(predicate)).alias(name)
                for name, predicate in SIGNALS.items()
            ),
        ],
        accounts=F.count("*"),
        churned=F.count_if("is_churned"),
        exposure=F.sum(months_observed(until)),
    )
    # Each plan has one row per signal combination, which bounds the window partition size.
    with_plan_total = signal_groups.selectExpr(
        "*", "sum(churned) OVER (PARTITION BY plan) AS of_plan"
    )
    training_data = materialize(with_plan_total.where("of_plan > 0"))
    account_counts, churn_counts = training_data.select(
        [
            F.array(
                *(
                    F.zeroifnull(F.sum(F.col(name) * F.col(count_col)))
                    for name in SIGNALS
                )
            )
            for count_col in ("accounts", "churned")
        ]
    ).first()
    ((coefficients, _),) = newton.minimize(
        {"all": np.zeros(len(SIGNALS))},
        lambda params: {
            "all": _compute_derivatives(
                training_data, np.array(churn_counts), params["all"]
            )
        },
        ridge=np.ones(len(SIGNALS)),
    ).values()
    return create_local_dataframe(
        accounts.sparkSession,
        zip(SIGNALS, account_counts, churn_counts, np.exp(coefficients).tolist()),
        "factor string, accounts bigint, churned bigint, hazard_ratio double",
    )


def backtest_forecast(
    accounts: DataFrame, until: date = OBSERVATION_END, horizon: int = 12
) -> DataFrame:
    """Compare forecast and actual MRR per plan for accounts active at each month-end cutoff.

    The forecast decays at the churn rate known at that cutoff. Accounts are pre-aggregated by
    signup and churn month, so the date range bounds the number of exploded rows per plan.
    """
    last_month_offset = months_apart("signup_date", F.date_add(F.lit(until), 1)) - 1
    lifetimes = aggregate(
        accounts.dropna(subset="plan").where(last_month_offset >= 0),
        [
            "plan",
            month_start("signup_date").alias("signup_month"),
            last_month_offset.alias("last_age"),
            months_apart("signup_date", "churn_date").alias("churn_age"),
        ],
        accounts=F.count("*"),
        mrr=F.sum(F.col("mrr").cast(MONEY_TYPE)),
    )
    retained_mrr_exprs = [
        f"double(zeroifnull(sum(IF(churn_age <= age + {months_ahead}, NULL, mrr))))"
        for months_ahead in range(horizon + 1)
    ]
    cutoff_metrics = aggregate(
        lifetimes.selectExpr("*", "explode(sequence(0, last_age)) AS age"),
        ["plan", F.last_day(F.add_months("signup_month", "age")).alias("cutoff")],
        monthly_churn_rate=F.expr(
            "sum(IF(churn_age <= age, accounts, 0))"
            " / sum(accounts * greatest(least(churn_age, age), 1))"
        ),
        open_mrr=F.array(*map(F.expr, retained_mrr_exprs)),
    )
    is_observed = F.last_day(F.add_months("cutoff", "months_ahead")) <= until
    return (
        cutoff_metrics.withColumn(
            "months_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
        )
        .select(
            "plan",
            "cutoff",
            "months_ahead",
            "monthly_churn_rate",
            F.expr(
                "open_mrr[0] * pow(1 - monthly_churn_rate, months_ahead) AS forecast_mrr"
            ),
            F.when(is_observed, F.expr("open_mrr[months_ahead]")).alias("actual_mrr"),
        )
        .withColumn("forecast_ratio", F.try_divide("forecast_mrr", "actual_mrr"))
    )


def _compute_derivatives(
    df: DataFrame, churn_counts: np.ndarray, weights: np.ndarray
) -> newton.Derivatives:
    """Return the loss, gradient and Hessian (a within-plan covariance) at the optimal baselines."""
    linear_predictor = " + ".join(
        f"{name} * {weight!r}D" for name, weight in zip(SIGNALS, weights.tolist())
    )
    signal_pairs = list(combinations_with_replacement(SIGNALS, 2))
    plan_stats = aggregate(
        df.selectExpr("*", f"exposure * exp({linear_predictor}) AS risk"),
        ["plan"],
        lost=F.sum("churned"),
        log_risk=F.log(F.sum("risk")),
        **{
            f"{x}_{y}": F.expr(f"sum(risk * {x} * {y}) / sum(risk)")
            for x, y in signal_pairs
        },
    )
    terms = [
        "log_risk",
        *(f"{x}_{x}" for x in SIGNALS),
        *(f"{x}_{y} - {x}_{x} * {y}_{y}" for x, y in signal_pairs),
    ]
    sums = np.array(
        plan_stats.selectExpr([f"zeroifnull(sum(lost * ({t})))" for t in terms]).first()
    )
    (loss,), expected_counts, upper_triangle = np.split(sums, [1, 1 + len(SIGNALS)])
    hessian = np.zeros((len(SIGNALS),) * 2)
    upper_indices = np.triu_indices(len(SIGNALS))
    hessian[upper_indices] = hessian.T[upper_indices] = upper_triangle
    return loss - churn_counts @ weights, expected_counts - churn_counts, hessian

"""Reallocation of a fixed marketing budget across channels.

Channel revenue is modelled as proportional to ``spend ^ elasticity``, giving diminishing returns.
Each channel is first cut by the maximum allowed, then the freed budget is allocated greedily in
small increments, in order of marginal return. The response curves are fitted to observational
data, so proposals should be validated with an experiment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywright.functions.labels import first_matching_label
from tallywright.functions.numbers import clamp
from tallywright.operators.joins import Lookup
from tallywright.operators.reshape import aggregate
from tallywright.operators.windows import Windowed
from tallywright.plans.marketing.channels import impute_spend, aggregate_performance
from tallywright.sources.checkpoints import materialize

# Enforce diminishing returns; otherwise the optimum puts the whole budget in one channel.
MIN_ELASTICITY, MAX_ELASTICITY = 0.05, 0.95
# Fallback for channels with too little spend variation to fit an elasticity.
DEFAULT_ELASTICITY = 0.5

_BANDS_PER_DOUBLING = 4
_MIN_BANDS = 3
_STEPS_PER_DIRECTION = 30
_PENNY = 0.01


def fit_elasticities(days: DataFrame) -> DataFrame:
    """Estimate each channel's ``fitted_elasticity`` of daily revenue with respect to spend.

    Daily values are normalized by their campaign's mean, since better campaigns also tend to get
    larger budgets. Days are bucketed by relative spend before the log transform, so zero-revenue
    days are included, and a weighted least squares line is fitted to the buckets.
    """
    campaign_keys = ["channel", "campaign_id"]
    paid_days = (
        days.where("spend > 0").select(*campaign_keys, "spend", "revenue").dropna()
    )
    campaign_means = aggregate(
        paid_days,
        campaign_keys,
        usual_spend=F.avg("spend"),
        usual_revenue=F.avg("revenue"),
    )
    with_means = Lookup(
        campaign_means.where("usual_revenue > 0"), campaign_keys
    ).attach_to(paid_days, "inner")
    spend_buckets = aggregate(
        with_means.selectExpr("*", "spend / usual_spend AS relative_spend"),
        ["channel", F.rint(F.log2("relative_spend") * _BANDS_PER_DOUBLING)],
        w=F.sum("usual_revenue"),
        x=F.expr("ln(sum(relative_spend * usual_revenue) / sum(usual_revenue))"),
        y=F.expr("ln(sum(revenue) / sum(usual_revenue))"),
    ).where("y IS NOT NULL")
    slope = F.try_divide(
        F.expr("sum(w) * sum(w * x * y) - sum(w * x) * sum(w * y)"),
        F.expr("sum(w) * sum(w * x * x) - sum(w * x) * sum(w * x)"),
    )
    has_enough_buckets = F.count("*") >= _MIN_BANDS
    return aggregate(
        spend_buckets, ["channel"], fitted_elasticity=F.when(has_enough_buckets, slope)
    )


def propose_budget(
    deduplicated_days: DataFrame,
    max_change: float = 0.3,
    min_elasticity: float = MIN_ELASTICITY,
    max_elasticity: float = MAX_ELASTICITY,
    default_elasticity: float = DEFAULT_ELASTICITY,
) -> DataFrame:
    """Return the proposed spend and expected revenue for each channel.

    Expects the output of ``channels.deduplicate_campaign_days``. Total spend is preserved, no
    channel changes by more than the fraction ``max_change``, and a channel below break-even never
    gets an increase. Channels without spend are unchanged. Fitted elasticities are clamped to the
    bounds, and missing ones fall back to the default.
    """
    if not 0 < max_change <= 1:
        raise ValueError(f"max_change must be above 0 and at most 1, not {max_change}")
    if not 0 <= min_elasticity <= default_elasticity <= max_elasticity <= 1:
        raise ValueError(
            "The lowest, default and highest elasticity must rise from 0 to 1"
        )
    elasticity = clamp(F.col("fitted_elasticity"), min_elasticity, max_elasticity)
    # Imputed spend counts towards the budget, but carries no signal for the elasticity fit.
    channels = materialize(
        aggregate_performance(impute_spend(deduplicated_days), ["channel"])
        .join(fit_elasticities(deduplicated_days), "channel", "left")
        .withColumn("elasticity", F.coalesce(elasticity, F.lit(default_elasticity)))
    )
    with_changes = channels.join(
        _optimize_spend_changes(channels, max_change), "channel", "left"
    )
    proposal = with_changes.fillna(0, "change").selectExpr(
        "channel",
        "total_spend AS current_spend",
        "total_revenue AS current_revenue",
        "roas",
        "fitted_elasticity",
        "elasticity",
        "elasticity * roas AS marginal_roas",
        "total_spend * (1 + change) AS proposed_spend",
        "total_spend * change AS spend_change",
        "total_revenue * pow(1 + change, elasticity) AS expected_revenue",
    )
    spend_change = F.col("spend_change")
    action = first_matching_label(
        {"increase": spend_change >= _PENNY, "decrease": spend_change <= -_PENNY},
        "hold",
    )
    return proposal.withColumn("action", action)


def _optimize_spend_changes(channels: DataFrame, max_change: float) -> DataFrame:
    """Return the relative spend ``change`` per paid channel that maximizes total revenue."""
    last_step = F.when(F.col("roas") >= 1, _STEPS_PER_DIRECTION).otherwise(0)
    revenue_before, revenue_after = (
        F.col("total_revenue")
        * F.pow(1 + step / _STEPS_PER_DIRECTION * max_change, "elasticity")
        for step in (F.col("step") - 1, F.col("step"))
    )
    steps = (
        channels.where("total_spend > 0")
        .withColumn(
            "step", F.explode(F.sequence(F.lit(1 - _STEPS_PER_DIRECTION), last_step))
        )
        .withColumn("cost", F.col("total_spend") * max_change / _STEPS_PER_DIRECTION)
        .withColumn("earns", (revenue_after - revenue_before) / F.col("cost"))
        .select("channel", "step", "cost", "earns")
    )
    ranked_steps = (
        Windowed.over(steps)
        .with_running_totals(
            [F.desc("earns"), "step", "channel"], cost_so_far=F.col("cost")
        )
        .with_group_values(freed=F.expr("sum(IF(step <= 0, cost, 0))"))
    )
    funded_fraction = clamp(F.expr("1 + (freed - cost_so_far) / cost"), 0.0, 1.0)
    change = (F.sum(funded_fraction) / _STEPS_PER_DIRECTION - 1) * max_change
    return aggregate(ranked_steps.frame, ["channel"], change=change)

"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywright.concurrency import run_concurrently
from tallywright.functions.labels import first_matching_label
from tallywright.functions.numbers import MONEY_TYPE, sum_money
from tallywright.operators.clustering import refine_clusters
from tallywright.operators.distinct_counts import aggregate_with_distinct_count
from tallywright.operators.quantiles import QUARTILES, Distribution, quantile
from tallywright.operators.reshape import aggregate
from tallywright.operators.scoring import (
    count_cut_points_below,
    approx_cut_points,
    rank_bin,
)
from tallywright.operators.windows import with_rank, with_running_totals
from tallywright.sources.checkpoints import materialize

# Customer segment labels.
CHAMPIONS = "Champions"
LOYAL = "Loyal Customers"
AT_RISK = "At Risk"
LOST = "Lost / Churned"
POTENTIAL = "Potential Loyalist"

RFM_COLUMNS = ("recency", "frequency", "monetary")
MAX_SCORE = 4

_QUARTILE_PROBABILITIES = list(QUARTILES.values())
_QUARTILE_COLUMNS = ("recency", "monetary")
_MONETARY_DECIMALS = 6
# Most customers tie on frequency, so customer_id breaks ties at the quartile boundaries.
_FREQUENCY_ORDER = ["frequency", "customer_id"]


def customer_metrics(orders: DataFrame, snapshot: date | None = None) -> DataFrame:
    """Compute days since the last order, distinct order count and revenue per customer.

    Recency is measured as of ``snapshot``, which defaults to the day after the latest order,
    including guest orders. The result is materialized because every scoring step reads it more
    than once.
    """
    customer_totals = materialize(
        aggregate_with_distinct_count(
            orders,
            ["customer_id"],
            "order_id",
            "frequency",
            last_order=F.max("order_date"),
            monetary=_monetary(),
        )
    )
    if snapshot is None:
        snapshot = customer_totals.agg(F.date_add(F.max("last_order"), 1)).first()[0]
    recency = F.datediff(F.lit(snapshot), "last_order")
    return customer_totals.where("customer_id IS NOT NULL").select(
        "customer_id", recency.alias("recency"), "frequency", "monetary"
    )


def with_scores(metrics: DataFrame) -> DataFrame:
    """Score each RFM metric from 1 (worst) to 4 (best) using exact quartiles."""
    agg_exprs = {
        "cuts": F.array(*map(quantile, _QUARTILE_PROBABILITIES)),
        "customers": F.max("value_count"),
    }
    stats, ranked = run_concurrently(
        metrics.sparkSession,
        lambda: Distribution.of_each(metrics, _QUARTILE_COLUMNS)
        .summarize(**agg_exprs)
        .collect(),
        lambda: with_rank(metrics, "frequency_rank", _FREQUENCY_ORDER),
    )
    cut_points = dict.fromkeys(_QUARTILE_COLUMNS, ()) | {
        row.variable: row.cuts for row in stats
    }
    customer_count = max((row.customers for row in stats), default=0)
    f_score = rank_bin(F.col("frequency_rank"), F.lit(customer_count), MAX_SCORE)
    return ranked.withColumns(_score_columns(cut_points, f_score)).drop(
        "frequency_rank"
    )


def with_estimated_scores(metrics: DataFrame) -> DataFrame:
    """Score like ``with_scores``, using approximate quartiles to avoid shuffling customer rows."""
    quartile_exprs = {
        name: F.percentile_approx(name, _QUARTILE_PROBABILITIES)
        for name in _QUARTILE_COLUMNS
    }
    stats = aggregate(metrics, [], customers=F.count("*"), **quartile_exprs).first()
    frequency_cuts = approx_cut_points(
        metrics, _FREQUENCY_ORDER, _QUARTILE_PROBABILITIES, stats.customers
    )
    f_score = 1 + count_cut_points_below(F.struct(*_FREQUENCY_ORDER), frequency_cuts)
    return metrics.withColumns(
        _score_columns({name: stats[name] or [] for name in quartile_exprs}, f_score)
    )


def with_segment(scores: DataFrame) -> DataFrame:
    """Add the total ``rfm_score`` and ``segment``. A high total overrides a low recency score."""
    is_lapsed = F.col("r_score") <= 2
    rules = {
        CHAMPIONS: F.col("rfm_score") >= 10,
        LOYAL: F.col("rfm_score") >= 8,
        AT_RISK: is_lapsed & (F.col("f_score") >= 3),
        LOST: is_lapsed,
    }
    with_total = scores.withColumn("rfm_score", F.expr("r_score + f_score + m_score"))
    return with_total.withColumn(
        "segment", first_matching_label(rules, default=POTENTIAL)
    )


def segment_customers(orders: DataFrame) -> DataFrame:
    """Compute each customer's RFM scores and segment from cleaned orders."""
    return with_segment(with_scores(customer_metrics(orders)))


def segment_summary(segments: DataFrame) -> DataFrame:
    """Return customer count and monetary value per non-empty segment, ranked by total value."""
    totals = aggregate(
        segments,
        ["segment"],
        customers=F.count("*"),
        avg_monetary=sum_money("monetary") / F.count("*"),
        total_monetary=sum_money("monetary"),
    )
    rank_window = Window.orderBy(F.desc("total_monetary"), "segment")
    return totals.withColumn("value_rank", F.row_number().over(rank_window))


def winback_list(segments: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank At Risk customers for outreach by monetary value and join their account details."""
    at_risk = segments.where(F.col("segment") == AT_RISK).select(
        "customer_id", *RFM_COLUMNS
    )
    ranked = with_rank(at_risk, "contact_rank", [F.desc("monetary"), "customer_id"])
    details = customers.select("customer_id", "signup_date", "acquisition_channel")
    return ranked.join(details, "customer_id", "left")


def segment_migration(orders: DataFrame, cutoff: date) -> DataFrame:
    """Count customers by their segment as of ``cutoff`` (``New`` if none) and current segment."""
    previous_segments, current_segments = run_concurrently(
        orders.sparkSession,
        lambda: segment_customers(orders.where(F.col("order_date") <= cutoff)),
        lambda: segment_customers(orders),
    )
    transitions = current_segments.selectExpr(
        "customer_id", "segment AS to_segment"
    ).join(
        previous_segments.selectExpr("customer_id", "segment AS from_segment"),
        "customer_id",
        "left",
    )
    labelled = transitions.fillna({"from_segment": "New"})
    return aggregate(labelled, ["from_segment", "to_segment"], customers=F.count("*"))


def revenue_pareto(orders: DataFrame) -> DataFrame:
    """Rank customers by descending revenue, with cumulative customer and revenue shares."""
    customer_totals = materialize(
        aggregate(
            orders.where("customer_id IS NOT NULL"),
            ["customer_id"],
            monetary=_monetary(),
        )
    )
    customer_count, total_revenue = customer_totals.agg(
        F.count("*"), sum_money("monetary")
    ).first()
    ranked = with_running_totals(
        customer_totals,
        [],
        [F.desc("monetary"), "customer_id"],
        revenue_rank=F.lit(1),
        revenue_so_far=F.col("monetary").cast(MONEY_TYPE),
    )
    return ranked.select(
        "customer_id",
        "monetary",
        "revenue_rank",
        F.try_divide("revenue_rank", F.lit(customer_count)).alias("customer_share"),
        F.try_divide(
            F.col("revenue_so_far").cast("double"), F.lit(total_revenue)
        ).alias("revenue_share"),
    )


def cluster_customers(metrics: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster customers with k-means, initialized from equal-frequency bins of monetary value.

    Features are log-transformed so that a few high spenders do not dominate the distances.
    """
    ranked = with_rank(metrics, "cluster", ["monetary", "customer_id"])
    initial_cluster = F.floor(
        (F.col("cluster") - 1) * num_clusters / max(metrics.count(), 1)
    )
    features = [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_COLUMNS]
    return refine_clusters(
        ranked.withColumn("cluster", initial_cluster), features, num_clusters
    )


def _monetary() -> Column:
    return F.round(sum_money("revenue"), _MONETARY_DECIMALS)


def _score_columns(
    cut_points: Mapping[str, Sequence[float | None]], f_score: Column
) -> dict[str, Column]:
    return {
        "r_score": MAX_SCORE
        - count_cut_points_below(F.col("recency"), cut_points["recency"]),
        "f_score": f_score,
        "m_score": 1
        + count_cut_points_below(F.col("monetary"), cut_points["monetary"]),
    }

"""Evaluation metrics for binary classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywright.operators.reshape import aggregate
from tallywright.operators.windows import with_running_totals


def classification_metrics(
    df: DataFrame, label_col: str, log_odds_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rows``, ``positives``, mean ``log_loss`` and exact ``auc`` for each group.

    The label must be 0 or 1. AUC is the fraction of correctly ranked positive-negative pairs, with
    ties counting half. A cumulative count of negatives avoids generating the pairs. Rows with a
    null score contribute only to ``rows`` and ``positives``.
    """
    score_counts_df = aggregate(
        df,
        [*by, F.col(log_odds_col).alias("score")],
        positives=F.sum(label_col),
        negatives=F.count("*") - F.sum(label_col),
    ).selectExpr("*", "int(score IS NOT NULL) AS scored")
    ranked_df = with_running_totals(
        score_counts_df, by, ["score"], negatives_so_far=F.expr("scored * negatives")
    ).selectExpr(
        "*",
        "scored * positives * (negatives_so_far - negatives / 2) AS pairs_won",
        "(positives + negatives) * log1p(exp(-abs(score)))"
        " + abs(score) * IF(score > 0, negatives, positives) AS loss",
    )
    pair_count = F.expr("double(sum(scored * positives)) * sum(scored * negatives)")
    return aggregate(
        ranked_df,
        by,
        rows=F.expr("sum(positives + negatives)"),
        positives=F.sum("positives"),
        log_loss=F.expr("try_divide(sum(loss), sum(scored * (positives + negatives)))"),
        auc=F.try_divide(F.sum("pairs_won"), pair_count),
    )

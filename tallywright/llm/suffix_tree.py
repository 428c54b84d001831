"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996), stored as an n-gram table.

The root is the smoothed unigram distribution. Every other node is a context: it stores discounted
probabilities for its frequent next words, and distributes the remaining probability mass by backing
off to its parent, the context that is one word shorter.

All probabilities are stored as a *lift*: the amount one occurrence of an n-gram adds to a text's
log10 probability, relative to the unigram model. As a context, an n-gram contributes its back-off
factor. As an explicit prediction of a next word, it cancels its context's back-off factor and
replaces the parent's probability with its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywright.llm.groups import without_tiny_tasks
from tallywright.llm.steps import interim_steps, checkpoint_to_parquet
from tallywright.operators.reshape import aggregate

_NGRAMS_PER_TASK = 500_000


def build_suffix_tree(
    unigrams: DataFrame,
    ngram_levels: Sequence[DataFrame],
    discount: float,
    min_divergence: float,
) -> DataFrame:
    """Smooth the distribution of every frequent context and prune the uninformative contexts.

    A context is retained if its count times its Kullback-Leibler divergence from its parent exceeds
    ``min_divergence`` nats per explicitly predicted word, or if any descendant is retained.

    ``unigrams`` has each word's ``key``, ``n`` and ``probability``, and ``ngram_levels`` has the
    frequent n-grams of each higher order. The checkpointed result has ``key``, ``n``, ``is_word``,
    ``is_retained`` and ``lift`` for all words, the retained contexts and the n-grams they predict.
    """
    null_columns = dict.fromkeys(["context", "suffix"], F.lit(None).cast("bigint"))
    ngrams = _union_by_name([unigrams.withColumns(null_columns), *ngram_levels])
    num_tasks = ngrams.count() // _NGRAMS_PER_TASK

    with interim_steps(unigrams.sparkSession) as outer_checkpoint:

        def checkpoint(df: DataFrame) -> DataFrame:
            return outer_checkpoint(without_tiny_tasks(df, num_tasks))

        with interim_steps(unigrams.sparkSession) as inner_checkpoint:
            counts = ngrams.join(
                ngrams.selectExpr("key AS context", "n AS seen"), "context"
            )
            discounted = counts.withColumn(
                "probability", (F.col("n") - discount) / F.col("seen")
            )
            discounted = inner_checkpoint(
                without_tiny_tasks(discounted.drop("n"), num_tasks)
            )
            lower_order = _union_by_name([unigrams, discounted]).selectExpr(
                "key AS suffix", "context AS parent", "probability AS inherited"
            )
            edges = checkpoint(discounted.join(lower_order, "suffix").drop("suffix"))
        tree = _prune_tree(ngrams, edges, len(ngram_levels), min_divergence, checkpoint)
        return checkpoint_to_parquet(without_tiny_tasks(tree, num_tasks))


def _prune_tree(
    ngrams: DataFrame,
    edges: DataFrame,
    depth: int,
    min_divergence: float,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return all words, the retained contexts and the n-grams they predict, with their lifts."""
    nodes = checkpoint(_build_context_nodes(edges, min_divergence))

    required = [nodes.where("is_telling")]
    for _ in range(depth - 2):
        required.append(
            nodes.join(required[-1].selectExpr("parent AS context"), "context", "semi")
        )
    context_keys = (
        _union_by_name(required)
        .selectExpr("explode(array(context, parent)) AS context")
        .distinct()
    )
    retained = checkpoint(
        nodes.join(context_keys, "context", "semi").select("context", "backoff")
    )

    contributions = [
        ngrams.selectExpr("key", "n", "context IS NULL AS is_word"),
        retained.selectExpr(
            "context AS key", "true AS is_retained", "log10(backoff) AS lift"
        ),
        edges.join(retained, "context").selectExpr(
            "key", "log10(probability / inherited / backoff) AS lift"
        ),
    ]
    measures = {
        "n": F.max("n"),
        "is_word": F.max("is_word"),
        "is_retained": F.count("is_retained") > 0,
        "lift": F.sum("lift"),
    }
    tree = aggregate(_union_by_name(contributions), ["key"], **measures).where(
        "is_word OR lift IS NOT NULL"
    )
    return tree.fillna({"lift": 0.0})


def _build_context_nodes(edges: DataFrame, min_divergence: float) -> DataFrame:
    """Return each context's parent, back-off factor and whether it passes the divergence test."""
    context_stats = aggregate(
        edges,
        ["context", "parent", "seen"],
        n_stated=F.count("*"),
        rest=1 - F.sum("probability"),
        parent_rest=1 - F.sum("inherited"),
        divergence=F.expr("sum(probability * ln(probability / inherited))"),
    )
    backoff = F.col("rest") / F.col("parent_rest")
    weighted_divergence = F.col("seen") * (
        F.col("divergence") + F.col("rest") * F.ln(backoff)
    )
    is_informative = weighted_divergence > min_divergence * F.col("n_stated")
    return context_stats.select(
        "context",
        "parent",
        backoff.alias("backoff"),
        is_informative.alias("is_telling"),
    )


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

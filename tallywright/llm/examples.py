"""Bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywright.operators.reshape import aggregate


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``text``, ``target`` and the hash sort key ``draw``.

    The sample depends only on the ids, not on partitioning or row order. Rows with a null id or
    label are excluded. Each id yields one example, with its mean label and minimum text.
    """
    labelled = labels.dropna(subset=["doc_id", label_column])
    targets = aggregate(
        labelled, ["doc_id"], target=F.avg(F.col(label_column).cast("double"))
    )
    sampled = (
        targets.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    joined = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    return aggregate(joined, ["draw", "target"], text=F.min("text"))

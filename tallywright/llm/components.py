"""Connected components of a graph of ids, each labelled with its smallest id."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywright.llm.groups import SaltedGroups, without_tiny_tasks
from tallywright.llm.steps import checkpoint_to_parquet

_EDGES_PER_TASK = 1_000_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest id in its component.

    ``input_edges`` has two id columns in any order and may contain duplicates and self-loops. The
    iteration count is logarithmic in component size, and no task has to hold a whole component.
    """
    edges = checkpoint_to_parquet(input_edges.toDF("node", "root"))
    num_tasks = edges.count() // _EDGES_PER_TASK
    while True:
        updated = checkpoint_to_parquet(
            without_tiny_tasks(_propagate_min_labels(edges), num_tasks)
        )
        edges = updated.select("node", "root")
        if updated.where("has_moved").isEmpty():
            return edges


def with_components(df: DataFrame, id_column: str, roots: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``kept``, true for each component's smallest id and for null ids."""
    joined = df.join(roots.toDF(id_column, "root"), id_column, "left")
    component_id = F.coalesce("root", id_column).alias("component_id")
    return joined.select(*df.columns, component_id, F.isnull("root").alias("kept"))


def union_pairs_locally(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge pairs of row indices using task-local union-find.

    Updates ``roots`` in place so that each row points to the smallest index in its component.
    """
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Run one iteration of connect, shortcut and alter (Liu and Tarjan, 2019).

    A node's parent is the minimum of itself and its neighbours. An edge from a node to its parent
    is redirected to the grandparent. Any other edge is redirected to the parents of its endpoints.
    """
    endpoints = edges.where("node <> root").select(
        F.greatest("node", "root").alias("high"),
        F.least("node", "root").alias("low"),
        F.explode(F.array("node", "root")).alias("end"),
    )
    by_endpoint = SaltedGroups(endpoints, ["end"], spread_by=["high", "low"])
    parents = (
        by_endpoint.attach(by_endpoint.agg(parent=F.min("low")))
        .groupBy("high", "low")
        .agg(
            F.min(F.when(F.col("end") == F.col("high"), F.col("parent"))).alias(
                "above_high"
            ),
            F.min(F.when(F.col("end") == F.col("low"), F.col("parent"))).alias(
                "above_low"
            ),
        )
    )
    return parents.selectExpr(
        "IF(above_high = low, high, above_high) AS node",
        "above_low AS root",
        "above_high <> low OR above_low <> low AS has_moved",
    )

"""Materialize DataFrames to shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywright.sources import filesystem
from tallywright.sources.workspace import create_scratch_dir, get_shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory for reuse by downstream steps."""
    get_shared_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    # Spark's cleaner only removes checkpoints that go out of scope while the application runs.
    checkpoint_dir = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    filesystem.delete_managed_dir(df.sparkSession, checkpoint_dir, at_exit=True)
    return checkpointed_df


def materialize_and_sum(df: DataFrame, value_col: Column) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and sum an integer expression in the same pass.

    Treat the sum as an upper bound, since retried tasks may be double-counted.
    """
    observed_df = df.observe("measure", F.sum(value_col).alias("total"))
    checkpointed_df = materialize(observed_df)
    # An ``Observation`` would block on a listener event, which a busy application may drop.
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("measure")
    return checkpointed_df, metrics.get(0) or 0


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Stage a DataFrame as Parquet. Use instead of ``materialize`` for input-sized data.

    Parquet is far smaller than a checkpoint and allows column and partition pruning in
    downstream steps.
    """
    path = create_scratch_dir(df.sparkSession)
    df.write.parquet(path, mode="append", partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)

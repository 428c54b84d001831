"""Checkpoint intermediate results of long-running jobs and release their resources.

Spark frees a step's broadcast tables and shuffle files only after the JVM garbage-collects its
query plan, and by default it triggers GC every 30 minutes. The iterative jobs in this package
complete hundreds of steps in that time, so they trigger GC more often.
"""

from __future__ import annotations

import gc
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tallywright.sources import checkpoints, filesystem
from tallywright.sources.workspace import create_scratch_dir


@dataclass
class Throttle:
    """Rate-limit a callback so that it uses at most ``time_share`` of the elapsed time."""

    time_share: float
    clock: Callable[[], float] = time.monotonic
    _due: float = float("-inf")

    def run_if_due(self, callback: Callable[[], object]) -> None:
        """Run the callback unless in cooldown, which is proportional to the last run's duration."""
        start = self.clock()
        if start >= self._due:
            callback()
            self._due = start + (self.clock() - start) / self.time_share


_CLEANUP_THROTTLE = Throttle(time_share=0.05)


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to Parquet in the shared directory, then run cleanup if it is due."""
    checkpointed = checkpoints.stage(df)
    _CLEANUP_THROTTLE.run_if_due(lambda: release_finished_steps(df.sparkSession))
    return checkpointed


@contextmanager
def interim_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a checkpoint function for large results that are read only within the ``with`` block.

    Shuffle files are released after each write, and the checkpoints are deleted on exit.
    """
    scratch_dirs = []

    def checkpoint(df: DataFrame) -> DataFrame:
        scratch_dirs.append(create_scratch_dir(spark))
        df.write.parquet(scratch_dirs[-1], mode="append")
        release_finished_steps(spark)
        return spark.read.schema(df.schema).parquet(scratch_dirs[-1])

    try:
        yield checkpoint
    finally:
        for scratch_dir in scratch_dirs:
            filesystem.delete_managed_dir(spark, scratch_dir)


def release_finished_steps(spark: SparkSession) -> None:
    """Run GC so Spark's ContextCleaner can free unused resources, then trim the native heap."""
    # Py4J proxies form reference cycles that would otherwise keep the JVM query plans alive.
    gc.collect()
    spark._jvm.java.lang.System.gc()
    trim_native_heap(spark)


def trim_native_heap(spark: SparkSession) -> bool:
    """Release native memory left over from code compilation to the OS, if the JVM supports it."""
    java = spark._jvm.java.lang
    management = spark._jvm.javax.management
    arguments = spark.sparkContext._gateway.new_array(java.Object, 4)
    arguments[0] = management.ObjectName("com.sun.management:type=DiagnosticCommand")
    arguments[1] = "systemTrimNativeHeap"
    # The implementing class is not exported, so invoke the method through the interface.
    methods = java.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    try:
        invoke.invoke(
            java.management.ManagementFactory.getPlatformMBeanServer(), arguments
        )
    except Py4JError:
        return False
    return True

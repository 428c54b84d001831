"""The working directory shared by all executors, for intermediate results and default outputs."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import SparkSession

from tallywright.sources import filesystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_SETUP_LOCK = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, set up on first use.

    Without the setting, a folder in the session's warehouse serves, if all executors can reach it.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    with _SETUP_LOCK:
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (
            current_dir and filesystem.is_subpath(spark, current_dir, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            sc.setCheckpointDir(_get_warehouse_checkpoint_dir(spark))
        return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the shared directory. It is deleted on application exit."""
    return filesystem.create_temp_dir(spark, get_shared_dir(spark))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or filesystem.join(
        get_shared_dir(spark), f"output-{uuid.uuid4().hex}"
    )


def _get_warehouse_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = filesystem.join(
        spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints"
    )
    is_cluster = not spark.sparkContext.master.startswith("local")
    if is_cluster and filesystem.is_local_path(spark, checkpoint_dir):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return checkpoint_dir

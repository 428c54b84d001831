"""SparkSession setup shared by the CLI and the tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up checkpoints that no DataFrame references any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A study generates more classes than the default codegen cache of 100 entries holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site triples the time it takes to build a column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tallywright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()

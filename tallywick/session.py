"""SparkSession builder and the default configuration used by the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing a Python call site for every column makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One monitor micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let Spark clean up checkpoint files once the application no longer references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Results do not depend on this config, so any session works."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    ).getOrCreate()

"""SparkSession factory with the recommended settings for this library."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Results do not depend on these settings; they only save time and storage.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# In local mode, small files are worth splitting and throughput matters more than GC pauses.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.sql.files.openCostInBytes": "128k",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}


def build_session(
    app_name: str = "foldwright",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    local_settings = LOCAL_SETTINGS if master and master.startswith("local") else {}
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **local_settings, **(settings or {})}
    ).getOrCreate()

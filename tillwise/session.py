"""Spark session setup with tuned defaults. Job results do not depend on any of these settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Takes effect only if Python starts the JVM; spark-submit has its own option.
    "spark.driver.memory": "4g",
    # A refresh compiles several hundred classes, and a small cache forces many to be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs several JVM round trips per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

QUERY_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid writing small results as many tiny files.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4m",
}

CLUSTER_DEFAULTS = {
    # Streaming state holds one stock count per store and product, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Query settings from spark-submit or ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("tillwise").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in (QUERY_DEFAULTS | _defaults_for_master(spark)).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _defaults_for_master(spark: SparkSession) -> dict[str, str]:
    """Return the defaults for local or cluster mode.

    Local mode uses one task per core for shuffles and file listing. Cluster parallelism is left to the operator.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return CLUSTER_DEFAULTS
    parallelism_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
    )
    return dict.fromkeys(parallelism_keys, str(sc.defaultParallelism))

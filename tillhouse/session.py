"""A Spark session tuned for the jobs. Job results do not depend on this configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One shop can make up a third of a table, so splitting skewed partitions is worth a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A warehouse build generates several hundred classes, and streams reuse theirs every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The streaming state that tracks previously seen events is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Partition discovery on a day-partitioned table would otherwise launch one task per day.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Capturing a Python call site for each expression dominates planning time for wide models.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from ``config`` or ``spark-submit``."""
    options = {**RECOMMENDED_CONFIG, **(config or {})}
    return SparkSession.builder.appName("tillhouse").config(map=options).getOrCreate()

"""Spark session configuration and concurrent execution of independent jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

PUSHED_KEYS = 500
# Addresses repeat their ancestors' names, which this codec compresses far better than the default.
PARQUET_CODEC = "zstd"

RUNTIME_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Address text compresses well and is costly to analyze, so even small partitions are CPU-heavy.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A table has at most 100 region partitions, too few to justify a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Push down each value of an IN list to Parquet, not just the min/max range.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(PUSHED_KEYS),
}

START_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply `RUNTIME_SETTINGS` and core-based parallelism without overriding existing settings."""
    cores = spark.sparkContext.defaultParallelism
    partitions = 2 * cores if is_local(spark) else max(4 * cores, 200)
    parallelism_settings = {
        "spark.sql.shuffle.partitions": partitions,
        # A file stream re-lists each micro-batch's files, by default with one task per file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 2 * cores,
    }
    for key, value in (RUNTIME_SETTINGS | parallelism_settings).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def start(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a tuned session. Master and resources come from `settings` or spark-submit."""
    builder = SparkSession.builder.appName("adresar")
    return configure_session(
        builder.config(map={**START_SETTINGS, **(settings or {})}).getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in order.

    All jobs finish before the first failure is raised, so a caller that retries never races with
    an in-flight write.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(job)) for job in jobs
        ]
    return [future.result() for future in futures]

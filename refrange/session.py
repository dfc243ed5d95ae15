"""SparkSession builder and recommended configuration for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Batch jobs favour throughput over short GC pauses, and generate thousands of classes.
JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:InitialRAMPercentage=8",
    "-XX:MetaspaceSize=512m",
    "-XX:ReservedCodeCacheSize=512m",
)
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Takes effect only if this process starts the JVM. Under ``spark-submit``, pass the options on its command line.
    "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
    # Each sort, aggregate and broadcast zeroes a memory page (up to 64 MB by default). A task can still address 32 GB.
    "spark.buffer.pageSize": "4m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, and the tables are wide enough to approach this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A stream runs the same few hundred codegen stages in every micro-batch and should compile each only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With artifact isolation, each micro-batch gets its own class loader and recompiles all of those stages.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark renders the plan on every AQE update, and the verbose format takes longer than many of the stages.
    "spark.sql.ui.explainMode": "simple",
    # Listing a few hundred partition folders on the driver is faster than launching a job to do it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Capturing call sites costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("refrange").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()

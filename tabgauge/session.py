"""Build a SparkSession tuned for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Delete an intermediate result's checkpoint once it is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A suite runs several hundred distinct stages, far more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Make room for the generated classes and favour GC throughput over short pauses.
    # Only applies if this call launches the JVM.
    "spark.driver.extraJavaOptions": (
        "-XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=1g "
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
    ),
    # Value counts are small but expensive to process, so stop AQE coalescing them into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Every aggregation and sort first zeroes a memory page, which is up to 64 MB by default.
    "spark.buffer.pageSize": "2m",
    # Recording a call site per expression dominates the time to build wide aggregations.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tabgauge", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a SparkSession, or return the active one.

    ``settings`` override ``DEFAULT_SETTINGS``. Master, memory and ``spark.checkpoint.dir`` are left
    to ``spark-submit``. The defaults do not affect results, so any session can be used instead.
    """
    conf = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()

"""Checkpointing for jobs whose shuffles are as large as the corpus."""

from pyspark.sql import DataFrame

from tabgauge.scale.reuse import preserve_partitioning, materialize, session_setting

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_table(df: DataFrame, keep_layout: bool = False) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and have Spark clean up its shuffle files.

    These files are never read again. If cleanup were left to the garbage collector, a job would
    need scratch space for all of its steps combined rather than only the largest. With
    ``keep_layout``, the result preserves the input's partitioning and sort order.
    """
    with session_setting(df.sparkSession, SHUFFLE_CLEANUP_CONF, "true"):
        # A DataFrame captures this setting when it is created, so derive a new one here.
        df_with_cleanup = preserve_partitioning(df) if keep_layout else df.select("*")
    return materialize(df_with_cleanup)

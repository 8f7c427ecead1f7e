"""Checkpointing and caching helpers for fault-tolerant reuse of intermediate results."""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_DIR_CONF_KEY = "spark.tabgauge.output.dir"
AQE_CONF_KEY = "spark.sql.adaptive.enabled"

_conf_lock = threading.RLock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every node can reach.

    Only a local session may leave the setting out. It then gets a temporary folder, which is
    removed when Python exits.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _temporary_folder().name)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path for output that has no caller-specified location.

    Set ``spark.tabgauge.output.dir`` to keep this output separate from disposable checkpoints.
    """
    candidate_dirs = (
        spark.conf.get(key, None) for key in (OUTPUT_DIR_CONF_KEY, CHECKPOINT_SETTING)
    )
    parent_dir = next(filter(None, candidate_dirs), None) or get_shared_folder(spark)
    return f"{parent_dir.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint and return the checkpointed DataFrame."""
    get_shared_folder(table.sparkSession)
    return table.checkpoint()


def preserve_partitioning(table: DataFrame) -> DataFrame:
    """Plan the DataFrame so that ``materialize`` preserves its partitioning and sort order.

    This avoids another shuffle in later joins and aggregations on the same key. Spark loses this
    metadata for adaptive plans, so AQE is disabled and the plan must not contain a skewed join.
    """
    with session_setting(table.sparkSession, AQE_CONF_KEY, "false"):
        planned_df = table.select("*")
        planned_df._jdf.queryExecution().executedPlan()
    return planned_df


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. Other threads see it, so run no jobs in the block."""
    with _conf_lock:
        original_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, original_value)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a block. Lineage is kept, so lost partitions are recomputed."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def get_shuffle_partitions(table: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@cache
def _temporary_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tabgauge-", ignore_cleanup_errors=True)

"""Append-only table of training results, with one row per metric point and its run metadata."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, when

from tabgauge.functions.strings import is_full_match
from tabgauge.operators.runs import PARAMS, TAGS
from tabgauge.sources.incremental import append_new

COLUMNS = {
    "experiment": "string",
    "run_id": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    **dict.fromkeys(PARAMS + TAGS, "string"),
    "metric": "string",
    "step": "long",
    "logged_at": "timestamp",
    "value": "double",
    "model_path": "string",
}
SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS.items())
METRIC_POINT_KEY = ("run_id", "metric", "step", "logged_at", "value")


def append_run_results(results_df: DataFrame, path: str) -> DataFrame:
    """Append metric points not already in the table at ``path``, and return the full table.

    The table is partitioned by experiment name, or by its hash if the name is not path-safe.
    """
    name = col("experiment")
    partition_key = when(is_full_match(name, r"[\w-]{1,100}"), name).otherwise(
        sha2(name, 256)
    )
    df = results_df.select(*COLUMNS, partition_key.alias("experiment_key"))
    return append_new(df, path, METRIC_POINT_KEY, partition_by="experiment_key").drop(
        "experiment_key"
    )

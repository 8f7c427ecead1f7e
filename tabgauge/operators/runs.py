"""Queries over logged training runs, their experiments and their metric points."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, timestamp_millis

from tabgauge.functions.columns import finite
from tabgauge.operators.dataset import latest
from tabgauge.scale.joins import join_lookup

PARAMS = ("n_estimators", "max_depth", "random_state", "criterion", "min_samples_split")
TAGS = ("model_type", "dataset", "training_date")
STATUS_FINISHED = 3
LIFECYCLE_ACTIVE = "active"


def latest_metrics(points: DataFrame) -> DataFrame:
    """Return the latest point per run and metric, by step, then time, then value (NaN highest)."""
    order_by = ["step", "logged_time", "value"]
    return latest(
        points.select("run_id", "metric", *order_by), ["run_id", "metric"], order_by
    )


def flatten_runs(
    runs: DataFrame, points: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Deduplicate metric points and join them with their run and experiment metadata."""
    experiment_names = experiments.select(
        "experiment_id", col("name").alias("experiment")
    )
    run_metadata = join_lookup(
        runs, experiment_names, ["experiment_id"], "left"
    ).select(
        "experiment",
        "run_id",
        timestamp_millis("start_time").alias("started_at"),
        timestamp_millis("end_time").alias("ended_at"),
        *[f"params.{name}" for name in PARAMS],
        *[f"tags.{name}" for name in TAGS],
        col("artifact_uri").alias("model_path"),
    )
    logged_at = timestamp_millis("logged_time").alias("logged_at")
    distinct_points = points.select(
        "run_id", "metric", "step", logged_at, "value"
    ).distinct()
    return join_lookup(distinct_points, run_metadata, ["run_id"])


def best_runs(
    runs: DataFrame,
    points: DataFrame,
    experiments: DataFrame,
    metric: str = "f1_score",
    top_n: int = 3,
) -> DataFrame:
    """Return each active experiment's top finished, active runs by highest final metric value."""
    is_active = col("lifecycle_stage") == LIFECYCLE_ACTIVE
    scored_runs = runs.filter(is_active & (col("status") == STATUS_FINISHED)).join(
        _get_final_metrics(points.filter(col("metric") == metric)), "run_id"
    )
    # Spark pushes the rank limit below the shuffle, so each task shuffles only its top runs per
    # experiment, even for an experiment with many runs.
    rank_window = Window.partitionBy("experiment_id").orderBy(
        desc("value"), "start_time", "run_id"
    )
    top_runs = scored_runs.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return top_runs.join(experiments.filter(is_active), "experiment_id").select(
        "experiment_id",
        "place",
        col("name").alias("experiment"),
        "run_id",
        col("value").alias(metric),
        "params.n_estimators",
        "params.max_depth",
    )


def run_reproducibility(runs: DataFrame, points: DataFrame) -> DataFrame:
    """Check whether finished runs with the same dataset and parameters have equal final metrics."""
    run_configs = (
        runs.filter(col("status") == STATUS_FINISHED)
        .select("run_id", "tags.dataset", *[f"params.{name}" for name in PARAMS])
        .dropna()
    )
    return (
        run_configs.join(_get_final_metrics(points), "run_id")
        .groupBy("dataset", *PARAMS, "metric")
        .agg(
            count("*").alias("n_runs"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter(col("n_runs") > 1)
        .withColumn("reproducible", col("min_value") == col("max_value"))
    )


def _get_final_metrics(points: DataFrame) -> DataFrame:
    return latest_metrics(points).filter(finite("value").isNotNull())

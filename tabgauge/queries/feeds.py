"""Streaming jobs that run until all available data in the flower tables is processed."""

from pyspark.sql import DataFrame, SparkSession

from tabgauge.operators.forest import fit_forest
from tabgauge.queries.flowers import (
    STRING_CATEGORICAL_COLUMNS,
    LABEL,
    MEASURED,
    MEASUREMENTS,
    MODEL_ROLES,
    READING,
    RECEIVED,
    SITE,
    feed,
    load_specimens,
)
from tabgauge.scale.reuse import new_folder
from tabgauge.streaming import ingest, models, monitors


def stream_ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and deduplicate readings, marking each as accepted or quarantined."""
    value_cols = [SITE, MEASURED, RECEIVED, *MEASUREMENTS, LABEL]
    stream = feed(spark, folder, "readings").select(READING, *value_cols)
    job = ingest.ingest_readings(
        stream, READING, MEASURED, MEASUREMENTS, _new_output_folder(spark)
    )
    return job.catch_up().select(READING, "status", *value_cols)


def stream_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Classify deduplicated readings on arrival using a saved random forest."""
    stream = feed(spark, folder, "readings")
    output = _new_output_folder(spark)
    fit_forest(load_specimens(spark, folder), MODEL_ROLES).save(
        spark, f"{output}/model"
    )
    return ingest.score_readings(
        stream, f"{output}/model", READING, [RECEIVED], output
    ).catch_up()


def stream_drift_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly drift scores and alerts for each measurement."""
    inputs = _load_feed_and_baseline(spark, folder)
    return monitors.monitor_drift(
        *inputs, MEASUREMENTS, MEASURED, _new_output_folder(spark)
    ).catch_up()


def stream_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily missing-value rates and alerts for each measurement."""
    inputs = _load_feed_and_baseline(spark, folder)
    job = monitors.monitor_missing_values(
        *inputs, MEASUREMENTS, MEASURED, _new_output_folder(spark)
    )
    return job.catch_up()


def stream_site_mean_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Track each site's running means and spreads alongside its baseline means."""
    inputs = _load_feed_and_baseline(spark, folder)
    return monitors.monitor_mean_shift(
        *inputs, MEASUREMENTS, SITE, _new_output_folder(spark)
    ).catch_up()


def stream_new_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Detect categories and labels in the stream that are absent from the baseline."""
    inputs = _load_feed_and_baseline(spark, folder)
    cols = [*STRING_CATEGORICAL_COLUMNS, LABEL]
    job = monitors.monitor_new_categories(
        *inputs, cols, READING, RECEIVED, _new_output_folder(spark)
    )
    return job.catch_up()


def stream_live_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Track each model's daily live accuracy, updating it as labels arrive or are corrected."""
    predictions = feed(spark, folder, "predictions")
    labels = feed(spark, folder, "row_labels")
    return models.track_live_accuracy(
        predictions, labels, _new_output_folder(spark)
    ).catch_up()


def stream_latest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Track the latest value of each metric per run."""
    metrics = feed(spark, folder, "run_metrics")
    return models.track_latest_metrics(metrics, _new_output_folder(spark)).catch_up()


def _load_feed_and_baseline(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return feed(spark, folder, "readings"), load_specimens(spark, folder)


def _new_output_folder(spark: SparkSession) -> str:
    return new_folder(spark, "stream")

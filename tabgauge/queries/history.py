"""Queries over logged predictions, training runs and validation results."""

from pyspark.sql import DataFrame, SparkSession

from tabgauge.operators import check_history, evaluation, runs
from tabgauge.queries.flowers import load
from tabgauge.scale.reuse import new_folder
from tabgauge.sources import run_results
from tabgauge.sources.tables import split_into_batches

MODEL_AND_SPLIT = ("model_id", "split")


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy and weighted precision, recall and F1 per model and split."""
    counts = evaluation.logged_confusion_counts(
        *_read(spark, folder, "predictions", "row_labels")
    )
    return evaluation.classification_metrics(counts, MODEL_AND_SPLIT)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix per model and split."""
    counts = evaluation.logged_confusion_counts(
        *_read(spark, folder, "predictions", "row_labels")
    )
    return evaluation.confusion_matrix(counts, MODEL_AND_SPLIT)


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each pair of models on the held-out and live rows that both scored."""
    return evaluation.compare_models(*_read(spark, folder, "predictions", "row_labels"))


def append_run_results(spark: SparkSession, folder: str) -> DataFrame:
    """Append runs to a results table in two chronological batches and return the table."""
    runs_df, metrics, experiments = _read(
        spark, folder, "runs", "run_metrics", "experiments"
    )
    path = new_folder(spark, "run-results")
    for batch in split_into_batches(runs_df, "start_time", 2):
        df = run_results.append_run_results(
            runs.flatten_runs(batch, metrics, experiments), path
        )
    return df.drop("model_path")


def best_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three runs per experiment by final F1."""
    return runs.best_runs(*_read(spark, folder, "runs", "run_metrics", "experiments"))


def run_reproducibility(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether runs with the same dataset and parameters produced the same metrics."""
    return runs.run_reproducibility(*_read(spark, folder, "runs", "run_metrics"))


def tally_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count passed, warned and failed checks per suite for each logged validation."""
    return check_history.count_checks_by_status(load(spark, folder, "check_log"))


def quality_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Return the grade of each logged validation and the checks that determined it."""
    return check_history.quality_grade(load(spark, folder, "check_log"))


def check_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Find checks that regressed since the same dataset's previous validation."""
    return check_history.check_regressions(load(spark, folder, "check_log"))


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [load(spark, folder, name) for name in names]

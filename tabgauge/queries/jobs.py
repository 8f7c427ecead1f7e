"""End-to-end validation, reporting and training jobs on the flower tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tabgauge.operators.forest import Classifier, ForestSettings, fit_forest
from tabgauge.operators.reshape import union_all
from tabgauge.plans import (
    drift,
    end_to_end,
    evidence,
    quality,
    stress,
    suites,
    training,
    validation,
)
from tabgauge.queries.flowers import (
    INDEX,
    LABEL,
    MEASUREMENTS,
    MODEL_ROLES,
    READING,
    RECEIVED,
    ROLES,
    SITE,
    STRESS_FACTORS,
    STRESS_NOISE,
    load_reference_and_current,
    load_readings,
    load_specimens,
    load_train_and_test,
)
from tabgauge.scale.reuse import new_folder

TUNING_GRID = tuple(
    ForestSettings(trees, depth) for trees in (50, 100) for depth in (3, 5, 8)
)


def integrity_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run the twelve integrity checks on the specimens and return their statuses."""
    checks = suites.integrity_checks(load_specimens(spark, folder), ROLES)
    return _get_suite_statuses(spark, suites.INTEGRITY, checks)


def validation_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run the twelve train/test checks (specimens vs. holdout) and return their statuses."""
    checks = suites.train_test_checks(*load_train_and_test(spark, folder), ROLES)
    return _get_suite_statuses(spark, suites.TRAIN_TEST, checks)


def validate_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the specimens and their train/test split; return status counts and the grade."""
    output = new_folder(spark, "validation")
    return validation.validate_dataset(
        load_specimens(spark, folder), ROLES, output
    ).drop("n_errors")


def analyze_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report drift between older and newer specimens and return the mean shifts."""
    reports = drift.analyze_drift(
        load_specimens(spark, folder), MODEL_ROLES, new_folder(spark, "drift")
    )
    return reports["mean_shift"]


def drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report drift between the specimens and readings and return the per-column results."""
    reports = drift.drift_report(
        *load_reference_and_current(spark, folder), ROLES, new_folder(spark, "drift")
    )
    return reports["column_drift"]


def write_evidence_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write detailed reports for both suites and the drift analysis; return the report catalog."""
    train, test = load_train_and_test(spark, folder)
    output = new_folder(spark, "evidence")
    return evidence.write_evidence_reports(
        train, test, load_readings(spark, folder), ROLES, output
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full profile of the specimens and readings and return a per-column summary."""
    roles = replace(ROLES, categorical=(SITE, *ROLES.categorical))
    report = quality.quality_report(
        *load_reference_and_current(spark, folder), roles, new_folder(spark, "quality")
    )
    return quality.column_overview(report)


def flagged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write all flagged rows and return their counts by check, column, ID and table."""
    output = new_folder(spark, "flagged")
    reports = evidence.write_flagged_rows(
        *load_train_and_test(spark, folder), ROLES, output
    )
    tables = {suites.INTEGRITY: "specimens", suites.TRAIN_TEST: "holdout"}
    flags = union_all(
        reports[s].withColumn("table_name", lit(name)) for s, name in tables.items()
    )
    by_id = flags.groupBy(
        "check_name", "column_name", col("id").alias(INDEX), "table_name"
    )
    return by_id.agg(count("*").alias("n_rows"))


def train_and_log(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and save a random forest and return the logged run."""
    return training.train_and_log(
        load_specimens(spark, folder), MODEL_ROLES, _create_experiment(spark)
    )


def validate_and_train(spark: SparkSession, folder: str) -> DataFrame:
    """Run preparation, validation, analysis and training and return each stage's result."""
    return end_to_end.validate_and_train(
        load_specimens(spark, folder), ROLES, _create_experiment(spark)
    )


def tune_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Run a grid search over two tree counts and three depths and save the best model."""
    df = load_specimens(spark, folder)
    return training.tune_forest(df, MODEL_ROLES, _create_experiment(spark), TUNING_GRID)


def retrain_on_drift(spark: SparkSession, folder: str) -> DataFrame:
    """On drift, retrain with the earlier readings and compare both models on the later ones."""
    baseline, current = load_reference_and_current(spark, folder)
    current = current.withColumnRenamed(READING, INDEX)
    return training.retrain_on_drift(
        baseline, current, MODEL_ROLES, RECEIVED, _create_experiment(spark)
    )


def score_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload a random forest, then classify the deduplicated readings."""
    deduped = (
        load_readings(spark, folder).select(READING, LABEL, *MEASUREMENTS).distinct()
    )
    return _train_and_reload_model(spark, folder).predict(deduped).drop(*MEASUREMENTS)


def publish_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save the model as a standard MLlib pipeline and return class probabilities per reading."""
    deduped = load_readings(spark, folder).select(READING, *MEASUREMENTS).distinct()
    probabilities = _train_and_reload_model(spark, folder).class_probabilities(deduped)
    return probabilities.select(READING, "class_label", "probability", "is_predicted")


def drift_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure model accuracy under each perturbation in the standard stress test."""
    return stress.drift_impact(
        load_specimens(spark, folder), MODEL_ROLES, STRESS_FACTORS, STRESS_NOISE
    )


def _train_and_reload_model(spark: SparkSession, folder: str) -> Classifier:
    path = new_folder(spark, "model")
    fit_forest(load_specimens(spark, folder), MODEL_ROLES).save(spark, path)
    return Classifier.load(spark, path)


def _create_experiment(spark: SparkSession) -> training.Experiment:
    return training.Experiment(
        new_folder(spark, "training"), "flower_classification", "specimens"
    )


def _get_suite_statuses(
    spark: SparkSession, suite: str, checks: list[suites.Check]
) -> DataFrame:
    report = suites.run_suite(spark, suite, checks, new_folder(spark, suite))
    return suites.summarize_check_statuses(report).drop("suite")

"""Column names, roles, schemas and loaders for the flower measurement tables.

``specimens`` is the labelled dataset and the baseline. ``holdout`` is a separately supplied
test set, and ``readings`` is the live stream. All three share the same sixteen columns.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tabgauge.roles import Roles
from tabgauge.sources.tables import read_table, stream_table

# Maps each measurement column to its CSV header.
CSV_HEADERS = {
    "sepal_length_cm": "sepal length (cm)",
    "sepal_width_cm": "sepal width (cm)",
    "petal_length_cm": "petal length (cm)",
    "petal_width_cm": "petal width (cm)",
}
MEASUREMENTS = tuple(CSV_HEADERS)
STRING_CATEGORICAL_COLUMNS = ("instrument", "habitat", "colour")
CATEGORICAL_COLUMNS = (*STRING_CATEGORICAL_COLUMNS, "in_bloom")
INDEX = "specimen_id"
LABEL = "target"
SITE = "site_id"
MEASURED = "measured_at"
READING, RECEIVED = "reading_id", "received_at"
DISCRETE_COLUMNS = (SITE, *CATEGORICAL_COLUMNS, "plot_code", LABEL)

ROLES = Roles(
    INDEX, LABEL, MEASUREMENTS, CATEGORICAL_COLUMNS, ("plot_code", "note"), MEASURED
)
MODEL_ROLES = replace(ROLES, categorical=(), text=(), datetime=None)

# The standard stress test simulates two miscalibrated instruments and one noisy instrument.
STRESS_FACTORS = {"sepal_length_cm": 1.15, "petal_width_cm": 1.2}
STRESS_NOISE = {"sepal_width_cm": 0.1}

_OBSERVATION_SCHEMA = """
    site_id long, measured_at timestamp, sepal_length_cm double, sepal_width_cm double,
    petal_length_cm double, petal_width_cm double, instrument string, habitat string,
    colour string, colour_review string, in_bloom boolean, plot_code string, unit string,
    legacy_code string, note string, target long
"""
SCHEMAS = {
    "specimens": f"specimen_id long, {_OBSERVATION_SCHEMA}",
    "holdout": f"specimen_id long, {_OBSERVATION_SCHEMA}",
    "readings": f"reading_id long, {_OBSERVATION_SCHEMA}, received_at timestamp",
    "csv_lines": "line_id long, file_name string, line_no long, line string",
    "feature_vectors": "row_id long, features array<double>",
    "embeddings": "vec_id long, embedding array<float>",
    "row_labels": "label_id long, row_id long, target long, labelled_at timestamp",
    "predictions": """
        prediction_id long, model_id long, row_id long, split string, predicted long,
        scored_at timestamp
    """,
    "experiments": "experiment_id long, name string, lifecycle_stage string",
    "runs": """
        run_id string, experiment_id long, artifact_uri string, start_time long, end_time long,
        status int, lifecycle_stage string,
        params struct<
            n_estimators string, max_depth string, random_state string, criterion string,
            min_samples_split string
        >,
        tags struct<model_type string, dataset string, training_date string>
    """,
    "run_metrics": "run_id string, metric string, logged_time long, value double, step long",
    "check_log": """
        report_id long, dataset string, checked_at timestamp, suite string, check_name string,
        priority int
    """,
}


def load(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return read_table(spark, folder, table_name, SCHEMAS[table_name])


def feed(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return stream_table(spark, folder, table_name, SCHEMAS[table_name])


def load_specimens(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "specimens")


def load_readings(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "readings")


def load_train_and_test(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return load_specimens(spark, folder), load(spark, folder, "holdout")


def load_reference_and_current(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Load the reference (specimens) and current (readings) datasets."""
    return load_specimens(spark, folder), load_readings(spark, folder)

"""Queries that build, load, export and split datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tabgauge.functions.columns import all_finite
from tabgauge.operators import dataset, profile, splits
from tabgauge.operators.reshape import union_all
from tabgauge.plans import upkeep
from tabgauge.queries import flowers
from tabgauge.queries.flowers import (
    CSV_HEADERS,
    INDEX,
    LABEL,
    MEASURED,
    MEASUREMENTS,
    load_specimens,
)
from tabgauge.scale.reuse import new_folder
from tabgauge.sources import csv, deliveries
from tabgauge.sources.tables import split_into_batches


def matrix_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Expand the feature vectors into one named column per measurement."""
    vectors = flowers.load(spark, folder, "feature_vectors")
    return dataset.matrix_to_table(vectors, "features", MEASUREMENTS)


def attach_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Join the feature table with each row's current label."""
    labels = flowers.load(spark, folder, "row_labels")
    return dataset.attach_labels(matrix_to_table(spark, folder), labels)


def prepare_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write the labelled feature table as CSV and read it back."""
    labelled = attach_labels(spark, folder).withColumnsRenamed(CSV_HEADERS)
    path = new_folder(spark, "dataset")
    csv.write_csv(labelled, path)
    return csv.read_csv(spark, path, labelled.schema).toDF(
        "row_id", *MEASUREMENTS, LABEL
    )


def load_or_build_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV dataset twice, building it only once, and count rows per load and class."""
    path = new_folder(spark, "dataset")
    schema = StructType([StructField(name, DoubleType()) for name in MEASUREMENTS])
    schema.add(LABEL, LongType())

    def load_and_count(load_no: int) -> DataFrame:
        df, was_built = csv.load_or_build(
            spark,
            path,
            schema,
            lambda: load_specimens(spark, folder).select(schema.names),
        )
        origin = lit("built" if was_built else "saved").alias("origin")
        return df.groupBy(lit(load_no).alias("load_no"), LABEL, origin).agg(
            count("*").alias("n_rows"),
            count_if(all_finite(MEASUREMENTS)).alias("n_complete"),
        )

    return union_all([load_and_count(1), load_and_count(2)])


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the specimens through CSV, including free text and non-finite values."""
    df = load_specimens(spark, folder)
    path = new_folder(spark, "export")
    csv.write_csv(df, path)
    return csv.read_csv(spark, path, df.schema)


def import_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load a CSV export of the specimens with schema inference and profile each column."""
    path = new_folder(spark, "export")
    csv.write_csv(load_specimens(spark, folder), path)
    return profile.describe_loaded_columns(
        csv.import_csv(spark, path, INDEX, multi_line=True)
    )


def ingest_csv_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest valid CSV lines, quarantine invalid ones and return each line's status."""
    lines = flowers.load(spark, folder, "csv_lines")
    output = new_folder(spark, "deliveries")
    accepted, quarantine = deliveries.ingest_deliveries(
        lines, CSV_HEADERS, LABEL, output
    )
    loaded = accepted.select(
        "line_id", lit(deliveries.OK).alias("status"), *MEASUREMENTS, LABEL
    )
    return loaded.unionByName(
        quarantine.select("line_id", "status"), allowMissingColumns=True
    )


def infer_csv_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer field types per input file to find files that would load incorrectly."""
    return deliveries.infer_types(
        flowers.load(spark, folder, "csv_lines"), len(MEASUREMENTS) + 1
    )


def infer_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the role of each specimen column and whether it is a feature."""
    declared = {
        INDEX: "index",
        MEASURED: "datetime",
        LABEL: "label",
        flowers.SITE: "categorical",
    }
    return dataset.infer_column_roles(load_specimens(spark, folder), declared)


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Select the specimens' index and feature columns as model input, excluding the label."""
    return dataset.select_features(load_specimens(spark, folder), flowers.ROLES)


def ordered_split(spark: SparkSession, folder: str) -> DataFrame:
    """Number the specimens chronologically and split into reference (first 70%) and current."""
    split_df = splits.ordered_split(load_specimens(spark, folder), [MEASURED, INDEX])
    return split_df.select(INDEX, "row_no", "side")


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the labelled specimens 80/20 deterministically, with exact class proportions."""
    return splits.stratified_split(
        load_specimens(spark, folder).select(INDEX, LABEL), LABEL, INDEX
    )


def perturb_features(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the standard stress test and return the perturbed measurements and added noise."""
    ((noise_col, std),) = flowers.STRESS_NOISE.items()
    scaled = dataset.scale_columns(
        load_specimens(spark, folder), flowers.STRESS_FACTORS
    )
    return dataset.add_noise(scaled, flowers.STRESS_NOISE, INDEX).select(
        INDEX,
        *MEASUREMENTS,
        dataset.gaussian_noise(noise_col, INDEX, std).alias("noise")
    )


def merge_label_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the label records into a table in three batches and return the table."""
    batches = split_into_batches(
        flowers.load(spark, folder, "row_labels"), "label_id", 3
    )
    return upkeep.merge_label_updates(
        dict(enumerate(batches)), new_folder(spark, "labels")
    )

"""Integrity checks on the specimens (training set) and train/test checks on the holdout set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from tabgauge.functions.columns import columns_of_type
from tabgauge.operators import (
    association,
    integrity,
    multivariate,
    outliers,
    predictive_power,
    train_test,
)
from tabgauge.queries.flowers import (
    CATEGORICAL_COLUMNS,
    INDEX,
    LABEL,
    MEASURED,
    MEASUREMENTS,
    ROLES,
    load_specimens,
    load_train_and_test,
)


def single_value(spark: SparkSession, folder: str) -> DataFrame:
    """Check for constant or empty columns."""
    df = load_specimens(spark, folder).drop(INDEX)
    return integrity.single_value(df, df.columns)


def special_characters(spark: SparkSession, folder: str) -> DataFrame:
    """Check string columns for values containing only punctuation, symbols or whitespace."""
    df = load_specimens(spark, folder)
    return integrity.special_characters(df, columns_of_type(df, StringType))


def mixed_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Report the null representations used in each column."""
    df = load_specimens(spark, folder)
    return integrity.mixed_nulls(df, df.columns)


def mixed_types(spark: SparkSession, folder: str) -> DataFrame:
    """Check string columns for rare numeric values among text, or vice versa."""
    df = load_specimens(spark, folder)
    return integrity.mixed_types(df, columns_of_type(df, StringType))


def string_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find spelling variants of the same value within each string column."""
    df = load_specimens(spark, folder)
    return integrity.string_variants(df, columns_of_type(df, StringType))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of duplicate specimens, ignoring the ID column."""
    return integrity.duplicate_rows(load_specimens(spark, folder), INDEX)


def string_length_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find string length outliers in plot codes and notes."""
    return integrity.string_length_outliers(
        load_specimens(spark, folder), ROLES.text, INDEX
    )


def conflicting_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of specimens with the same features but different labels."""
    return integrity.conflicting_labels(
        load_specimens(spark, folder), ROLES.features, LABEL, INDEX
    )


def outlier_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the local outlier probability of each specimen with complete measurements."""
    return outliers.outlier_rows(load_specimens(spark, folder), INDEX, MEASUREMENTS)


def outlier_rows_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """Compute local outlier probabilities with categorical features included in the distance."""
    return outliers.outlier_rows(
        load_specimens(spark, folder), INDEX, MEASUREMENTS, CATEGORICAL_COLUMNS
    )


def feature_label_power(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's predictive power for the label."""
    return predictive_power.feature_label_power(load_specimens(spark, folder), ROLES)


def feature_associations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise feature associations."""
    return association.feature_associations(
        load_specimens(spark, folder), MEASUREMENTS, CATEGORICAL_COLUMNS
    )


def identifier_label_power(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the ID or measurement timestamp predicts the label."""
    return predictive_power.identifier_label_power(load_specimens(spark, folder), ROLES)


def size_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the holdout set is large enough relative to the training set."""
    return train_test.size_ratio(*load_train_and_test(spark, folder))


def new_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Find classes that appear only in the holdout set."""
    return train_test.new_labels(*load_train_and_test(spark, folder), LABEL)


def new_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Count holdout rows with a category not seen in the training set."""
    return train_test.new_categories(
        *load_train_and_test(spark, folder), CATEGORICAL_COLUMNS
    )


def new_string_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find new spelling variants of training values in the holdout set."""
    train, test = load_train_and_test(spark, folder)
    return train_test.new_string_variants(
        train, test, columns_of_type(train, StringType)
    )


def date_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Count holdout rows whose measurement timestamp also appears in the training set."""
    return train_test.date_duplicates(*load_train_and_test(spark, folder), MEASURED)


def date_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count holdout rows measured before the latest training row."""
    return train_test.date_overlap(*load_train_and_test(spark, folder), MEASURED)


def index_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Count holdout rows whose ID also appears in the training set."""
    return train_test.index_leakage(*load_train_and_test(spark, folder), INDEX)


def row_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Count holdout rows whose features and label match a training row."""
    return train_test.row_leakage(
        *load_train_and_test(spark, folder), [*ROLES.features, LABEL]
    )


def predictive_power_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each feature's predictive power between the training and holdout sets."""
    return predictive_power.predictive_power_change(
        *load_train_and_test(spark, folder), ROLES
    )


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each feature's drift between the training and holdout sets."""
    return train_test.feature_drift(
        *load_train_and_test(spark, folder), MEASUREMENTS, CATEGORICAL_COLUMNS
    )


def label_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure class distribution drift between the training and holdout sets."""
    return train_test.label_drift(*load_train_and_test(spark, folder), LABEL)


def multivariate_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Score how well a domain classifier separates holdout from training measurements."""
    return multivariate.multivariate_drift(*load_train_and_test(spark, folder), ROLES)

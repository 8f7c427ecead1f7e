"""Drift between the specimens and readings: overall, by site, by instrument and over time."""

from pyspark.sql import DataFrame, SparkSession

from tabgauge.operators import drift, monitoring, screening
from tabgauge.operators import mean_shift as shifts
from tabgauge.operators.counts import as_numbers, as_text, paired_counts
from tabgauge.operators.splits import ordered_sides
from tabgauge.queries.flowers import (
    CATEGORICAL_COLUMNS,
    STRING_CATEGORICAL_COLUMNS,
    DISCRETE_COLUMNS,
    LABEL,
    MEASURED,
    MEASUREMENTS,
    ROLES,
    SITE,
    load_reference_and_current,
    load,
)


def mean_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shift in each measurement's mean and spread."""
    return shifts.mean_shift(*load_reference_and_current(spark, folder), MEASUREMENTS)


def mean_shift_by_instrument(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean shifts per instrument to identify calibration drift."""
    return shifts.mean_shift(
        *load_reference_and_current(spark, folder), MEASUREMENTS, by=["instrument"]
    )


def mean_shift_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each mean shift into class distribution and within-class components."""
    return shifts.mean_shift_by_class(
        *load_reference_and_current(spark, folder), MEASUREMENTS, LABEL
    )


def ks_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Kolmogorov-Smirnov test on each measurement."""
    return drift.ks_test(
        paired_counts(
            *load_reference_and_current(spark, folder), as_numbers(MEASUREMENTS)
        )
    )


def wasserstein(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact Wasserstein (earth mover's) distance for each measurement."""
    counts = paired_counts(
        *load_reference_and_current(spark, folder), as_numbers(MEASUREMENTS)
    )
    return drift.wasserstein(counts).drop("ref_mean", "cur_mean")


def chi_square_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run a chi-square goodness-of-fit test on each categorical feature and the label."""
    counts = paired_counts(
        *load_reference_and_current(spark, folder),
        as_text([*CATEGORICAL_COLUMNS, LABEL])
    )
    return drift.chi_square_test(counts)


def jensen_shannon(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Jensen-Shannon distance for each discrete column, regardless of cardinality."""
    counts = paired_counts(
        *load_reference_and_current(spark, folder), as_text(DISCRETE_COLUMNS)
    )
    return drift.jensen_shannon(counts)


def proportion_z_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether the proportion of flowers in bloom has changed at each site."""
    return drift.proportion_z_test(
        *load_reference_and_current(spark, folder), "in_bloom", by=[SITE]
    )


def column_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Test each feature and the label for drift, selecting the method per column."""
    return drift.column_drift(
        *load_reference_and_current(spark, folder), [*ROLES.features, LABEL]
    )


def dataset_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect dataset-level drift from the share of drifted columns."""
    return drift.dataset_drift(column_drift(spark, folder))


def drift_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Test each site against its own baseline, selecting the method by baseline sample size."""
    return drift.column_drift(
        *load_reference_and_current(spark, folder), [*ROLES.features, LABEL], by=[SITE]
    )


def approx_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Run a fast, approximate drift check on the measurements."""
    return screening.approx_drift(
        *load_reference_and_current(spark, folder), MEASUREMENTS
    )


def weekly_drift_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly drift per measurement and alert at the start of each drift period."""
    return monitoring.weekly_drift_alerts(
        *load_reference_and_current(spark, folder), MEASUREMENTS, MEASURED
    )


def rolling_baseline_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the weeks that required a baseline reset and therefore retraining."""
    return monitoring.rolling_baseline_drift(
        *load_reference_and_current(spark, folder), MEASUREMENTS, MEASURED
    )


def site_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing values, outliers and unknown categories by site."""
    return monitoring.source_quality(
        *load_reference_and_current(spark, folder),
        SITE,
        MEASUREMENTS,
        STRING_CATEGORICAL_COLUMNS
    )


def wide_matrix_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute drift per embedding dimension between the first 70% of vectors and the rest."""
    reference, current = ordered_sides(load(spark, folder, "embeddings"), ["vec_id"])
    return monitoring.matrix_drift(reference, current, "embedding")

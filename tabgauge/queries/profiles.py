"""Side-by-side profiling queries for the specimens and readings tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabgauge.functions.columns import shared_columns
from tabgauge.operators import association, distributions, profile, sketches
from tabgauge.operators.counts import as_numbers, as_text, unpivot_sides, paired_counts
from tabgauge.operators.reshape import per_side
from tabgauge.plans import upkeep
from tabgauge.queries.flowers import (
    CATEGORICAL_COLUMNS,
    DISCRETE_COLUMNS,
    LABEL,
    MEASURED,
    MEASUREMENTS,
    RECEIVED,
    ROLES,
    SITE,
    load_reference_and_current,
    load_readings,
    load_specimens,
)
from tabgauge.scale.reuse import new_folder
from tabgauge.sources.tables import split_into_batches, write_report


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row and column counts of the reference and current datasets."""
    return _apply_per_side(spark, folder, profile.table_shape)


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each side's size, missing cells, empty and duplicate rows, and constant columns."""
    return per_side(profile.dataset_summary, *_load_shared_columns(spark, folder))


def duplicate_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate and near-duplicate columns."""
    return per_side(profile.duplicate_columns, *_load_shared_columns(spark, folder))


def missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values by column and kind."""
    return per_side(profile.missing_values, *_load_shared_columns(spark, folder))


def missing_by_row(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by missing-value pattern."""
    return per_side(profile.missing_by_row, *_load_shared_columns(spark, folder)).drop(
        "columns"
    )


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact summary statistics for each measurement."""
    return distributions.numeric_profile(_measurement_counts(spark, folder))


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics for each measurement."""
    return distributions.box_stats(_measurement_counts(spark, folder))


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 20-bin histogram for each measurement."""
    return distributions.histogram(
        *load_reference_and_current(spark, folder), MEASUREMENTS
    )


def categorical_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each discrete column's mode and its counts of added and removed categories."""
    counts = paired_counts(
        *load_reference_and_current(spark, folder), as_text(DISCRETE_COLUMNS)
    )
    return profile.categorical_profile(counts)


def datetime_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the range and mode of each timestamp column."""
    return _apply_per_side(spark, folder, profile.datetime_profile)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between the measurements."""
    return _apply_per_side(spark, folder, association.correlation_matrix, MEASUREMENTS)


def kendall_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Kendall's tau-b between the measurements."""
    return _apply_per_side(spark, folder, association.kendall_correlation, MEASUREMENTS)


def cramers_v_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Cramer's V between the site, categorical and label columns."""
    return _apply_per_side(
        spark, folder, association.cramers_v_matrix, [SITE, *CATEGORICAL_COLUMNS, LABEL]
    )


def approx_numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles and distinct counts for each measurement."""
    return _apply_per_side(spark, folder, sketches.approx_numeric_profile, MEASUREMENTS)


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find the sites, plot codes and notes that make up at least 1% of their column."""
    return _apply_per_side(
        spark, folder, sketches.approx_frequent_values, [SITE, *ROLES.text]
    )


def approx_profile_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily summaries of the specimens, then roll them up into monthly profiles."""
    daily_df = sketches.daily_summaries(
        load_specimens(spark, folder), MEASUREMENTS, MEASURED
    )
    return sketches.roll_up(
        write_report(daily_df, new_folder(spark, "daily-summaries"))
    )


def merge_daily_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the readings into a stored daily profile in three batches and return the profile."""
    batches = dict(
        enumerate(split_into_batches(load_readings(spark, folder), RECEIVED, 3))
    )
    path = new_folder(spark, "daily-profile")
    return upkeep.merge_daily_profile(batches, MEASUREMENTS, MEASURED, path)


def _apply_per_side(
    spark: SparkSession,
    folder: str,
    operator: Callable[..., DataFrame],
    *arguments: object
) -> DataFrame:
    return per_side(
        lambda df: operator(df, *arguments), *load_reference_and_current(spark, folder)
    )


def _load_shared_columns(spark: SparkSession, folder: str) -> list[DataFrame]:
    dfs = load_reference_and_current(spark, folder)
    return [df.select(shared_columns(*dfs)) for df in dfs]


def _measurement_counts(spark: SparkSession, folder: str) -> DataFrame:
    return unpivot_sides(
        paired_counts(
            *load_reference_and_current(spark, folder), as_numbers(MEASUREMENTS)
        )
    )

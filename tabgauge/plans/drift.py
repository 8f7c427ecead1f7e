"""Drift detection jobs: test and profile current data against a baseline and write the reports."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from tabgauge.functions.columns import column, has_type, require_columns
from tabgauge.limits import Limits
from tabgauge.operators import distributions
from tabgauge.operators.counts import unpivot_sides
from tabgauge.operators.drift import (
    select_and_run_drift_tests,
    dataset_drift,
    with_dataset_drift,
)
from tabgauge.operators.mean_shift import mean_shift_from_profile
from tabgauge.operators.splits import REFERENCE_SHARE, ordered_sides
from tabgauge.plans.quality import PROFILE_REPORTS, CountedSides, profile_reports
from tabgauge.roles import Roles
from tabgauge.scale.threads import once
from tabgauge.sources.tables import write_reports

DRIFT_REPORTS = {
    "column_drift": "The test chosen for each column, its score, and whether the column drifted.",
    "dataset_drift": "Whether enough columns drifted for the dataset to count as drifted.",
    "mean_shift": "The mean and spread of each numeric feature, before and after.",
    "histogram": "Counts in equal-width bins, over each side's own range and over a shared one.",
    "box_stats": "Quartiles, whiskers and outlier counts of each numeric feature.",
    **PROFILE_REPORTS,
}


def drift_report(
    reference: DataFrame,
    current: DataFrame,
    roles: Roles,
    output: str,
    limits: Limits = Limits(),
) -> dict[str, DataFrame]:
    """Overwrite the ``DRIFT_REPORTS`` under ``output/reports/drift`` and return the saved reports.

    Tests the features and label for drift and profiles all shared columns. A report with no
    applicable columns is omitted, and emptied if a previous run wrote it.
    """
    require_columns(
        [*roles.features, roles.label], reference=reference, current=current
    )
    counts = CountedSides.count(reference, current, roles)
    numeric_counts = (
        _filter_by_column_names(counts.numbers, roles.numeric)
        if roles.numeric
        else None
    )
    categorical_counts = _filter_by_column_names(
        counts.categories, [*roles.categorical, roles.label]
    )

    @once
    def get_column_drift() -> DataFrame:
        numeric_label = (
            [roles.label] if has_type(reference, roles.label, NumericType) else []
        )
        test_results = select_and_run_drift_tests(
            *_move_to_numeric_counts(numeric_counts, categorical_counts, numeric_label),
            limits,
        )
        return with_dataset_drift(test_results, limits.drifted_column_share)

    def get_feature_profile() -> DataFrame:
        return _filter_by_column_names(reports["numeric_profile"](), roles.numeric)

    reports = {"column_drift": get_column_drift, **profile_reports(counts, roles)}
    if roles.numeric:
        reports["histogram"] = partial(
            distributions.histogram_of_counts, unpivot_sides(numeric_counts)
        )
        reports["box_stats"] = lambda: distributions.box_stats(
            unpivot_sides(numeric_counts), get_feature_profile()
        )
        reports["mean_shift"] = lambda: mean_shift_from_profile(get_feature_profile())
    reports["dataset_drift"] = lambda: dataset_drift(
        get_column_drift(), limits.drifted_column_share
    )
    report_dir = f"{output}/reports/drift"
    return write_reports(
        reference.sparkSession, reports, report_dir, replacing=DRIFT_REPORTS
    )


def analyze_drift(
    table: DataFrame,
    roles: Roles,
    output: str,
    reference_share: float = REFERENCE_SHARE,
    limits: Limits = Limits(),
) -> dict[str, DataFrame]:
    """Run ``drift_report`` on a dataset's features and label, comparing newer rows to older rows.

    The first ``reference_share`` of the rows, ordered by index, form the reference dataset.
    """
    columns = [column(name) for name in (*roles.features, roles.label)]
    sides = [
        side.select(columns)
        for side in ordered_sides(table, [roles.index], reference_share)
    ]
    return drift_report(*sides, roles, output, limits)


def _filter_by_column_names(table: DataFrame, names: Sequence[str]) -> DataFrame:
    return table.filter(col("column_name").isin(list(names)))


def _move_to_numeric_counts(
    numeric_counts: DataFrame | None,
    categorical_counts: DataFrame,
    names: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Move the named columns from the categorical counts to the numeric counts.

    A numeric label is profiled as categorical but tested as numeric because it may be continuous.
    """
    should_move = col("column_name").isin(list(names))
    moved_counts = categorical_counts.filter(should_move).withColumn(
        "value", col("value").try_cast("double")
    )
    return (
        moved_counts
        if numeric_counts is None
        else numeric_counts.unionByName(moved_counts)
    ), categorical_counts.filter(~should_move)

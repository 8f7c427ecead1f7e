"""The integrity and train/test check suites, and a runner that writes their reports."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, lit

from tabgauge.functions.columns import require_columns
from tabgauge.functions.verdicts import (
    ERROR,
    FAIL,
    INFO,
    PASS,
    SKIPPED,
    WARN,
    worst_status,
)
from tabgauge.limits import Limits
from tabgauge.operators import integrity, train_test
from tabgauge.operators.association import feature_associations
from tabgauge.operators.census import Census
from tabgauge.operators.multivariate import count_points, multivariate_drift
from tabgauge.operators.outliers import outlier_rows
from tabgauge.operators.predictive_power import (
    feature_label_power,
    identifier_label_power,
    predictive_power_change,
)
from tabgauge.operators.reshape import create_small_df
from tabgauge.roles import Roles
from tabgauge.scale.threads import run_concurrently
from tabgauge.sources.tables import write_report

log = logging.getLogger(__name__)

INTEGRITY, TRAIN_TEST = "integrity", "train_test"
REPORT_SCHEMA = (
    "suite string, check_name string, column_name string, status string, findings long, "
    "measure string, value double, threshold double, detail string"
)


@dataclass(frozen=True)
class Check:
    """A single validation check. Append custom checks to a suite's list to run and report them.

    Attributes:
        name: Identifies the check in reports.
        find: Computes the findings. Findings without a ``status`` column are informational.
        measure: Name of the metric column in the findings.
        threshold: Value the metric is compared against, if any.
        explanation: Description of what a finding means, shown in the report.
        applies: False if the table has no applicable columns, in which case the check is skipped.
        countable: False if the result has no meaningful finding count.
    """

    name: str
    find: Callable[[], DataFrame]
    measure: str
    threshold: float | None
    explanation: str
    applies: bool = True
    countable: bool = True


def integrity_checks(
    table: DataFrame,
    roles: Roles,
    limits: Limits = Limits(),
    census: Census | None = None,
) -> list[Check]:
    """Build the twelve single-table integrity checks, which share counts from one ``Census``."""
    require_columns([roles.index, roles.label, *roles.features], checked=table)
    census = census or Census.of_table(table, roles)
    string_cols = census.strings
    non_index_cols = [name for name in table.columns if name != roles.index]

    def bind_check(
        get_counts: Callable, check: Callable[..., DataFrame], *args: object
    ) -> Callable:
        return lambda: check(table, *args, counts=get_counts())

    def get_string_counts() -> DataFrame | None:
        return census.texts() if string_cols else None

    return [
        Check(
            "single_value",
            bind_check(get_string_counts, integrity.single_value, non_index_cols),
            "n_distinct",
            1,
            "A column with one value or none carries no information.",
        ),
        Check(
            "special_characters",
            bind_check(
                get_string_counts,
                integrity.special_characters,
                string_cols,
                limits.special_share,
            ),
            "share",
            limits.special_share,
            "Values without any letter or number usually stand in for missing ones.",
            applies=bool(string_cols),
        ),
        Check(
            "mixed_nulls",
            bind_check(get_string_counts, integrity.mixed_nulls, table.columns),
            "n_spellings",
            1,
            "When missing is spelled in several ways, some of them pass for real values.",
        ),
        Check(
            "mixed_types",
            bind_check(
                get_string_counts,
                integrity.mixed_types,
                string_cols,
                limits.rare_type_share,
            ),
            "rare_share",
            limits.rare_type_share[0],
            "A few numbers among words, or words among numbers, point to entry mistakes.",
            applies=bool(string_cols),
        ),
        Check(
            "string_variants",
            bind_check(get_string_counts, integrity.string_variants, string_cols),
            "n_variants",
            1,
            "Spellings that differ only in case or punctuation split one category into several.",
            applies=bool(string_cols),
        ),
        Check(
            "duplicate_rows",
            partial(
                integrity.duplicate_rows, table, roles.index, limits.duplicate_share
            ),
            "duplicate_share",
            limits.duplicate_share,
            "Repeated rows weigh too much in training, and may end up on both sides of a split.",
        ),
        Check(
            "string_length_outliers",
            bind_check(
                get_string_counts,
                integrity.string_length_outliers,
                roles.text,
                roles.index,
            ),
            "n_chars",
            None,
            "Texts of a very unusual length are often cut off or pasted in by mistake.",
            applies=bool(roles.text),
        ),
        Check(
            "conflicting_labels",
            bind_check(
                census.rows,
                integrity.conflicting_labels,
                roles.features,
                roles.label,
                roles.index,
            ),
            "conflict_share",
            0,
            "No model can be right about all rows that have equal features but different labels.",
            applies=bool(roles.features),
        ),
        Check(
            "outlier_rows",
            partial(outlier_rows, table, roles.index, roles.numeric),
            "probability",
            None,
            "Rows that lie far from their nearest neighbours deserve a second look.",
            applies=bool(roles.numeric),
            countable=False,
        ),
        Check(
            "feature_label_power",
            bind_check(
                census.feature_folds, feature_label_power, roles, limits.feature_power
            ),
            "pps",
            limits.feature_power,
            "A feature that predicts the label almost by itself may have been derived from it.",
            applies=bool(roles.features),
        ),
        Check(
            "feature_associations",
            partial(
                feature_associations,
                table,
                roles.numeric,
                roles.categorical,
                limits.association,
            ),
            "score",
            limits.association,
            "Of two strongly associated features, one is redundant.",
            applies=len(roles.features) > 1,
        ),
        Check(
            "identifier_label_power",
            bind_check(census.identifier_folds, identifier_label_power, roles),
            "pps",
            0,
            "If the index or date predicts the label, the rows were sorted or gathered by class.",
        ),
    ]


def train_test_checks(
    train: DataFrame,
    test: DataFrame,
    roles: Roles,
    limits: Limits = Limits(),
    census: Census | None = None,
) -> list[Check]:
    """Build the twelve train/test comparison checks, which share counts from one ``Census``."""
    compared_cols = [*roles.features, roles.label]
    feature_groups = (roles.numeric, roles.categorical)
    require_columns([roles.index, *compared_cols], train=train, test=test)
    census = census or Census.of_sides(train, test, roles)
    string_cols = census.strings
    get_categorical_counts = partial(census.paired_categories, roles.categorical)
    get_string_label_counts = partial(census.paired_categories, [roles.label])
    get_id_counts, get_datetime_counts = (
        partial(census.paired_keys, name) for name in (roles.index, roles.datetime)
    )
    get_point_counts = partial(count_points, census.parts, roles)

    def bind_check(
        get_counts: Callable, check: Callable[..., DataFrame], *args: object
    ) -> Callable:
        return lambda: check(train, test, *args, counts=get_counts())

    def get_feature_counts() -> list[DataFrame | None]:
        return [
            census.paired_numbers() if roles.numeric else None,
            get_categorical_counts(),
        ]

    def get_folds_by_side() -> list:
        return [census.feature_folds(is_test) for is_test in (False, True)]

    return [
        Check(
            "size_ratio",
            bind_check(census.paired_labels, train_test.size_ratio, limits.size_ratio),
            "ratio",
            limits.size_ratio,
            "A test set that is tiny next to the training set gives unreliable scores.",
        ),
        Check(
            "new_labels",
            bind_check(census.paired_labels, train_test.new_labels, roles.label),
            "share",
            0,
            "A model cannot predict a class that it never saw.",
        ),
        Check(
            "new_categories",
            bind_check(
                get_categorical_counts, train_test.new_categories, roles.categorical
            ),
            "share",
            0,
            "A model has learned nothing about categories that only the test set holds.",
            applies=bool(roles.categorical),
        ),
        Check(
            "new_string_variants",
            bind_check(census.texts, train_test.new_string_variants, string_cols),
            "n_test_rows",
            0,
            "A known value in a new spelling looks unknown to a model.",
            applies=bool(string_cols),
        ),
        Check(
            "date_duplicates",
            bind_check(get_datetime_counts, train_test.date_duplicates, roles.datetime),
            "share",
            0,
            "Test rows that share their timestamp with training rows may be the same observation.",
            applies=bool(roles.datetime),
        ),
        Check(
            "date_overlap",
            bind_check(
                partial(census.row_keys, roles.datetime),
                train_test.date_overlap,
                roles.datetime,
            ),
            "share",
            0,
            "Test rows that are older than training rows let a model learn from their future.",
            applies=bool(roles.datetime),
        ),
        Check(
            "index_leakage",
            bind_check(get_id_counts, train_test.index_leakage, roles.index),
            "share",
            0,
            "An index that occurs on both sides means that the sides are not disjoint.",
        ),
        Check(
            "row_leakage",
            bind_check(
                census.rows,
                train_test.row_leakage,
                compared_cols,
                limits.leaked_row_share,
            ),
            "share",
            limits.leaked_row_share,
            "Test rows that also occur in training make a model look better than it is.",
        ),
        Check(
            "predictive_power_change",
            bind_check(get_folds_by_side, predictive_power_change, roles, limits),
            "difference",
            limits.power_change,
            "A feature that is too telling in training, or only there, leaks the label.",
            applies=bool(roles.features),
        ),
        Check(
            "feature_drift",
            bind_check(
                get_feature_counts,
                train_test.feature_drift,
                *feature_groups,
                limits.feature_drift,
            ),
            "score",
            limits.feature_drift,
            "A feature that is distributed differently in test is not tested as it was learned.",
            applies=bool(roles.features),
        ),
        Check(
            "label_drift",
            bind_check(
                get_string_label_counts,
                train_test.label_drift,
                roles.label,
                limits.label_drift,
            ),
            "score",
            limits.label_drift,
            "A different class mix in test shifts every score that is averaged over classes.",
        ),
        Check(
            "multivariate_drift",
            bind_check(
                get_point_counts, multivariate_drift, roles, limits.multivariate_drift
            ),
            "score",
            limits.multivariate_drift,
            "If a classifier can tell test rows from training rows, they are not alike.",
            applies=bool(roles.numeric),
            countable=False,
        ),
    ]


def run_suite(
    spark: SparkSession, suite: str, checks: Sequence[Check], path: str
) -> DataFrame:
    """Run checks concurrently, overwrite the report at ``path``, and return the saved report.

    The report has one row per check, column and status, with the maximum metric value for that
    group. A check that raises is reported with status ``error`` and does not stop the others.
    """
    # Start non-countable checks first: they run neighbour searches or fit models and take longest.
    ordered_checks = sorted(checks, key=lambda check: check.countable)
    results = run_concurrently(
        spark, [partial(_run_check, check) for check in ordered_checks]
    )
    rows = [{"suite": suite, **row} for result in results for row in result]
    return write_report(create_small_df(spark, rows, REPORT_SCHEMA), path)


def summarize_check_statuses(report: DataFrame) -> DataFrame:
    """Aggregate a report into one row per check, with its worst status and total finding count."""
    return report.groupBy("suite", "check_name").agg(
        worst_status(col("status")).alias("status"), F.sum("findings").alias("findings")
    )


def _run_check(check: Check) -> list[dict]:
    base_row = {
        "check_name": check.name,
        "measure": check.measure,
        "threshold": check.threshold,
        "detail": check.explanation,
    }
    if not check.applies:
        return [base_row | {"status": SKIPPED}]
    try:
        rows = [row.asDict() for row in _aggregate_findings_by_column(check).collect()]
    except Exception as error:
        log.exception("Check %s could not run", check.name)
        return [
            base_row | {"status": ERROR, "detail": f"{type(error).__name__}: {error}"}
        ]
    # A check with no findings, or only skipped ones, passes (or is informational if non-countable).
    if all(row["status"] == SKIPPED for row in rows):
        rows.append({"status": PASS if check.countable else INFO, "findings": 0})
    return [
        base_row | row | ({} if check.countable else {"findings": None}) for row in rows
    ]


def _aggregate_findings_by_column(check: Check) -> DataFrame:
    """Aggregate a potentially large set of findings into one row per checked column and status."""
    findings = check.find()
    name_cols = [
        name
        for name in ("column_name", "column_a", "column_b")
        if name in findings.columns
    ]
    if "status" not in findings.columns:
        findings = findings.withColumn("status", lit(INFO))
    name = concat_ws(" & ", *name_cols) if name_cols else lit(None).cast("string")
    return findings.groupBy(name.alias("column_name"), "status").agg(
        count_if(col("status").isin(FAIL, WARN)).alias("findings"),
        F.max(check.measure).cast("double").alias("value"),
    )

"""Write the supporting evidence for each check result as queryable tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, inline, lit, struct

from tabgauge.functions.columns import column
from tabgauge.functions.verdicts import FAIL, INFO, PASS
from tabgauge.limits import Limits
from tabgauge.operators.census import Census
from tabgauge.operators.dataset import latest
from tabgauge.operators.flags import integrity_flags, split_flags
from tabgauge.operators.reshape import create_small_df, union_all
from tabgauge.plans import suites
from tabgauge.plans.drift import DRIFT_REPORTS, drift_report
from tabgauge.roles import Roles
from tabgauge.scale.joins import join_lookup
from tabgauge.scale.reuse import materialize
from tabgauge.scale.threads import run_concurrently
from tabgauge.sources.tables import write_report, write_reports

EXAMPLES_PER_CHECK = 10
CATALOG_SCHEMA = "section string, name string, status string, findings long, location string, explanation string"

# Checks with row-level findings, mapped to their row ID column (None if it is the index column
# itself) and the column used to rank the findings.
ROW_FINDINGS = {
    "duplicate_rows": ("first_id", "n_rows"),
    "conflicting_labels": ("first_id", "n_rows"),
    "string_length_outliers": (None, "n_chars"),
    "outlier_rows": (None, "probability"),
}
SUITE_EXPLANATIONS = {
    "report": "Each check's values, thresholds and statuses.",
    "flagged_rows": "The id of every row that a check points at, with the values that caused it.",
    "examples": "Whole rows behind the findings of each check.",
}


@dataclass(frozen=True)
class _Suite:
    """A suite's checks, its source table, and a callable that returns the flagged rows."""

    name: str
    checks: Sequence[suites.Check]
    table: DataFrame
    flag: Callable[[], DataFrame]


def write_evidence_reports(
    train: DataFrame,
    test: DataFrame,
    current: DataFrame,
    roles: Roles,
    output: str,
    limits: Limits = Limits(),
    examples_per_check: int = EXAMPLES_PER_CHECK,
) -> DataFrame:
    """Write all findings from both suites and the drift analysis under ``output/reports``.

    For each suite, writes its report, a full findings table per check, ``flagged_rows``, and
    ``examples``: up to ``examples_per_check`` source rows per check and column. Returns the
    saved ``catalog``, which lists each table's description, status and ``location`` relative to
    ``output``.
    """
    spark = train.sparkSession
    section_writers = [
        partial(_write_suite_evidence, suite, roles.index, output, examples_per_check)
        for suite in _build_suites(train, test, roles, limits)
    ]
    section_writers.append(
        partial(_write_drift_evidence, train, current, roles, output, limits)
    )
    entries = [
        entry
        for section in run_concurrently(spark, section_writers)
        for entry in section
    ]
    return write_report(
        create_small_df(spark, entries, CATALOG_SCHEMA), f"{output}/reports/catalog"
    )


def write_flagged_rows(
    train: DataFrame, test: DataFrame, roles: Roles, output: str
) -> dict[str, DataFrame]:
    """Overwrite each suite's flagged rows under ``output/reports/flagged`` and return them.

    The ``integrity`` suite flags rows in ``train``; ``train_test`` flags rows in ``test``.
    """
    reports = {
        suite.name: suite.flag for suite in _build_suites(train, test, roles, Limits())
    }
    return write_reports(train.sparkSession, reports, f"{output}/reports/flagged")


def _build_suites(
    train: DataFrame, test: DataFrame, roles: Roles, limits: Limits
) -> list[_Suite]:
    train_test_census = Census.of_sides(train, test, roles)
    train_census = train_test_census.of_training_side()
    return [
        _Suite(
            suites.INTEGRITY,
            suites.integrity_checks(train, roles, limits, train_census),
            train,
            partial(integrity_flags, train, roles, train_census),
        ),
        _Suite(
            suites.TRAIN_TEST,
            suites.train_test_checks(train, test, roles, limits, train_test_census),
            test,
            partial(split_flags, train, test, roles, train_test_census),
        ),
    ]


def _write_suite_evidence(
    suite: _Suite, index: str, output: str, n_examples: int
) -> list[dict]:
    """Write a suite's findings, report, flagged rows and examples, and return catalog entries."""
    spark = suite.table.sparkSession
    report_dir = f"reports/{suite.name}"
    findings_by_check = {}

    def write_findings(check: suites.Check) -> DataFrame:
        findings = write_report(
            check.find(), f"{output}/{report_dir}/findings/{check.name}"
        )
        findings_by_check[check.name] = findings
        return findings

    wrapped_checks = [
        replace(check, find=partial(write_findings, check)) for check in suite.checks
    ]
    report, flagged_df = run_concurrently(
        spark,
        [
            partial(
                suites.run_suite,
                spark,
                suite.name,
                wrapped_checks,
                f"{output}/{report_dir}/report",
            ),
            lambda: write_report(suite.flag(), f"{output}/{report_dir}/flagged_rows"),
        ],
    )
    example_ids = [
        _select_first_flagged(
            flagged_df.filter(~col("check_name").isin(*ROW_FINDINGS)), n_examples
        )
    ]
    example_ids += [
        _select_top_findings(name, findings_by_check[name], index, n_examples)
        for name in ROW_FINDINGS
        if name in findings_by_check
    ]
    write_report(
        _join_source_rows(union_all(example_ids), suite.table, index),
        f"{output}/{report_dir}/examples",
    )

    entries = [
        {
            "name": name,
            "status": INFO,
            "location": f"{report_dir}/{name}",
            "explanation": explanation,
        }
        for name, explanation in SUITE_EXPLANATIONS.items()
    ]
    summaries = {
        row.check_name: row for row in suites.summarize_check_statuses(report).collect()
    }
    entries += [
        {
            "name": check.name,
            "status": summaries[check.name].status,
            "findings": summaries[check.name].findings,
            "location": (
                f"{report_dir}/findings/{check.name}"
                if check.name in findings_by_check
                else None
            ),
            "explanation": check.explanation,
        }
        for check in suite.checks
    ]
    return [{"section": suite.name, **entry} for entry in entries]


def _write_drift_evidence(
    reference: DataFrame, current: DataFrame, roles: Roles, output: str, limits: Limits
) -> list[dict]:
    reports = drift_report(reference, current, roles, output, limits)
    drift = reports["dataset_drift"].first()
    finding_counts = {
        "column_drift": drift.n_drifted,
        "dataset_drift": int(drift.dataset_drift),
    }
    statuses = {name: FAIL if count else PASS for name, count in finding_counts.items()}
    return [
        {
            "section": "drift",
            "name": name,
            "status": statuses.get(name, INFO),
            "findings": finding_counts.get(name),
            "location": f"reports/drift/{name}",
            "explanation": DRIFT_REPORTS[name],
        }
        for name in reports
    ]


def _select_top_findings(
    check_name: str, findings: DataFrame, index: str, limit: int
) -> DataFrame:
    id_column, sort_column = ROW_FINDINGS[check_name]
    column_name = col("column_name") if "column_name" in findings.columns else lit("")
    sorted_df = findings.withColumn("id", column(id_column or index)).orderBy(
        desc(sort_column), "id"
    )
    return sorted_df.limit(limit).select(
        lit(check_name).alias("check_name"), column_name.alias("column_name"), "id"
    )


def _select_first_flagged(flagged_df: DataFrame, limit: int) -> DataFrame:
    # Spark applies the limit in each task before the shuffle, which avoids shuffling entire groups.
    row_number = F.row_number().over(
        Window.partitionBy("check_name", "column_name").orderBy("id")
    )
    ranked_df = flagged_df.select(
        "check_name", "column_name", "id", row_number.alias("place")
    )
    return ranked_df.filter(col("place") <= limit).drop("place")


def _join_source_rows(
    example_ids: DataFrame, table: DataFrame, index: str
) -> DataFrame:
    """Return one source row per example, deduplicating source rows that share an ID."""
    reasons = collect_set(struct("check_name", "column_name")).alias("_reasons")
    reasons_by_id = materialize(
        example_ids.groupBy(col("id").alias(index)).agg(reasons)
    )
    deduplicated_df = latest(
        join_lookup(table, reasons_by_id, [index]), [index], order_by=[]
    )
    return deduplicated_df.select(inline("_reasons"), *map(column, table.columns))

"""Validation job: run integrity and train/test split checks on a dataset and grade the results."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from tabgauge.functions.columns import total
from tabgauge.functions.verdicts import ERROR, grade
from tabgauge.limits import Limits
from tabgauge.operators.census import Census
from tabgauge.operators.check_history import status_count_aggregates
from tabgauge.operators.reshape import alias_columns
from tabgauge.operators.splits import split_by_tag, tag_stratified
from tabgauge.plans.suites import (
    INTEGRITY,
    TRAIN_TEST,
    summarize_check_statuses,
    integrity_checks,
    run_suite,
    train_test_checks,
)
from tabgauge.roles import Roles
from tabgauge.scale.threads import run_concurrently
from tabgauge.sources.tables import write_report


def validation_folder(output: str) -> str:
    return f"{output}/reports/validation"


def validate_dataset(
    df: DataFrame, roles: Roles, output: str, limits: Limits = Limits()
) -> DataFrame:
    """Write ``integrity``, ``train_test`` and ``summary`` under ``output/reports/validation``.

    Returns a one-row summary with row counts, check status counts, a grade and ``n_errors``.
    Failed checks are reported but do not fail the job. A check that errors produces no findings
    and is counted as passed, so the grade is reliable only if ``n_errors`` is zero.
    """
    spark = df.sparkSession
    folder = validation_folder(output)
    tagged = tag_stratified(df, roles.label, roles.index)
    stats = Census([tagged], roles)
    suites = {
        INTEGRITY: integrity_checks(df, roles, limits, stats),
        TRAIN_TEST: train_test_checks(*split_by_tag(tagged), roles, limits, stats),
    }
    integrity_report, split_report = run_concurrently(
        spark,
        [
            partial(run_suite, spark, name, suites[name], f"{folder}/{name}")
            for name in suites
        ],
    )
    sizes = stats.paired_labels().agg(*map(total, ("n", "n_ref", "n_cur"))).first()
    size_cols = ("n_rows", "n_train", "n_test")
    agg_exprs = {name: lit(size).cast("long") for name, size in zip(size_cols, sizes)}
    for prefix, suite in (("integrity", INTEGRITY), ("split", TRAIN_TEST)):
        counts = status_count_aggregates(when(col("suite") == suite, col("status")))
        agg_exprs |= {
            prefix + name.removeprefix("n"): count for name, count in counts.items()
        }
    agg_exprs["grade"] = grade(
        agg_exprs["integrity_failed"] + agg_exprs["split_failed"]
    )
    agg_exprs["n_errors"] = count_if(col("status") == ERROR)
    summary = summarize_check_statuses(integrity_report.unionByName(split_report)).agg(
        *alias_columns(agg_exprs)
    )
    return write_report(summary, f"{folder}/summary")

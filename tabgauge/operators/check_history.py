"""Status counts, grades and regressions computed from the log of validation conditions.

A check may log multiple rows. It fails if any row has priority 1, otherwise warns if any row has
priority 2, and passes in all other cases.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    size,
    some,
    sort_array,
    struct,
    when,
)

from tabgauge.functions.verdicts import FAIL, PASS, WARN, grade, severity
from tabgauge.operators.reshape import alias_columns
from tabgauge.scale.ordering import running_totals
from tabgauge.scale.reuse import materialize

CRITICAL, WARNING = 1, 2


def status_count_aggregates(status: Column) -> dict[str, Column]:
    """Build aggregates that count checks by status. Anything but fail or warn counts as passed."""
    return {
        "n_passed": count_if(~status.isin(FAIL, WARN)),
        "n_warnings": count_if(status == WARN),
        "n_failed": count_if(status == FAIL),
    }


def count_checks_by_status(log_df: DataFrame) -> DataFrame:
    """Count passed, warning and failed checks per report and suite."""
    return (
        _aggregate_check_statuses(log_df)
        .groupBy("report_id", "suite")
        .agg(*alias_columns(status_count_aggregates(col("status"))))
    )


def quality_grade(log_df: DataFrame) -> DataFrame:
    """Grade each report by its number of failed checks and list their names."""
    failed_check_name = when(col("status") == FAIL, col("check_name"))
    agg_exprs = {
        "n_suites": size(collect_set("suite")).cast("long"),
        "n_failed": count(failed_check_name),
        "failed_checks": array_join(sort_array(collect_list(failed_check_name)), ","),
        "grade": grade(count(failed_check_name)),
    }
    return (
        _aggregate_check_statuses(log_df)
        .groupBy("report_id")
        .agg(*alias_columns(agg_exprs))
    )


def check_regressions(log_df: DataFrame) -> DataFrame:
    """Return checks whose status is worse than in their previous run on the same dataset."""
    group_cols = ["dataset", "suite", "check_name"]
    result_struct = struct(
        F.min("checked_at").alias("checked_at"), "report_id", _status_from_priority()
    )
    results_df = materialize(
        log_df.filter(col("dataset").isNotNull())
        .groupBy(*group_cols, "report_id")
        .agg(result_struct.alias("result"))
        .drop("report_id")
    )
    is_regression = severity(col("result.status")) > severity(
        col("previous_result.status")
    )
    return (
        running_totals(results_df, group_cols, "result")
        .filter(is_regression)
        .select(
            "dataset",
            "result.report_id",
            "suite",
            "check_name",
            "result.checked_at",
            "result.status",
            col("previous_result.report_id").alias("previous_report_id"),
            col("previous_result.status").alias("previous_status"),
        )
    )


def _aggregate_check_statuses(log_df: DataFrame) -> DataFrame:
    return log_df.groupBy("report_id", "suite", "check_name").agg(
        _status_from_priority()
    )


def _status_from_priority() -> Column:
    priority = col("priority")
    return (
        when(some(priority == CRITICAL), FAIL)
        .when(some(priority == WARNING), WARN)
        .otherwise(PASS)
        .alias("status")
    )

"""Test the ordering rules for logged predictions, metrics and checks using synthetic logs."""

import math
from datetime import UTC, datetime

from tabgauge.operators import check_history, evaluation, runs
from tabgauge.queries.flowers import SCHEMAS
from tests.comparing import assert_rows_equal


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month, tzinfo=UTC)


def test_latest_metric_is_selected_by_step_then_time_then_value(table):
    metrics = [
        ("a", "f1", 9, 0.9, 0),
        ("a", "f1", 1, 0.1, 1),
        ("b", "f1", 1, 0.9, 0),
        ("b", "f1", 2, 0.2, 0),
        ("c", "f1", 1, math.inf, 0),
        ("c", "f1", 1, math.nan, 0),
    ]
    result = runs.latest_metrics(table(SCHEMAS["run_metrics"], metrics))
    assert_rows_equal(
        result.select("run_id", "value"), [("a", 0.1), ("b", 0.2), ("c", math.nan)]
    )


def test_checks_are_deduplicated_by_most_severe_priority(table):
    priorities_by_check = {
        "b": [3, 2, 1, 1],
        "a": [1],
        "warned": [None, 2],
        "passed": [None, 0, 4],
    }
    rows = [
        (1, "d", day(1), "s", name, p)
        for name, priorities in priorities_by_check.items()
        for p in priorities
    ]
    log_df = table(SCHEMAS["check_log"], rows)
    assert_rows_equal(check_history.count_checks_by_status(log_df), [(1, "s", 1, 1, 2)])
    assert_rows_equal(check_history.quality_grade(log_df), [(1, 1, 2, "a,b", "good")])


def test_regression_detection_skips_reports_missing_the_check(table):
    rows = [
        (9, "d", day(1), "s", "watched", 3),
        (8, "d", day(2), "s", "another", 1),
        (7, "d", day(3), "s", "watched", 2),
        (6, "d", day(4), "s", "watched", 2),
        (5, None, day(5), "s", "watched", 1),
    ]
    result = check_history.check_regressions(table(SCHEMAS["check_log"], rows))
    assert_rows_equal(result, [("d", 7, "s", "watched", day(3), "warn", 9, "pass")])


def test_compare_models_uses_latest_predictions_on_currently_labelled_rows(table):
    prediction_rows = [
        (1, 1, 10, "test", 0, day(1)),
        (2, 1, 10, "live", 1, day(2)),
        (3, 2, 10, "live", 0, day(1)),
        (4, 3, 10, "train", 1, day(1)),
        (5, 1, 20, "live", 0, day(1)),
        (6, 2, 20, "live", 0, day(1)),
    ]
    label_rows = [(1, 10, 1, day(1)), (2, 20, 0, day(1)), (3, 20, None, day(2))]
    result = evaluation.compare_models(
        table(SCHEMAS["predictions"], prediction_rows),
        table(SCHEMAS["row_labels"], label_rows),
    )
    assert_rows_equal(result, [(1, 2, 1, 1, 1, 0, 1.0, 0.0)])

"""Test operators against hand-computed results on small tables."""

import math
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col, floor, lit

from tabgauge import Roles
from tabgauge.operators import (
    dataset,
    distributions,
    evaluation,
    profile,
    runs,
    train_test,
)
from tabgauge.operators.counts import as_numbers, as_text, paired_counts, value_counts
from tabgauge.operators.monitoring import matrix_drift
from tabgauge.operators.predictive_power import predictive_power_change
from tabgauge.queries.flowers import SCHEMAS
from tabgauge.sources.deliveries import infer_types
from tabgauge.sources.tables import stream_files
from tabgauge.streaming import ingest, models, monitors
from tests.comparing import assert_rows_equal

NAN, INF = math.nan, math.inf
MONDAY = datetime(2024, 1, 1, tzinfo=UTC)
TUESDAY = MONDAY + timedelta(1)
NEXT_WEEK = MONDAY + timedelta(7)


def test_numeric_profile(table):
    counts = value_counts(
        table("x double", [1, 2, 2, 7, None, NAN, INF, -INF]), as_numbers("x")
    )
    expected_stats = (
        4,
        2,
        2,
        3,
        3.0,
        math.sqrt(22 / 3),
        1.0,
        1.75,
        2.0,
        3.25,
        7.0,
        2.0,
        0.25,
    )
    assert_rows_equal(distributions.numeric_profile(counts), [("x", *expected_stats)])


def test_categorical_profile(table):
    dfs = table("c string", ["b", "a", "", None]), table("c string", ["b", "b", "B"])
    assert_rows_equal(
        profile.categorical_profile(paired_counts(*dfs, as_text("c"))),
        [
            ("reference", "c", 3, 1, 3, 2, "", 0.25),
            ("current", "c", 3, 0, 2, 1, "b", 2 / 3),
        ],
    )


def test_datetime_profile(table):
    result = profile.datetime_profile(
        table("at timestamp", [TUESDAY, MONDAY, TUESDAY, None])
    )
    assert_rows_equal(result, [("at", 3, 1, 2, MONDAY, TUESDAY, TUESDAY, 0.5)])


def test_missing_values_by_column_and_by_row(table):
    df = table("x double, c string", [(None, ""), (NAN, None), (INF, " "), (0, "NULL")])
    assert_rows_equal(profile.table_shape(df), [(4, 2)])
    assert_rows_equal(
        profile.missing_values(df),
        [("x", 1, 1, 0, 1, 3, 0.75), ("c", 1, 0, 1, 0, 2, 0.5)],
    )
    assert_rows_equal(
        profile.missing_by_row(df),
        [
            ("c,x", ["c", "x"], 2, 2, 0.5),
            ("x", ["x"], 1, 1, 0.25),
            ("", [], 0, 1, 0.25),
        ],
    )


def test_duplicate_columns(table):
    rows = [(None, None, NAN, "a", "b")] + [(NAN, NAN, NAN, "a", "A")] * 19
    assert_rows_equal(
        profile.duplicate_columns(
            table("a double, b double, c double, d string, e string", rows)
        ),
        [
            ("a", "b", 20, 1.0, "duplicate"),
            ("a", "c", 19, 0.95, "almost_duplicate"),
            ("b", "c", 19, 0.95, "almost_duplicate"),
            ("d", "e", 0, 0.0, "different"),
        ],
    )


def test_best_and_reproducible_runs(table):
    def make_run(name: str, start: int, status: int = 3, trees: str = "9") -> tuple:
        params = (trees, "5", "42", "gini", "2")
        tags = ("forest", "d", None)
        return name, 1, None, start, None, status, "active", params, tags

    run_log = [
        make_run("a", 2),
        make_run("b", 1),
        make_run("c", 0, status=4),
        make_run("d", 3, trees="1"),
        make_run("e", 4),
    ]
    run_log = table(SCHEMAS["runs"], run_log)
    final_scores = {"a": 0.8, "b": 0.8, "c": 1.0, "d": 0.9, "e": NAN}
    metrics = [(name, "f1_score", 0, value, 1) for name, value in final_scores.items()]
    metrics += [
        ("a", "f1_score", 9, 0.99, 0),
        ("a", "recall", 0, 0.5, 0),
        ("b", "recall", 0, 1, 0),
    ]
    metrics = table(SCHEMAS["run_metrics"], metrics)

    best_df = runs.best_runs(
        run_log, metrics, table(SCHEMAS["experiments"], [(1, "x", "active")])
    )
    expected_ranking = [(1, "d", 0.9), (2, "b", 0.8), (3, "a", 0.8)]
    assert_rows_equal(best_df.select("place", "run_id", "f1_score"), expected_ranking)
    reproducibility_df = runs.run_reproducibility(run_log, metrics).drop(
        "dataset", *runs.PARAMS
    )
    assert_rows_equal(
        reproducibility_df,
        [("f1_score", 2, 0.8, 0.8, True), ("recall", 2, 0.5, 1.0, False)],
    )


def test_confusion_matrix(table):
    df = table("t int, p int", [(0, 0), (0, 0), (0, 1), (1, 1), (None, 1)])
    counts = evaluation.confusion_counts(
        df.withColumn("model", lit(7)), "t", "p", ["model"]
    )
    assert_rows_equal(
        evaluation.confusion_matrix(counts, ["model"]),
        [(7, 0, 0, 2, 2 / 3, 1.0), (7, 0, 1, 1, 1 / 3, 0.5), (7, 1, 1, 1, 1.0, 0.5)],
    )


def test_matrix_drift(table):
    dfs = (
        table("v array<double>", v) for v in ([[0, 5], [2, 5]], [[1, 5, 9], [3], None])
    )
    assert_rows_equal(
        matrix_drift(*dfs, "v"),
        [
            (1, 2, 2, 1.0, 2.0, 1.0, True, 1 / 3, False),
            (2, 2, 1, 5.0, 5.0, 0.0, False, 1 / 3, False),
            (3, 0, 1, None, 9.0, None, False, 1 / 3, False),
        ],
    )


def test_infers_csv_field_types(table):
    # Synthetic CSV file whose last line is intentionally truncated.
    lines = [
        (i, "f", i, line)
        for i, line in enumerate(["a,b,c", "1,2,.5", '"2",NA,x', "y"], 1)
    ]
    assert_rows_equal(
        infer_types(table(SCHEMAS["csv_lines"], lines), 3).drop("file_name"),
        [
            (1, 0, 2, 0, 0, "bigint"),
            (2, 1, 1, 0, 0, "double"),
            (3, 0, 0, 1, 1, "string"),
        ],
    )


def test_labels_are_attached_and_features_selected(table):
    label_rows = [
        (1, 1, 5, TUESDAY),
        (2, 1, 6, MONDAY),
        (3, 2, 7, MONDAY),
        (4, 2, None, MONDAY),
    ]
    features_df = table(
        "y int, row_id long, x int", [(0, row_id, 9) for row_id in (1, 2, 3)]
    )
    labelled_df = dataset.attach_labels(
        features_df, table(SCHEMAS["row_labels"], label_rows)
    )
    assert_rows_equal(
        labelled_df.select("row_id", "target"), [(1, 5), (2, None), (3, None)]
    )
    selected_df = dataset.select_features(
        labelled_df, Roles("row_id", "target", ("x", "y"))
    )
    assert selected_df.columns == ["row_id", "y", "x"]


def test_new_labels_categories_and_string_variants(table):
    train = table("c string", ["red", "red", "Red!", "blue"])
    test = table("c string", ["RED", "RED", "green", "blue", None])
    expected_labels = [("RED", 2, 0.5, "fail"), ("green", 1, 0.25, "fail")]
    assert_rows_equal(train_test.new_labels(train, test, "c"), expected_labels)
    assert_rows_equal(
        train_test.new_categories(train, test, ["c"]), [("c", 2, 3, 0.6, "RED", "fail")]
    )
    expected_variants = [("c", "RED", "red", 2, "red", "fail")]
    assert_rows_equal(
        train_test.new_string_variants(train, test, ["c"]), expected_variants
    )

    assert_rows_equal(train_test.new_labels(train, train, "c"), [])
    assert_rows_equal(
        train_test.new_categories(train, train, ["c"]), [("c", 0, 0, 0.0, None, "pass")]
    )
    assert_rows_equal(train_test.new_string_variants(train, train, ["c"]), [])


def test_duplicate_and_overlapping_dates(table):
    train, leaky_test, later_test = (
        table("at timestamp", timestamps)
        for timestamps in (
            [MONDAY, TUESDAY, None],
            [MONDAY, MONDAY, TUESDAY, None],
            [NEXT_WEEK, None],
        )
    )
    assert_rows_equal(
        train_test.date_duplicates(train, leaky_test, "at"), [(4, 3, 2, 0.75, "fail")]
    )
    assert_rows_equal(
        train_test.date_overlap(train, leaky_test, "at"),
        [(TUESDAY, MONDAY, 4, 2, 0.5, "fail")],
    )
    assert_rows_equal(
        train_test.date_duplicates(train, later_test, "at"), [(2, 0, 0, 0.0, "pass")]
    )
    expected_no_overlap = [(TUESDAY, NEXT_WEEK, 2, 0, 0.0, "pass")]
    assert_rows_equal(
        train_test.date_overlap(train, later_test, "at"), expected_no_overlap
    )


def test_detects_feature_predictive_only_in_train(spark):
    df = spark.range(64).withColumn("y", floor(col("id") / 32))
    predictive_df = df.withColumn("x", col("y"))
    constant_df = df.withColumn("x", lit(0))
    roles = Roles("id", "y", ("x",))
    assert_rows_equal(
        predictive_power_change(predictive_df, constant_df, roles),
        [("x", 1.0, 0.0, 1.0, "fail")],
    )
    assert_rows_equal(
        predictive_power_change(constant_df, predictive_df, roles),
        [("x", 0.0, 1.0, -1.0, "pass")],
    )


def test_feature_and_label_drift(table):
    train, test = (
        table("x int, c string", [(0, "a")] * n + [(1, "b")] * (50 - n))
        for n in (40, 10)
    )
    expected_v = math.sqrt((0.36 - 1 / 99) / (1 - 1 / 99))
    for other_df, ks, cramers_v, status in (
        (test, 0.6, expected_v, "fail"),
        (train, 0.0, 0.0, "pass"),
    ):
        assert_rows_equal(
            train_test.feature_drift(train, other_df, ["x"], ["c"]),
            [
                ("x", "ks", 50, 50, ks, status),
                ("c", "cramers_v", 50, 50, cramers_v, status),
            ],
        )
        assert_rows_equal(
            train_test.label_drift(train, other_df, "c"),
            [(50, 50, 2, cramers_v, status)],
        )


@pytest.fixture
def stream_of(spark, table, tmp_path_factory):
    def make_stream(schema: str, rows: list):
        path = f"{tmp_path_factory.mktemp('feed')}/rows"
        table(schema, rows).write.parquet(path)
        return stream_files(spark, path, schema)

    return make_stream


@pytest.fixture
def watched(table, stream_of):
    """Return a stream whose first row is duplicated, and a static baseline DataFrame."""
    schema = "id long, at timestamp, site string, x double"
    stream_rows = [(1, MONDAY, "a", 1)] * 2 + [
        (2, MONDAY, "a", 4),
        (3, NEXT_WEEK, "b", NAN),
    ]
    baseline_rows = [(0, None, "a", x) for x in (1, 1, 1, 3, None)]
    return stream_of(schema, [*stream_rows, (4, None, None, 1)]), table(
        schema, baseline_rows
    )


def test_ingest_readings(watched, tmp_path):
    result = ingest.ingest_readings(
        watched[0], "id", "at", ["x"], str(tmp_path)
    ).catch_up()
    expected = [(1, "accepted"), (2, "accepted"), (3, "incomplete"), (4, "no_time")]
    assert_rows_equal(result.select("id", "status"), expected)


def test_monitor_drift(watched, tmp_path):
    shared_terms = 3 / 4 * math.log(18 / 17) + 2 / 3 * math.log(16 / 17)
    distance = math.sqrt((shared_terms + (1 / 4 + 1 / 3) * math.log(2)) / 2)
    result = monitors.monitor_drift(*watched, ["x"], "at", str(tmp_path)).catch_up()
    assert_rows_equal(result, [(MONDAY.date(), "x", 3, distance, True)])


def test_monitor_missing_values(watched, tmp_path):
    assert_rows_equal(
        monitors.monitor_missing_values(
            *watched, ["x"], "at", str(tmp_path)
        ).catch_up(),
        [
            (MONDAY.date(), "x", 3, 0, 0.0, 0.2, False),
            (NEXT_WEEK.date(), "x", 1, 1, 1.0, 0.2, True),
        ],
    )


def test_monitor_mean_shift_by_site(watched, tmp_path):
    result = monitors.monitor_mean_shift(
        *watched, ["x"], "site", str(tmp_path)
    ).catch_up()
    assert_rows_equal(result, [("a", "x", 3, 2.0, math.sqrt(3), 1.5, 100 / 3)])


def test_monitor_new_categories(watched, tmp_path):
    job = monitors.monitor_new_categories(*watched, ["site"], "id", "at", str(tmp_path))
    assert_rows_equal(job.catch_up(), [("site", "b", 1, NEXT_WEEK, NEXT_WEEK, 3)])


def test_track_live_accuracy(stream_of, tmp_path):
    prediction_rows = [
        (1, 1, "live", 5),
        (1, 1, "live", 5),
        (2, 2, "live", 5),
        (3, 3, "live", 5),
    ]
    prediction_rows += [(4, 1, "test", 5), (5, 1, "live", None)]
    predictions = stream_of(
        SCHEMAS["predictions"], [(i, 7, *rest, MONDAY) for i, *rest in prediction_rows]
    )
    label_rows = [(1, 1, 5, TUESDAY), (2, 1, 6, MONDAY), (3, 2, 6, MONDAY)]
    labels = stream_of(SCHEMAS["row_labels"], label_rows)
    result = models.track_live_accuracy(predictions, labels, str(tmp_path)).catch_up()
    assert_rows_equal(result, [(7, MONDAY.date(), 3, 2, 1, 0.5)])


def test_track_latest_metrics(stream_of, tmp_path):
    metrics = [("r", "f1", 9, 0.9, 0), ("r", "f1", 1, 0.2, 1), ("r", "f1", 2, 0.1, 1)]
    job = models.track_latest_metrics(
        stream_of(SCHEMAS["run_metrics"], metrics), str(tmp_path)
    )
    assert_rows_equal(job.catch_up(), [("r", "f1", 1, 2, 0.1)])

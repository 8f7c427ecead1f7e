"""Test that each check passes on clean data and detects its target defect."""

import math
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, rand, timestamp_seconds, when

from tabgauge.functions.columns import all_finite
from tabgauge.operators import (
    association,
    integrity,
    outliers,
    predictive_power,
    train_test,
)
from tabgauge.operators.census import Census
from tabgauge.plans import suites
from tabgauge.queries import checks, flowers
from tabgauge.roles import Roles
from tabgauge.scale import neighbours
from tests.comparing import assert_rows_equal, collect_by_key

ROLES = Roles(
    "row.id", "the label", ("a (cm)", "b.c"), ("kind",), ("free text",), "seen at"
)


def make_clean_df(table, start_id: int, n_rows: int):
    """Build a defect-free DataFrame with column names that require quoting."""
    rng = np.random.default_rng(start_id)
    start_time = datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        (
            i,
            "ab"[i % 5 == 0],
            *rng.normal(size=2),
            "xyz"[i % 3],
            f"t{i:05}",
            start_time + timedelta(i),
        )
        for i in range(start_id, start_id + n_rows)
    ]
    schema = "i long, y string, a double, b double, k string, t string, at timestamp"
    column_names = [
        ROLES.index,
        ROLES.label,
        *ROLES.features,
        *ROLES.text,
        ROLES.datetime,
    ]
    return table(schema, rows).toDF(*column_names)


def outlier_probabilities(distances: np.ndarray) -> np.ndarray:
    np.fill_diagonal(distances, np.inf)
    knn_indices = distances.argsort()[:, :5]
    rms_distance = np.sqrt(
        (np.take_along_axis(distances, knn_indices, axis=1) ** 2).mean(axis=1)
    )
    outlier_factor = rms_distance / rms_distance[knn_indices].mean(axis=1) - 1
    scaled = outlier_factor / (3 * np.sqrt((outlier_factor**2).mean()) * math.sqrt(2))
    return np.array([max(0, math.erf(x)) for x in scaled])


def test_clean_data_passes_every_check(spark, table, tmp_path):
    train = make_clean_df(table, 0, 1500)
    test = make_clean_df(table, 1500, 600)
    checks = suites.integrity_checks(train, ROLES) + suites.train_test_checks(
        train, test, ROLES
    )
    report = suites.run_suite(spark, "both", checks, str(tmp_path))
    assert not report.where("status = 'error'").collect()
    statuses = collect_by_key(suites.summarize_check_statuses(report), "check_name")
    assert len(statuses) == 24 and statuses.pop("outlier_rows").status == "info"
    assert {row.status for row in statuses.values()} == {"pass"}


def test_single_value_ignores_null_and_nan(table):
    df = table(
        "a double, b double, c string", [(1.0, math.inf, None), (math.nan, 1.0, None)]
    )
    result = integrity.single_value(df, df.columns)
    assert_rows_equal(result, [("a", 1, "fail"), ("b", 2, "pass"), ("c", 0, "fail")])


def test_special_characters(table):
    result = integrity.special_characters(
        table("s string", ["a", "?!", "b-1", None]), ["s"]
    )
    assert_rows_equal(result, [("s", 1, 0.25, "?!", "warn")])


def test_mixed_nulls(table):
    result = integrity.mixed_nulls(
        table("s string", [None, "NULL", "n/a", "x", "n/a"]), ["s"]
    )
    null_variants = [("null", "", 1), ("text", "NULL", 1), ("text", "n/a", 2)]
    assert_rows_equal(result, [("s", *variant, 3, "fail") for variant in null_variants])


@pytest.mark.parametrize(
    ("n_words", "status"), [(1, "pass"), (2, "warn"), (10, "pass")]
)
def test_mixed_types(table, n_words, status):
    df = table("s string", ["x"] * n_words + ["1"] * (100 - n_words))
    assert integrity.mixed_types(df, ["s"]).first().status == status


def test_string_variants_without_broadcasts(table, nothing_fits_broadcast):
    result = integrity.string_variants(
        table("s string", ["New York", "new-york", "Oslo"]), ["s"]
    )
    assert_rows_equal(
        result,
        [("s", text, "newyork", 1, 2, "warn") for text in ("New York", "new-york")],
    )


def test_duplicate_rows(table):
    df = table("id int, x double", [(1, None), (2, math.nan), (3, None), (4, 1.0)])
    assert_rows_equal(integrity.duplicate_rows(df, "id"), [(1, 3, 2, 0.25, "warn")])


def test_string_length_is_measured_in_code_points(table):
    df = table(
        "id int, s string", [*enumerate(["🌸🌸"] * 50 + ["ab"] * 49), (99, "abc")]
    )
    result = integrity.string_length_outliers(df, ["s"], "id")
    assert_rows_equal(result, [("s", 99, 3, 2.0, 2.0, "warn")])


def test_conflicting_labels(table):
    rows = [(1, 1, "a"), (2, 1, "b"), (3, 2, "a"), (4, 2, "a"), (5, 2, None)]
    result = integrity.conflicting_labels(
        table("id int, x int, y string", rows), ["x"], "y", "id"
    )
    assert_rows_equal(result, [(1, 2, 2, 0.5, "fail")])


def test_row_leakage_matches_nulls_and_wider_types(table):
    train = table("a int, b int", [(1, None)])
    test = table("a double, b long", [(1.0, None), (1.0, None), (2.0, 3), (4.0, 5)])
    assert_rows_equal(
        train_test.row_leakage(train, test, ["a", "b"]), [(4, 2, 1, 0.5, "fail")]
    )


def test_detects_label_leakage_from_feature_and_sorted_index(spark):
    label = floor(col("id") / 800)
    df = spark.range(3200).withColumns(
        {"y": label, "leak": label * 2.5, "noise": rand(1)}
    )
    roles = Roles("id", "y", ("leak", "noise"))
    scores = collect_by_key(
        predictive_power.feature_label_power(df, roles), "column_name"
    )
    assert (scores["leak"].pps, scores["leak"].status) == (1, "fail")
    assert scores["noise"].pps < 0.05
    assert_rows_equal(
        predictive_power.identifier_label_power(df, roles), [("id", 3200, 1.0, "fail")]
    )


def test_binning_identifiers_preserves_scores(spark, monkeypatch):
    seconds = when(col("id") % 3 == 0, 7).when(
        col("id") % 50 > 0, col("id") * 7919 % 20_011
    )
    label = when(
        col("id") % 11 > 0, (floor(col("id") / 900) + floor(seconds / 3000)) % 3
    )
    df = spark.range(20_000).withColumns({"at": timestamp_seconds(seconds), "y": label})
    roles = Roles("id", "y", datetime="at")
    exact_scores = predictive_power.identifier_label_power(df, roles)
    monkeypatch.setattr(predictive_power, "MAX_IDENTIFIERS_SHUFFLED", 0)
    assert exact_scores.where("pps > 0").count() > 0
    assert_rows_equal(predictive_power.identifier_label_power(df, roles), exact_scores)


def test_census_reduces_identifier_cardinality_and_preserves_scores(spark, monkeypatch):
    df = spark.range(20_000).withColumn("y", expr("id DIV 900 % 3"))
    roles = Roles("id", "y")
    exact_scores = predictive_power.identifier_label_power(df, roles)
    monkeypatch.setattr(predictive_power, "MAX_IDENTIFIERS_SHUFFLED", 0)
    counts = Census.of_table(df, roles).identifier_folds()
    n_values, n_rows = counts["id"].agg(count("*"), F.sum("n")).first()
    assert n_values < 2500 and n_rows == 20_000
    assert_rows_equal(
        predictive_power.identifier_label_power(df, roles, counts), exact_scores
    )


def test_detects_redundant_features(table):
    rows = [(float(i), math.exp(i), "abc"[i], "xyz"[i], 7.0) for i in (0, 1, 2, 2)]
    features_df = table("a double, b double, c string, d string, k double", rows)
    result = association.feature_associations(
        features_df, ["a", "b", "k"], ["c", "d"]
    ).collect()
    assert len(result) == 10
    for row in result:
        expected = (None, "pass") if row.column_b == "k" else (pytest.approx(1), "fail")
        assert (row.score, row.status) == expected


def test_outlier_probabilities_match_brute_force(table, monkeypatch):
    monkeypatch.setattr(neighbours, "MIN_CELL_POINTS", 500)
    points = np.random.default_rng(5).standard_t(3, size=(4500, 3))
    rows = [(i, *point, 1.0) for i, point in enumerate(points.tolist())]
    duplicates = [(5000 + i, *rows[0][1:]) for i in range(2000)]
    invalid_rows = [(-1, None, 0.0, 0.0, 1.0), (-2, 0.0, math.inf, math.nan, 1.0)]
    df = table(
        "id long, a double, b double, c double, constant double",
        rows + duplicates + invalid_rows,
    )
    result = dict(outliers.outlier_rows(df, "id", df.columns[1:]).collect())

    scaled = points / np.ptp(points, axis=0)
    expected = outlier_probabilities(
        sum(np.abs(feature[:, None] - feature) for feature in scaled.T)
    )
    assert len(result) == 6500 and result[6999] == result[0]
    assert [result[i] for i in range(4500)] == pytest.approx(expected, abs=1e-6)


def test_outliers_with_mixed_feature_types(table):
    x = np.random.default_rng(6).random(120)
    categories = np.array(["a", None] * 60, object)
    categories[0] = "alone"
    df = table(
        "id long, x double, kind string", list(zip(range(120), x.tolist(), categories))
    )
    result = dict(outliers.outlier_rows(df, "id", ["x"], ["kind"]).collect())
    expected = outlier_probabilities(
        np.abs(x[:, None] - x) / np.ptp(x) + (categories[:, None] != categories)
    )
    assert result[0] > 0.99
    assert [result[i] for i in range(120)] == pytest.approx(expected, abs=1e-6)


def test_mixed_type_outliers_match_brute_force_on_specimens(spark, small):
    numeric_cols = list(flowers.MEASUREMENTS)
    feature_cols = list(flowers.ROLES.features)
    specimens_pdf = (
        flowers.load_specimens(spark, small).where(all_finite(numeric_cols)).toPandas()
    )
    points = specimens_pdf[feature_cols].drop_duplicates()
    scaled = points[numeric_cols].to_numpy() / np.ptp(
        points[numeric_cols].to_numpy(), axis=0
    )
    codes = [points[name].factorize()[0] for name in flowers.CATEGORICAL_COLUMNS]
    distances = sum(
        np.abs(feature[:, None] - feature).clip(0, 1) for feature in (*scaled.T, *codes)
    )
    expected = specimens_pdf.merge(
        points.assign(exact=outlier_probabilities(distances))
    )
    result = (
        checks.outlier_rows_mixed(spark, small)
        .toPandas()
        .merge(expected, on="specimen_id")
    )
    assert len(result) == len(specimens_pdf)
    assert ((result.probability - result.exact).abs() < 0.01).mean() > 0.99


@pytest.mark.parametrize("values", [[], [1.0], [1.0, 1.0, 2.0]])
def test_no_outliers_with_too_few_points(table, values):
    result = outliers.outlier_rows(
        table("id int, x double", list(enumerate(values))), "id", ["x"]
    )
    assert_rows_equal(result, [(i, 0.0) for i in range(len(values))])

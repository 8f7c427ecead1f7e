"""Verify statistical drift tests and distance metrics against hand-computed results."""

import math
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    least,
    lit,
    pmod,
    randn,
    sin,
    when,
    xxhash64,
)

from tabgauge.operators import drift, mean_shift, monitoring, multivariate
from tabgauge.operators.counts import as_numbers, as_text, counts_by_kind, paired_counts
from tabgauge.operators.multivariate import (
    count_points,
    with_holdout_counts,
    multivariate_drift,
)
from tabgauge.operators.reshape import IS_TEST, tag_sides
from tabgauge.queries import checks
from tabgauge.roles import Roles
from tests.comparing import assert_rows_equal, collect_by_key
from tests.measuring import collect_shuffle_stats

MONDAY = datetime(2024, 1, 1, tzinfo=UTC)


@pytest.fixture
def numbers(table):
    return lambda *samples: paired_counts(
        *[table("x double", s) for s in samples], as_numbers(["x"])
    )


@pytest.fixture
def letters(table):
    return lambda *samples: paired_counts(
        *[table("x string", [*s]) for s in samples], as_text(["x"])
    )


def make_weekly_df(table, shifts: dict[int, float]):
    rows = [
        (MONDAY + timedelta(weeks=w), x + shift)
        for w, shift in shifts.items()
        for x in (0, 2)
    ]
    return table("at timestamp, x double", [*rows, (None, 99.0)])


def test_ks_and_wasserstein_on_overlapping_ranges(numbers):
    counts = numbers([1, 2, 3, 4, None, math.nan], [3, 4, 5, 6, math.inf])
    assert drift.ks_test(counts).first().statistic == 0.5
    expected = ("x", 4, 4, 2.5, 4.5, 2.0, math.sqrt(1.25), 2 / math.sqrt(1.25), True)
    assert_rows_equal(drift.wasserstein(counts), [expected])


def test_no_drift_for_identical_distributions(numbers):
    values = np.random.default_rng(0).normal(size=300).round(1).tolist()
    counts = numbers(values, values * 2)
    assert_rows_equal(drift.ks_test(counts), [("x", 300, 600, 0.0, 1.0, False)])
    assert drift.wasserstein(counts).first().distance == 0


def test_wasserstein_preserves_precision_with_large_offset(numbers):
    values = (1e9 + np.arange(200)).tolist()
    result = drift.wasserstein(numbers(values, [x + 0.25 for x in values])).first()
    assert (result.distance, result.ref_std) == pytest.approx(
        (0.25, np.std(values)), rel=1e-12
    )


def test_no_drift_when_either_sample_is_empty(numbers, letters):
    assert_rows_equal(drift.ks_test(numbers([1], [])), [("x", 1, 0, None, None, False)])
    assert_rows_equal(
        drift.chi_square_test(letters("", "a")),
        [("x", 0, 1, 1, None, None, None, False)],
    )


def test_chi_square(letters):
    result = drift.chi_square_test(letters("a" * 50 + "b" * 50 + "c" * 5, "c" * 45))
    assert_rows_equal(result, [("x", 105, 45, 0, 2, 900.0, 0.0, True)])
    result = drift.chi_square_test(letters("abc", "aaabbc"))
    assert_rows_equal(result, [("x", 3, 6, 0, 2, 1.0, math.exp(-0.5), False)])
    assert drift.chi_square_test(letters("ab", "abc")).first().p_value == 0


def test_proportion_z_test(table):
    dfs = [
        table("flag boolean", [True] * n + [False] * (100 - n) + [None])
        for n in (50, 60)
    ]
    result = drift.proportion_z_test(*dfs, "flag").first()
    assert (result.z, result.p_value) == pytest.approx((-1.421338, 0.155218), abs=1e-6)


def test_disjoint_categories_have_maximum_distance(letters):
    counts = letters("a" * 500, "b" * 500)
    assert drift.jensen_shannon(counts).first().distance == pytest.approx(
        math.sqrt(math.log(2))
    )
    assert drift.cramers_v_drift(counts).first().score == pytest.approx(1)


def test_drift_method_is_selected_by_sample_size_and_cardinality(spark):
    def make_group_df(n_rows: int, group: int):
        columns = [(col("id") % k).alias(f"has_{k}") for k in (2, 5, 6)]
        return spark.range(n_rows).select(lit(group).alias("g"), *columns)

    reference = make_group_df(1000, 1).union(make_group_df(1001, 2))
    current = make_group_df(60, 1).union(make_group_df(60, 2))
    result = drift.column_drift(
        reference.union(make_group_df(9, 3)), current, current.columns[1:], ["g"]
    )
    methods = [row.method for row in result.orderBy("g", "column_name").collect()]
    assert methods == [
        "z",
        "chisquare",
        "ks",
        "jensenshannon",
        "jensenshannon",
        "wasserstein",
    ]


@pytest.mark.parametrize("n_values, most_shuffled", [(1_000_003, 44_000), (3, 4000)])
def test_grouped_drift_shuffles_smaller_of_rows_and_counts(
    spark, n_values, most_shuffled
):
    columns = [
        pmod(xxhash64("id", lit(name)), lit(n_values)).alias(name) for name in "xyz"
    ]
    df = spark.range(20_000, numPartitions=2).select(
        (col("id") % 50).alias("g"), *columns
    )
    shuffles = collect_shuffle_stats(
        spark, lambda: drift.column_drift(df, df, list("xyz"), ["g"])
    )
    assert 0 < sum(n_rows for _, n_rows in shuffles) < most_shuffled


def test_skewed_and_null_groups_are_not_shuffled_to_one_task(spark):
    group_key = when(col("id") < 100, col("id") % 10).when(col("id") < 2000, -1)
    df = spark.range(3000).select(group_key.alias("g"), sin("id").alias("x"))
    dfs = df, df.withColumn("x", cos("x"))
    shuffles = collect_shuffle_stats(
        spark, lambda: drift.column_drift(*dfs, ["x"], ["g"])
    )
    assert [n_rows for columns, n_rows in shuffles if "x" in columns] == [100, 100]


@pytest.mark.parametrize("numeric, other", [(["x"], ["t"]), (["x"], []), ([], ["t"])])
def test_edge_cases_are_handled_consistently_across_group_sizes(table, numeric, other):
    edge_cases = [
        (None, None),
        (math.nan, ""),
        (math.inf, "a"),
        (0.0, "A"),
        (-0.0, "a"),
        (-0.0, "a"),
    ]

    def make_df(shift: int, unmatched_group: int):
        group_sizes = {1: 400, 2: 9, None: 5, unmatched_group: 5}
        rows = [
            (g, i + shift / 2, "abc"[i % 3])
            for g, n in group_sizes.items()
            for i in range(n)
        ]
        rows += [(g, *values) for g in group_sizes for values in edge_cases[shift:]]
        return table("g int, x double, t string", [*rows, (3, None, None)])

    dfs = (make_df(0, 4), make_df(1, 5))
    columns = numeric + other
    preaggregated_result = drift.select_and_run_drift_tests(
        *counts_by_kind(*dfs, numeric, other, ["g"])
    )
    assert_rows_equal(
        drift.column_drift(*dfs, columns, ["g"]), preaggregated_result.filter("g <= 3")
    )
    assert drift.column_drift(dfs[0], dfs[1].limit(0), columns, ["g"]).collect() == []


def test_detects_dataset_drift_when_half_of_columns_drift(table):
    assert_rows_equal(
        drift.dataset_drift(table("drifted boolean", [True, False])),
        [(2, 1, 0.5, True)],
    )


def test_mean_shift_from_zero_is_undefined(table):
    result = mean_shift.mean_shift(table("x int", [-1, 1]), table("x int", [2]), ["x"])
    assert_rows_equal(result, [("x", 2, 1, 0.0, 2.0, None, math.sqrt(2), None)])


def test_class_effects_sum_to_mean_shift(table):
    reference = table("y int, x double", [(0, 1.0), (0, 2.0), (1, 6.0), (None, 50.0)])
    current = table("y int, x double", [(1, 7.0), (2, 11.0)])
    effects = mean_shift.mean_shift_by_class(reference, current, ["x"], "y").collect()
    assert sum(row.mix_effect + row.within_effect for row in effects) == pytest.approx(
        9 - 3
    )


def test_consecutive_drift_alerts_once_and_resets_after_missing_week(table):
    current = make_weekly_df(table, {0: 0.0, 1: 0.5, 2: 3.0, 4: 0.5, 5: 0.05})
    result = monitoring.weekly_drift_alerts(
        table("x double", [0, 2]), current, ["x"], "at"
    )
    rows = result.orderBy("week_start").collect()
    assert [row.score for row in rows] == pytest.approx([0, 0.5, 3, 0.5, 0.05])
    assert [row.weeks_drifted for row in rows] == [0, 1, 2, 1, 0]
    assert [row.alert for row in rows] == [False, True, False, True, False]


def test_rolling_baseline_carries_over_between_passes(table, monkeypatch):
    monkeypatch.setattr(monitoring, "WEEKS_PER_PASS", 3)
    current = make_weekly_df(table, {0: 0.0, 1: 1.0, 2: 1.05, 3: 1.0, 4: 0.0})
    result = monitoring.rolling_baseline_drift(
        table("x double", [0, 2]), current, ["x"], "at"
    )
    rows = result.orderBy("week_start").collect()
    assert [row.baseline_week for row in rows] == [None, None, *[date(2024, 1, 8)] * 3]
    assert [row.is_reset for row in rows] == [False, True, False, False, True]


def test_source_quality_without_broadcasts(table, nothing_fits_broadcast):
    schema = "site int, x double, kind string"
    reference = table(schema, [(1, float(x), "a") for x in range(1, 6)])
    current = table(schema, [(1, 7.0, None), (1, 7.1, "b"), (None, math.nan, "a")])
    result = monitoring.source_quality(reference, current, "site", ["x"], ["kind"])
    assert_rows_equal(result, [(1, 2, 0, 1, 1, 0.5), (None, 1, 1, 0, 0, 0.0)])


def test_no_multivariate_drift_between_splits_of_same_table(spark):
    df = spark.range(20_000).withColumns({"x": randn(1), "y": randn(2)})
    splits = [df.filter(col("id") % 2 == parity) for parity in (0, 1)]
    assert (
        multivariate_drift(*splits, Roles("id", "id", ("x", "y"))).first().score < 0.1
    )


def test_no_multivariate_drift_with_too_few_rows(spark):
    dfs = [spark.range(n).withColumn("x", lit(n)) for n in (9, 500)]
    assert_rows_equal(
        multivariate_drift(*dfs, Roles("id", "id", ("x",))),
        [(9, 500, 0.5, 0.0, "pass")],
    )


def test_detects_multivariate_drift_between_specimens_and_holdout(spark, small):
    assert (
        0.6
        < collect_by_key(checks.multivariate_drift(spark, small), "status")["fail"].auc
        < 0.9
    )


def test_detects_multivariate_drift_in_disjoint_ten_row_sample(spark):
    dfs = (
        df.withColumn("x", col("id")) for df in (spark.range(20), spark.range(350, 360))
    )
    result = multivariate_drift(*dfs, Roles("id", "id", ("x",))).first()
    assert result.auc > 0.9 and result.status == "fail"


def test_holdout_splits_duplicate_rows_proportionally(spark):
    train = spark.range(1005).withColumn("x", col("id"))
    test = spark.range(3000).withColumn("x", least("id", lit(2000)))
    holdout_counts = with_holdout_counts(
        count_points(tag_sides(train, test), Roles("id", "id", ("x",)))
    )
    assert_rows_equal(
        holdout_counts.groupBy(IS_TEST).sum("n_held"), [(False, 301), (True, 900)]
    )
    assert_rows_equal(
        holdout_counts.filter("n > 1").select("n", "n_held"), [(1000, 300)]
    )


def test_large_inputs_train_gbt_on_bins_weighted_by_row_count(spark, monkeypatch):
    df = spark.range(20_000).withColumns({"x": randn(1) + col("id") % 2, "y": randn(2)})
    splits = [df.filter(col("id") % 2 == parity) for parity in (0, 1)]
    roles = Roles("id", "id", ("x", "y"))
    fit_calls = []
    original_fit = GBTClassifier.fit
    unbinned = multivariate_drift(*splits, roles).first()

    def record_fit(estimator, train_df):
        fit_calls.append(
            (
                original_fit(estimator, train_df),
                *train_df.agg(count("*"), F.sum("weight")).first(),
            )
        )
        return fit_calls[-1][0]

    monkeypatch.setattr(GBTClassifier, "fit", record_fit)
    monkeypatch.setattr(multivariate, "MIN_POINTS_BINNED", 0)
    binned = multivariate_drift(*splits, roles).first()
    ((model, n_examples, total_weight),) = fit_calls
    assert n_examples <= 2 * 32 * 32 and total_weight == pytest.approx(14_000)
    assert "feature 0 <=" in model.toDebugString
    assert binned[:2] == (10_000, 10_000)
    assert binned.auc > 0.7 and binned.auc == pytest.approx(unbinned.auc, abs=0.005)

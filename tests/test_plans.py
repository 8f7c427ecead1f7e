"""Scalability tests on Spark physical plans."""

import re

import pytest
from pyspark.sql.functions import col, sin

from tabgauge.operators import splits, train_test
from tabgauge.operators.association import correlation_matrix
from tabgauge.operators.census import Census
from tabgauge.plans import suites
from tabgauge.plans.training import Experiment, train_and_log
from tabgauge.plans.validation import validate_dataset
from tabgauge.queries import checks, comparisons, datasets, flowers, history, profiles
from tabgauge.scale.threads import run_concurrently
from tests.comparing import assert_rows_equal
from tests.measuring import count_table_scans


@pytest.fixture
def plans_of(spark, capsys, monkeypatch):
    """Return a function that captures the plans of a DataFrame and its upstream checkpoints."""
    df_class = type(spark.range(1))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )

    def capture_plans(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plans


@pytest.mark.parametrize(
    "query",
    [
        checks.date_overlap,
        checks.duplicate_rows,
        checks.feature_associations,
        checks.outlier_rows,
        comparisons.drift_by_site,
        comparisons.weekly_drift_alerts,
        datasets.ordered_split,
        datasets.stratified_split,
        history.check_regressions,
        history.compare_models,
        profiles.box_stats,
    ],
)
def test_no_cross_join_row_udf_or_unpartitioned_window(spark, small, plans_of, query):
    plans = plans_of(query(spark, small))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plans)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plans)


def test_drift_prunes_columns_and_scans_each_input_once(spark, small, plans_of):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", plans_of(comparisons.ks_test(spark, small))
    )
    assert [re.sub(r"#\d+", "", scan) for scan in scans] == [
        ",".join(flowers.MEASUREMENTS)
    ] * 2


def test_ordered_split_uses_predicate_pushdown(spark, small, plans_of):
    older_df, _ = splits.ordered_sides(
        flowers.load_specimens(spark, small), ["specimen_id"]
    )
    plan = plans_of(older_df)
    assert "LessThan(specimen_id" in plan and "Exchange" not in plan


def test_checks_on_stratified_split_prune_columns(spark, small, plans_of):
    split_dfs = splits.stratified_sides(
        flowers.load_specimens(spark, small), "target", "specimen_id"
    )
    assert "note" not in plans_of(train_test.date_duplicates(*split_dfs, "measured_at"))


def test_best_runs_are_limited_before_the_shuffle(spark, small, plans_of):
    assert re.search(
        "WindowGroupLimit .* Partial", plans_of(history.best_runs(spark, small))
    )


def test_validation_and_training_have_bounded_scan_counts(spark, small, tmp_path):
    specimens_df = flowers.load_specimens(spark, small)
    roles = flowers.ROLES
    output_dir = str(tmp_path)
    assert (
        1
        <= count_table_scans(
            specimens_df, lambda df: validate_dataset(df, roles, output_dir)
        )
        <= 20
    )
    assert (
        1
        <= count_table_scans(
            specimens_df, lambda df: train_and_log(df, roles, Experiment(output_dir))
        )
        <= 4
    )


def test_checks_on_tagged_table_match_checks_on_separate_splits(spark, small):
    df = flowers.load_specimens(spark, small)
    roles = flowers.ROLES
    tagged_df = splits.tag_stratified(df, roles.label, roles.index)

    def run_checks(census: Census | None) -> list:
        all_checks = suites.integrity_checks(df, roles, census=census)
        all_checks += suites.train_test_checks(
            *splits.split_by_tag(tagged_df), roles, census=census
        )
        return run_concurrently(
            spark, [check.find for check in all_checks if check.countable]
        )

    for actual, expected in zip(
        run_checks(Census([tagged_df], roles)), run_checks(None)
    ):
        assert_rows_equal(actual, expected)


def test_ranking_shuffle_count_is_independent_of_feature_count(
    spark, plans_of, nothing_fits_broadcast
):
    def count_shuffles(n_features: int) -> int:
        df = spark.range(99).select(
            [sin(col("id") * (i + 1)) for i in range(n_features)]
        )
        return plans_of(correlation_matrix(df, df.columns)).count(
            "Exchange hashpartitioning"
        )

    assert count_shuffles(4) == count_shuffles(12)

"""End-to-end job tests, run through the CLI where a job has an entry point."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import lit, raise_error

from tabgauge import Roles, cli
from tabgauge.operators.forest import ForestSettings
from tabgauge.plans import drift, end_to_end, evidence, suites, training, validation
from tabgauge.queries import flowers, jobs, get_reference_sql
from tabgauge.sources.csv import read_csv
from tests import awkward
from tests.comparing import assert_rows_equal, collect_by_key, run_sql


@pytest.fixture(scope="module")
def sorted_csv(tmp_path_factory) -> str:
    """Write a CSV of 150 synthetic flowers, 50 per class, sorted by class with no index column."""
    rng = np.random.default_rng(0)
    class_means = [(5.0, 3.4, 1.5, 0.3), (5.9, 2.8, 4.3, 1.3), (6.6, 3.0, 5.6, 2.0)]
    lines = [",".join([*flowers.CSV_HEADERS.values(), "target"])]
    for label, class_mean in enumerate(class_means):
        measurements = rng.normal(class_mean, 0.2, (50, 4)).round(1)
        lines += [",".join([*map(str, row), str(label)]) for row in measurements]
    path = tmp_path_factory.mktemp("input") / "flowers.csv"
    path.write_text("\n".join(lines))
    return str(path)


def test_suite_continues_after_check_error(spark, tmp_path):
    def make_check_fn(status: str):
        return lambda: spark.range(3).withColumn("status", lit(status))

    checks = [
        suites.Check(
            "broken", lambda: spark.range(1).select(raise_error("no")), "id", 0, ""
        ),
        suites.Check("idle", pytest.fail, "id", 0, "", applies=False),
        suites.Check("warning", make_check_fn("warn"), "id", 1, "Why it matters."),
    ]
    stale_check = suites.Check("gone", make_check_fn("fail"), "id", 0, "")
    suites.run_suite(spark, "old", [stale_check], str(tmp_path))
    report = suites.run_suite(spark, "own", checks, str(tmp_path))
    assert_rows_equal(
        suites.summarize_check_statuses(report).drop("suite"),
        [("broken", "error", None), ("idle", "skipped", None), ("warning", "warn", 3)],
    )
    assert collect_by_key(report, "check_name")["warning"][-3:] == (
        2.0,
        1.0,
        "Why it matters.",
    )


def test_comparisons_raise_on_missing_columns(spark, small, tmp_path):
    df = flowers.load_specimens(spark, small)
    with pytest.raises(ValueError, match="test table lacks these columns: habitat"):
        suites.train_test_checks(df, df.drop("habitat"), flowers.ROLES)
    with pytest.raises(ValueError, match="current table lacks these columns: target"):
        drift.drift_report(df, df.drop("target"), flowers.ROLES, str(tmp_path))


def test_rejected_run_keeps_reports_and_completes_on_restart(
    spark, sorted_csv, tmp_path
):
    args = ["all", "--input", sorted_csv, "--output", str(tmp_path)]
    assert cli.main([*args, "--fail-on", "checks"]) == 1
    assert [path.name for path in tmp_path.glob("reports/*")] == ["validation"]
    assert not (tmp_path / "models").exists()
    dataset_files = sorted(tmp_path.glob("data/dataset/*"))

    assert cli.main(args) == 0
    assert sorted(tmp_path.glob("data/dataset/*")) == dataset_files

    def read_report(name: str):
        return spark.read.parquet(f"{tmp_path}/reports/{name}")

    stages, (summary,) = (
        collect_by_key(read_report("stages"), "stage"),
        read_report("validation/summary").collect(),
    )
    split_sizes = [stages[name][4:6] for name in ("validate", "drift", "train")]
    assert split_sizes == [(120, 30), (105, 45), (120, 30)]
    assert sum(summary[3:6]) == sum(summary[6:9]) == 12
    suite_reports = read_report("validation/{integrity,train_test}")
    statuses = collect_by_key(
        suites.summarize_check_statuses(suite_reports), "check_name"
    )
    outcomes = [row.status for row in statuses.values()]
    assert (
        "error" not in outcomes and outcomes.count("fail") == stages["validate"].result
    )
    assert statuses["index_leakage"].status == "pass"
    assert statuses["identifier_label_power"].status == "fail"

    drift_results = collect_by_key(read_report("drift/column_drift"), "column_name")
    assert drift_results.pop("target").method == "chisquare"
    assert {row.method for row in drift_results.values()} == {"ks"}
    assert read_report("drift/histogram").count() == 2 * 2 * 4 * 20
    assert read_report("drift/box_stats").count() == 2 * 4
    assert stages["drift"].result >= 0.8 and stages["train"].result >= 0.9


def test_restart_reuses_saved_dataset_when_source_changes(spark, small, tmp_path):
    source_df = flowers.load_specimens(spark, small)
    experiment = training.Experiment(str(tmp_path))
    saved_df = end_to_end._prepare_dataset(source_df, str(tmp_path))
    assert (
        saved_df.filter("habitat = ''").count()
        == source_df.filter("habitat = ''").count()
        > 0
    )
    training.train_and_log(
        source_df.limit(99), flowers.ROLES, experiment, ForestSettings(1)
    )

    result = end_to_end.validate_and_train(
        source_df.limit(150), flowers.ROLES, experiment
    )
    stages = collect_by_key(result, "stage")
    assert {stage.n_rows for stage in stages.values()} == {1500} and stages[
        "train"
    ].result >= 0.85
    assert read_csv(spark, f"{tmp_path}/data/dataset", source_df.schema).count() == 1500


def test_check_error_fails_the_job(spark, sorted_csv, tmp_path, monkeypatch, capsys):
    broken_check = suites.Check(
        "broken", lambda: spark.range(1).select("absent"), "id", 0, ""
    )
    monkeypatch.setattr(validation, "integrity_checks", lambda *_: [broken_check])
    monkeypatch.setattr(validation, "train_test_checks", lambda *_: [])
    path_args = ["--input", sorted_csv, "--output", str(tmp_path)]
    assert cli.main(["validate", *path_args]) == 1
    summary = spark.read.parquet(f"{tmp_path}/reports/validation/summary").first()
    assert (summary.n_errors, summary.integrity_failed) == (1, 0)
    assert cli.main(["all", *path_args, "--fail-on", "checks"]) == 1
    assert (
        not (tmp_path / "models").exists()
        and "1 could not run" in capsys.readouterr().err
    )


def test_drift_reports_match_sql_and_rerun_clears_stale_reports(spark, small, tmp_path):
    input_dfs = flowers.load_reference_and_current(spark, small)
    reports = drift.drift_report(*input_dfs, flowers.ROLES, str(tmp_path))
    assert set(reports) == set(drift.DRIFT_REPORTS)
    count_based_reports = (
        "mean_shift",
        "histogram",
        "box_stats",
        "missing_values",
        "dataset_summary",
    )
    for name in (*count_based_reports, "correlation_matrix"):
        assert_rows_equal(reports[name], run_sql(small, get_reference_sql(name)))
    datetime_sql = f"FROM ({get_reference_sql('datetime_profile')}) WHERE column_name = 'measured_at'"
    assert_rows_equal(reports["datetime_profile"], run_sql(small, datetime_sql))

    label_dfs = [df.select("target").limit(9) for df in input_dfs]
    rerun_reports = drift.drift_report(
        *label_dfs, Roles("specimen_id", "target"), str(tmp_path)
    )
    for name in reports:
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/reports/drift/{name}"),
            rerun_reports.get(name, []),
        )
    assert (
        "mean_shift" not in rerun_reports
        and rerun_reports["column_drift"].first().n_cur <= 9
    )


def test_reports_handle_empty_tables(spark, small, tmp_path):
    empty_dataset_dir = awkward.write_empty_dataset(small, tmp_path)
    assert_rows_equal(
        jobs.validate_dataset(spark, empty_dataset_dir),
        [(0, 0, 0, 11, 0, 1, 11, 0, 1, "good")],
    )
    drift_df = jobs.drift_report(spark, empty_dataset_dir).drop("column_name")
    assert_rows_equal(drift_df, [("none", 0, 0, None, False, 0.0, False)] * 9)


def test_train_then_score(spark, sorted_csv, tmp_path):
    path_args = ["--input", sorted_csv, "--output", str(tmp_path)]
    assert (
        cli.main(
            ["train", *path_args, "--trees", "5", "--features", "petal length (cm)"]
        )
        == 0
    )
    (model_path,) = tmp_path.glob("models/*")
    assert cli.main(["score", *path_args, "--model", str(model_path)]) == 0
    assert (
        spark.read.parquet(f"{tmp_path}/predictions")
        .filter("predicted = target")
        .count()
        > 140
    )


def test_drift_command_prints_comparison_of_two_files(
    spark, sorted_csv, tmp_path, capsys
):
    path_args = [
        "--input",
        sorted_csv,
        "--current",
        sorted_csv,
        "--output",
        str(tmp_path),
    ]
    cli.main(["drift", *path_args])
    assert (
        spark.read.parquet(f"{tmp_path}/reports/drift/kendall_correlation").count()
        == 2 * 6
    )
    stdout = capsys.readouterr().out
    assert stdout.count("0.00%") == 4 and "true" not in stdout


def test_profile_command_prints_overview(sorted_csv, tmp_path, capsys):
    path_args = [
        "--input",
        sorted_csv,
        "--current",
        sorted_csv,
        "--output",
        str(tmp_path),
    ]
    assert cli.main(["profile", *path_args, "--features", "petal width (cm)"]) == 0
    assert capsys.readouterr().out.count("(cm)") == 2 * 4


def test_monitor_command_lists_alerts(spark, small, tmp_path, capsys):
    flowers.load_readings(spark, small).write.parquet(f"{tmp_path}/feed")
    path_args = ["--input", f"{small}/specimens.parquet", "--feed", f"{tmp_path}/feed"]
    role_args = [
        "--index",
        "specimen_id",
        "--datetime",
        "measured_at",
        "--features",
        "sepal_width_cm",
    ]
    assert (
        cli.main(
            [
                "monitor",
                *path_args,
                "--output",
                str(tmp_path),
                *role_args,
                "--show",
                "3",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    weeks = re.findall(r"\d{4}-\d\d-\d\d", stdout)[:3]
    assert weeks == sorted(weeks, reverse=True) and re.search(r"3 of \d+ rows", stdout)
    assert "sepal_width_cm" in stdout and "false" not in stdout


def test_evidence_reports_match_standalone_check_results(spark, small, tmp_path):
    tables = [
        flowers.load(spark, small, name)
        for name in ("specimens", "holdout", "readings")
    ]
    catalog = evidence.write_evidence_reports(
        *tables, flowers.ROLES, str(tmp_path)
    ).collect()
    assert len(catalog) == 2 * 15 + 15
    for entry in catalog:
        assert entry.explanation and entry.status != "error"
        saved_df = spark.read.parquet(f"{tmp_path}/{entry.location}")
        if "/findings/" in entry.location and entry.findings is not None:
            expected = run_sql(small, get_reference_sql(entry.name))
            assert_rows_equal(saved_df, expected)
            assert entry.findings == sum(
                s in ("fail", "warn") for s in expected["status"].to_pylist()
            )

    examples_df = spark.read.parquet(f"{tmp_path}/reports/train_test/examples")
    leaked_df = examples_df.filter("check_name = 'index_leakage'")
    assert (
        0
        < leaked_df.count()
        == leaked_df.join(tables[0], "specimen_id", "left_semi").count()
    )
    flagged_checks = run_sql(small, get_reference_sql("flagged_rows"))[
        "check_name"
    ].to_pylist()
    all_examples_df = spark.read.parquet(f"{tmp_path}/reports/*/examples")
    example_counts = (
        all_examples_df.groupBy("check_name", "column_name").count().collect()
    )
    assert {row.check_name for row in example_counts} == {
        *flagged_checks,
        "outlier_rows",
    }
    assert max(row["count"] for row in example_counts) == evidence.EXAMPLES_PER_CHECK

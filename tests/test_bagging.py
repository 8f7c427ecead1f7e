"""Test the accuracy, reproducibility and portability of forests trained on aggregated counts."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tabgauge.operators import bagging, evaluation, forest
from tabgauge.operators.forest import (
    Classifier,
    ForestSettings,
    fit_forest,
    fit_forests,
)
from tabgauge.operators.splits import stratified_sides
from tabgauge.plans import training
from tabgauge.roles import Roles
from tests.comparing import assert_rows_equal

ROLES = Roles("id", "kind", ("x (cm)", "y.z"))


@pytest.fixture(autouse=True)
def every_table_is_large(monkeypatch) -> None:
    monkeypatch.setattr(forest, "MIN_ROWS_COUNTED", 0)


@pytest.fixture
def rows(spark):
    """Return distinct rows labeled by one feature, with every 23rd forced to "low" as noise."""
    x = col("id") * 7919 % 12_000 / 100
    label = (
        when((x < 40) | (col("id") % 23 == 0), "low")
        .when(x < 80, "mid")
        .otherwise("high")
    )
    return spark.range(12_000).withColumns(
        {"x (cm)": x, "y.z": col("id") % 3, "kind": label}
    )


def test_quantile_bins_are_equal_frequency_or_single_valued(rows):
    binned = bagging.quantile_bins(rows, ROLES.numeric).transform(rows)
    assert_rows_equal(
        binned.groupBy("_bin_0").count(), [(n + 1.0, 375) for n in range(32)]
    )
    assert_rows_equal(
        binned.groupBy("_bin_1").count(), [(n + 1.0, 4000) for n in range(3)]
    )


def test_bootstrap_weights_match_moments_of_per_row_sampling(spark):
    counts_df = spark.range(5000).withColumn(bagging.COUNT_COLUMN, lit(50))
    weights = (
        bagging.with_bootstrap_weights(counts_df, 3, 1)
        .drop(*counts_df.columns)
        .toPandas()
    )
    assert weights.mean().to_numpy() == pytest.approx(50, abs=0.5)
    assert weights.cov().to_numpy() == pytest.approx(50 * np.eye(3), abs=4)


def test_trees_are_fit_once_on_counts_and_independent_of_partitioning(
    rows, monkeypatch
):
    standalone = fit_forest(rows.repartition(5), ROLES, ForestSettings(2))
    sizes = []
    original_fit = RandomForestClassifier.fit

    def spy_fit(estimator, train_df):
        sizes.append(train_df.agg(count("*"), F.sum(estimator.getWeightCol())).first())
        return original_fit(estimator, train_df)

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    small, large = fit_forests(rows, ROLES, [ForestSettings(2), ForestSettings(3)])
    assert len(sizes) == len(large.forest.trees) == 3
    assert all(
        n <= 32 * 3 * 3 and 11_500 < total_weight < 12_500 for n, total_weight in sizes
    )
    first, second = (
        model.forest.toDebugString.split("\n", 1)[1] for model in (standalone, small)
    )
    assert first == second and "feature 0 <=" in first


def test_saved_model_reproduces_aggregated_metrics_on_raw_rows(spark, rows, tmp_path):
    experiment = training.Experiment(str(tmp_path))
    settings = ForestSettings(5, 6)
    (run,) = training.train_and_log(rows, ROLES, experiment, settings).collect()
    assert run[1:6] == (9600, 2400, 0, 5, 6) and 0.9 < min(run[6:]) < 1
    path = f"{tmp_path}/models/{run.run_id}"
    assert Classifier.load(spark, path).params["random_state"] == "42"
    pipeline_model = PipelineModel.load(path)
    train, test = (
        evaluation.classification_metrics(
            evaluation.confusion_counts(
                pipeline_model.transform(split_df), "kind", "predicted_class"
            )
        ).first()
        for split_df in stratified_sides(rows, "kind", "id")
    )
    assert len(pipeline_model.stages) == 4 and (
        train.accuracy,
        *test[1:],
    ) == pytest.approx(run[6:])


def test_each_bin_combination_is_predicted_once_across_labels_and_splits(
    rows, tmp_path, monkeypatch
):
    sizes, original_predict = [], Classifier.predict

    def spy_predict(model, df):
        sizes.append(df.count())
        return original_predict(model, df)

    monkeypatch.setattr(Classifier, "predict", spy_predict)
    current = rows.withColumns({"x (cm)": col("x (cm)") - 15, "arrived": col("id")})
    (result,) = training.retrain_on_drift(
        rows,
        current,
        ROLES,
        "arrived",
        training.Experiment(str(tmp_path)),
        ForestSettings(3),
    ).collect()
    assert len(sizes) == 2 and max(sizes) <= 32 * 3

    eval_df = current.where(col("id") >= result.n_early)
    correct_counts = {}
    for path in tmp_path.glob("models/*"):
        predictions = PipelineModel.load(str(path)).transform(eval_df)
        correct_counts[path.name == "baseline"] = predictions.where(
            "kind = predicted_class"
        ).count()
    assert result.old_accuracy == pytest.approx(correct_counts[True] / result.n_eval)
    assert result.new_accuracy == pytest.approx(correct_counts[False] / result.n_eval)


def test_rare_class_keeps_separate_bin(spark):
    is_rare = (col("id") < 40).cast("int")
    df = spark.range(200_000).withColumns({"x": is_rare, "kind": is_rare})
    model = fit_forest(df, Roles("id", "kind", ("x",)), ForestSettings(3))
    result = evaluation.confusion_counts(model.predict(df), "kind", "predicted")
    assert_rows_equal(result, [(0, 0, 199_960), (1, 1, 40)])

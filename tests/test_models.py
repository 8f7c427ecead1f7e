import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    spark_partition_id,
    udf,
    when,
)

from tabgauge.operators import evaluation
from tabgauge.operators.examples import materialize_in_deterministic_order
from tabgauge.operators.forest import (
    Classifier,
    ForestSettings,
    fit_forest,
    filter_trainable_rows,
)
from tabgauge.operators.splits import stratified_sides
from tabgauge.plans import training
from tabgauge.queries import flowers, jobs
from tabgauge.roles import Roles
from tests.comparing import assert_rows_equal, collect_by_key

ROLES = Roles("id", "kind", ("x (cm)", "y.z"))
SMALL_FOREST = ForestSettings(n_estimators=10)


@pytest.fixture(scope="module")
def medium(data_dir) -> str:
    return str(data_dir / "sf0.01")


def make_separable_df(spark, n_rows: int, shift: float = 0.0):
    """Build a DataFrame labelled by one feature, which is then offset by ``shift``."""
    x = col("id") * 7 % 90
    label = when(x < 30, "low").when(x < 60, "mid").otherwise("high")
    columns = {"x (cm)": x + shift, "y.z": col("id") % 11, "kind": label}
    return spark.range(n_rows).withColumns(columns)


def metrics(model: Classifier, df, label_col: str):
    confusion_df = evaluation.confusion_counts(
        model.predict(df), label_col, "predicted"
    )
    return evaluation.classification_metrics(confusion_df).first()


@pytest.mark.parametrize(
    ("matrix", "expected"),
    [
        (
            [[10, 0, 0], [0, 9, 1], [0, 1, 9]],
            (30, 0.933333, 0.933333, 0.933333, 0.933333),
        ),
        (
            [[3, 0, 0], [1, 1, 0], [0, 1, 0]],
            (6, 0.666667, 0.541667, 0.666667, 0.595238),
        ),
    ],
)
def test_metrics_match_known_values_and_mllib(table, matrix, expected):
    pairs = [
        (t, p)
        for t, row in enumerate(matrix)
        for p, n in enumerate(row)
        for _ in range(n)
    ]
    df = table("label double, prediction double", pairs)
    result = evaluation.classification_metrics(
        evaluation.confusion_counts(df, *df.columns)
    )
    assert tuple(result.first()) == pytest.approx(expected, abs=1e-6)
    mllib_f1 = MulticlassClassificationEvaluator().evaluate(df)
    assert result.first().weighted_f1 == pytest.approx(mllib_f1)


def test_confusion_counts_evaluates_prediction_once_per_row(spark):
    call_count = spark.sparkContext.accumulator(0)

    @udf("long")
    def predict(row_id):
        call_count.add(1)
        return row_id % 3 or None

    df = spark.range(60).withColumns({"kind": col("id") % 2, "guess": predict("id")})
    result = sorted(evaluation.confusion_counts(df, "kind", "guess").collect())
    assert (
        result == [(0, 1, 10), (0, 2, 10), (1, 1, 10), (1, 2, 10)]
        and call_count.value == 60
    )


def test_loaded_model_predictions_match_fitted_model(spark, table, tmp_path):
    df = make_separable_df(spark, 900)
    previous_model = fit_forest(df.withColumn("kind", lit("only")), ROLES, SMALL_FOREST)
    previous_model.save(spark, str(tmp_path))
    model = fit_forest(df, ROLES, SMALL_FOREST)
    model.save(spark, str(tmp_path))
    loaded_model = Classifier.load(spark, str(tmp_path))
    assert_rows_equal(loaded_model.predict(df), model.predict(df))

    reordered_df = table(
        "y double, x double", [(1, 80), (1, -1e9), (None, 5), (1, math.nan)]
    )
    result = loaded_model.predict(reordered_df.toDF("y.z", "x (cm)")).select(
        "scored", "predicted"
    )
    assert_rows_equal(
        result, [(True, "high"), (True, "low"), (False, None), (False, None)]
    )


def test_fit_is_independent_of_row_order_and_parallelism(spark, small, monkeypatch):
    roles = flowers.MODEL_ROLES
    train_df, test_df = stratified_sides(
        flowers.load_specimens(spark, small), roles.label, roles.index
    )
    replicated_df = train_df.withColumn("copy", explode(sequence(lit(1), lit(30))))
    first_model = fit_forest(replicated_df, roles)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    second_model = fit_forest(replicated_df.repartition(5), roles)
    trees = [
        model.forest.toDebugString.split("\n", 1)[1]
        for model in (first_model, second_model)
    ]
    assert trees[0] == trees[1]
    assert metrics(first_model, test_df, roles.label).accuracy > 0.85


def test_materialize_preserves_duplicates_without_partition_skew(spark):
    df = spark.range(48_000).select(greatest(col("id") - 16_000, lit(0)).alias("y.z"))
    materialized_df = materialize_in_deterministic_order(df, 48_000)
    partition_sizes = [
        row["count"]
        for row in materialized_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 9_000
    assert_rows_equal(materialized_df, df)


def test_materialize_bounds_partition_size_for_large_tables(spark):
    materialized_df = materialize_in_deterministic_order(
        spark.range(2_500_000), 2_500_000, distinct=True
    )
    partition_sizes = [
        row["count"]
        for row in materialized_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2_500_000 and max(partition_sizes) < 260_000


def test_fit_raises_without_usable_rows(spark):
    with pytest.raises(ValueError, match="usable rows"):
        fit_forest(make_separable_df(spark, 9, math.nan), ROLES)


def test_runs_are_logged_and_saved_model_reproduces_metrics(spark, small, tmp_path):
    df = flowers.load_specimens(spark, small)
    roles = flowers.MODEL_ROLES
    experiment = training.Experiment(str(tmp_path), "flowers", "specimens")
    training.train_and_log(df, roles, experiment.stamped(), SMALL_FOREST)
    (run,) = training.train_and_log(df, roles, experiment).collect()
    assert run.n_test == math.ceil((run.n_train + run.n_test) / 5)
    assert run.n_train + run.n_test + run.n_skipped == df.count()
    assert (run.n_estimators, run.max_depth) == (100, 5) and min(run[6:]) >= 0.85

    run_log = collect_by_key(spark.read.parquet(f"{tmp_path}/runs"), "run_id", "metric")
    f1_row = run_log[run.run_id, "f1_score"]
    assert len(run_log) == 10 and f1_row.started_at < f1_row.ended_at
    assert (f1_row.random_state, f1_row.criterion, f1_row.min_samples_split) == (
        "42",
        "gini",
        "2",
    )
    assert (f1_row.experiment, f1_row.dataset) == ("flowers", "specimens")
    assert f1_row.model_type == "RandomForest" and f1_row.training_date

    pipeline_model = PipelineModel.load(f1_row.model_path)
    train_metrics, test_metrics = (
        evaluation.classification_metrics(
            evaluation.confusion_counts(
                pipeline_model.transform(split_df), roles.label, "predicted_class"
            )
        ).first()
        for split_df in stratified_sides(
            filter_trainable_rows(df, roles), roles.label, roles.index
        )
    )
    assert (train_metrics.accuracy, *test_metrics[1:]) == pytest.approx(run[6:])


def test_tuning_logs_every_run_and_saves_simplest_best_model(spark, tmp_path):
    df = make_separable_df(spark, 900).withColumn("x (cm)", floor(col("x (cm)") / 10))
    grid = [
        ForestSettings(1, 1),
        ForestSettings(9, 3),
        ForestSettings(5, 3),
        ForestSettings(5, 4),
    ]
    roles = Roles("id", "kind", ("x (cm)",))
    result = training.tune_forest(df, roles, training.Experiment(str(tmp_path)), grid)
    assert_rows_equal(result.where("is_best"), [(5, 3, 720, 180, 1.0, 1.0, 1.0, True)])
    model_paths = dict(
        spark.read.parquet(f"{tmp_path}/runs").select("run_id", "model_path").collect()
    )
    assert len(model_paths) == 4
    assert [path for path in model_paths.values() if path] == list(
        map(str, tmp_path.glob("models/*"))
    )


@pytest.mark.parametrize("shift", [0.0, 100.0])
def test_retrains_only_on_drift(spark, tmp_path, shift):
    current_df = make_separable_df(spark, 900, shift).withColumn("arrived", -col("id"))
    experiment = training.Experiment(str(tmp_path))
    settings = ForestSettings(20, 12)
    (result,) = training.retrain_on_drift(
        make_separable_df(spark, 900),
        current_df.union(current_df),
        ROLES,
        "arrived",
        experiment,
        settings,
    ).collect()
    assert (result.retrained, result.n_early, result.n_eval) == (bool(shift), 630, 270)
    assert (tmp_path / "models" / "baseline").exists()
    assert (tmp_path / "runs").exists() == result.retrained
    if shift:
        assert result.old_accuracy < 0.5 and result.new_accuracy > 0.8
    else:
        assert result.old_accuracy > 0.9 and result.new_accuracy is None


def test_saved_model_meets_accuracy_threshold_on_readings(spark, small):
    predictions = collect_by_key(
        jobs.score_with_saved_model(spark, small), "reading_id"
    ).values()
    assert all(row.scored == (row.predicted is not None) for row in predictions)
    is_correct = [
        row.predicted == row.target
        for row in predictions
        if row.scored and row.target is not None
    ]
    assert sum(is_correct) / len(is_correct) >= 0.8


def test_published_probabilities_are_calibrated(spark, medium):
    result = jobs.publish_model(spark, medium).toPandas()
    per_reading = result.groupby("reading_id")
    assert (per_reading.size() == 3).all() and (
        per_reading.is_predicted.sum() == 1
    ).all()
    assert (per_reading.probability.sum() - 1).abs().max() < 1e-9
    labels_df = (
        flowers.load_readings(spark, medium)
        .select("reading_id", "target")
        .dropna()
        .distinct()
    )
    predictions = result[result.is_predicted].merge(labels_df.toPandas())
    accuracy = (predictions.class_label == predictions.target).mean()
    assert accuracy >= 0.8 and predictions.probability.mean() == pytest.approx(
        accuracy, abs=0.05
    )


def test_single_class_has_probability_one(spark):
    df = make_separable_df(spark, 20).withColumns(
        {"kind": lit(10), "probability": lit("in the way")}
    )
    result = fit_forest(df, ROLES, SMALL_FOREST).class_probabilities(df)
    assert_rows_equal(
        result.select("class_label", "probability", "is_predicted"),
        [(10, 1.0, True)] * 20,
    )


def test_binary_classifier_predicts_after_session_uses_observation(spark):
    spark.range(3).observe(Observation(), count("*")).collect()
    df = make_separable_df(spark, 90).where("kind != 'mid'")
    result = fit_forest(df, ROLES, SMALL_FOREST).predict(df)
    assert_rows_equal(
        result.select("id", "predicted"), [(r.id, r.kind) for r in df.collect()]
    )


def test_all_tuned_forests_meet_metric_thresholds_on_specimens(spark, medium):
    runs = jobs.tune_forest(spark, medium).collect()
    (best_run,) = (run for run in runs if run.is_best)
    assert (
        len(runs) == 6
        and all(min(run[4:7]) >= 0.8 for run in runs)
        and min(best_run[4:7]) >= 0.85
    )
    assert best_run.weighted_f1 == max(run.weighted_f1 for run in runs)


def test_drift_in_readings_triggers_retraining(spark, medium):
    (result,) = jobs.retrain_on_drift(spark, medium).collect()
    assert result.retrained and min(result.old_accuracy, result.new_accuracy) >= 0.75


def test_scaling_reduces_accuracy_only_for_predictive_feature(spark, medium):
    scenarios = collect_by_key(jobs.drift_impact(spark, medium), "scenario")
    accuracy_drop = {
        name: scenarios["none"].accuracy - row.accuracy
        for name, row in scenarios.items()
    }
    assert (
        len(scenarios) == 5
        and scenarios["none"].accuracy >= 0.85
        and not scenarios["none"].changed_share
    )
    assert all(
        abs(accuracy_drop[name]) <= row.changed_share + 1e-9
        for name, row in scenarios.items()
    )
    assert min(accuracy_drop["petal_width_cm"], accuracy_drop["all"]) >= 0.02
    assert 0 < scenarios["sepal_width_cm"].changed_share < 0.05

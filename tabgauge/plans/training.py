"""Model training jobs. Models go to ``output/models/<run_id>`` and results to ``output/runs``."""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, when

from tabgauge.functions.columns import column
from tabgauge.limits import Limits
from tabgauge.operators.counts import as_numbers, paired_counts
from tabgauge.operators.drift import dataset_drift, wasserstein
from tabgauge.operators.evaluation import classification_metrics, confusion_counts
from tabgauge.operators.forest import (
    GROUPS_COL,
    Classifier,
    ForestSettings,
    fit_forest,
    fit_forests,
    filter_trainable_rows,
)
from tabgauge.operators.reshape import alias_columns, create_small_df
from tabgauge.operators.splits import (
    REFERENCE_SHARE,
    TEST,
    TRAIN,
    ordered_sides,
    stratified_split,
)
from tabgauge.roles import Roles
from tabgauge.scale.reuse import materialize
from tabgauge.scale.threads import run_concurrently
from tabgauge.sources import run_results
from tabgauge.sources.csv import write_csv

MODEL_TYPE = "RandomForest"
SPLIT_COL = "_split"
# Maps each logged metric name to its source split and metric column.
SCORES = {
    "train_accuracy": (TRAIN, "accuracy"),
    "test_accuracy": (TEST, "accuracy"),
    "precision": (TEST, "weighted_precision"),
    "recall": (TEST, "weighted_recall"),
    "f1_score": (TEST, "weighted_f1"),
}


@dataclass(frozen=True)
class Experiment:
    """The output path, experiment name and dataset name used to log runs."""

    output: str
    name: str = "classification"
    dataset: str | None = None

    def stamped(self) -> "Experiment":
        """Return a copy with the current UTC timestamp appended to its name."""
        return Experiment(
            self.output, f"{self.name}_{_utc_now():%Y%m%d_%H%M%S}", self.dataset
        )


@dataclass
class Run:
    """A fitted model and its evaluation metrics."""

    model: Classifier
    started_at: datetime
    sizes: dict[str, int]
    scores: dict[str, float]
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    model_path: str | None = None

    def save_model(self, spark: SparkSession, experiment: Experiment) -> None:
        self.model_path = f"{experiment.output}/models/{self.run_id}"
        self.model.save(spark, self.model_path)


def dataset_path(output: str) -> str:
    return f"{output}/data/dataset"


def train_and_log(
    df: DataFrame,
    roles: Roles,
    experiment: Experiment,
    settings: ForestSettings = ForestSettings(),
    save_dataset: bool = True,
) -> DataFrame:
    """Split the dataset, train and evaluate a random forest, save the model and log the run.

    Also writes the dataset as CSV if ``save_dataset`` is set. Returns one row with the run's
    row counts, hyperparameters and metrics, the latter two read back from the results table.
    """
    spark = df.sparkSession

    def train() -> Run:
        (run,) = _fit_and_score(df, roles, [settings])
        run.save_model(spark, experiment)
        return run

    save_tasks = (
        [partial(write_csv, df, dataset_path(experiment.output))]
        if save_dataset
        else []
    )
    run, n_rows, *_ = run_concurrently(spark, [train, df.count, *save_tasks])
    n_train = run.sizes[TRAIN]
    n_test = run.sizes[TEST]
    sizes = {
        "n_train": n_train,
        "n_test": n_test,
        "n_skipped": n_rows - n_train - n_test,
    }
    agg_exprs = {name: lit(size).cast("long") for name, size in sizes.items()}
    agg_exprs |= {
        name: F.max(name).cast("int") for name in ("n_estimators", "max_depth")
    }
    for name, (_, metric) in SCORES.items():
        score = F.max(when(col("metric") == name, col("value")))
        agg_exprs[name if metric == "accuracy" else metric] = score
    run_df = record_runs(spark, experiment, [run]).filter(col("run_id") == run.run_id)
    return run_df.groupBy("run_id").agg(*alias_columns(agg_exprs))


def tune_forest(
    df: DataFrame, roles: Roles, experiment: Experiment, grid: Sequence[ForestSettings]
) -> DataFrame:
    """Run a grid search on one split, log every run and save the model with the best test F1.

    Ties are broken by lowest ``max_depth``, then lowest ``n_estimators``.
    """
    spark = df.sparkSession
    runs = dict(zip(grid, _fit_and_score(df, roles, grid)))
    best = min(
        grid, key=lambda s: (-runs[s].scores["f1_score"], s.max_depth, s.n_estimators)
    )
    runs[best].save_model(spark, experiment)
    record_runs(spark, experiment, list(runs.values()))
    rows = [
        {
            **vars(settings),
            **run.scores,
            "n_train": run.sizes[TRAIN],
            "n_test": run.sizes[TEST],
            "weighted_f1": run.scores["f1_score"],
            "is_best": settings == best,
        }
        for settings, run in runs.items()
    ]
    schema = (
        "n_estimators int, max_depth int, n_train long, n_test long, train_accuracy double, "
        "test_accuracy double, weighted_f1 double, is_best boolean"
    )
    return create_small_df(spark, rows, schema)


def retrain_on_drift(
    reference: DataFrame,
    current: DataFrame,
    roles: Roles,
    arrival_col: str,
    experiment: Experiment,
    settings: ForestSettings = ForestSettings(),
    limits: Limits = Limits(),
) -> DataFrame:
    """On dataset drift, retrain on the reference plus early current rows and compare the models.

    Both models are evaluated on a holdout of the latest current rows by ``arrival_col``.
    Current rows are deduplicated first. The baseline model is saved to
    ``output/models/baseline``; a new model and its run are saved only after retraining.
    """
    spark = reference.sparkSession
    started_at = _utc_now()
    cols = _model_columns(roles)
    baseline = filter_trainable_rows(reference, roles).select(cols)
    deduped = materialize(
        filter_trainable_rows(current, roles)
        .select(*cols, column(arrival_col))
        .distinct()
    )
    early, late = (
        df.select(cols) for df in ordered_sides(deduped, [arrival_col, roles.index])
    )
    holdout = late.withColumn(SPLIT_COL, lit(TEST))

    def train_baseline() -> Run:
        model = fit_forest(baseline, roles, settings)
        model.save(spark, f"{experiment.output}/models/baseline")
        return _score_models([model], holdout, roles.label, started_at)[0]

    def retrain_if_drifted() -> tuple[int, Run | None]:
        counts = paired_counts(baseline, deduped, as_numbers(roles.numeric))
        scores = wasserstein(counts, limits.drift_distance)
        drift_result = dataset_drift(scores, limits.drifted_column_share).first()
        if not drift_result.dataset_drift:
            return drift_result.n_drifted, None
        train = baseline.unionByName(early).withColumn(SPLIT_COL, lit(TRAIN))
        model = fit_forest(train, roles, settings)
        (run,) = _score_models(
            [model], train.unionByName(holdout), roles.label, started_at
        )
        run.save_model(spark, experiment)
        record_runs(spark, experiment, [run])
        return drift_result.n_drifted, run

    old_run, (n_drifted, new_run) = run_concurrently(
        spark, [train_baseline, retrain_if_drifted]
    )
    n_current = deduped.count()
    n_early = math.floor(n_current * REFERENCE_SHARE)
    summary = {
        "n_drifted": n_drifted,
        "retrained": new_run is not None,
        "n_early": n_early,
        "n_eval": n_current - n_early,
        "old_accuracy": old_run.scores.get("test_accuracy"),
        "new_accuracy": new_run.scores.get("test_accuracy") if new_run else None,
    }
    schema = (
        "n_drifted int, retrained boolean, n_early long, n_eval long, old_accuracy double, "
        "new_accuracy double"
    )
    return create_small_df(spark, [summary], schema)


def record_runs(
    spark: SparkSession, experiment: Experiment, runs: Sequence[Run]
) -> DataFrame:
    """Append the runs' metrics, parameters and tags to the results table, and return the table."""
    ended_at = _utc_now()
    rows = [
        {
            "experiment": experiment.name,
            "run_id": run.run_id,
            "started_at": run.started_at,
            "ended_at": ended_at,
            **run.model.params,
            "model_type": MODEL_TYPE,
            "dataset": experiment.dataset,
            "training_date": f"{ended_at:%Y-%m-%d %H:%M:%S}",
            "metric": metric,
            "step": 0,
            "logged_at": ended_at,
            "value": value,
            "model_path": run.model_path,
        }
        for run in runs
        for metric, value in run.scores.items()
    ]
    results = create_small_df(spark, rows, run_results.SCHEMA)
    return run_results.append_run_results(results, f"{experiment.output}/runs")


def _fit_and_score(
    df: DataFrame, roles: Roles, grid: Sequence[ForestSettings]
) -> list[Run]:
    started_at = _utc_now()
    trainable_df = materialize(
        filter_trainable_rows(df, roles).select(_model_columns(roles))
    )
    split_df = materialize(
        stratified_split(trainable_df, roles.label, roles.index, name=SPLIT_COL)
    )
    models = fit_forests(split_df.filter(col(SPLIT_COL) == TRAIN), roles, grid)
    return _score_models(models, split_df, roles.label, started_at)


def _score_models(
    models: Sequence[Classifier], df: DataFrame, label_col: str, started_at: datetime
) -> list[Run]:
    """Evaluate models on each split. They must be fitted together so they share feature bins."""
    binned_counts = models[0].count_alike(df, [SPLIT_COL, label_col], "_copies")

    def evaluate(model: Classifier) -> Run:
        predictions = model.predict(binned_counts).select(
            inline(GROUPS_COL), "predicted"
        )
        counts = confusion_counts(
            predictions, label_col, "predicted", [SPLIT_COL], "_copies"
        )
        metrics = classification_metrics(counts, [SPLIT_COL])
        by_split = {row[SPLIT_COL]: row for row in metrics.collect()}
        scores = {
            name: by_split[split][metric]
            for name, (split, metric) in SCORES.items()
            if split in by_split
        }
        return Run(
            model,
            started_at,
            {split: row["n"] for split, row in by_split.items()},
            scores,
        )

    return run_concurrently(
        df.sparkSession, [partial(evaluate, model) for model in models]
    )


def _model_columns(roles: Roles) -> list[Column]:
    return [column(name) for name in (roles.index, *roles.numeric, roles.label)]


def _utc_now() -> datetime:
    return datetime.now(UTC)

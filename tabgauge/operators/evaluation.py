"""Classifier evaluation. All metrics are derived from counts of (label, prediction) pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tabgauge.functions.columns import column, total
from tabgauge.operators.dataset import current_labels, latest
from tabgauge.operators.reshape import alias_columns

UNSEEN_SPLITS = ("test", "live")


def confusion_counts(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    by: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """Count rows per group, ``target`` and ``predicted`` class, skipping rows where either is null.

    ``weight_col`` is an optional frequency weight: the number of records each row represents.
    """
    weight = column(weight_col) if weight_col else lit(1)
    exprs = {
        "target": column(label_col),
        "predicted": column(prediction_col),
        "n": weight,
    }
    labelled_df = df.select(*map(column, by), *alias_columns(exprs)).filter(
        col("target").isNotNull()
    )
    # Filter on an aggregate: Spark would push down a prediction filter and score each row twice.
    aggs = {"n": total("n"), "_n_predicted": count("predicted")}
    counts = labelled_df.groupBy(*map(column, by), "target", "predicted").agg(
        *alias_columns(aggs)
    )
    return counts.filter(col("_n_predicted") > 0).drop("_n_predicted")


def logged_confusion_counts(
    predictions: DataFrame, label_entries: DataFrame
) -> DataFrame:
    """Compute ``confusion_counts`` per ``model_id`` and ``split`` from a prediction log.

    Each ``prediction_id`` is counted once and evaluated against its row's current label.
    """
    group_cols = ["model_id", "split", "predicted"]
    # Pre-aggregate so that frequently scored rows do not skew the join.
    prediction_counts = (
        predictions.select("prediction_id", "row_id", *group_cols)
        .dropna()
        .distinct()
        .groupBy("row_id", *group_cols)
        .count()
    )
    return (
        prediction_counts.join(_get_ground_truth(label_entries), "row_id")
        .groupBy("model_id", "split", "target", "predicted")
        .agg(F.sum("count").alias("n"))
    )


def confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the confusion counts normalized by true class and by predicted class.

    On the diagonal these are the class's recall and precision.
    """
    return counts.withColumns(
        {
            f"share_of_{axis}": col("n")
            / F.sum("n").over(Window.partitionBy(*by, axis))
            for axis in ("target", "predicted")
        }
    )


def classification_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1. Per-class 0/0 counts as 0."""
    group_cols = [column(name) for name in by]
    n, is_target = col("n"), col("axis") == 0
    class_counts = (
        counts.select(
            "*", posexplode(array("target", "predicted")).alias("axis", "class")
        )
        .groupBy(*group_cols, "class")
        .agg(
            total(when(is_target, n)).alias("n_true"),
            total(when(~is_target, n)).alias("n_predicted"),
            total(when(is_target & (col("target") == col("predicted")), n)).alias(
                "n_correct"
            ),
        )
    )
    n_true = col("n_true")
    n_predicted = col("n_predicted")
    n_correct = col("n_correct")

    def weighted_average(numerator: Column, denominator: Column) -> Column:
        return try_divide(
            total(n_true * try_divide(numerator, denominator)), F.sum(n_true)
        )

    metrics = {
        "n": total(n_true),
        "accuracy": try_divide(F.sum(n_correct), F.sum(n_true)),
        "weighted_precision": weighted_average(n_correct, n_predicted),
        "weighted_recall": weighted_average(n_correct, n_true),
        "weighted_f1": weighted_average(2 * n_correct, n_true + n_predicted),
    }
    return class_counts.groupBy(*group_cols).agg(*alias_columns(metrics))


def compare_models(
    predictions: DataFrame,
    label_entries: DataFrame,
    splits: Sequence[str] = UNSEEN_SPLITS,
) -> DataFrame:
    """Compare models pairwise on the labelled rows both scored, using their latest predictions.

    Each row is reduced to its label and one prediction per model. Identical combinations are
    aggregated first, so model pairs are generated once per combination rather than once per row.
    """
    latest_predictions = latest(
        predictions.filter(
            col("split").isin(*splits) & col("predicted").isNotNull()
        ).select("row_id", "model_id", "scored_at", "prediction_id", "predicted"),
        ["row_id", "model_id"],
        ["scored_at", "prediction_id"],
    )
    combination_counts = (
        latest_predictions.groupBy("row_id")
        .agg(sort_array(collect_list(struct("model_id", "predicted"))).alias("answers"))
        .filter(size("answers") > 1)
        .join(_get_ground_truth(label_entries), "row_id")
        .groupBy("answers", "target")
        .count()
    )
    remaining_predictions = F.slice("answers", col("place") + 2, size("answers"))
    model_pairs = combination_counts.select(
        "*", posexplode("answers").alias("place", "a")
    ).select("target", "count", "a", explode(remaining_predictions).alias("b"))
    a_correct, b_correct = (
        col(f"{model}.predicted") == col("target") for model in ("a", "b")
    )

    def count_where(condition: Column) -> Column:
        return total(when(condition, col("count")))

    metrics = {
        "n": F.sum("count"),
        "n_disagree": count_where(col("a.predicted") != col("b.predicted")),
        "n_only_a": count_where(a_correct & ~b_correct),
        "n_only_b": count_where(b_correct & ~a_correct),
        "accuracy_a": count_where(a_correct) / F.sum("count"),
        "accuracy_b": count_where(b_correct) / F.sum("count"),
    }
    model_cols = [
        col(f"{model}.model_id").alias(f"model_{model}") for model in ("a", "b")
    ]
    return model_pairs.groupBy(model_cols).agg(*alias_columns(metrics))


def _get_ground_truth(label_entries: DataFrame) -> DataFrame:
    return current_labels(label_entries).select("row_id", "target").dropna()

"""Streaming jobs that track model accuracy and training run metrics."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, try_divide, when

from tabgauge.functions.columns import total
from tabgauge.functions.times import utc_day
from tabgauge.functions.verdicts import null_as_false
from tabgauge.operators.dataset import current_labels
from tabgauge.operators.reshape import alias_columns
from tabgauge.operators.runs import latest_metrics
from tabgauge.scale.joins import is_broadcastable, join_lookup
from tabgauge.scale.reuse import cached
from tabgauge.scale.threads import run_concurrently
from tabgauge.sources.incremental import (
    AppendTable,
    UpsertTable,
    build_key_range_filter,
)
from tabgauge.streaming.job import StreamJob, empty_like, first_deliveries

MODEL_DAY_KEY = ("model_id", "scored_day")
COUNT_COLUMNS = ("n_predictions", "n_labelled", "n_correct")


def track_latest_metrics(points: DataFrame, output: str) -> StreamJob:
    """Maintain the latest value of each metric per run in ``output/results``."""
    schema = latest_metrics(empty_like(points)).schema
    spark = points.sparkSession
    key = ["run_id", "metric"]
    table = UpsertTable(spark, f"{output}/results", schema, key, latest_metrics)
    stream = points.select(schema.names)
    return StreamJob(
        stream,
        output,
        lambda batch_df, batch_id: table.upsert(batch_id, batch_df),
        table.read,
    )


def track_live_accuracy(
    predictions: DataFrame, label_entries: DataFrame, output: str
) -> StreamJob:
    """Maintain the accuracy of ``live`` predictions per model and UTC day in ``output/results``.

    A label may arrive before its prediction or any time after, and may later be corrected or
    withdrawn. A stream-stream join cannot retract its output, so predictions and labels are stored
    in tables and each micro-batch applies only its delta to the daily counts.
    """
    spark = predictions.sparkSession
    live_df = predictions.filter(
        (col("split") == "live") & col("predicted").isNotNull()
    ).select(
        "prediction_id",
        "row_id",
        "model_id",
        utc_day("scored_at").alias("scored_day"),
        "predicted",
    )
    labels_df = label_entries.select("row_id", "label_id", "target", "labelled_at")
    schema = live_df.select(
        *MODEL_DAY_KEY, *[lit(0).cast("long").alias(name) for name in COUNT_COLUMNS]
    ).schema
    predictions_table = AppendTable(
        spark, f"{output}/predictions", live_df.schema, ["row_id"], lambda df: df
    )
    labels_table = UpsertTable(
        spark, f"{output}/labels", labels_df.schema, ["row_id"], current_labels
    )
    results_table = UpsertTable(
        spark, f"{output}/results", schema, MODEL_DAY_KEY, _sum_daily_counts
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_label = col("label_id").isNotNull()
        # Read the tables as they were before this batch so that a replay gives the same result.
        old_predictions = predictions_table.entries(before=batch_id)
        old_labels = labels_table.entries(before=batch_id)
        batch_predictions = batch_df.filter(~is_label).select(live_df.columns)
        with (
            first_deliveries(
                batch_predictions, old_predictions, "prediction_id", "row_id"
            ) as new_predictions,
            cached(
                current_labels(batch_df.filter(is_label).select(labels_df.columns))
            ) as new_labels,
        ):
            deltas = _compute_count_deltas(
                old_predictions, new_predictions, old_labels, new_labels
            )
            writes = [
                partial(predictions_table.append, batch_id, new_predictions),
                partial(labels_table.upsert, batch_id, new_labels),
                partial(results_table.upsert, batch_id, deltas),
            ]
            run_concurrently(spark, writes)

    def read_results() -> DataFrame:
        return results_table.read().withColumn(
            "accuracy", try_divide("n_correct", "n_labelled")
        )

    return StreamJob(
        live_df.unionByName(labels_df, allowMissingColumns=True),
        output,
        process_batch,
        read_results,
    )


def _compute_count_deltas(
    old_predictions: DataFrame,
    new_predictions: DataFrame,
    old_labels: DataFrame,
    new_labels: DataFrame,
) -> DataFrame:
    """Compute daily count deltas from new predictions and from new labels on stored predictions."""
    affected_ids = (
        new_predictions.select("row_id")
        .unionByName(new_labels.select("row_id"))
        .distinct()
    )
    can_broadcast = is_broadcastable(affected_ids)

    def lookup_stored_rows(stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        pruned_df = stored_df.filter(build_key_range_filter(keys_df, "row_id"))
        matched_df = join_lookup(
            pruned_df, keys_df.select("row_id"), ["row_id"], "left_semi", can_broadcast
        )
        return matched_df.withColumn("old", lit(True))

    relabelled_predictions = lookup_stored_rows(old_predictions, new_labels)
    prediction_counts = (
        new_predictions.unionByName(relabelled_predictions, allowMissingColumns=True)
        .groupBy("row_id", *MODEL_DAY_KEY, "predicted")
        .agg(count("old").alias("n_before"), count("*").alias("n_now"))
    )
    label_entry = struct("labelled_at", "label_id", "target")
    ground_truth = (
        lookup_stored_rows(old_labels, affected_ids)
        .unionByName(new_labels, allowMissingColumns=True)
        .groupBy("row_id")
        .agg(
            F.max(when(col("old"), label_entry))["target"].alias("truth_before"),
            F.max(label_entry)["target"].alias("truth_now"),
        )
    )

    def build_counts(suffix: str) -> list[Column]:
        n = col(f"n_{suffix}")
        true_label = col(f"truth_{suffix}")
        conditions = (
            lit(True),
            true_label.isNotNull(),
            null_as_false(true_label == col("predicted")),
        )
        return [total(when(condition, n)) for condition in conditions]

    deltas = [
        now - before for now, before in zip(build_counts("now"), build_counts("before"))
    ]
    return (
        prediction_counts.join(ground_truth, "row_id", "left")
        .groupBy(*MODEL_DAY_KEY)
        .agg(*alias_columns(dict(zip(COUNT_COLUMNS, deltas))))
    )


def _sum_daily_counts(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(*MODEL_DAY_KEY).agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
    )

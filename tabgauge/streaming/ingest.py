"""Streaming jobs that write each record exactly once, despite late or duplicate delivery."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tabgauge.functions.columns import all_finite, column
from tabgauge.operators.forest import Classifier
from tabgauge.scale.threads import run_concurrently
from tabgauge.sources.incremental import AppendTable
from tabgauge.streaming.job import StreamJob, empty_like, first_deliveries

ACCEPTED = "accepted"


def ingest_readings(
    stream: DataFrame, key: str, time: str, features: Sequence[str], output: str
) -> StreamJob:
    """Ingest a stream into ``output/accepted``, routing invalid rows to ``output/quarantine``.

    A row's ``status`` is ``no_time`` if its time is null, otherwise ``accepted`` if all its
    features are finite and ``incomplete`` if not. The job's result is the union of both tables.
    """
    spark = stream.sparkSession
    status = (
        when(column(time).isNull(), "no_time")
        .when(~all_finite(features), "incomplete")
        .otherwise(ACCEPTED)
    )
    validated_df = stream.withColumn("status", status)
    accepted, quarantine = (
        AppendTable(spark, f"{output}/{name}", validated_df.schema, [key])
        for name in (ACCEPTED, "quarantine")
    )

    def read_result() -> DataFrame:
        return accepted.read().unionByName(quarantine.read())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = col("status") == ACCEPTED
        existing_keys_df = accepted.entries(before=batch_id).unionByName(
            quarantine.entries(before=batch_id)
        )
        with first_deliveries(batch_df, existing_keys_df, key) as deduplicated_df:
            writes = [
                partial(accepted.append, batch_id, deduplicated_df.filter(is_accepted)),
                partial(
                    quarantine.append, batch_id, deduplicated_df.filter(~is_accepted)
                ),
            ]
            run_concurrently(spark, writes)

    return StreamJob(validated_df, output, process_batch, read_result)


def score_readings(
    stream: DataFrame,
    model_path: str,
    key: str,
    passthrough_cols: Sequence[str],
    output: str,
) -> StreamJob:
    """Classify a feed with a saved model into ``output/predictions``, with the ``keep`` columns.

    The first start copies the model to ``output/model`` and restarts use that copy, so one table
    never mixes the answers of two models, whatever has become of ``model_path``.
    """
    spark = stream.sparkSession
    snapshot_path = f"{output}/model"
    has_snapshot = Classifier.is_saved(spark, snapshot_path)
    model = Classifier.load(spark, snapshot_path if has_snapshot else model_path)
    if not has_snapshot:
        model.save(spark, snapshot_path)

    def score(df: DataFrame) -> DataFrame:
        return model.predict(df).select(
            *map(column, [key, *passthrough_cols]), "scored", "predicted"
        )

    input_df = stream.select(
        *map(column, dict.fromkeys([key, *passthrough_cols, *model.features]))
    )
    table = AppendTable(
        spark, f"{output}/predictions", score(empty_like(input_df)).schema, [key]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with first_deliveries(
            batch_df, table.entries(before=batch_id), key
        ) as deduplicated_df:
            table.append(batch_id, score(deduplicated_df))

    return StreamJob(input_df, output, process_batch, table.read)

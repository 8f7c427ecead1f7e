"""Shared streaming job utilities for starting, resuming, deduplicating and publishing results.

None of the jobs uses a watermark, because late-arriving rows must still be counted. State stays
small because aggregates are keyed by day, week or source, and any data that grows with the row
count is stored in tables rather than in the state store.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tabgauge.functions.columns import column
from tabgauge.operators.dataset import latest
from tabgauge.operators.reshape import create_empty_df
from tabgauge.scale.reuse import cached
from tabgauge.sources.incremental import UpsertTable, build_key_range_filter

MIN_ROWS_PER_TASK = 10_000


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and a reader for the current results.

    The checkpoint is stored in ``output/checkpoint``, alongside the job's tables. Starting a job
    with the same output directory resumes it; replaying a micro-batch is idempotent.
    """

    stream: DataFrame
    output: str
    process: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query in the background, for example with ``processingTime="1 minute"``."""
        writer = (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .foreachBatch(self.process)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the results."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def publish_aggregates(
    aggregates: DataFrame,
    key: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    output: str,
) -> StreamJob:
    """Build a job that upserts a streaming aggregation into ``output/results`` by ``key``.

    ``transform`` runs before the upsert and receives only the rows updated by each micro-batch.
    """
    spark = aggregates.sparkSession

    def build_updates(rows: DataFrame, batch_id: int) -> DataFrame:
        return transform(rows).withColumn("_revision", lit(batch_id).cast("long"))

    schema = build_updates(empty_like(aggregates), 0).schema
    keep_latest = partial(latest, key=key, order_by=["_revision"])
    table = UpsertTable(spark, f"{output}/results", schema, key, keep_latest)

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        with cached(rows):
            # Consume even a replayed batch: Spark only commits state when the batch is read.
            table.upsert(
                batch_id,
                build_updates(_coalesce_small_batch(rows, rows.count()), batch_id),
            )

    return StreamJob(
        aggregates, output, process_batch, lambda: table.read().drop("_revision")
    )


def empty_like(stream: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the stream's schema."""
    return create_empty_df(stream.sparkSession, stream.schema)


@contextmanager
def first_deliveries(
    rows: DataFrame, stored: DataFrame, key: str, sorted_by: str | None = None
) -> Iterator[DataFrame]:
    """Yield the deduplicated rows of a batch whose key is not already in ``stored``.

    Rows that share a key must be identical. Duplicates within the batch are combined before the
    shuffle. The scan of ``stored`` is pruned to ranges around the batch's values of its sort
    column, ``sorted_by``, which defaults to ``key``.
    """
    with cached(rows.distinct()) as distinct_df:
        n_rows = distinct_df.count()
        candidate_keys = stored.filter(
            build_key_range_filter(distinct_df, sorted_by or key)
        ).select(column(key))
        with cached(
            candidate_keys.join(distinct_df, key, "left_semi")
        ) as existing_keys:
            yield _coalesce_small_batch(
                distinct_df.join(existing_keys, key, "left_anti"), n_rows
            )


def _coalesce_small_batch(rows: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce a small batch to avoid writing one tiny file per shuffle partition."""
    return rows.coalesce(n_rows // MIN_ROWS_PER_TASK + 1)

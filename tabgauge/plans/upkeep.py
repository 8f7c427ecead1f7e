"""Incremental table maintenance using batch upserts.

The caller assigns batch IDs, ideally consecutive and starting at zero. IDs that were already
applied are skipped and all others are applied, even out of order, so retrying an interrupted call
applies only the missing batches.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tabgauge.operators.dataset import current_labels
from tabgauge.operators.monitoring import daily_moments, daily_profile, merge_moments
from tabgauge.sources.incremental import UpsertTable


def merge_label_updates(batches: Mapping[int, DataFrame], path: str) -> DataFrame:
    """Upsert new labels, corrections and retractions; return each row's current label record."""
    updates = {
        batch_id: batch.select("row_id", "label_id", "target", "labelled_at")
        for batch_id, batch in batches.items()
    }
    return _upsert_batches(updates, path, ["row_id"], current_labels)


def merge_daily_profile(
    batches: Mapping[int, DataFrame], features: Sequence[str], time_col: str, path: str
) -> DataFrame:
    """Merge batches into the daily profile and return it. Late-arriving rows update past days."""
    moments = {
        batch_id: daily_moments(df, features, time_col)
        for batch_id, df in batches.items()
    }
    return daily_profile(
        _upsert_batches(moments, path, ["measured_day"], merge_moments)
    )


def _upsert_batches(
    batches: Mapping[int, DataFrame], path: str, key: Sequence[str], merge_fn: Callable
) -> DataFrame:
    if not batches:
        raise ValueError("There is no batch to apply")
    first_batch = batches[min(batches)]
    table = UpsertTable(
        first_batch.sparkSession, path, first_batch.schema, key, merge_fn
    )
    for batch_id in sorted(batches):
        table.upsert(batch_id, batches[batch_id])
    return table.read()

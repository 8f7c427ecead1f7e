"""Approximate numeric drift detection that scans the data once and shuffles only summaries.

Quantile sketches lose the magnitude of outliers, which the Wasserstein (earth mover's) distance
depends on. Instead, each task compresses its values into a few thousand bins, each represented by
its weighted mean. A bin holds at most 0.1% of the values, which bounds the CDF error, and spans at
most 0.5% of its distance from the median, which bounds the quantization error. Summaries are merged
with the same compression step.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from tabgauge.functions.columns import finite
from tabgauge.functions.verdicts import null_as_false
from tabgauge.limits import Limits
from tabgauge.operators.drift import MIN_STD, normalize_by_std
from tabgauge.operators.reshape import column_names, map_positions_to_names, union_all
from tabgauge.operators.sketches import MERGE_SHARDS
from tabgauge.scale.joins import join_per_column
from tabgauge.scale.workers import register_pickle_by_value

register_pickle_by_value(__name__)

GROUPS_BY_RANK = 2000
GROUPS_PER_LOG_UNIT = 200
CELLS_PER_CHUNK = 8_000_000

SUMMARY_SCHEMA = "side int, place int, value double, n long"
SCORES_SCHEMA = (
    "place int, n_ref long, n_cur long, ks double, distance double, ref_std double"
)


def approx_drift(
    reference: DataFrame,
    current: DataFrame,
    names: Sequence[str],
    threshold: float = Limits.drift_distance,
) -> DataFrame:
    """Estimate each column's Kolmogorov-Smirnov statistic and normalized Wasserstein distance.

    ``ks`` is within 0.004 of the exact value, and ``wasserstein`` within 0.01 plus 1% of it.
    """
    summaries = union_all(
        df.select(
            [finite(name).alias(f"x{position}") for position, name in enumerate(names)]
        )
        .mapInArrow(
            lambda batches, side=side: _summarize_batches(batches, side), SUMMARY_SCHEMA
        )
        .withColumn("shard", spark_partition_id() % MERGE_SHARDS)
        for side, df in enumerate((reference, current))
    )
    scores = (
        summaries.groupBy("side", "place", "shard")
        .applyInArrow(_merge_summaries, SUMMARY_SCHEMA)
        .groupBy("place")
        .applyInArrow(_compare_summaries, SCORES_SCHEMA)
    )
    score = normalize_by_std(col("distance"), col("ref_std"))
    all_columns = column_names(reference.sparkSession, names)
    return (
        join_per_column(all_columns, map_positions_to_names(scores, names), how="left")
        .fillna({"n_ref": 0, "n_cur": 0})
        .withColumns(
            {"wasserstein": score, "drifted": null_as_false(score >= threshold)}
        )
        .drop("distance", "ref_std")
    )


def _summarize_batches(
    batches: Iterator[pa.RecordBatch], side: int
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        for position, array in enumerate(chunk.columns):
            values, counts = np.unique(array.drop_null().to_numpy(), return_counts=True)
            if len(values):
                yield _compress_value_counts(side, position, values, counts)


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_cells = [], 0
    for batch in batches:
        buffer.append(batch)
        n_cells += batch.num_rows * batch.num_columns
        if n_cells >= CELLS_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, n_cells = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _merge_summaries(key: tuple, summaries: pa.Table) -> pa.Table:
    values, inverse = np.unique(summaries["value"].to_numpy(), return_inverse=True)
    counts = np.bincount(inverse, summaries["n"].to_numpy()).astype(np.int64)
    return pa.table(
        _compress_value_counts(key[0].as_py(), key[1].as_py(), values, counts)
    )


def _compress_value_counts(
    side: int, position: int, values: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Bin sorted, distinct values. A frequent value gets its own bin and is preserved exactly."""
    rank = (counts.cumsum() - counts / 2) / counts.sum()
    median = values[np.abs(rank - 0.5).argmin()]
    distance_bins = np.floor(
        GROUPS_PER_LOG_UNIT * np.arcsinh((values - median) / MIN_STD)
    )
    bin_ids = np.floor(rank * GROUPS_BY_RANK) + distance_bins
    starts = np.flatnonzero(np.diff(bin_ids, prepend=np.nan))
    bin_counts = np.add.reduceat(counts, starts)
    offsets = values - np.repeat(values[starts], np.diff(starts, append=len(values)))
    return pa.record_batch(
        {
            "side": np.full(len(starts), side, np.int32),
            "place": np.full(len(starts), position, np.int32),
            "value": values[starts]
            + np.add.reduceat(counts * offsets, starts) / bin_counts,
            "n": bin_counts,
        }
    )


def _compare_summaries(key: tuple, summaries: pa.Table) -> pa.Table:
    values, inverse = np.unique(summaries["value"].to_numpy(), return_inverse=True)
    n = summaries["n"].to_numpy()
    side = summaries["side"].to_numpy()
    ref, cur = (np.bincount(inverse, n * (side == side_id)) for side_id in (0, 1))
    scores = dict.fromkeys(["ks", "distance", "ref_std"])
    if ref.any() and cur.any():
        cdf_diff = np.abs(ref.cumsum() / ref.sum() - cur.cumsum() / cur.sum())
        deviation = values[ref > 0] - np.average(values, weights=ref)
        scores = {
            "ks": cdf_diff.max(),
            "distance": cdf_diff[:-1] @ np.diff(values),
            "ref_std": np.sqrt(np.average(deviation**2, weights=ref[ref > 0])),
        }
    sizes = {"place": [key[0]], "n_ref": [int(ref.sum())], "n_cur": [int(cur.sum())]}
    return pa.table(
        sizes | {name: pa.array([x], pa.float64()) for name, x in scores.items()}
    )

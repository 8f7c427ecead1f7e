"""Exact Wasserstein distances between many periods and their baselines, in one shuffle.

Joining a baseline to every period would replicate it once per period. Instead, all periods' value
counts are range-partitioned into the same buckets. Each bucket's task integrates the baseline's
cumulative distribution function (CDF) once, and compares each period to it using binary search.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, sqrt, when

from tabgauge.operators.drift import normalize_by_std
from tabgauge.scale.ordering import BUCKET_COL, PRECEDING_ROWS_FRAME, Ranges
from tabgauge.scale.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# An empirical CDF within one bucket, as (step edges, step heights).
StepFunction = tuple[np.ndarray, np.ndarray]


def score_periods(counts: DataFrame, is_baseline: Column) -> DataFrame:
    """Score each period against every earlier baseline, in that baseline's standard deviations.

    Args:
        counts: Materialized rows of ``period`` (an integer), ``column_name``, ``value`` (finite
            or null) and ``n``.
        is_baseline: A predicate on ``period`` that selects the baselines.

    Returns:
        ``baseline``, ``period``, ``column_name`` and ``score``, wherever both the baseline and
        the period have non-null values.
    """
    non_null_df = counts.where(col("value").isNotNull())
    ranges = Ranges.sample(non_null_df, col("value"))
    bucketed_df = ranges.assign(non_null_df)
    offsets_df = _compute_range_offsets(bucketed_df, ranges).withColumn(
        "is_baseline", is_baseline
    )
    schema = (
        "column_name string, baseline int, period int, area double, variance double"
    )
    return (
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
        .groupBy("column_name", BUCKET_COL)
        .applyInPandas(_compute_range_contributions, schema)
        .groupBy("baseline", "period", "column_name")
        .agg(normalize_by_std(F.sum("area"), sqrt(F.sum("variance"))).alias("score"))
    )


def _compute_range_offsets(rows: DataFrame, ranges: Ranges) -> DataFrame:
    """Compute each period's cumulative count at the start of every bucket."""
    partition_cols = ["column_name", "period"]
    bucket = col(BUCKET_COL)
    preceding_window = (
        Window.partitionBy(partition_cols)
        .orderBy(BUCKET_COL)
        .rowsBetween(*PRECEDING_ROWS_FRAME)
    )
    full_window = Window.partitionBy(partition_cols)
    bucket_totals_df = rows.groupBy(*partition_cols, BUCKET_COL).agg(
        F.sum("n").alias("n"), F.sum(col("n") * col("value")).alias("sum")
    )
    # Backfill a period's empty buckets from its next non-empty bucket.
    first_bucket = coalesce(F.max(BUCKET_COL).over(preceding_window) + 1, lit(0))
    last_bucket = when(
        bucket == F.max(BUCKET_COL).over(full_window), ranges.n_buckets - 1
    ).otherwise(bucket)
    spans_df = bucket_totals_df.select(
        *partition_cols,
        bucket.alias("filled"),
        sequence(first_bucket, last_bucket).alias("span"),
        coalesce(F.sum("n").over(preceding_window), lit(0)).alias("n_before"),
        F.sum("n").over(full_window).alias("n_total"),
        (F.sum("sum").over(full_window) / F.sum("n").over(full_window)).alias("mean"),
    )
    n_before = when(bucket > col("filled"), col("n_total")).otherwise(col("n_before"))
    return spans_df.withColumn(BUCKET_COL, explode("span")).select(
        *partition_cols,
        BUCKET_COL,
        n_before.alias("n_before"),
        "n_total",
        "mean",
        ranges.lower_edge(bucket).alias("low"),
        ranges.lower_edge(bucket + 1).alias("high"),
    )


def _compute_range_contributions(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Compute the partial distances and baseline variances for one bucket of one column."""
    is_offset = rows["n_total"].notna()
    offsets_pdf = rows[is_offset].sort_values("period")
    counts_pdf = rows[~is_offset].sort_values(["period", "value"])
    periods, values, counts = (
        counts_pdf[name].to_numpy() for name in ("period", "value", "n")
    )
    edges = np.concatenate(
        [offsets_pdf["low"].iloc[:1], offsets_pdf["high"].iloc[:1], values]
    )
    if np.isnan(edges).all():
        return pd.DataFrame()
    low, high = np.nanmin(edges), np.nanmax(edges)

    baselines, contributions = [], []
    for offset in offsets_pdf.itertuples():
        period_slice = slice(
            *np.searchsorted(periods, [offset.period, offset.period + 1])
        )
        cdf = (
            np.concatenate([[low], values[period_slice], [high]]),
            np.cumsum(np.concatenate([[offset.n_before], counts[period_slice]]))
            / offset.n_total,
        )
        for baseline, base_cdf, integral, variance in baselines:
            area = _area_between_cdfs(base_cdf, integral, cdf)
            contributions.append((key[0], baseline, offset.period, area, variance))
        if offset.is_baseline:
            integral = np.concatenate([[0], np.cumsum(np.diff(cdf[0]) * cdf[1])])
            variance = (
                counts[period_slice] * (values[period_slice] - offset.mean) ** 2
            ).sum() / offset.n_total
            baselines.append((offset.period, cdf, integral, variance))
    return pd.DataFrame(contributions)


def _area_between_cdfs(
    base_cdf: StepFunction, integral: np.ndarray, cdf: StepFunction
) -> float:
    """Compute the area between two CDFs, given the cumulative integral of ``base_cdf``.

    Within each step of ``cdf``, ``base_cdf`` is below it before the crossing point and above after.
    """
    (base_edges, base_heights), (edges, heights) = base_cdf, cdf
    start, end = edges[:-1], edges[1:]
    crossing = np.clip(base_edges[np.searchsorted(base_heights, heights)], start, end)
    at_edges, at_crossing = (
        np.interp(x, base_edges, integral) for x in (edges, crossing)
    )
    area_below = heights * (crossing - start) - (at_crossing - at_edges[:-1])
    area_above = (at_edges[1:] - at_crossing) - heights * (end - crossing)
    return max(float((area_below + area_above).sum()), 0.0)

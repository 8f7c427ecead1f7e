"""Distributions of numeric columns: exact quantiles, box plot statistics and histograms.

Spark's exact ``percentile`` collects every distinct value of a column in one task. This module
computes quantiles from cumulative value counts instead, which stay distributed.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    create_map,
    explode,
    floor,
    isnan,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from tabgauge.functions.columns import weighted_mode, finite, total
from tabgauge.operators.counts import get_group_columns, value_counts
from tabgauge.operators.reshape import (
    CURRENT,
    REFERENCE,
    aggregate_columns,
    alias_columns,
    per_side,
    create_small_df,
    union_all,
)
from tabgauge.scale.joins import join_lookup, join_per_column
from tabgauge.scale.ordering import running_totals
from tabgauge.scale.reuse import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9
HISTOGRAM_BINS = 20

ValueRange = tuple[float, float]


def iqr_fences(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Return the lower and upper IQR fences used to identify box plot outliers."""
    return q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)


def is_out_of_bounds(value: Column, low: Column, high: Column) -> Column:
    """Return whether a value is outside the bounds, allowing for floating-point error."""
    return (value < low - FENCE_TOLERANCE) | (value > high + FENCE_TOLERANCE)


def with_cumulative_counts(counts: DataFrame) -> DataFrame:
    """Add running totals to numeric value counts, ordered by value within each group.

    ``n``, ``n_before`` and ``n_total`` count finite values only. The original value and count are
    kept as ``raw_value`` and ``n_rows``.
    """
    group_cols = get_group_columns(counts)
    value = finite("value")
    n = when(value.isNotNull(), col("n")).otherwise(0)
    original_cols = {"raw_value": col("value"), "n_rows": col("n")}
    weighted_df = counts.withColumns(
        original_cols | {"value": value, "n": n, "sum": n * value}
    )
    return running_totals(weighted_df, group_cols, "value", ["n", "sum"])


def value_at_rank(rank: Column) -> Column:
    """Aggregate ``with_cumulative_counts`` output to the value at a zero-based rank."""
    return F.max(when((col("n") > 0) & (col("n_before") <= rank), col("value")))


def quantile(p: float) -> Column:
    """Aggregate ``with_cumulative_counts`` to an exact quantile, interpolated at ``p * (n - 1)``."""
    rank = p * (col("n_total") - 1)
    lower_value = value_at_rank(floor(rank))
    upper_value = value_at_rank(ceil(rank))
    return lower_value + (upper_value - lower_value) * (F.max(rank) % 1)


def numeric_profile(counts: DataFrame) -> DataFrame:
    """Compute exact column statistics from ``counts.value_counts`` or ``counts.unpivot_sides``."""
    value = col("value")
    n = col("n")
    raw_value = col("raw_value")
    n_rows = col("n_rows")
    observed_value = when(n > 0, value)
    deviation = observed_value - try_divide("sum_total", "n_total")
    # A constant column has zero variance, so ignore any floating-point error in its mean.
    sum_of_squares = total(when(n < col("n_total"), n * deviation * deviation))
    agg_exprs = {
        "n": F.sum(n),
        "n_missing": total(when(raw_value.isNull() | isnan(raw_value), n_rows)),
        "n_infinite": total(when(F.abs(raw_value) == math.inf, n_rows)),
        "n_distinct": count(observed_value),
        "mean": try_divide(F.sum("sum"), F.sum(n)),
        "std": when(F.sum(n) > 1, sqrt(sum_of_squares / (F.sum(n) - 1))),
        "min_value": F.min(observed_value),
        **{name: quantile(p) for name, p in QUARTILES.items()},
        "max_value": F.max(observed_value),
        "top_value": weighted_mode(value, n),
        "top_share": try_divide(F.max(when(n > 0, n)), F.sum(n_rows)),
    }
    return (
        with_cumulative_counts(counts)
        .groupBy(get_group_columns(counts))
        .agg(*alias_columns(agg_exprs))
    )


def box_stats(counts: DataFrame, profile_df: DataFrame | None = None) -> DataFrame:
    """Compute quartiles, mean, whiskers and outlier counts per column from value counts.

    Pass the ``numeric_profile`` of the same counts if it is already materialized.
    """
    group_cols = get_group_columns(counts)
    stat_cols = ["n", "mean", *QUARTILES]
    profile_df = numeric_profile(counts) if profile_df is None else profile_df
    stats_df = materialize(profile_df.select(group_cols + stat_cols))
    lower_fence, upper_fence = iqr_fences(col("q1"), col("q3"))
    n_rows = col("n_rows")
    value = when(n_rows > 0, finite("value"))
    is_outlier = is_out_of_bounds(value, lower_fence, upper_fence)
    return (
        join_lookup(counts.withColumnRenamed("n", "n_rows"), stats_df, group_cols)
        .groupBy(group_cols + stat_cols)
        .agg(
            F.min(when(~is_outlier, value)).alias("whisker_low"),
            F.max(when(~is_outlier, value)).alias("whisker_high"),
            total(when(is_outlier & (value < lower_fence), n_rows)).alias("n_below"),
            total(when(is_outlier & (value > upper_fence), n_rows)).alias("n_above"),
        )
    )


def histogram(
    reference_df: DataFrame,
    current_df: DataFrame,
    names: Sequence[str],
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Count each side's finite values in equal-width bins, including empty bins.

    Each histogram has two variants, identified by ``edges``: ``own`` uses that side's range, which
    best shows its distribution, and ``shared`` uses the combined range, so bins are comparable.
    """

    def build_min_max_exprs(name: str) -> dict[str, Column]:
        return {"low": F.min(finite(name)), "high": F.max(finite(name))}

    min_max_df = per_side(
        lambda df: aggregate_columns(df, names, build_min_max_exprs),
        reference_df,
        current_df,
    )
    ranges = _histogram_ranges(min_max_df)
    binned_dfs = [
        _count_in_bins(df, side_ranges, bins).withColumn("side", lit(side))
        for side, df in ((REFERENCE, reference_df), (CURRENT, current_df))
        if (
            side_ranges := {
                name: ranges[side, name] for name in names if (side, name) in ranges
            }
        )
    ]
    return _fill_empty_bins(
        _build_ranges_df(reference_df.sparkSession, ranges), binned_dfs, bins
    )


def histogram_of_counts(counts: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute ``histogram`` from numeric ``counts.unpivot_sides`` output without a source scan."""
    value = col("value")
    observed_df = counts.filter(finite("value").isNotNull() & (col("n") > 0))
    min_max_df = observed_df.groupBy("side", "column_name").agg(
        F.min(value), F.max(value)
    )
    ranges_df = _build_ranges_df(counts.sparkSession, _histogram_ranges(min_max_df))
    bin_number = _bin_index(value, col("low"), col("high"), bins) + 1
    joined_df = join_per_column(observed_df, ranges_df, ["side", "column_name"])
    return _fill_empty_bins(
        ranges_df, [joined_df.withColumn("bin", bin_number.cast("int"))], bins
    )


def _histogram_ranges(
    min_max_df: DataFrame,
) -> dict[tuple[str, str], dict[str, ValueRange]]:
    """Compute the ``own`` and ``shared`` ranges per side and column from min and max values."""
    side_bounds = {
        (side, name): bounds for side, name, *bounds in min_max_df.dropna().collect()
    }
    ranges = {}
    for (side, name), bounds in side_bounds.items():
        combined_bounds = [
            *side_bounds.get((REFERENCE, name), ()),
            *side_bounds.get((CURRENT, name), ()),
        ]
        ranges[side, name] = {
            "own": _covering_range(bounds),
            "shared": _covering_range(combined_bounds),
        }
    return ranges


def _build_ranges_df(
    spark: SparkSession, ranges: dict[tuple[str, str], dict[str, ValueRange]]
) -> DataFrame:
    rows = [
        {"edges": edges, "side": side, "column_name": name, "low": low, "high": high}
        for (side, name), column_ranges in ranges.items()
        for edges, (low, high) in column_ranges.items()
    ]
    schema = "edges string, side string, column_name string, low double, high double"
    return create_small_df(spark, rows, schema)


def _fill_empty_bins(
    ranges_df: DataFrame, binned_dfs: Sequence[DataFrame], bins: int
) -> DataFrame:
    low = col("low")
    range_width = col("high") - col("low")
    all_bins_df = (
        ranges_df.withColumn("bin", explode(sequence(lit(1), lit(bins))))
        .withColumn("lo", low + (col("bin") - 1) * range_width / bins)
        .withColumn("hi", low + col("bin") * range_width / bins)
        .withColumn("n", lit(0))
    )
    combined_df = union_all([all_bins_df, *binned_dfs], fill=True)
    return combined_df.groupBy("edges", "side", "column_name", "bin").agg(
        F.max("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("n").alias("n")
    )


def _covering_range(bounds: Sequence[float]) -> ValueRange:
    """Return the range covering all the bounds, expanded to width 1 if they are all equal."""
    low, high = min(bounds), max(bounds)
    return (low - 0.5, high + 0.5) if low == high else (low, high)


def _bin_index(value: Column, low: Column, high: Column, bins: int) -> Column:
    """Return a value's zero-based bin index. The last bin includes its upper edge."""
    return floor(least(try_divide(bins * (value - low), high - low), lit(bins - 1)))


def _count_in_bins(
    df: DataFrame, ranges: dict[str, dict[str, ValueRange]], bins: int
) -> DataFrame:
    """Count values per own and shared bin in one pass by encoding both indexes as one integer."""

    def get_bin_index(name: str, edges: str) -> Column:
        return _bin_index(finite(name), *map(lit, ranges[name][edges]), bins)

    bin_code_exprs = {
        name: when(
            finite(name).isNotNull(),
            bins * get_bin_index(name, "own") + get_bin_index(name, "shared"),
        )
        for name in ranges
    }
    bin_code = col("value")
    decoded_bins = create_map(
        lit("own"), floor(bin_code / bins), lit("shared"), bin_code % bins
    )
    return (
        value_counts(df, bin_code_exprs)
        .filter(bin_code.isNotNull())
        .select("column_name", "n", explode(decoded_bins).alias("edges", "bin"))
        .withColumn("bin", (col("bin") + 1).cast("int"))
    )

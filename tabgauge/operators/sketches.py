"""Approximate profiles computed from bounded-size sketches.

Every row is read, but only sketches are shuffled: KLL for quantiles (rank error about 0.15%),
HyperLogLog for distinct counts (standard error 0.8%) and frequent items (error under 0.1% of the
rows). Sketches are merged in two stages, so that no task has to merge one from every input file.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType

from tabgauge.functions.columns import array_literal, column, finite, total
from tabgauge.functions.times import utc_day
from tabgauge.operators.counts import as_text
from tabgauge.operators.reshape import aggregate_columns, column_names, melt

KLL_K = 2048
HLL_LG_K = 14
MAX_TRACKED_ITEMS = 3000
MERGE_SHARDS = 256

PROFILE_QUANTILES = {"p03": 0.03, "q1": 0.25, "median": 0.5, "q3": 0.75, "p97": 0.97}
FREQUENT_SHARE = 0.01


def build_summaries(
    table: DataFrame, names: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build one mergeable summary of the finite values per group and column."""

    def build_summary_aggs(name: str) -> dict[str, Column]:
        value = finite(name)
        return {
            "n": count(value),
            "sum": F.sum(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
            "distinct": hll_sketch_agg(
                when(value.isNotNull(), xxhash64(value)), HLL_LG_K
            ),
            "quantiles": kll_sketch_agg_double(value, KLL_K),
        }

    sharded = table.withColumn("_shard", _shard_id())
    shard_summaries = aggregate_columns(
        sharded, names, build_summary_aggs, [*group_cols, "_shard"]
    )
    if not group_cols:
        all_columns = column_names(table.sparkSession, names)
        shard_summaries = shard_summaries.unionByName(
            all_columns, allowMissingColumns=True
        )
    return merge_summaries(shard_summaries, group_cols)


def merge_summaries(summaries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge partial summaries into one per group and column, covering all of their input rows."""
    return summaries.groupBy(*map(column, group_cols), "column_name").agg(
        total("n").alias("n"),
        F.sum("sum").alias("sum"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        hll_union_agg("distinct").alias("distinct"),
        kll_merge_agg_double("quantiles", KLL_K).alias("quantiles"),
    )


def estimate_statistics(
    summaries: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Replace the sketch columns with ``mean``, ``n_distinct`` and the named quantiles."""
    stats = {
        "mean": try_divide("sum", "n"),
        "n_distinct": least(hll_sketch_estimate("distinct"), "n"),
        **{name: col("quantiles")[i] for i, name in enumerate(quantiles)},
    }
    return (
        summaries.withColumn("quantiles", _quantiles_at(list(quantiles.values())))
        .withColumns(stats)
        .drop("sum", "distinct", "quantiles")
    )


def approx_numeric_profile(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each column's exact count and range, and approximate distinct count and quantiles."""
    return estimate_statistics(build_summaries(table, names), PROFILE_QUANTILES).select(
        "column_name", "n", "n_distinct", "min_value", *PROFILE_QUANTILES, "max_value"
    )


def daily_summaries(table: DataFrame, names: Sequence[str], time_col: str) -> DataFrame:
    """Build a summary per UTC ``day`` and non-empty column, to be stored and rolled up later."""
    dated = table.filter(column(time_col).isNotNull()).withColumn(
        "_day", utc_day(time_col)
    )
    return (
        build_summaries(dated, names, ["_day"])
        .filter(col("n") > 0)
        .withColumnRenamed("_day", "day")
    )


def roll_up(daily: DataFrame) -> DataFrame:
    """Roll up daily summaries into monthly profiles and an overall profile (period ``all``)."""
    periods = explode(array(date_format("day", "yyyy-MM"), lit("all")))
    merged = merge_summaries(daily.withColumn("period", periods), ["period"])
    return estimate_statistics(merged, {"median": 0.5}).select(
        "period",
        "column_name",
        "n",
        "mean",
        "min_value",
        "max_value",
        "n_distinct",
        "median",
    )


def approx_frequent_values(
    table: DataFrame, names: Sequence[str], min_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Return all values with a frequency of at least ``min_share``, and none below half of it."""
    max_tracked = max(MAX_TRACKED_ITEMS, round(30 / min_share))
    # At most this many values can reach min_share / 2, so the limit never drops a frequent value.
    top_k = round(2 / min_share)
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        melt(table, as_text(names), [_shard_id().alias("shard")])
        .filter(col("value").isNotNull())
        .groupBy("column_name", "shard")
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
        )
        .groupBy("column_name")
        .agg(F.sum("n").alias("n"), expr(top_k_sql).alias("items"))
        .select("column_name", "n", inline("items").alias("value", "n_estimate"))
        .filter(col("n_estimate") >= 0.75 * min_share * col("n"))
        .select("column_name", "value", "n", "n_estimate")
    )


def _shard_id() -> Column:
    return spark_partition_id() % MERGE_SHARDS


def _quantiles_at(ranks: Sequence[float]) -> Column:
    rank_array = array_literal(ranks, DoubleType())
    return when(col("n") > 0, kll_sketch_get_quantile_double("quantiles", rank_array))

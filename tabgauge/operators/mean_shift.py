"""Shift in each feature's mean: overall, per group and per class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from tabgauge.functions.columns import all_of, column, finite
from tabgauge.functions.strings import format_decimal, format_percent
from tabgauge.limits import Limits
from tabgauge.operators.counts import as_numbers, paired_counts
from tabgauge.operators.drift import wasserstein
from tabgauge.operators.reshape import (
    CURRENT,
    REFERENCE,
    aggregate_columns,
    alias_columns,
    union_all,
)
from tabgauge.scale.joins import join_per_column
from tabgauge.scale.reuse import materialize


def percent_change(before: Column, after: Column) -> Column:
    """Return the percent change relative to ``before``, or null if ``before`` is zero."""
    return try_divide(after - before, before) * 100


def column_moments(
    table: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``mean`` and sample ``std`` of each feature's finite values.

    Also supports streaming DataFrames.
    """
    return aggregate_columns(
        table, features, lambda name: _moment_aggs(finite(name)), by
    )


def mean_shift(
    reference: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare the mean and standard deviation of each feature's finite values in a single pass.

    Returns one row per ``feature`` and group present in either dataset. Null groups are excluded.
    """
    combined_df = union_all(
        df.select(*map(column, [*by, *features]), lit(side).alias("_side"))
        for side, df in (("ref", reference), ("cur", current))
    ).filter(all_of(column(name).isNotNull() for name in by))

    def build_shift_aggs(name: str) -> dict[str, Column]:
        side_values = (
            when(col("_side") == side, finite(name)) for side in ("ref", "cur")
        )
        return _compare_moments(*map(_moment_aggs, side_values))

    return aggregate_columns(
        combined_df, features, build_shift_aggs, by
    ).withColumnRenamed("column_name", "feature")


def mean_shift_from_profile(profile_df: DataFrame) -> DataFrame:
    """Derive the ``mean_shift`` result from the ``numeric_profile`` of both datasets."""
    ref, cur = (
        {
            name: F.max(when(col("side") == side, col(name)))
            for name in ("n", "mean", "std")
        }
        for side in (REFERENCE, CURRENT)
    )
    return profile_df.groupBy(col("column_name").alias("feature")).agg(
        *alias_columns(_compare_moments(ref, cur))
    )


def mean_shift_with_distance(
    reference: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    threshold: float = Limits.drift_distance,
) -> DataFrame:
    """Join ``mean_shift`` with each feature's Wasserstein ``distance`` and ``drifted`` flag."""
    scores_df = wasserstein(
        paired_counts(reference, current, as_numbers(features)), threshold
    )
    drift_df = scores_df.select(
        col("column_name").alias("feature"), col("score").alias("distance"), "drifted"
    )
    return join_per_column(
        mean_shift(reference, current, features), drift_df, "feature"
    )


def mean_shift_by_class(
    reference: DataFrame, current: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Decompose each feature's mean shift into class-mix and within-class effects.

    Summed over all classes, ``mix_effect`` plus ``within_effect`` equals the feature's mean shift
    on the labelled rows.
    """
    class_shift_df = materialize(mean_shift(reference, current, features, [label]))
    totals_df = class_shift_df.groupBy("feature").agg(
        F.sum("n_ref").alias("all_ref"), F.sum("n_cur").alias("all_cur")
    )
    ref_share, cur_share = (
        coalesce(try_divide(f"n_{side}", f"all_{side}"), lit(0.0))
        for side in ("ref", "cur")
    )
    ref_mean = col("ref_mean")
    cur_mean = col("cur_mean")
    effects = {
        "ref_share": ref_share,
        "cur_share": cur_share,
        "ref_mean": ref_mean,
        "cur_mean": cur_mean,
        "mix_effect": (cur_share - ref_share) * coalesce(ref_mean, cur_mean),
        "within_effect": coalesce(cur_share * (cur_mean - ref_mean), lit(0.0)),
    }
    return (
        join_per_column(class_shift_df, totals_df, "feature")
        .filter(col("n_ref") + col("n_cur") > 0)
        .select("feature", column(label), *alias_columns(effects))
    )


def format_mean_shift(shift_df: DataFrame) -> DataFrame:
    """Format the statistics in a ``mean_shift`` result as human-readable strings."""
    stat_cols = ("ref_mean", "cur_mean", "ref_std", "cur_std")
    return shift_df.withColumns(
        {name: format_decimal(col(name)) for name in stat_cols}
        | {"mean_change_pct": format_percent(col("mean_change_pct"))}
    )


def _moment_aggs(value: Column) -> dict[str, Column]:
    return {"n": count(value), "mean": avg(value), "std": stddev_samp(value)}


def _compare_moments(
    ref: dict[str, Column], cur: dict[str, Column]
) -> dict[str, Column]:
    return {
        "n_ref": ref["n"],
        "n_cur": cur["n"],
        "ref_mean": ref["mean"],
        "cur_mean": cur["mean"],
        "mean_change_pct": percent_change(ref["mean"], cur["mean"]),
        "ref_std": ref["std"],
        "cur_std": cur["std"],
    }

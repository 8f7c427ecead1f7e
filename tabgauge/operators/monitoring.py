"""Drift and data quality monitoring over time, by source and across wide feature matrices."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    lag,
    lit,
    nullif,
    posexplode,
    sqrt,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from tabgauge.functions.columns import all_finite, any_of, column, finite, total
from tabgauge.functions.times import utc_day, utc_week
from tabgauge.functions.verdicts import null_as_false
from tabgauge.limits import Limits
from tabgauge.operators.counts import (
    as_numbers,
    as_text,
    paired_row_counts,
    value_counts,
)
from tabgauge.operators.distributions import (
    iqr_fences,
    is_out_of_bounds,
    quantile,
    with_cumulative_counts,
)
from tabgauge.operators.drift import wasserstein, with_dataset_drift
from tabgauge.operators.periods import score_periods
from tabgauge.operators.reshape import aggregate_columns, alias_columns, create_small_df
from tabgauge.scale.joins import is_broadcastable, join_lookup
from tabgauge.scale.reuse import materialize
from tabgauge.scale.threads import run_concurrently

# Weeks are keyed by the epoch day of their Monday. This sentinel sorts the fixed baseline first.
BASELINE_PERIOD = -(2**31)
WEEKS_PER_PASS = 26


def weekly_drift_alerts(
    reference: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    time_col: str,
    threshold: float = Limits.drift_distance,
) -> DataFrame:
    """Score each feature in each UTC week against a fixed baseline.

    ``weeks_drifted`` is the running count of consecutive drifted weeks. ``alert`` is set only on
    the first week of a streak, so each streak raises one alert.
    """
    counts = _weekly_counts(reference, current, features, time_col)
    is_baseline = col("period") == BASELINE_PERIOD
    weekly_df = (
        counts.filter(~is_baseline)
        .unionByName(score_periods(counts, is_baseline), allowMissingColumns=True)
        .groupBy("period", "column_name")
        .agg(
            total(when(col("value").isNotNull(), col("n"))).alias("n"),
            F.max("score").alias("score"),
        )
    )
    period = col("period")
    drifted = null_as_false(col("score") >= threshold)
    window = Window.partitionBy("column_name").orderBy("period")
    prev_week_drifted = null_as_false(
        lag(when(drifted, period)).over(window) == period - 7
    )
    streak_start = F.max(when(col("alert"), period)).over(window)
    streak_length = (
        when(drifted, (period - streak_start) / 7 + 1).otherwise(0).cast("int")
    )
    return weekly_df.withColumn("alert", drifted & ~prev_week_drifted).select(
        date_from_unix_date(period).alias("week_start"),
        "column_name",
        "n",
        "score",
        drifted.alias("drifted"),
        streak_length.alias("weeks_drifted"),
        "alert",
    )


def rolling_baseline_drift(
    reference: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    time_col: str,
    limits: Limits = Limits(),
) -> DataFrame:
    """Score UTC weeks in order, resetting the baseline to any week in which the dataset drifts.

    ``is_reset`` marks the weeks in which retraining was due.
    """
    counts = _weekly_counts(reference, current, features, time_col)
    first_feature_filter = (col("column_name") == features[0]) & (
        col("period") != BASELINE_PERIOD
    )
    rows_per_week = dict(
        counts.filter(first_feature_filter).groupBy("period").sum("n").collect()
    )
    min_drifted = math.ceil(limits.drifted_column_share * len(features))
    records = [
        {**record, "n_rows": rows_per_week[record["week_start"]]}
        for record in _compute_baseline_resets(
            counts, sorted(rows_per_week), limits.drift_distance, min_drifted
        )
    ]
    schema = (
        "week_start int, baseline_week int, n_rows long, max_score double, n_drifted int, "
        "is_reset boolean"
    )
    date_exprs = {
        name: date_from_unix_date(nullif(col(name), lit(BASELINE_PERIOD)))
        for name in ("week_start", "baseline_week")
    }
    return create_small_df(current.sparkSession, records, schema).withColumns(
        date_exprs
    )


def source_quality(
    reference: DataFrame,
    current: DataFrame,
    source_col: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
) -> DataFrame:
    """Count each source's rows that are incomplete or contain an outlier or unknown category.

    Outliers fall outside the baseline's IQR fences. Unknown categories are those absent from the
    baseline.
    """
    is_outlier, ref_counts = run_concurrently(
        current.sparkSession,
        [
            lambda: _build_outlier_condition(reference, numeric),
            lambda: materialize(value_counts(reference, as_text(categorical))),
        ],
    )
    quality_flags = {"incomplete": ~all_finite(numeric), "outlying": is_outlier}
    categories = {
        f"category_{i}": value for i, value in enumerate(as_text(categorical).values())
    }
    grouped_df = current.groupBy(
        column(source_col), *alias_columns(quality_flags | categories)
    ).count()
    can_broadcast = is_broadcastable(ref_counts)
    for name, join_key in zip(categorical, categories):
        lookup_df = ref_counts.filter(col("column_name") == name).select("value", "n")
        grouped_df = join_lookup(
            grouped_df,
            lookup_df.toDF(join_key, f"{join_key}_seen"),
            [join_key],
            "left",
            can_broadcast,
        )
    is_unknown = any_of(
        col(c).isNotNull() & col(f"{c}_seen").isNull() for c in categories
    )

    def count_where(condition: Column) -> Column:
        return total(when(condition, col("count")))

    has_issue = col("incomplete") | col("outlying") | is_unknown
    metrics = {
        "n_rows": F.sum("count"),
        "n_incomplete": count_where(col("incomplete")),
        "n_outlying": count_where(col("outlying")),
        "n_unknown": count_where(is_unknown),
        "clean_share": count_where(~has_issue) / F.sum("count"),
    }
    return grouped_df.groupBy(column(source_col)).agg(*alias_columns(metrics))


def matrix_drift(
    reference: DataFrame, current: DataFrame, array_col: str, limits: Limits = Limits()
) -> DataFrame:
    """Score drift at each position of an array column, and flag dataset-level drift.

    Positions are exploded into rows rather than columns, so the query plan is the same for any
    array length.
    """
    exploded_dfs = [
        df.select(posexplode(column(array_col)).alias("place", "value")).select(
            (col("place") + 1).alias("feature_no"), finite("value").alias("value")
        )
        for df in (reference, current)
    ]
    scores_df = wasserstein(
        materialize(paired_row_counts(*exploded_dfs)), limits.drift_distance
    )
    return with_dataset_drift(
        scores_df.drop("distance", "ref_std"), limits.drifted_column_share
    )


def daily_moments(
    table: DataFrame, features: Sequence[str], time_col: str
) -> DataFrame:
    """Compute partial aggregates per UTC day and feature, for ``merge_moments`` to combine."""

    def build_moment_aggs(name: str) -> dict[str, Column]:
        value = finite(name)
        return {
            "n_rows": count("*"),
            "n": count(value),
            "mean": avg(value),
            "squares": var_pop(value) * count(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    dated_df = table.filter(column(time_col).isNotNull()).withColumn(
        "measured_day", utc_day(time_col)
    )
    return aggregate_columns(dated_df, features, build_moment_aggs, ["measured_day"])


def merge_moments(moments: DataFrame) -> DataFrame:
    """Merge ``daily_moments`` rows for the same day and feature.

    Squared deviations are recentred on the pooled mean (Chan et al., 1979), which avoids the
    catastrophic cancellation of a naive sum of squares.
    """
    group_cols = ["measured_day", "column_name"]
    n = col("n")
    mean = col("mean")
    window = Window.partitionBy(group_cols)
    pooled_mean = try_divide(F.sum(n * mean).over(window), F.sum(n).over(window))
    metrics = {
        "n_rows": F.sum("n_rows"),
        "n": F.sum(n),
        "mean": F.max("common"),
        "squares": F.sum(col("squares") + n * F.pow(mean - col("common"), 2)),
        "min_value": F.min("min_value"),
        "max_value": F.max("max_value"),
    }
    return (
        moments.withColumn("common", pooled_mean)
        .groupBy(group_cols)
        .agg(*alias_columns(metrics))
    )


def daily_profile(moments: DataFrame) -> DataFrame:
    """Convert the squared deviations in merged moments to a sample standard deviation."""
    is_constant = col("min_value") == col("max_value")
    variance = when(is_constant, 0.0).otherwise(col("squares")) / (col("n") - 1)
    std = when(col("n") > 1, sqrt(variance))
    return moments.withColumn("squares", std).withColumnRenamed("squares", "std")


def _weekly_counts(
    reference: DataFrame, current: DataFrame, features: Sequence[str], time_col: str
) -> DataFrame:
    values = {name: finite(name) for name in features}
    week = unix_date(utc_week(time_col)).alias("period")
    cur_counts = value_counts(
        current.filter(column(time_col).isNotNull()), values, [week]
    )
    ref_counts = value_counts(reference, values).withColumn(
        "period", lit(BASELINE_PERIOD)
    )
    return materialize(cur_counts.unionByName(ref_counts))


def _compute_baseline_resets(
    counts: DataFrame, weeks: list[int], threshold: float, min_drifted: int
) -> Iterator[dict]:
    """Compute baseline resets sequentially, since each depends on the previous one.

    One Spark job scores a half-year batch of weeks against all candidate baselines, so the number
    of jobs does not depend on how often the data drifts. Only those scores, a few hundred values,
    are collected to the driver.
    """
    baseline = BASELINE_PERIOD
    for start in range(0, len(weeks), WEEKS_PER_PASS):
        batch = weeks[start : start + WEEKS_PER_PASS]
        scores_df = score_periods(
            counts.filter(col("period").isin(baseline, *batch)), lit(True)
        )
        drift_df = scores_df.groupBy("baseline", "period").agg(
            F.max("score"), count_if(col("score") >= threshold)
        )
        drift_by_pair = {(row[0], row[1]): row[2:] for row in drift_df.collect()}
        for week in batch:
            max_score, n_drifted = drift_by_pair.get((baseline, week), (None, 0))
            yield {
                "week_start": week,
                "baseline_week": baseline,
                "max_score": max_score,
                "n_drifted": n_drifted,
                "is_reset": n_drifted >= min_drifted,
            }
            if n_drifted >= min_drifted:
                baseline = week


def _build_outlier_condition(reference: DataFrame, numeric: Sequence[str]) -> Column:
    cumulative_df = with_cumulative_counts(
        materialize(value_counts(reference, as_numbers(numeric)))
    )
    fences_df = cumulative_df.groupBy("column_name").agg(
        *iqr_fences(quantile(0.25), quantile(0.75))
    )
    return any_of(
        null_as_false(is_out_of_bounds(finite(name), lit(low), lit(high)))
        for name, low, high in fences_df.collect()
    )

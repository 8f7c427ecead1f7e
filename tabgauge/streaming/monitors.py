"""Streaming jobs that monitor incoming data for deviations from a fixed baseline.

Each job saves its baseline statistics to ``output/baseline`` on the first run, so a restart
neither rescans the reference data nor changes the baseline mid-stream.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from tabgauge.functions.columns import column, finite, total
from tabgauge.functions.probability import zero_if_negligible
from tabgauge.functions.times import utc_day, utc_week
from tabgauge.functions.verdicts import null_as_false
from tabgauge.limits import Limits
from tabgauge.operators.counts import as_numbers, as_text, value_counts
from tabgauge.operators.distributions import value_at_rank, with_cumulative_counts
from tabgauge.operators.drift import divergence_term
from tabgauge.operators.mean_shift import column_moments, percent_change
from tabgauge.operators.reshape import aggregate_columns, melt, alias_columns
from tabgauge.scale.joins import is_broadcastable, join_lookup, join_per_column
from tabgauge.scale.reuse import materialize
from tabgauge.sources.incremental import UpsertTable
from tabgauge.sources.tables import write_once
from tabgauge.streaming.job import StreamJob, empty_like, publish_aggregates

DRIFT_BINS = 20
NEGLIGIBLE_PERCENT = 1e-6


def monitor_drift(
    stream: DataFrame,
    reference: DataFrame,
    features: Sequence[str],
    time: str,
    output: str,
    threshold: float = Limits.drift_distance,
) -> StreamJob:
    """Track and alert on Jensen-Shannon ``distance`` from the baseline per UTC week and feature.

    Values are counted in the baseline's quantile bins, so the state holds ``DRIFT_BINS`` counts
    per week and feature.
    """
    baseline = write_once(
        stream.sparkSession,
        f"{output}/baseline",
        lambda: _compute_quantile_bins(reference, features),
    )
    week = utc_week(time).alias("week_start")
    melted_df = melt(stream, {name: finite(name) for name in features}, [week]).dropna()
    # Cumulative counts avoid a bin search; a bin's count is the difference of two adjacent ones.
    cumulative_counts = [
        count_if(col("value") <= col("cuts")[i]) for i in range(DRIFT_BINS - 1)
    ]
    key = ["week_start", "column_name"]
    counts = (
        join_per_column(melted_df, baseline.select("column_name", "cuts"), how="left")
        .groupBy(key)
        .agg(
            count("*").alias("n"),
            array(lit(0), *cumulative_counts, count("*")).alias("up_to"),
        )
    )

    def bin_fraction(cumulative_col: str, bin_index: Column) -> Column:
        bin_count = get(cumulative_col, bin_index + 1) - get(cumulative_col, bin_index)
        return try_divide(bin_count, get(cumulative_col, DRIFT_BINS))

    divergence = aggregate(
        sequence(lit(0), lit(DRIFT_BINS - 1)),
        lit(0.0),
        lambda acc, i: acc
        + divergence_term(bin_fraction("ref_up_to", i), bin_fraction("up_to", i)),
    )
    distance = when(get("ref_up_to", DRIFT_BINS) > 0, sqrt(divergence))

    def add_alerts(weekly_counts: DataFrame) -> DataFrame:
        distances_df = join_per_column(weekly_counts, baseline, how="left").select(
            *key, "n", distance.alias("distance")
        )
        return distances_df.withColumn(
            "alert", null_as_false(col("distance") >= threshold)
        )

    return publish_aggregates(counts, key, add_alerts, output)


def monitor_missing_values(
    stream: DataFrame,
    reference: DataFrame,
    features: Sequence[str],
    time: str,
    output: str,
    max_rise: float = Limits.missing_share_rise,
) -> StreamJob:
    """Track the ``share`` of null or non-finite values per UTC day and feature.

    ``alert`` is set when it exceeds the baseline by more than ``max_rise``.
    """

    def count_missing(name: str) -> dict[str, Column]:
        return {"n_rows": count("*"), "n_missing": count_if(finite(name).isNull())}

    missing_rate = try_divide("n_missing", "n_rows")
    baseline = write_once(
        stream.sparkSession,
        f"{output}/baseline",
        lambda: aggregate_columns(reference, features, count_missing).select(
            "column_name", missing_rate.alias("ref_share")
        ),
    )
    dated_df = stream.filter(column(time).isNotNull()).withColumn(
        "measured_day", utc_day(time)
    )
    key = ["measured_day", "column_name"]
    alert = null_as_false(missing_rate - col("ref_share") > max_rise)

    def add_alerts(daily_counts: DataFrame) -> DataFrame:
        return join_per_column(daily_counts, baseline).select(
            *key,
            "n_rows",
            "n_missing",
            missing_rate.alias("share"),
            "ref_share",
            alert.alias("alert"),
        )

    counts = aggregate_columns(dated_df, features, count_missing, ["measured_day"])
    return publish_aggregates(counts, key, add_alerts, output)


def monitor_mean_shift(
    stream: DataFrame,
    reference: DataFrame,
    features: Sequence[str],
    source: str,
    output: str,
) -> StreamJob:
    """Track the running mean, standard deviation and baseline mean shift per source and feature."""

    def compute_moments(df: DataFrame) -> DataFrame:
        valid_df = df.filter(column(source).isNotNull())
        moments_df = column_moments(valid_df, features, [source]).filter(col("n") > 0)
        return moments_df.withColumnRenamed("column_name", "feature")

    key = [source, "feature"]
    baseline = write_once(
        stream.sparkSession,
        f"{output}/baseline",
        lambda: compute_moments(reference).select(
            *map(column, key), col("mean").alias("ref_mean")
        ),
    )
    can_broadcast = is_broadcastable(baseline)
    change_pct = percent_change(col("ref_mean"), col("mean"))
    metrics = {
        "n_cur": col("n"),
        "cur_mean": col("mean"),
        "cur_std": col("std"),
        "ref_mean": col("ref_mean"),
        "mean_change_pct": zero_if_negligible(change_pct, NEGLIGIBLE_PERCENT),
    }

    def compare_to_baseline(moments_df: DataFrame) -> DataFrame:
        joined_df = join_lookup(moments_df, baseline, key, "left", can_broadcast)
        return joined_df.select(*map(column, key), *alias_columns(metrics))

    return publish_aggregates(compute_moments(stream), key, compare_to_baseline, output)


def monitor_new_categories(
    stream: DataFrame,
    reference: DataFrame,
    names: Sequence[str],
    key: str,
    arrival: str,
    output: str,
) -> StreamJob:
    """Track the count, first and last arrival, and first row key of values not in the baseline.

    Their cardinality is unbounded, so they are upserted into a table instead of the state store.
    """
    spark = stream.sparkSession
    category_key = ["column_name", "value"]
    baseline = write_once(
        spark,
        f"{output}/baseline",
        lambda: melt(reference, as_text(names)).dropna().distinct(),
    )
    first_key = f"first_{key}"

    def merge_occurrences(occurrences: DataFrame) -> DataFrame:
        earliest = F.min(struct("first_seen", column(first_key)))
        return occurrences.groupBy(category_key).agg(
            F.sum("n_rows").alias("n_rows"),
            earliest["first_seen"].alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            earliest[first_key].alias(first_key),
        )

    def find_new_categories(df: DataFrame) -> DataFrame:
        occurrence_cols = {
            "n_rows": lit(1),
            "first_seen": column(arrival),
            "last_seen": column(arrival),
            first_key: column(key),
        }
        melted_df = melt(df, as_text(names), alias_columns(occurrence_cols)).filter(
            col("value").isNotNull()
        )
        return merge_occurrences(
            join_lookup(melted_df, baseline, category_key, "left_anti", can_broadcast)
        )

    can_broadcast = is_broadcastable(baseline)
    schema = find_new_categories(empty_like(stream)).schema
    table = UpsertTable(
        spark, f"{output}/results", schema, category_key, merge_occurrences
    )
    return StreamJob(
        stream,
        output,
        lambda batch_df, batch_id: table.upsert(
            batch_id, find_new_categories(batch_df)
        ),
        table.read,
    )


def _compute_quantile_bins(reference: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's interior bin edges (``cuts``) and cumulative counts at every edge."""
    n_before, n = col("n_before"), col("n")
    bin_edges, cumulative_counts = [], []
    for edge_index in range(1, DRIFT_BINS):
        rank = expr(f"({edge_index} * n_total - 1) DIV {DRIFT_BINS}")
        bin_edges.append(value_at_rank(rank))
        cumulative_counts.append(total(when(n_before <= rank, n)))
    return (
        with_cumulative_counts(
            materialize(value_counts(reference, as_numbers(features)))
        )
        .groupBy("column_name")
        .agg(
            array(*bin_edges).alias("cuts"),
            array(lit(0), *cumulative_counts, F.sum(n)).alias("ref_up_to"),
        )
    )

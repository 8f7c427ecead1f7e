"""Exact two-sample drift tests and distance metrics.

Most operators here take the output of ``counts.paired_counts``, so multiple tests share a single
scan of the input. Null, NaN and infinite values are excluded. A column with no values in one of
the datasets gets a null score and is not marked as drifted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    sqrt,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tabgauge.functions.columns import all_of, column, finite, has_type, total
from tabgauge.functions.probability import (
    chi_square_tail,
    kolmogorov_tail,
    normal_two_sided_tail,
    zero_if_negligible,
)
from tabgauge.functions.verdicts import null_as_false
from tabgauge.limits import Limits
from tabgauge.operators.counts import (
    as_numbers,
    as_text,
    paired_row_counts,
    counts_by_kind,
    counts_within_groups,
    estimate_counts,
    get_group_columns,
)
from tabgauge.operators.reshape import alias_columns, union_all
from tabgauge.scale.joins import is_broadcastable, join_lookup, join_per_column
from tabgauge.scale.ordering import MAX_ROWS_SORTED_TOGETHER, running_totals
from tabgauge.scale.reuse import materialize, get_shuffle_partitions

MIN_STD = 0.001
MAX_DISCRETE_VALUES = 5
MAX_ROWS_FOR_SIGNIFICANCE = 1000
RARE_CATEGORY_SHARE = 0.01
# Fields shuffled per pre-aggregated row: the value, its group, its column name and two counts.
CELLS_PER_COUNT = 5


def ks_test(counts: DataFrame, significance: float = Limits.significance) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test on numeric counts, using the asymptotic p-value."""
    result_df = _compare_cdfs(counts, statistic=_ks_statistic())
    result_df = _with_p_value(result_df, _ks_p_value(col("statistic")))
    return result_df.withColumn(
        "drifted", null_as_false(col("p_value") <= significance)
    )


def wasserstein(
    counts: DataFrame, threshold: float = Limits.drift_distance
) -> DataFrame:
    """Compute the Wasserstein ``distance`` of numeric counts and its std-normalized ``score``."""
    mean_aggs = {
        f"{side}_mean": try_divide(
            F.sum(col(f"n_{side}") * col("value")), F.sum(f"n_{side}")
        )
        for side in ("ref", "cur")
    }
    return (
        _compare_cdfs(
            counts,
            mean_aggs,
            distance=_wasserstein_distance(),
            ref_std=_reference_std(),
        )
        .withColumn("score", normalize_by_std(col("distance"), col("ref_std")))
        .withColumn("drifted", null_as_false(col("score") >= threshold))
    )


def chi_square_test(
    counts: DataFrame, significance: float = Limits.significance
) -> DataFrame:
    """Run a chi-square goodness-of-fit test of current counts against reference proportions.

    A category missing from the reference has an expected frequency of 0, so the p-value is 0.
    """
    result_df = _aggregate_groups(
        _with_column_totals(counts),
        ["column_name"],
        always={"n_new_values": _n_new_values()},
        if_comparable={
            "dof": _n_distinct_values() - 1,
            "statistic": _chi_square_goodness_of_fit(),
        },
    )
    p_value = when(col("n_new_values") > 0, 0.0).otherwise(
        chi_square_tail(col("statistic"), col("dof"))
    )
    result_df = _with_p_value(result_df, when(col("dof").isNotNull(), p_value))
    return result_df.withColumn("drifted", null_as_false(col("p_value") < significance))


def jensen_shannon(
    counts: DataFrame, threshold: float = Limits.drift_distance
) -> DataFrame:
    """Compute the Jensen-Shannon distance between category distributions, without pooling."""
    return _aggregate_groups(
        _with_column_totals(counts),
        ["column_name"],
        always={"n_values": _n_distinct_values()},
        if_comparable={"distance": _jensen_shannon_distance()},
    ).withColumn("drifted", null_as_false(col("distance") >= threshold))


def cramers_v_drift(
    counts: DataFrame, rare_share: float = RARE_CATEGORY_SHARE
) -> DataFrame:
    """Compute bias-corrected Cramer's V (Bergsma, 2013) between category and source dataset.

    Categories with an overall relative frequency below ``rare_share`` are pooled into one.
    """
    n_ref, n_cur = col("n_ref"), col("n_cur")
    share = try_divide(n_ref + n_cur, col("n_ref_total") + col("n_cur_total"))
    pooled_df = (
        _with_column_totals(counts)
        .withColumn("value", when(share >= rare_share, col("value")))
        .groupBy("column_name", "n_ref_total", "n_cur_total", "value")
        .agg(F.sum("n_ref").alias("n_ref"), F.sum("n_cur").alias("n_cur"))
    )
    stats_df = _aggregate_groups(
        pooled_df,
        ["column_name"],
        always={"n_categories": _n_distinct_values()},
        if_comparable={"chi2": _chi_square_homogeneity()},
    )
    n, dof = n_ref + n_cur, col("n_categories") - 1
    phi2_corrected = greatest(try_divide("chi2", n) - try_divide(dof, n - 1), lit(0.0))
    denominator = least(
        dof - try_divide(dof * dof, n - 1), 1 - try_divide(lit(1), n - 1)
    )
    score = when(denominator > 0, sqrt(phi2_corrected / denominator)).otherwise(0.0)
    return stats_df.withColumn("score", when(col("chi2").isNotNull(), score)).drop(
        "chi2"
    )


def proportion_z_test(
    reference: DataFrame,
    current: DataFrame,
    flag_col: str,
    by: Sequence[str] = (),
    significance: float = Limits.significance,
) -> DataFrame:
    """Run a pooled, two-sided two-proportion z-test on a boolean column.

    Returns one row per group with non-null flags in both datasets. Null group keys are excluded.
    """
    group_cols = [column(name) for name in by]
    flag_dfs = [
        df.select(*group_cols, column(flag_col).alias("value")).dropna()
        for df in (reference, current)
    ]
    n_ref = col("n_ref")
    n_cur = col("n_cur")
    is_true = col("value")
    n_true_ref = total(when(is_true, n_ref))
    n_true_cur = total(when(is_true, n_cur))
    aggs = {
        "n_ref": total(n_ref),
        "n_cur": total(n_cur),
        "ref_share": try_divide(n_true_ref, total(n_ref)),
        "cur_share": try_divide(n_true_cur, total(n_cur)),
        "pooled": try_divide(n_true_ref + n_true_cur, total(n_ref + n_cur)),
    }
    proportions_df = (
        paired_row_counts(*flag_dfs).groupBy(*group_cols).agg(*alias_columns(aggs))
    )
    pooled = col("pooled")
    std_error = sqrt(pooled * (1 - pooled) * (1 / n_ref + 1 / n_cur))
    z = coalesce(try_divide(col("ref_share") - col("cur_share"), std_error), lit(0.0))
    result_df = (
        proportions_df.filter((n_ref > 0) & (n_cur > 0))
        .withColumn("z", z)
        .drop("pooled")
    )
    result_df = _with_p_value(result_df, normal_two_sided_tail(col("z")))
    return result_df.withColumn("drifted", null_as_false(col("p_value") < significance))


def column_drift(
    reference: DataFrame,
    current: DataFrame,
    names: Sequence[str],
    by: Sequence[str] = (),
    limits: Limits = Limits(),
) -> DataFrame:
    """Test each column for drift using the method chosen by ``select_and_run_drift_tests``.

    With ``by``, each non-null group in both datasets is tested against its own reference rows.
    """
    numeric_cols = [name for name in names if has_type(reference, name, NumericType)]
    categorical_cols = [name for name in names if name not in numeric_cols]
    if not by:
        return select_and_run_drift_tests(
            *counts_by_kind(reference, current, numeric_cols, categorical_cols), limits
        )
    has_group_keys = all_of(column(name).isNotNull() for name in by)
    dfs = [reference.filter(has_group_keys), current.filter(has_group_keys)]
    group_sizes = materialize(
        paired_row_counts(*[df.select(*map(column, by)) for df in dfs])
    )
    result_df = _run_grouped_drift_tests(
        dfs, numeric_cols, categorical_cols, by, group_sizes, limits
    )
    common_groups = group_sizes.filter((col("n_ref") > 0) & (col("n_cur") > 0))
    return result_df.join(common_groups.select(*map(column, by)), list(by))


def select_and_run_drift_tests(
    numeric_counts: DataFrame | None,
    categorical_counts: DataFrame | None,
    limits: Limits = Limits(),
    small_groups: bool = False,
) -> DataFrame:
    """Select and run a drift test for each column and group in the counts.

    With a large reference sample any difference is significant, so the score is a distance instead
    of a p-value. Low-cardinality numeric columns are treated as categorical.

    ==================  ===============  =================  ==================
    reference size      continuous       over two values    one or two values
    ==================  ===============  =================  ==================
    up to 1000          ``ks``           ``chisquare``      ``z``
    over 1000           ``wasserstein``  ``jensenshannon``  ``jensenshannon``
    ==================  ===============  =================  ==================

    Args:
        numeric_counts: Paired counts of the numeric columns, if any.
        categorical_counts: Paired counts of the non-numeric columns, if any.
        limits: Provides the ``significance`` and ``drift_distance`` thresholds.
        small_groups: Whether each group's counts are known to fit in a single task.
    """
    count_dfs = []
    if numeric_counts is not None:
        count_dfs.append(numeric_counts.withColumn("numeric", lit(True)))
    if categorical_counts is not None:
        # Categories are unordered, so a hash is enough to distribute them across buckets.
        value_hash = when(col("value").isNotNull(), xxhash64("value").cast("double"))
        count_dfs.append(
            categorical_counts.withColumns({"value": value_hash, "numeric": lit(False)})
        )
    counts = union_all(count_dfs)
    stats_df = _compare_cdfs(
        counts,
        small_groups=small_groups,
        n_values=_n_distinct_values(),
        n_new_values=_n_new_values(),
        gap=_ks_statistic(),
        wasserstein=normalize_by_std(_wasserstein_distance(), _reference_std()),
        jensenshannon=_jensen_shannon_distance(),
        # For two values, the squared pooled z-statistic equals the homogeneity statistic.
        chi2=when(_n_distinct_values() > 2, _chi_square_goodness_of_fit()).otherwise(
            _chi_square_homogeneity()
        ),
    )

    n_values = col("n_values")
    method = col("method")
    is_continuous = col("numeric") & (n_values > MAX_DISCRETE_VALUES)
    is_large_sample = col("n_ref") > MAX_ROWS_FOR_SIGNIFICANCE
    selected_method = (
        when(n_values.isNull(), "none")
        .when(is_large_sample & is_continuous, "wasserstein")
        .when(is_large_sample, "jensenshannon")
        .when(is_continuous, "ks")
        .when(n_values > 2, "chisquare")
        .otherwise("z")
    )
    p_value = (
        when(method == "ks", _ks_p_value(col("gap")))
        .when((method == "chisquare") & (col("n_new_values") > 0), 0.0)
        .when(method.isin("chisquare", "z"), chi_square_tail(col("chi2"), n_values - 1))
    )
    distance = when(is_continuous, col("wasserstein")).otherwise(col("jensenshannon"))
    is_drifted = when(is_large_sample, distance >= limits.drift_distance).otherwise(
        col("p_value") < limits.significance
    )
    return _with_p_value(
        stats_df.withColumn("method", selected_method), p_value
    ).select(
        *[column(name) for name in get_group_columns(counts) if name != "numeric"],
        "method",
        "n_ref",
        "n_cur",
        when(is_large_sample, distance).otherwise(col("p_value")).alias("score"),
        null_as_false(is_drifted).alias("drifted"),
    )


def dataset_drift(
    drift_df: DataFrame, threshold: float = Limits.drifted_column_share
) -> DataFrame:
    """Return a one-row dataset drift summary based on the share of columns marked ``drifted``."""
    return drift_df.agg(*alias_columns(_dataset_drift_aggs(threshold)))


def with_dataset_drift(
    drift_df: DataFrame, threshold: float = Limits.drifted_column_share
) -> DataFrame:
    """Add ``drift_share`` and ``dataset_drift`` to drift results that have one row per column."""
    drift_df = materialize(drift_df)
    summary_df = dataset_drift(drift_df, threshold)
    return drift_df.withColumns(
        {
            name: summary_df.select(name).scalar()
            for name in ("drift_share", "dataset_drift")
        }
    )


def normalize_by_std(distance: Column, std: Column) -> Column:
    """Divide a distance by ``std``, floored at ``MIN_STD`` to stay finite for constant columns."""
    return distance / greatest(std, lit(MIN_STD))


def divergence_term(p: Column, q: Column) -> Column:
    """Return the Jensen-Shannon divergence term for a value with probabilities ``p`` and ``q``."""
    kl_terms = [when(s > 0, s * log(2 * s / (p + q))).otherwise(0.0) for s in (p, q)]
    return greatest((kl_terms[0] + kl_terms[1]) / 2, lit(0.0))


def _run_grouped_drift_tests(
    dfs: Sequence[DataFrame],
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    by: Sequence[str],
    group_sizes: DataFrame,
    limits: Limits,
) -> DataFrame:
    """Count values and run drift tests per group, using the strategy with the smaller shuffle.

    ``group_sizes`` holds each group's reference and current row counts. Pre-aggregation only helps
    when values repeat. If values in the small groups rarely do, their raw rows are shuffled to one
    task per group instead. Large groups are always distributed across tasks.
    """
    value_exprs = as_numbers(numeric_cols) | as_text(categorical_cols)
    n_rows = col("n_ref") + col("n_cur")
    skew_threshold = (
        group_sizes.agg(total(n_rows)).first()[0]
        / get_shuffle_partitions(group_sizes)
        / 2
    )
    is_large = (n_rows > skew_threshold) | (
        n_rows * len(value_exprs) > MAX_ROWS_SORTED_TOGETHER
    )
    large_groups = group_sizes.filter(is_large).select(*map(column, by))
    can_broadcast = is_broadcastable(large_groups)
    large_group_dfs = [
        join_lookup(df, large_groups, by, "left_semi", can_broadcast) for df in dfs
    ]
    small_group_dfs = [
        join_lookup(df, large_groups, by, "left_anti", can_broadcast) for df in dfs
    ]

    n_cells, n_count_rows = estimate_counts(*small_group_dfs, value_exprs, by)
    if n_count_rows * CELLS_PER_COUNT <= n_cells:
        return select_and_run_drift_tests(
            *counts_by_kind(*dfs, numeric_cols, categorical_cols, by), limits
        )
    n_partitions = max(
        get_shuffle_partitions(group_sizes), n_cells // MAX_ROWS_SORTED_TOGETHER
    )
    small_group_counts = counts_within_groups(
        *small_group_dfs, numeric_cols, categorical_cols, by, n_partitions
    )
    large_group_counts = counts_by_kind(
        *large_group_dfs, numeric_cols, categorical_cols, by
    )
    return select_and_run_drift_tests(
        *small_group_counts, limits, small_groups=True
    ).unionByName(select_and_run_drift_tests(*large_group_counts, limits))


def _dataset_drift_aggs(threshold: float) -> dict[str, Column]:
    drift_share = try_divide(count_if("drifted"), count("*"))
    return {
        "n_columns": count("*"),
        "n_drifted": count_if("drifted"),
        "drift_share": drift_share,
        "dataset_drift": null_as_false(drift_share >= threshold),
    }


def _zero_null_counts(counts: DataFrame) -> DataFrame:
    """Set the counts of null values to 0, keeping the rows so all-null groups are preserved."""
    is_not_null = col("value").isNotNull()
    return counts.withColumns(
        {name: when(is_not_null, col(name)).otherwise(0) for name in ("n_ref", "n_cur")}
    )


def _with_column_totals(counts: DataFrame) -> DataFrame:
    if get_group_columns(counts) != ["column_name"]:
        raise ValueError(
            "This test compares whole columns; use column_drift for groups"
        )
    counts = _zero_null_counts(counts)
    totals_df = counts.groupBy("column_name").agg(
        F.sum("n_ref").alias("n_ref_total"), F.sum("n_cur").alias("n_cur_total")
    )
    return join_per_column(counts, totals_df)


def _compare_cdfs(
    counts: DataFrame,
    always: dict[str, Column] | None = None,
    small_groups: bool = False,
    **if_comparable: Column,
) -> DataFrame:
    group_cols = get_group_columns(counts)
    weighted_df = _zero_null_counts(
        counts.withColumn("value", finite("value"))
    ).withColumn("ref_sum", col("n_ref") * col("value"))
    weight_cols = ["n_ref", "n_cur", "ref_sum"]
    cumulative_df = running_totals(
        weighted_df, group_cols, "value", weight_cols, small_groups=small_groups
    )
    return _aggregate_groups(cumulative_df, group_cols, always or {}, if_comparable)


def _aggregate_groups(
    counts: DataFrame,
    group_cols: Sequence[str],
    always: dict[str, Column],
    if_comparable: dict[str, Column],
) -> DataFrame:
    """Aggregate each group. The ``if_comparable`` aggregates are null if either sample is empty."""
    size_aggs = {"n_ref": F.sum("n_ref"), "n_cur": F.sum("n_cur")}
    is_comparable = (size_aggs["n_ref"] > 0) & (size_aggs["n_cur"] > 0)
    conditional_aggs = {
        name: when(is_comparable, expr) for name, expr in if_comparable.items()
    }
    return counts.groupBy(*map(column, group_cols)).agg(
        *alias_columns(size_aggs | always | conditional_aggs)
    )


def _with_p_value(df: DataFrame, p_value: Column) -> DataFrame:
    return df.withColumn("p_value", p_value).withColumn(
        "p_value", zero_if_negligible(col("p_value"))
    )


def _ks_p_value(statistic: Column) -> Column:
    n_ref = col("n_ref").cast("double")
    n_cur = col("n_cur")
    return kolmogorov_tail(statistic * sqrt(try_divide(n_ref * n_cur, n_ref + n_cur)))


def _shares(suffix: str = "") -> list[Column]:
    return [
        try_divide(f"{side}{suffix}", f"{side}_total") for side in ("n_ref", "n_cur")
    ]


def _cdf_gap_below() -> Column:
    """Return the absolute difference between the empirical CDFs just below this row's value."""
    p, q = _shares("_before")
    return F.abs(p - q)


def _n_distinct_values() -> Column:
    return count_if(col("n_ref") + col("n_cur") > 0)


def _n_new_values() -> Column:
    return count_if((col("n_ref") == 0) & (col("n_cur") > 0))


def _ks_statistic() -> Column:
    return F.max(_cdf_gap_below())


def _wasserstein_distance() -> Column:
    return total(_cdf_gap_below() * (col("value") - col("previous_value")))


def _reference_std() -> Column:
    deviation = col("value") - try_divide("ref_sum_total", "n_ref_total")
    share, _ = _shares()
    # Exclude share == 1 so a constant column has zero variance despite rounding error in the mean.
    return sqrt(total(when((share > 0) & (share < 1), share * deviation * deviation)))


def _jensen_shannon_distance() -> Column:
    return sqrt(F.sum(divergence_term(*_shares())))


def _chi_square_goodness_of_fit() -> Column:
    p, q = _shares()
    return F.sum(col("n_cur_total") * try_divide(F.pow(q - p, 2), p))


def _chi_square_homogeneity() -> Column:
    p, q = _shares()
    numerator = F.pow(q - p, 2) * col("n_ref_total") * col("n_cur_total")
    return F.sum(try_divide(numerator, col("n_ref") + col("n_cur")))

"""Predictive power scores for individual columns. A high score usually indicates label leakage.

Each column's predictor is a lookup table, cross-validated on all rows: numeric values are split
into equal-frequency bins, and a row's prediction is the most frequent label of its bin in the other
folds. This needs only counts per bin, label and fold, so all columns are scored together without
fitting a model. The score ``pps`` is the gain in weighted F1 over a naive baseline, from 0 to 1.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, NumericType

from tabgauge.functions.columns import (
    TEMPORAL_TYPES,
    column,
    weighted_mode,
    finite,
    has_type,
    total,
)
from tabgauge.functions.probability import NEGLIGIBLE_THRESHOLD
from tabgauge.functions.times import to_ordinal
from tabgauge.functions.verdicts import fail_if
from tabgauge.limits import Limits
from tabgauge.operators.counts import as_text
from tabgauge.operators.reshape import (
    CURRENT,
    REFERENCE,
    column_names,
    melt_by_position,
    map_positions_to_names,
    per_side,
    union_all,
)
from tabgauge.roles import Roles
from tabgauge.scale.joins import join_per_column
from tabgauge.scale.ordering import coarsen, running_totals
from tabgauge.scale.reuse import materialize
from tabgauge.scale.threads import run_concurrently

N_BINS = 32
FOLD_COLS = tuple(f"fold_{i}" for i in range(4))
MAX_IDENTIFIERS_SHUFFLED = 500_000


class FoldCounts(NamedTuple):
    """Results of ``count_by_fold``.

    Ordered values are binned by rank; each unordered value is its own bin.
    """

    ordered: Sequence[DataFrame]
    unordered: Sequence[DataFrame]


def count_by_fold(
    dfs: Sequence[DataFrame],
    values: Mapping[str, Column],
    roles: Roles,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count total (``n``) and per-fold rows by ``column_name``, ``value``, ``label`` and ``by``."""
    index = column(roles.index)
    fold_key = index if has_type(dfs[0], roles.index, IntegralType) else xxhash64(index)
    id_cols = [
        *by,
        column(roles.label).alias("label"),
        pmod(fold_key, len(FOLD_COLS)).alias("fold"),
    ]
    fold_aggs = [
        count_if(col("fold") == i).alias(name) for i, name in enumerate(FOLD_COLS)
    ]
    counts = (
        union_all(melt_by_position(df, values, id_cols) for df in dfs)
        .groupBy(*by, "place", "value", "label")
        .agg(count("*").alias("n"), *fold_aggs)
    )
    return map_positions_to_names(counts, values)


def feature_label_power(
    table: DataFrame,
    roles: Roles,
    max_power: float = Limits.feature_power,
    counts: FoldCounts | None = None,
) -> DataFrame:
    """Score every feature, and fail those whose predictive power is at least ``max_power``."""
    if counts is None:
        numeric_exprs = {name: finite(name) for name in roles.numeric}
        categorical_exprs = as_text(roles.categorical)
        counts = FoldCounts(
            (
                [materialize(count_by_fold([table], numeric_exprs, roles))]
                if numeric_exprs
                else []
            ),
            (
                [count_by_fold([table], categorical_exprs, roles)]
                if categorical_exprs
                else []
            ),
        )
    scores_df = _predictive_power(counts, roles.features)
    return scores_df.withColumn("status", fail_if(col("pps") >= max_power))


def identifier_label_power(
    table: DataFrame, roles: Roles, counts: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Score the index and observation time columns, which should not predict the label at all.

    Pass the table's ``count_identifiers`` result as ``counts`` to avoid recomputing it.
    """
    orderable_cols = _get_orderable_identifiers(table, roles)
    counts = counts or count_identifiers(table, roles)
    fold_counts = FoldCounts(
        [
            counts[name].withColumn("value", to_ordinal(counts[name], "value"))
            for name in orderable_cols
        ],
        [
            counts[name].withColumn("value", col("value").cast("string"))
            for name in roles.identifiers
            if name not in orderable_cols
        ],
    )
    is_predictive = col("pps") > NEGLIGIBLE_THRESHOLD
    return _predictive_power(fold_counts, roles.identifiers).withColumns(
        {
            "pps": when(is_predictive, col("pps")).otherwise(0.0),
            "status": fail_if(is_predictive),
        }
    )


def predictive_power_change(
    train: DataFrame,
    test: DataFrame,
    roles: Roles,
    limits: Limits = Limits(),
    counts: Sequence[FoldCounts | None] = (None, None),
) -> DataFrame:
    """Fail features whose training score is too high or far exceeds their test score."""
    scores_df = per_side(
        partial(feature_label_power, roles=roles), train, test, counts=counts
    )
    train_pps, test_pps = (
        F.max(when(col("side") == side, col("pps"))) for side in (REFERENCE, CURRENT)
    )
    has_leakage = (train_pps - test_pps >= limits.power_change) | (
        train_pps >= limits.train_power
    )
    return scores_df.groupBy("column_name").agg(
        train_pps.alias("train_pps"),
        test_pps.alias("test_pps"),
        (train_pps - test_pps).alias("difference"),
        fail_if(has_leakage).alias("status"),
    )


def count_identifiers(table: DataFrame, roles: Roles) -> dict[str, DataFrame]:
    """Materialize ``count_by_fold`` for each identifier. Values in the same bin may be merged."""
    labelled_df = table.filter(column(roles.label).isNotNull())
    n_rows = labelled_df.count()
    orderable_cols = _get_orderable_identifiers(table, roles)

    def count_column(name: str) -> DataFrame:
        df = labelled_df.withColumn("_identifier", to_ordinal(table, name))
        # Identifiers are nearly unique, so grouping by their raw values would shuffle every row.
        if name in orderable_cols and n_rows > MAX_IDENTIFIERS_SHUFFLED:
            df = coarsen(df, "_identifier", N_BINS, n_rows)
        return materialize(count_by_fold([df], {name: col("_identifier")}, roles))

    counts = run_concurrently(
        table.sparkSession, [partial(count_column, c) for c in roles.identifiers]
    )
    return dict(zip(roles.identifiers, counts))


def _get_orderable_identifiers(table: DataFrame, roles: Roles) -> list[str]:
    return [
        c
        for c in roles.identifiers
        if has_type(table, c, (NumericType, *TEMPORAL_TYPES))
    ]


def _predictive_power(counts: FoldCounts, names: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``n`` and ``pps`` per predictor, ignoring null values and labels."""
    is_valid = col("value").isNotNull() & col("label").isNotNull()
    dfs = [
        df.filter(is_valid).withColumnRenamed("value", "bin") for df in counts.unordered
    ]
    if counts.ordered:
        dfs.append(_bin_by_rank(union_all(counts.ordered).filter(is_valid)))
    count_aggs = [F.sum(name).alias(name) for name in ("n", *FOLD_COLS)]
    bins = materialize(
        union_all(dfs).groupBy("column_name", "bin", "label").agg(*count_aggs)
    )

    class_counts = (
        _out_of_fold_predictions(bins)
        .unionByName(bins.select("column_name", "label", "n"), allowMissingColumns=True)
        .groupBy("column_name", "label")
        .agg(*[total(name).alias(name) for name in ("n", "n_predicted", "n_correct")])
    )
    n = col("n").cast("double")
    n_total = F.sum(col("n").cast("double"))
    f1 = F.sum(n * try_divide(2 * col("n_correct"), n + col("n_predicted"))) / n_total
    top_share = F.max(n) / n_total
    baseline_f1 = greatest(
        2 * top_share * top_share / (1 + top_share), F.sum(n * n) / n_total / n_total
    )
    gain = greatest(try_divide(f1 - baseline_f1, 1 - baseline_f1), lit(0.0))
    all_columns_df = column_names(bins.sparkSession, names)
    return (
        class_counts.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total("n").alias("n"),
            when(count("n") > 1, gain).otherwise(0.0).alias("pps"),
        )
    )


def _bin_by_rank(counts: DataFrame) -> DataFrame:
    bin_id = expr(f"{N_BINS} * n_before DIV n_total").cast("string").alias("bin")
    ranked_df = running_totals(counts, ["column_name"], "value", ["n"], ties=True)
    return ranked_df.select("column_name", bin_id, "label", "n", *FOLD_COLS)


def _out_of_fold_predictions(bins: DataFrame) -> DataFrame:
    """Return the predicted ``label``, ``n_predicted`` and ``n_correct`` for each bin and fold."""
    fallback_df = (
        bins.groupBy("column_name", "label")
        .agg(F.sum("n").alias("n"))
        .groupBy("column_name")
        .agg(weighted_mode("label", col("n")).alias("fallback"))
    )
    n_in_fold = col("n_here")
    prediction = weighted_mode(struct("label", n_in_fold), col("n") - n_in_fold)
    n_fallback = total(when(col("label") == col("fallback"), n_in_fold))
    return (
        join_per_column(bins, fallback_df)
        .select("*", posexplode(array(*FOLD_COLS)).alias("fold", "n_here"))
        .groupBy("column_name", "bin", "fold", "fallback")
        .agg(
            coalesce(prediction["label"], col("fallback")).alias("label"),
            F.sum(n_in_fold).alias("n_predicted"),
            coalesce(prediction["n_here"], n_fallback).alias("n_correct"),
        )
        .select("column_name", "label", "n_predicted", "n_correct")
    )

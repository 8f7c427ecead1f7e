"""Data quality profiles: shape, missing values, duplicates, and categorical and datetime columns.

Single-table operators profile one DataFrame; use ``reshape.per_side`` to apply them to two.
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    avg,
    col,
    count,
    count_if,
    inline,
    isnan,
    length,
    lit,
    size,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import BooleanType, NumericType

from tabgauge.functions.columns import (
    TEMPORAL_TYPES,
    all_of,
    any_of,
    column,
    columns_of_type,
    weighted_mode,
    finite,
    has_type,
    is_missing,
    missing_value_conditions,
    total,
)
from tabgauge.functions.hashing import fingerprint
from tabgauge.functions.verdicts import null_as_false
from tabgauge.operators.counts import (
    as_times,
    unpivot_sides,
    get_group_columns,
    value_counts,
    value_frequencies,
)
from tabgauge.operators.reshape import (
    aggregate_columns,
    column_names,
    alias_columns,
    create_small_df,
)
from tabgauge.scale.joins import join_per_column
from tabgauge.scale.reuse import materialize
from tabgauge.scale.threads import run_concurrently

ALMOST_CONSTANT_THRESHOLD = 0.95
SCREENING_BUCKETS = 64
MISSING_KINDS = ("null", "nan", "empty", "infinite")
TYPES_BY_KIND = {
    "number": NumericType,
    "boolean": BooleanType,
    "timestamp": TEMPORAL_TYPES,
}
SUMMARY_METRICS = (
    "n_rows",
    "n_columns",
    "n_missing_cells",
    "n_empty_rows",
    "n_empty_columns",
    "n_duplicate_rows",
    "n_constant_columns",
    "n_almost_constant_columns",
)


def table_shape(table: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts."""
    n_columns = lit(len(table.columns)).cast("long")
    return table.agg(count("*").alias("n_rows"), n_columns.alias("n_columns"))


def dataset_summary(
    table: DataFrame,
    almost: float = ALMOST_CONSTANT_THRESHOLD,
    spreads: DataFrame | None = None,
) -> DataFrame:
    """Return a one-row summary of shape, missing data, duplicate rows and constant columns.

    If ``spreads`` holds the ``value_spreads`` of all columns, the table is scanned only for the
    row-level metrics.
    """
    is_empty = all_of(is_missing(table, name) for name in table.columns).alias(
        "is_empty"
    )
    distinct_rows = table.groupBy(*fingerprint(table, table.columns), is_empty).count()
    row_stats_df = distinct_rows.agg(
        total("count").alias("n_rows"),
        total(when(col("is_empty"), col("count"))).alias("n_empty_rows"),
        total(col("count") - 1).alias("n_duplicate_rows"),
    )
    row_stats, column_stats = run_concurrently(
        table.sparkSession,
        [row_stats_df.first, partial(_compute_column_stats, table, almost, spreads)],
    )
    schema = ", ".join(f"{name} long" for name in SUMMARY_METRICS)
    return create_small_df(
        table.sparkSession, [row_stats.asDict() | column_stats], schema
    )


def duplicate_columns(
    table: DataFrame, almost: float = ALMOST_CONSTANT_THRESHOLD
) -> DataFrame:
    """Count the rows with equal values for each pair of columns of the same type."""
    types = dict(table.dtypes)
    match_counts = [
        struct(lit(a), lit(b), count_if(column(a).eqNullSafe(column(b))))
        for a, b in combinations(sorted(types), 2)
        if types[a] == types[b] and "map<" not in types[a]
    ]
    pair_schema = "struct<column_a string, column_b string, n_equal long>"
    pairs = array(*match_counts).cast(f"array<{pair_schema}>")
    share = try_divide("n_equal", "n_rows")
    verdict = (
        when(col("n_equal") == col("n_rows"), "duplicate")
        .when(share >= almost, "almost_duplicate")
        .otherwise("different")
    )
    return (
        table.agg(pairs.alias("pairs"), count("*").alias("n_rows"))
        .select(inline("pairs"), "n_rows")
        .withColumns({"share": share, "verdict": verdict})
        .drop("n_rows")
    )


def missing_values(table: DataFrame) -> DataFrame:
    """Count each column's nulls, NaNs, empty strings and infinities."""

    def build_missing_aggs(name: str) -> dict[str, Column]:
        counts = {
            kind: count_if(cond)
            for kind, cond in missing_value_conditions(table, name).items()
        }
        n_missing = sum(counts.values())
        return {
            **{
                f"n_{kind}": counts.get(kind, lit(0).cast("long"))
                for kind in MISSING_KINDS
            },
            "n_missing": n_missing,
            "share": try_divide(n_missing, count("*")),
        }

    return aggregate_columns(table, table.columns, build_missing_aggs)


def missing_counted_values(counts: DataFrame, floats: Sequence[str]) -> DataFrame:
    """Compute ``missing_values`` from value counts, treating only ``floats`` columns as numeric."""
    conditions = _missing_conditions_for_counts(counts, floats)
    aggs = {
        f"n_{kind}": total(when(cond, col("n"))) for kind, cond in conditions.items()
    }
    aggs["n_missing"] = sum(aggs.values())
    aggs["share"] = try_divide(aggs["n_missing"], F.sum("n"))
    return counts.groupBy(get_group_columns(counts)).agg(*alias_columns(aggs))


def value_spreads(counts: DataFrame, floats: Sequence[str] = ()) -> DataFrame:
    """Return ``n`` (non-missing), ``n_missing``, ``n_distinct`` and ``n_top`` for each column."""
    missing = null_as_false(
        any_of(_missing_conditions_for_counts(counts, floats).values())
    )
    n = when(~missing & (col("n") > 0), col("n"))
    aggs = {
        "n": total(n),
        "n_missing": total("n") - total(n),
        "n_distinct": count(n),
        "n_top": F.max(n),
    }
    return counts.groupBy(get_group_columns(counts)).agg(*alias_columns(aggs))


def missing_by_row(table: DataFrame) -> DataFrame:
    """Count rows per missing-value pattern to show which columns are missing together."""
    names_by_flag = {
        f"missing_{i}": name for i, name in enumerate(sorted(table.columns))
    }
    flags = [
        is_missing(table, name).alias(flag) for flag, name in names_by_flag.items()
    ]
    missing_cols = array_compact(
        array(*[when(col(flag), name) for flag, name in names_by_flag.items()])
    )
    patterns = materialize(
        table.groupBy(flags)
        .agg(count("*").alias("n_rows"))
        .select(
            array_join(missing_cols, ",").alias("pattern"),
            missing_cols.alias("columns"),
            size(missing_cols).alias("n_missing"),
            "n_rows",
        )
    )
    return patterns.withColumn(
        "share", col("n_rows") / patterns.agg(F.sum("n_rows")).scalar()
    )


def categorical_profile(counts: DataFrame) -> DataFrame:
    """Profile both sides of paired category counts, counting the categories unique to each."""
    is_exclusive = (col("n_ref") == 0) | (col("n_cur") == 0)
    n_rows = col("n")
    n = when(col("value").isNotNull() & (n_rows > 0), n_rows)
    aggs = {
        "n": total(n),
        "n_null": total(n_rows) - total(n),
        "n_distinct": count(n),
        "n_only_here": count(when(col("exclusive"), n)),
        "top_value": weighted_mode("value", n),
        "top_share": try_divide(F.max(n), F.sum(n_rows)),
    }
    side_counts = unpivot_sides(counts.withColumn("exclusive", is_exclusive))
    return side_counts.groupBy("side", "column_name").agg(*alias_columns(aggs))


def datetime_profile(
    table: DataFrame,
    names: Sequence[str] | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Profile the range, distinct count and mode of datetime columns (all of them by default)."""
    names = columns_of_type(table, TEMPORAL_TYPES) if names is None else names
    counts = (
        value_counts(table, as_times(names))
        if counts is None
        else counts.filter("n > 0")
    )
    n = when(col("value").isNotNull(), col("n"))
    aggs = {
        "n": total(n),
        "n_null": total("n") - total(n),
        "n_distinct": count(n),
        "first_time": F.min("value"),
        "last_time": F.max("value"),
        "top_time": weighted_mode("value", n),
        "top_share": try_divide(F.max(n), F.sum("n")),
    }
    return (
        counts.unionByName(
            column_names(table.sparkSession, names), allowMissingColumns=True
        )
        .groupBy("column_name")
        .agg(*alias_columns(aggs))
    )


def describe_loaded_columns(table: DataFrame) -> DataFrame:
    """Return each column's ``kind`` and data type, with statistics for validating the load."""

    def build_column_aggs(name: str) -> dict[str, Column]:
        value = column(name)
        data_type = table.schema[name].dataType
        kind = next(
            (k for k, types in TYPES_BY_KIND.items() if isinstance(data_type, types)),
            "text",
        )
        has_values, null = count(value) > 0, lit(None)
        return {
            "column_no": lit(table.columns.index(name) + 1),
            "kind": when(has_values, kind).otherwise("empty"),
            "loaded_type": lit(data_type.simpleString()),
            "n_rows": count("*"),
            "n_null": count_if(value.isNull()),
            "mean": (avg(finite(name)) if kind == "number" else null).cast("double"),
            "n_chars": (F.sum(length(value)) if kind == "text" else null).cast("long"),
        }

    frequencies = value_frequencies(
        table, table.columns, lambda name: column(name).isNotNull()
    )
    column_stats = join_per_column(
        aggregate_columns(table, table.columns, build_column_aggs), frequencies
    )
    metadata_cols = ["column_no", "column_name", "kind", "loaded_type"]
    return column_stats.select(
        *metadata_cols, "n_rows", "n_null", "n_distinct", "mean", "n_chars"
    )


def _missing_conditions_for_counts(
    counts: DataFrame, floats: Sequence[str]
) -> dict[str, Column]:
    value = col("value")
    numeric_value = when(
        col("column_name").isin(list(floats)), value.try_cast("double")
    )
    # Numeric and temporal values are never empty strings, so skip the expensive string cast.
    never_empty = has_type(counts, "value", (NumericType, *TEMPORAL_TYPES))
    is_empty = lit(False) if never_empty else value.cast("string") == ""
    conditions = (
        value.isNull(),
        isnan(numeric_value),
        is_empty,
        F.abs(numeric_value) == math.inf,
    )
    return dict(zip(MISSING_KINDS, conditions))


def _screen_columns(table: DataFrame, almost: float) -> tuple[list[Row], list[Row]]:
    """Return approximate frequency stats for all columns, and exact ones for candidate columns.

    Exact value counts for every column would shuffle the whole table. An almost constant column
    must have a dominant hash bucket, so only columns with such a bucket are counted exactly.
    """

    def is_present(name: str) -> Column:
        return ~is_missing(table, name)

    buckets = {
        name: when(is_present(name), fingerprint(table, [name])[0] % SCREENING_BUCKETS)
        for name in table.columns
    }
    bucket_stats = value_spreads(value_counts(table, buckets)).collect()
    candidates = [
        row.column_name for row in bucket_stats if row.n and row.n_top / row.n >= almost
    ]
    return bucket_stats, (
        value_frequencies(table, candidates, is_present).collect() if candidates else []
    )


def _compute_column_stats(
    table: DataFrame, almost: float, spreads: DataFrame | None
) -> dict[str, int]:
    """Count the missing cells, and the empty, constant and almost constant columns."""
    if spreads is None:
        all_stats, exact_stats = _screen_columns(table, almost)
    else:
        all_stats = spreads.collect()
        exact_stats = [row for row in all_stats if row.n]
    return {
        "n_columns": len(table.columns),
        "n_missing_cells": sum(row.n_missing for row in all_stats),
        "n_empty_columns": len(table.columns) - sum(row.n > 0 for row in all_stats),
        "n_constant_columns": sum(row.n_distinct == 1 for row in exact_stats),
        "n_almost_constant_columns": sum(
            row.n_top / row.n >= almost for row in exact_stats
        ),
    }

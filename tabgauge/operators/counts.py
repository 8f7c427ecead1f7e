"""Value counts: the single-pass aggregation that most statistics are derived from.

Counts are partially aggregated before the shuffle, so heavily skewed values add no extra cost.
Missing values are counted like any other value, and every column has at least one row so that
downstream aggregations also see empty columns.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    isnan,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tabgauge.functions.columns import FLOATING_TYPES, column, has_type, total
from tabgauge.functions.hashing import fingerprint
from tabgauge.operators.reshape import (
    CURRENT,
    REFERENCE,
    melt_by_position,
    map_positions_to_names,
    alias_columns,
)
from tabgauge.scale.reuse import preserve_partitioning, materialize
from tabgauge.scale.threads import run_concurrently

MEASURE_COLUMNS = ("value", "n", "n_ref", "n_cur")


def as_numbers(names: Sequence[str]) -> dict[str, Column]:
    return {name: column(name).cast("double") for name in names}


def as_text(names: Sequence[str]) -> dict[str, Column]:
    return {name: column(name).cast("string") for name in names}


def as_times(names: Sequence[str]) -> dict[str, Column]:
    return {name: column(name).cast("timestamp") for name in names}


def get_group_columns(counts_df: DataFrame) -> list[str]:
    """Return the grouping (non-measure) columns of a counts DataFrame."""
    return [name for name in counts_df.columns if name not in MEASURE_COLUMNS]


def value_counts(
    df: DataFrame, value_exprs: Mapping[str, Column], group_by: Sequence[Column] = ()
) -> DataFrame:
    """Count values, returning the ``group_by`` columns, ``column_name``, ``value`` and ``n``."""
    melted_df = melt_by_position(df, value_exprs, group_by)
    counts_df = melted_df.groupBy(*map(column, melted_df.columns)).agg(
        count("*").alias("n")
    )
    return map_positions_to_names(counts_df, value_exprs)


def paired_counts(
    reference_df: DataFrame,
    current_df: DataFrame,
    value_exprs: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Count values in the reference and current DataFrames and materialize the result.

    Returns the ``group_by`` columns, ``column_name``, ``value``, ``n_ref`` and ``n_cur``.
    """
    group_cols = [column(name) for name in group_by]
    melted_df = _union_with_side_flag(
        *[
            melt_by_position(df, value_exprs, group_cols)
            for df in (reference_df, current_df)
        ]
    )
    if not group_by:
        melted_df = _pad_missing_column_indexes(melted_df, len(value_exprs))
    return materialize(
        map_positions_to_names(_count_by_side_flag(melted_df), value_exprs)
    )


def counts_by_kind(
    reference_df: DataFrame,
    current_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    group_by: Sequence[str] = (),
) -> list[DataFrame | None]:
    """Return numeric and categorical paired counts, with None for a kind that has no columns."""

    def compute_counts(value_exprs: Mapping[str, Column]) -> DataFrame | None:
        return (
            paired_counts(reference_df, current_df, value_exprs, group_by)
            if value_exprs
            else None
        )

    exprs_by_kind = [as_numbers(numeric_cols), as_text(categorical_cols)]
    return run_concurrently(
        reference_df.sparkSession,
        [partial(compute_counts, value_exprs) for value_exprs in exprs_by_kind],
    )


def counts_within_groups(
    reference_df: DataFrame,
    current_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    group_by: Sequence[str],
    n_partitions: int,
) -> list[DataFrame]:
    """Compute the same counts as ``counts_by_kind`` when each group fits in a single task.

    Whole rows are shuffled once, and the counts stay partitioned by group.
    """

    def build_value_struct(name: str) -> Column:
        value, null_value = column(name), lit(None)
        numeric_value, text_value = (
            (value, null_value) if name in numeric_cols else (null_value, value)
        )
        return struct(
            numeric_value.cast("double").alias("_number"),
            text_value.cast("string").alias("_text"),
        )

    group_cols = [column(name) for name in group_by]
    value_exprs = {
        name: build_value_struct(name) for name in (*numeric_cols, *categorical_cols)
    }
    repartitioned_dfs = [
        df.repartition(n_partitions, *group_cols) for df in (reference_df, current_df)
    ]
    melted_df = _union_with_side_flag(
        *[melt_by_position(df, value_exprs, group_cols) for df in repartitioned_dfs]
    )
    counts_df = _count_by_side_flag(
        melted_df.select(*group_cols, "place", "value.*", "_current")
    )
    counts_df = map_positions_to_names(
        materialize(preserve_partitioning(counts_df)), value_exprs
    )
    return [
        counts_df.filter(col("column_name").isin(list(names))).select(
            *group_cols, "column_name", col(field).alias("value"), "n_ref", "n_cur"
        )
        for names, field in ((numeric_cols, "_number"), (categorical_cols, "_text"))
    ]


def estimate_counts(
    reference_df: DataFrame,
    current_df: DataFrame,
    value_exprs: Mapping[str, Column],
    group_by: Sequence[str],
) -> tuple[int, int]:
    """Return the total cell count and an estimate of the rows ``paired_counts`` would shuffle.

    Each task emits one partial count per distinct group, column and value that it reads.
    """
    hash_exprs = {
        f"key_{position}": xxhash64(*map(column, group_by), value)
        for position, value in enumerate(value_exprs.values())
    }
    hashed_df = reference_df.select(alias_columns(hash_exprs)).union(
        current_df.select(alias_columns(hash_exprs))
    )
    hashed_df = hashed_df.withColumn("task", spark_partition_id())
    n_shuffle_rows = sum(
        approx_count_distinct(xxhash64("task", key)) for key in hash_exprs
    )
    return tuple(hashed_df.agg(count("*") * len(value_exprs), n_shuffle_rows).first())


def paired_row_counts(reference_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Count occurrences of each distinct row in each of two DataFrames with the same schema."""
    return _count_by_side_flag(_union_with_side_flag(reference_df, current_df))


def unpivot_sides(counts_df: DataFrame) -> DataFrame:
    """Unpivot paired counts into ``side`` and ``n`` columns. Zero counts are kept."""
    side_counts = create_map(lit(REFERENCE), "n_ref", lit(CURRENT), "n_cur")
    id_cols = [*map(column, get_group_columns(counts_df)), "value"]
    return counts_df.select(explode(side_counts).alias("side", "n"), *id_cols).select(
        "side", *id_cols, "n"
    )


def value_frequencies(
    df: DataFrame, names: Sequence[str], predicate: Callable[[str], Column]
) -> DataFrame:
    """Return ``n``, ``n_distinct`` and the mode's frequency ``n_top`` per column of any type.

    Only values matching ``predicate(name)`` are counted. They are grouped by fingerprint to avoid
    shuffling long strings.
    """
    fingerprint_structs = [
        struct(when(predicate(name), position).alias("place"), *fingerprint(df, [name]))
        for position, name in enumerate(names)
    ]
    counts_df = (
        df.select(inline(array(*fingerprint_structs)))
        .filter(col("place").isNotNull())
        .groupBy("place", "hash_1", "hash_2")
        .count()
    )
    agg_exprs = {
        "n": total("count"),
        "n_distinct": count("count"),
        "n_top": F.max("count"),
    }
    column_stats_df = (
        _pad_missing_column_indexes(counts_df, len(names))
        .groupBy("place")
        .agg(*alias_columns(agg_exprs))
    )
    return map_positions_to_names(column_stats_df, names)


def distinct_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``column_name`` and ``n_distinct`` for each column, excluding null and NaN."""

    def is_non_missing(name: str) -> Column:
        value = column(name)
        if has_type(df, name, FLOATING_TYPES):
            return value.isNotNull() & ~isnan(value)
        return value.isNotNull()

    return value_frequencies(df, names, is_non_missing).select(
        "column_name", "n_distinct"
    )


def _pad_missing_column_indexes(df: DataFrame, n_columns: int) -> DataFrame:
    position = col("id").cast("int").alias("place")
    positions_df = df.sparkSession.range(n_columns, numPartitions=1).select(position)
    return df.unionByName(positions_df, allowMissingColumns=True)


def _union_with_side_flag(reference_df: DataFrame, current_df: DataFrame) -> DataFrame:
    return reference_df.withColumn("_current", lit(False)).unionByName(
        current_df.withColumn("_current", lit(True))
    )


def _count_by_side_flag(df: DataFrame) -> DataFrame:
    is_current = col("_current")
    group_cols = [column(name) for name in df.columns if name != "_current"]
    return df.groupBy(*group_cols).agg(
        count_if(~is_current).alias("n_ref"), count_if(is_current).alias("n_cur")
    )

"""Helpers for reshaping wide DataFrames into results with one row per column or side."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    from_json,
    get,
    inline,
    lit,
    posexplode_outer,
    struct,
)
from pyspark.sql.types import StringType, StructType

from tabgauge.functions.columns import array_literal, column
from tabgauge.scale.threads import run_concurrently

REFERENCE, CURRENT = "reference", "current"
IS_TEST = "_is_test"


def alias_columns(exprs: Mapping[str, Column]) -> list[Column]:
    """Alias each expression to its key."""
    return [expr.alias(name) for name, expr in exprs.items()]


def union_all(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union DataFrames by column name. If ``fill`` is set, fill missing columns with nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill), dfs)


def tag_sides(train: DataFrame, test: DataFrame) -> list[DataFrame]:
    """Add the ``IS_TEST`` flag column to the train and test DataFrames."""
    return [train.withColumn(IS_TEST, lit(False)), test.withColumn(IS_TEST, lit(True))]


def melt(
    df: DataFrame, values: Mapping[str, Column], id_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot to one row per cell, with the ``id_cols``, ``column_name`` and ``value``."""
    return map_positions_to_names(melt_by_position(df, values, id_cols), values)


def melt_by_position(
    df: DataFrame, values: Mapping[str, Column], id_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot like ``melt``, but key by position (``place``), which is twice as fast to group."""
    array_df = df.select(*id_cols, array(*values.values()).alias("_cells"))
    return array_df.select(
        "*", posexplode_outer("_cells").alias("place", "value")
    ).drop("_cells")


def map_positions_to_names(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Replace the ``place`` column from ``melt_by_position`` with ``column_name``."""
    name_col = get(array_literal(list(names), StringType()), "place").alias(
        "column_name"
    )
    return df.select(
        [name_col if field == "place" else column(field) for field in df.columns]
    )


def aggregate_columns(
    df: DataFrame,
    names: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the same aggregates for many columns in one pass, one row per group and column."""
    structs = [
        struct(lit(name).alias("column_name"), *alias_columns(build_aggs(name)))
        for name in names
    ]
    group_keys = [column(name) for name in group_cols]
    wide_df = df.groupBy(*group_keys).agg(array(*structs).alias("_rows"))
    return wide_df.select(*group_keys, inline("_rows"))


def per_side(
    operator: Callable[..., DataFrame],
    reference: DataFrame,
    current: DataFrame,
    **pairs: Sequence,
) -> DataFrame:
    """Apply a single-table operator to both sides and union the results with a ``side`` column.

    ``pairs`` maps keyword arguments of the operator to their (reference, current) values.
    """
    calls = [
        partial(operator, df, **{name: pair[i] for name, pair in pairs.items()})
        for i, df in enumerate((reference, current))
    ]
    results = run_concurrently(reference.sparkSession, calls)
    return union_all(
        result.select(lit(side).alias("side"), "*")
        for side, result in zip((REFERENCE, CURRENT), results)
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows without starting a Python worker."""
    rows_json = json.dumps(list(rows), default=lambda dt: dt.isoformat())
    parsed = from_json(lit(rows_json), f"array<struct<{schema}>>", {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from unions and joins."""
    fields = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(fields).limit(0)


def column_names(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Return one row per column name, so that empty columns still appear in grouped results."""
    return create_small_df(
        spark, [{"column_name": name} for name in names], "column_name string"
    )

"""Helpers for referencing columns safely and detecting missing values."""

import json
import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    isnan,
    lit,
    named_struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

FLOATING_TYPES = (FloatType, DoubleType)
TEMPORAL_TYPES = (TimestampType, TimestampNTZType, DateType)
NESTED_TYPES = (ArrayType, MapType, StructType)


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that Spark parses it literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, which may contain dots, spaces or backticks."""
    return col(quote_identifier(name))


def array_literal(values: Sequence, element_type: DataType) -> Column:
    """Build an array literal via JSON to avoid one JVM call per element."""
    return from_json(lit(json.dumps(values, default=str)), ArrayType(element_type))


def has_type(df: DataFrame, name: str, data_types: type | tuple[type, ...]) -> bool:
    return isinstance(df.schema[name].dataType, data_types)


def columns_of_type(df: DataFrame, data_types: type | tuple[type, ...]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_types)]


def shared_columns(left: DataFrame, right: DataFrame) -> list[str]:
    """Return the column names common to both DataFrames, in the order of ``left``."""
    right_cols = set(right.columns)
    return [name for name in left.columns if name in right_cols]


def require_columns(names: Sequence[str], **tables: DataFrame) -> None:
    """Raise ``ValueError`` if any of the tables is missing a required column."""
    for table_name, df in tables.items():
        missing_cols = [name for name in names if name not in df.columns]
        if missing_cols:
            raise ValueError(
                f"The {table_name} table lacks these columns: {', '.join(missing_cols)}"
            )


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def finite(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinities with null."""
    number = column(name).cast("double")
    return when(F.abs(number) < math.inf, number)


def all_finite(names: Sequence[str]) -> Column:
    """Check that none of the columns is null, NaN or infinite. The result is never null."""
    return all_of(finite(name).isNotNull() for name in names)


def missing_value_conditions(df: DataFrame, name: str) -> dict[str, Column]:
    """Return a condition for each kind of missing value that applies to the column's type."""
    value = column(name)
    conditions = {"null": value.isNull()}
    if has_type(df, name, FLOATING_TYPES):
        conditions.update(nan=isnan(value), infinite=F.abs(value) == math.inf)
    if has_type(df, name, StringType):
        conditions.update(empty=value == "")
    return conditions


def is_missing(df: DataFrame, name: str) -> Column:
    """Check for null, NaN, infinity or the empty string. The result is never null."""
    return any_of(missing_value_conditions(df, name).values())


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def weighted_mode(value: Column | str, row_count: Column) -> Column:
    """Return the value with the highest ``row_count``, breaking ties by smallest value.

    Expects pre-aggregated counts. Values whose ``row_count`` is null or zero are ignored.
    """
    candidate = named_struct(lit("rank"), -row_count, lit("value"), value)
    return F.min(when(row_count > 0, candidate))["value"]

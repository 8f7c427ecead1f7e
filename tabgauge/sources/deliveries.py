"""Validate and ingest delivered CSV files stored as a table of raw lines.

The input has ``line_id``, ``file_name``, ``line_no`` (1-based) and ``line`` columns. The data is
numeric only, so every comma is a delimiter. A file's lines are never collected onto one node.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    lit,
    posexplode,
    regexp_replace,
    replace,
    size,
    split,
    trim,
    when,
)

from tabgauge.functions.columns import all_of, column
from tabgauge.functions.strings import DECIMAL_PATTERN, INTEGER_PATTERN, is_full_match
from tabgauge.operators.reshape import alias_columns
from tabgauge.scale.joins import join_lookup
from tabgauge.scale.reuse import materialize
from tabgauge.scale.threads import run_concurrently
from tabgauge.sources.incremental import append_new

MISSING_MARKERS = ("", "NA", "NaN")
CLASS_LABEL = rf"{INTEGER_PATTERN}(?:\.0)?"
OK = "ok"


def parse_deliveries(
    lines_df: DataFrame, features: Mapping[str, str], label_col: str
) -> DataFrame:
    """Assign each data line a ``status`` and parse the ``ok`` lines into typed columns.

    Invalid lines get the first of ``bad_header``, ``bad_field_count`` and ``bad_value`` that
    applies. Only invalid lines keep their raw text.

    Args:
        lines_df: The raw lines of the delivered files.
        features: Mapping from each feature's column name to its header name, in file order.
        label_col: The name of the last field, which holds an integer.
    """
    header = [*features.values(), label_col]
    fields = [col(f"field_{i}") for i in range(len(header))]
    valid_headers_df = (
        _split_fields(lines_df.where(col("line_no") == 1), len(header))
        .where(
            col("complete")
            & all_of(field == name for field, name in zip(fields, header))
        )
        .select("file_name", lit(True).alias("good_header"))
        .distinct()
    )
    patterns = [DECIMAL_PATTERN] * len(features) + [CLASS_LABEL]
    has_valid_values = all_of(
        field.isin(*MISSING_MARKERS) | is_full_match(field, pattern)
        for field, pattern in zip(fields, patterns)
    )
    status = (
        when(col("good_header").isNull(), "bad_header")
        .when(~col("complete"), "bad_field_count")
        .when(~has_valid_values, "bad_value")
        .otherwise(OK)
    )
    is_ok = col("status") == OK
    raw_values = [
        when(is_ok & ~field.isin(*MISSING_MARKERS), field) for field in fields
    ]
    typed_values = {
        name: text.cast("double") for name, text in zip(features, raw_values)
    }
    typed_values[label_col] = replace(raw_values[-1], lit(".0")).cast("long")
    data_df = _split_fields(
        lines_df.where((col("line_no") != 1) & (col("line") != "")), len(header)
    )
    return (
        join_lookup(data_df, valid_headers_df, ["file_name"], "left")
        .withColumn("status", status)
        .select(
            "line_id",
            "file_name",
            "line_no",
            when(~is_ok, col("line")).alias("line"),
            "status",
            *alias_columns(typed_values),
        )
    )


def ingest_deliveries(
    lines_df: DataFrame, features: Mapping[str, str], label_col: str, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Append new lines to ``accepted`` and ``quarantine`` in ``output_dir``; return both tables."""
    parsed_df = materialize(parse_deliveries(lines_df, features, label_col))
    is_ok = col("status") == OK
    tables = {
        "accepted": parsed_df.where(is_ok).select(
            "line_id", *map(column, [*features, label_col])
        ),
        "quarantine": parsed_df.where(~is_ok).select(
            "line_id", "file_name", "line_no", "line", "status"
        ),
    }
    appends = [
        partial(append_new, df, f"{output_dir}/{name}", ["line_id"])
        for name, df in tables.items()
    ]
    accepted_df, quarantine_df = run_concurrently(lines_df.sparkSession, appends)
    return accepted_df, quarantine_df


def infer_types(lines_df: DataFrame, n_fields: int) -> DataFrame:
    """Infer the type of each field in each file, as a reader scanning all lines would.

    As in pandas, a single missing value promotes an integer column to double.
    """
    fields = array(*[f"field_{i}" for i in range(n_fields)])
    text = col("text")
    kind = (
        when(text.isin(*MISSING_MARKERS), "missing")
        .when(is_full_match(text, INTEGER_PATTERN), "integer")
        .when(is_full_match(text, DECIMAL_PATTERN), "decimal")
        .otherwise("text")
    )
    counts = {
        f"n_{name}": count_if(col("kind") == name)
        for name in ("missing", "integer", "decimal", "text")
    }
    inferred_type = (
        when(col("n_text") > 0, "string")
        .when(col("n_missing") + col("n_decimal") == 0, "bigint")
        .otherwise("double")
    )
    return (
        _split_fields(lines_df.where(col("line_no") != 1), n_fields)
        .where("complete")
        .select("file_name", posexplode(fields).alias("place", "text"))
        .withColumn("kind", kind)
        .groupBy("file_name", (col("place") + 1).alias("field_no"))
        .agg(*alias_columns(counts))
        .withColumn("inferred_type", inferred_type)
    )


def _split_fields(lines_df: DataFrame, n_fields: int) -> DataFrame:
    """Split lines into ``field_<i>`` columns; ``complete`` flags exactly ``n_fields`` fields."""
    fields = {f"field_{i}": _unquote_field(get("parts", i)) for i in range(n_fields)}
    return lines_df.withColumn("parts", split("line", ",")).withColumns(
        {"complete": size("parts") == n_fields, **fields}
    )


def _unquote_field(field: Column) -> Column:
    """Strip surrounding spaces and one pair of enclosing quotes from a field."""
    trimmed = trim(field)
    unquoted = regexp_replace(trimmed, r'(?s)\A"(.*)"\z', "$1")
    return when(trimmed.startswith('"'), unquoted).otherwise(trimmed)

"""Read and write CSV datasets that round-trip losslessly, except that '' becomes null."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StringType, StructType

from tabgauge.functions.columns import column
from tabgauge.functions.strings import DECIMAL_PATTERN, is_full_match
from tabgauge.scale.ordering import with_row_number
from tabgauge.scale.reuse import materialize, new_folder
from tabgauge.sources import files
from tabgauge.sources.tables import write_report

# RFC 4180 quoting. Spark's defaults would trim strings, treat backslashes and NUL specially and
# truncate timestamps to milliseconds.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
INTERNAL_CSV_OPTIONS = {
    **CSV_OPTIONS,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Cap the file size, because a multiline CSV file is not splittable and is read by a single task.
ROWS_PER_FILE = 1_000_000
# Candidate types for a string column, narrowest first, with the pattern their values must match.
INFERRED_TYPES = {
    "bigint": r"[+-]?\d{1,19}",
    "decimal(38,0)": r"[+-]?\d{1,38}",
    "double": rf"{DECIMAL_PATTERN}|(?i:nan|[+-]?inf(?:inity)?)",
    "boolean": "(?i:true|false)",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d[T ]\d\d:[\d:.]+(?:Z|[+-][\d:]+)?",
}
# A mixed-type column is promoted to its widest type if all its types belong to one family.
TYPE_FAMILIES = (
    {"bigint", "decimal(38,0)", "double"},
    {"boolean"},
    {"date", "timestamp"},
)
# The sample only gives an initial guess. The final types are inferred from all rows.
INFERENCE_SAMPLE_ROWS = 1000


def write_csv(table: DataFrame, path: str) -> None:
    """Write a table with a header and no extra index column, overwriting any previous output."""
    files.require_safe_to_overwrite(table.sparkSession, path)
    writer = table.write.options(
        **INTERNAL_CSV_OPTIONS,
        **files.SUCCESS_MARKER_OPTIONS,
        maxRecordsPerFile=ROWS_PER_FILE,
    )
    writer.mode("overwrite").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``, failing if a header or value does not match the schema."""
    has_strings = any(isinstance(field.dataType, StringType) for field in schema)
    reader = spark.read.options(
        **INTERNAL_CSV_OPTIONS, multiLine=has_strings, enforceSchema=False
    )
    return reader.csv(path, schema, mode="FAILFAST")


def load_or_build(
    spark: SparkSession, path: str, schema: StructType, build: Callable[[], DataFrame]
) -> tuple[DataFrame, bool]:
    """Return the CSV dataset at ``path`` and whether it had to be built and saved first.

    A partially written dataset is treated as missing.
    """
    needs_build = not files.is_complete(spark, path)
    if needs_build:
        write_csv(build(), path)
    return read_csv(spark, path, schema), needs_build


def read_csv_with_inferred_schema(
    spark: SparkSession,
    path: str,
    multi_line: bool = False,
    save: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read CSV files with a header, giving each column the narrowest type that fits all its values.

    Only empty fields are null. Spark's built-in inference would parse ``7d`` or a padded ``1`` as
    a number and lose the original text.

    Inference needs a separate scan unless it can share one with ``save``, a callback that writes
    all rows of a DataFrame and reads them back. ``save`` runs again if the sampled types are wrong.
    """
    raw_df = spark.read.options(**CSV_OPTIONS, multiLine=multi_line).csv(path)
    if save is not None:
        return _infer_schema_and_save(raw_df, save)
    bitmasks = raw_df.agg(
        *(bit_or(_type_bit(column(name))) for name in raw_df.columns)
    ).first()
    return _cast_columns(raw_df, map(_common_type, bitmasks))


def import_csv(
    spark: SparkSession, path: str, index_col: str, multi_line: bool = False
) -> DataFrame:
    """Import external CSV files with a header, inferring the schema from all rows.

    If ``index_col`` is missing, it is added as a row number in file order. The result is a Parquet
    copy in the shared directory, which avoids reparsing the CSV for every check.
    """
    staging_dir = new_folder(spark, "imported")

    def save(table: DataFrame) -> DataFrame:
        if index_col not in table.columns:
            sort_keys = {
                "_file": col("_metadata.file_path"),
                "_block": col("_metadata.file_block_start"),
                "_arrival": monotonically_increasing_id(),
            }
            indexed_df, _ = with_row_number(
                materialize(table.withColumns(sort_keys)), list(sort_keys), index_col
            )
            table = indexed_df.select(*map(column, [index_col, *table.columns]))
        return write_report(table, staging_dir)

    return read_csv_with_inferred_schema(spark, path, multi_line, save)


def _infer_schema_and_save(
    raw_df: DataFrame, save: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Save with types inferred from a sample, and again if the full scan infers different ones."""
    names = raw_df.columns
    sample_rows = raw_df.select([_type_bit(column(name)) for name in names]).take(
        INFERENCE_SAMPLE_ROWS
    )
    sample_types, metrics = [], []
    for i, name in enumerate(names):
        bits = reduce(operator.or_, (row[i] for row in sample_rows), 0)
        sample_type = _common_type(bits)
        # Once a column's values force it to string, no later value can change its type.
        is_string = bits != 0 and sample_type == "string"
        bit = lit(bits) if is_string else _type_bit(column(name), sample_type)
        sample_types.append(sample_type)
        metrics.append(bit_or(bit).alias(name))

    observation = Observation()
    saved_df = save(_cast_columns(raw_df.observe(observation, *metrics), sample_types))
    bitmasks = observation.get
    final_types = [_common_type(bitmasks[name]) for name in names]
    return (
        saved_df
        if final_types == sample_types
        else save(_cast_columns(raw_df, final_types))
    )


def _type_bit(value: Column, expected_type: str | None = None) -> Column:
    """Return the bit flag of ``expected_type`` if the value fits it, else of the narrowest match.

    A null sets no bits, and a value that fits no type sets all of them.
    """
    type_flags = {
        name: when(
            is_full_match(value, pattern) & value.try_cast(name).isNotNull(), 1 << i
        )
        for i, (name, pattern) in enumerate(INFERRED_TYPES.items())
    }
    ordered_flags = [
        type_flags[name]
        for name in sorted(type_flags, key=lambda name: name != expected_type)
    ]
    return when(value.isNull(), 0).otherwise(coalesce(*ordered_flags, lit(-1)))


def _common_type(bits: int | None) -> str:
    seen_types = [name for i, name in enumerate(INFERRED_TYPES) if (bits or 0) >> i & 1]
    same_family = any(family.issuperset(seen_types) for family in TYPE_FAMILIES)
    return seen_types[-1] if seen_types and same_family else "string"


def _cast_columns(raw_df: DataFrame, types: Iterable[str]) -> DataFrame:
    return raw_df.select(
        [column(n).try_cast(t).alias(n) for n, t in zip(raw_df.columns, types)]
    )

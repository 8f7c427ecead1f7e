"""Helpers for applying row-wise Python functions over Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

DECODE_BATCH_SIZE = 512
ROWS_PER_OUTPUT_BATCH = 10_000


def iter_arrow_rows(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    """Yield rows from Arrow columns, converting them to Python values in small batches."""
    columns = list(columns)
    for start in range(0, len(columns[0]), DECODE_BATCH_SIZE):
        yield from zip(
            *(c.slice(start, DECODE_BATCH_SIZE).to_pylist() for c in columns)
        )


def apply_text_udf(func: Callable, return_type: str, *args: Column) -> Column:
    """Apply ``func(*args)`` to each row as an Arrow UDF. ``func`` returns structs as tuples."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array([func(*row) for row in iter_arrow_rows(columns)], arrow_type)

    return arrow_udf(apply, spark_type)(*args)


def flat_map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows in order through ``func``, which yields any number of rows."""
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = func(
            row for batch in batches for row in iter_arrow_rows(batch.columns)
        )
        while rows := list(islice(output_rows, ROWS_PER_OUTPUT_BATCH)):
            yield pa.record_batch([list(column) for column in zip(*rows)], arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)

"""Read named Parquet tables in batch or streaming mode, and write reports."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from tabgauge.functions.times import to_ordinal
from tabgauge.operators.reshape import create_empty_df
from tabgauge.scale.threads import run_concurrently
from tabgauge.sources import files

BYTES_PER_TRIGGER = 64 * 2**30
RETIRED_SCHEMA = StructType().add("retired", BooleanType())

# Maps each report name to the function that builds it.
Reports = dict[str, Callable[[], DataFrame]]


def read_table(
    spark: SparkSession, input_dir: str, name: str, schema: str
) -> DataFrame:
    """Read ``<name>.parquet`` from ``input_dir``. The table may be a single file or a directory."""
    return spark.read.schema(schema).parquet(f"{input_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, input_dir: str, name: str, schema: str
) -> DataFrame:
    """Read ``<name>.parquet`` from ``input_dir`` as a stream."""
    # The file source requires a directory unless the path is a glob.
    return stream_files(spark, f"{input_dir}/{{{name}.parquet}}", schema)


def stream_files(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, in micro-batches of bounded size."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", BYTES_PER_TRIGGER
    )
    return reader.parquet(path)


def split_into_batches(df: DataFrame, order_by: str, n_batches: int) -> list[DataFrame]:
    """Split a DataFrame into consecutive, equal-width ranges of a non-null id or time column."""
    ordinal = to_ordinal(df, order_by)
    low, high = df.agg(F.min(ordinal), F.max(ordinal)).first()
    if low is None:
        return [df]
    bounds = [low + (high - low) * i // n_batches for i in range(1, n_batches + 1)]
    later_batches = [
        df.filter((ordinal > a) & (ordinal <= b)) for a, b in zip(bounds, bounds[1:])
    ]
    return [df.filter(ordinal <= bounds[0]), *later_batches]


def write_report(
    report: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Write a report as ``parquet`` or ``json``, overwriting previous output, and read it back."""
    files.require_safe_to_overwrite(report.sparkSession, path)
    report.write.save(
        path, file_format, mode="overwrite", **files.SUCCESS_MARKER_OPTIONS
    )
    return report.sparkSession.read.load(path, file_format, report.schema)


def write_reports(
    spark: SparkSession,
    reports: Reports,
    output_dir: str,
    replacing: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Build independent reports concurrently and write each to ``output_dir/<name>``.

    ``replacing`` lists every report the job can produce. Any that exist from a previous run but are
    not in ``reports`` are emptied, so the directory never mixes output from two runs.
    """
    for name in files.children(spark, output_dir):
        if name in replacing and name not in reports:
            write_report(create_empty_df(spark, RETIRED_SCHEMA), f"{output_dir}/{name}")

    def write(name: str) -> DataFrame:
        return write_report(reports[name](), f"{output_dir}/{name}")

    return dict(
        zip(
            reports, run_concurrently(spark, [partial(write, name) for name in reports])
        )
    )


def write_once(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``path``, building and writing it first if it is missing or incomplete."""
    if files.is_complete(spark, path):
        return spark.read.parquet(path)
    return write_report(build(), path)

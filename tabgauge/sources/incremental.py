"""Incremental Parquet tables with idempotent batch writes.

Each batch is written to its own directory and is committed once Spark writes the success marker.
Committed data is never overwritten, so a failure at any point leaves the table as of the last
committed batch. Each table supports one writer at a time.

The cost of a batch scales with its own size rather than the table's: files are sorted by key so
reads can skip data outside the batch's key ranges, and older batches are read in compacted form.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, floor, lit, rpad, struct
from pyspark.sql.types import IntegralType, StringType, StructType

from tabgauge.functions.columns import any_of, column, has_type
from tabgauge.operators.reshape import create_empty_df
from tabgauge.sources import files

FAN_IN = 8
KEY_SLICES = 1024
MAX_KEY_RANGES = 16
KEY_PREFIX_BYTES = 7


def build_key_range_filter(batch_df: DataFrame, key: str) -> Column:
    """Build a pushdown predicate that covers a batch's keys and lets Parquet skip most others.

    The keys are split into a few ranges at their largest gaps, so one very late row does not widen
    the filter to all newer data. Only integral and string keys are filtered.
    """
    value = column(key)
    if has_type(batch_df, key, StringType):
        prefix = rpad(value.cast("binary"), KEY_PREFIX_BYTES, lit(b"\0"))
        ordinal = conv(F.hex(prefix), 16, 10).cast("double")
    elif has_type(batch_df, key, IntegralType):
        ordinal = value.cast("double")
    else:
        return lit(True)

    keys_df = batch_df.filter(value.isNotNull()).select(
        value.alias("key"), ordinal.alias("at")
    )
    low, high = keys_df.agg(F.min("at"), F.max("at")).first()
    if low is None:
        return lit(False)
    binned_df = keys_df.withColumn(
        "slice", floor((col("at") - low) / (high - low or 1) * KEY_SLICES)
    )
    bounds = F.min(struct("at", "key")).alias("first"), F.max(
        struct("at", "key")
    ).alias("last")
    bins = sorted(binned_df.groupBy("slice").agg(*bounds).drop("slice").collect())
    by_gap_desc = sorted(
        range(1, len(bins)), key=lambda i: bins[i - 1].last.at - bins[i].first.at
    )
    splits = [0, *sorted(by_gap_desc[: MAX_KEY_RANGES - 1]), len(bins)]
    return any_of(
        value.between(bins[a].first.key, bins[b - 1].last.key)
        for a, b in pairwise(splits)
    )


def append_new(
    rows: DataFrame, path: str, key: Sequence[str], partition_by: str | None = None
) -> DataFrame:
    """Append rows whose non-null ``key`` is not yet in a plain Parquet table, and return the table.

    Idempotent: a rerun adds only the missing rows, even after an interrupted write. The anti join
    reads only the parts of the table in the incoming ranges of the first key column.
    """
    spark = rows.sparkSession
    schema = rows.schema
    sort_cols = [key[0]]
    if files.exists(spark, path):
        existing_df = (
            spark.read.schema(schema)
            .parquet(path)
            .filter(build_key_range_filter(rows, key[0]))
        )
        rows = rows.join(existing_df, list(key), "left_anti")
    if partition_by:
        # Unlike repartition, rebalance splits skewed partitions that are too large for one task.
        rows = rows.hint("rebalance", partition_by)
        sort_cols = [partition_by, *sort_cols]
    sorted_df = rows.sortWithinPartitions(*map(column, sort_cols))
    sorted_df.write.parquet(path, mode="append", partitionBy=partition_by)
    return spark.read.schema(schema).parquet(path).select(*map(column, schema.names))


class AppendTable:
    """An append-only table of ``batch=<id>`` directories, with compacted copies for lookups.

    Whenever ``fan_in`` consecutive batches, or compacted runs of batches, are committed, they are
    compacted into one directory under ``_merged``. This keeps both write amplification and the
    number of directories read per lookup logarithmic.

    Args:
        key: The columns that compacted files are sorted by.
        condense: Reduces rows to the data needed for lookups. Defaults to selecting ``key``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        condense: Callable[[DataFrame], DataFrame] | None = None,
        fan_in: int = FAN_IN,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.fan_in = fan_in
        self.key = [column(name) for name in key]
        self.condense = condense or (lambda rows: rows.select(self.key))
        self.entry_schema = self.condense(create_empty_df(spark, schema)).schema

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Write a batch unless its id is already committed. Batches may arrive out of order."""
        if batch_id < 0:
            raise ValueError("Batches are numbered from zero")
        if not self._is_complete(batch_id, 1):
            self._write(batch_id, 1, rows)
        size = 1
        while True:
            start_id = batch_id - batch_id % (size * self.fan_in)
            runs = [(start_id + i * size, size) for i in reversed(range(self.fan_in))]
            size *= self.fan_in
            if self._is_complete(start_id, size):
                continue
            if not all(self._is_complete(*run) for run in runs):
                return
            compacted_df = self.condense(self._read(runs, self.entry_schema))
            self._write(start_id, size, compacted_df.repartitionByRange(*self.key))

    def read(self) -> DataFrame:
        """Read all rows from all committed batches."""
        committed = [
            (batch_id, 1)
            for batch_id in self._listed()
            if self._is_complete(batch_id, 1)
        ]
        return self._read(committed, self.schema)

    def entries(self, before: int | None = None) -> DataFrame:
        """Read the partially compacted lookup rows.

        Passing ``before`` reads only batches with a lower id and avoids a directory listing.
        """
        batch_ids = self._listed() if before is None else range(before)
        return self._read(list(self._longest_runs(batch_ids)), self.entry_schema)

    def superseded(self) -> list[str]:
        """List compacted directories no longer needed for reads or for replaying the last batch."""
        batch_ids = self._listed()
        active_runs = [
            *self._longest_runs(batch_ids),
            *self._longest_runs(batch_ids[:-1]),
        ]
        active_dirs = {self._folder(*run) for run in active_runs}
        merged_dir = f"{self.path}/_merged"
        return sorted(
            {f"{merged_dir}/{name}" for name in files.children(self.spark, merged_dir)}
            - active_dirs
        )

    def _listed(self) -> list[int]:
        name_parts = [
            name.partition("=") for name in files.children(self.spark, self.path)
        ]
        return sorted(
            int(batch_id) for prefix, _, batch_id in name_parts if prefix == "batch"
        )

    def _longest_runs(self, batch_ids: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the fewest committed runs covering the sorted ids, as (start id, batch count)."""
        i = 0
        while i < len(batch_ids):
            start_id, size = batch_ids[i], 1
            while start_id % (
                next_size := size * self.fan_in
            ) == 0 and i + next_size <= len(batch_ids):
                size = next_size
            while size and not self._is_complete(start_id, size):
                size //= self.fan_in
            if size:
                yield start_id, size
            i += size or 1

    def _folder(self, start_id: int, size: int) -> str:
        name = (
            f"batch={start_id}"
            if size == 1
            else f"_merged/{start_id}-{start_id + size - 1}"
        )
        return f"{self.path}/{name}"

    def _is_complete(self, start_id: int, size: int) -> bool:
        return files.is_complete(self.spark, self._folder(start_id, size))

    def _write(self, start_id: int, size: int, rows: DataFrame) -> None:
        writer = rows.sortWithinPartitions(self.key).write.options(
            **files.SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(self._folder(start_id, size), mode="overwrite")

    def _read(self, runs: Sequence[tuple[int, int]], schema: StructType) -> DataFrame:
        if not runs:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(self._folder(*run) for run in runs)
        )


class UpsertTable(AppendTable):
    """A merge-on-read table with one row per key, updated by batches of upserts.

    ``condense`` reduces rows with the table's schema to one per key. It must be associative and
    commutative: the result cannot depend on how the rows are batched or ordered.
    """

    def upsert(self, batch_id: int, changes_df: DataFrame) -> None:
        """Upsert a batch unless its id is already committed. Batches may arrive out of order."""
        self.append(batch_id, self.condense(changes_df))

    def read(self) -> DataFrame:
        return self.condense(self.entries())

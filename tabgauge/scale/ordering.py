"""Distributed ranks and running totals for data too large to sort in one task.

A window partitioned only by column or class sorts each whole group in a single task. This module
first range-partitions the rows by sort key into buckets of similar size. Each task sorts only its
own buckets and gets their starting offsets from a small table of bucket totals. Bucket boundaries
are sampled and affect only load balancing, never the result.
"""

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc_nulls_last,
    explode,
    first,
    get,
    lag,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, LongType

from tabgauge.functions.columns import array_literal, column
from tabgauge.functions.times import to_ordinal
from tabgauge.scale.reuse import materialize, get_shuffle_partitions

BUCKET_COL = "_bucket"
BUCKETS_PER_TASK = 16
BUCKETS_PER_PART = 32
MIN_BUCKETS, MAX_BUCKETS = 32, 2**14
MIN_BUCKET_ROWS = 20_000
MAX_BUCKET_ROWS = 1_000_000
SAMPLES_PER_BUCKET = 32
# A table known to have at most this many rows is sorted without bucketing.
MAX_ROWS_SORTED_TOGETHER = 250_000

TIED_BOUNDARY_MESSAGE = (
    "Rows on both sides of the cut tie in this order; add a unique column to it"
)

PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)
ALL_ROWS_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Ranges:
    """Range boundaries, stored as JSON values, that define a power-of-two number of buckets.

    They are embedded in query plans as literals, so bucketing is stable across scans and retries.
    """

    key: Column
    key_type: DataType
    cuts: list

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        key: Column,
        by: Sequence[str] = (),
        n_rows: int | None = None,
        min_buckets: int = MIN_BUCKETS,
    ) -> "Ranges":
        """Sample the keys to choose boundaries that give each bucket a similar row count.

        A ``by`` group smaller than one bucket is not split and goes entirely into bucket 0.
        """
        n_rows = df.count() if n_rows is None else n_rows
        task_buckets = min(
            BUCKETS_PER_TASK * get_shuffle_partitions(df), n_rows // MIN_BUCKET_ROWS
        )
        target_buckets = min(
            max(min_buckets, task_buckets, n_rows // MAX_BUCKET_ROWS), MAX_BUCKETS
        )
        n_buckets = 1 << (target_buckets - 1).bit_length()
        fraction = min(1.0, n_buckets * SAMPLES_PER_BUCKET / max(n_rows, 1))
        group_hash = xxhash64(lit(0), *map(column, by))
        keys_df = df.select(key.alias("key"), group_hash.alias("group"))
        sorted_json = to_json(sort_array(collect_list(struct("key", "group"))))
        samples = json.loads(
            keys_df.sample(fraction, seed=0).agg(sorted_json).first()[0]
        )

        group_sizes = Counter(row["group"] for row in samples)
        large_groups = {
            g for g, size in group_sizes.items() if size * n_buckets > len(samples)
        }
        sorted_keys = [
            row.get("key") for row in samples if row["group"] in large_groups
        ] or [None]
        cuts = [
            sorted_keys[i * len(sorted_keys) // n_buckets] for i in range(1, n_buckets)
        ]
        return cls(
            when(group_hash.isin(large_groups), key) if by else key,
            keys_df.schema["key"].dataType,
            cuts,
        )

    @property
    def n_buckets(self) -> int:
        return len(self.cuts) + 1

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``BUCKET_COL`` by binary search, one projection per step. Null keys get bucket 0.

        Do not filter on this column: predicate pushdown would double the expression at each step.
        """
        df = df.withColumns({"_key": self.key, BUCKET_COL: lit(0)})
        key, bucket = col("_key"), col(BUCKET_COL)
        stride = self.n_buckets
        while stride > 1:
            midpoints = array_literal(
                self.cuts[stride // 2 - 1 :: stride], self.key_type
            )
            upper_half = when(key >= get(midpoints, bucket), 1).otherwise(0)
            df = df.withColumn(BUCKET_COL, 2 * bucket + upper_half)
            stride //= 2
        return df.drop("_key")

    def lower_edge(self, bucket: Column) -> Column:
        """Return a bucket's lower bound, or null for the first bucket and any past the last."""
        return get(array_literal(self.cuts, self.key_type), bucket - 1)


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    key: str,
    weights: Sequence[str] = (),
    ties: bool = False,
    small_groups: bool = False,
) -> DataFrame:
    """Compute running totals in ``key`` order, nulls first, within groups of any size.

    Adds ``previous_<key>`` and, for each weight, ``<weight>_before`` (its sum over smaller keys)
    and ``<weight>_total`` (its sum over the group). Set ``ties`` if a group may contain duplicate
    keys. The input is read more than once, so materialize it first if it is expensive.
    Set ``small_groups`` to skip bucketing if no group exceeds ``MAX_ROWS_SORTED_TOGETHER``.
    """
    group_cols = [column(name) for name in by]
    if small_groups or (n_rows := df.count()) <= MAX_ROWS_SORTED_TOGETHER:
        window = Window.partitionBy(*group_cols).orderBy(key)
        totals = {
            f"{w}_total": F.sum(w).over(window.rowsBetween(*ALL_ROWS_FRAME))
            for w in weights
        }
        return df.withColumns(
            totals | _preceding_window_exprs(window, key, weights, ties)
        )

    bucketed_df = _assign_range_buckets(df, by, key, n_rows)
    window = Window.partitionBy(BUCKET_COL, *group_cols).orderBy(
        desc_nulls_last("_opening"), key
    )
    preceding = window.rowsBetween(*PRECEDING_ROWS_FRAME)
    totals = {f"{w}_total": first(f"{w}_total").over(preceding) for w in weights}
    return (
        bucketed_df.unionByName(
            _build_bucket_offset_rows(bucketed_df, group_cols, key, weights),
            allowMissingColumns=True,
        )
        .withColumns(totals | _preceding_window_exprs(window, key, weights, ties))
        .filter(col("_opening").isNull())
        .drop(BUCKET_COL, "_opening")
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], name: str
) -> tuple[DataFrame, int]:
    """Add 1-based row numbers by a unique sort key, nulls last. Also return the row count."""
    n_rows, key = df.count(), _sort_key(df, order_by)
    if _exceeds_literal_bucket_limit(n_rows):
        keyed_df = df.withColumns({"_order": key, "_n": lit(1)})
        totals_df = running_totals(keyed_df, [], "_order", ["_n"])
        row_number = (col("_n_before") + 1).alias(name)
        return totals_df.select(*map(column, df.drop(name).columns), row_number), n_rows
    ranges = Ranges.sample(df, key, n_rows=n_rows)
    bucketed_df = ranges.assign(df)
    offsets = _bucket_offsets(bucketed_df, ranges)
    window = Window.partitionBy(BUCKET_COL).orderBy(
        *[column(c).asc_nulls_last() for c in order_by]
    )
    offset = get(array_literal(offsets, LongType()), col(BUCKET_COL))
    return (
        bucketed_df.withColumn(name, offset + F.row_number().over(window)).drop(
            BUCKET_COL
        ),
        offsets[-1],
    )


def is_in_first_n(
    df: DataFrame, order_by: Sequence[str], count: int, n_rows: int
) -> Column:
    """Return a predicate matching the first ``count`` of ``n_rows`` rows in sort order, nulls last.

    Only the cutoff key is looked up, which avoids a full sort or shuffle. Raises ``ValueError``
    if the cutoff row ties with the next row, since no predicate can separate them.
    """
    if count <= 0:
        return lit(False)
    cutoff_key = _find_key_at_rank(
        df.select(_sort_key(df, order_by).alias("key")), count, n_rows
    )
    condition = lit(True)
    for i, name in reversed(list(enumerate(order_by))):
        value = to_ordinal(df, name)
        bound = cutoff_key[f"value_{i}"]
        if bound is None:
            condition = value.isNotNull() | condition
        else:
            condition = value.isNotNull() & (
                (value < bound) | ((value == bound) & condition)
            )
    return condition


def coarsen(df: DataFrame, name: str, n_bins: int, n_rows: int) -> DataFrame:
    """Reduce a numeric column's cardinality without changing any value's quantile bin.

    A value's bin is ``floor(n_bins * r / n)``, where ``r`` of the ``n`` non-null values are
    smaller. Values in a bucket that lies within one bin are replaced by the bucket minimum. Only
    the few buckets that span bins keep their values, so even a unique column yields few groups.
    """
    value = column(name)
    non_null_df = df.filter(value.isNotNull())
    ranges = Ranges.sample(
        non_null_df, value, n_rows=n_rows, min_buckets=BUCKETS_PER_PART * n_bins
    )
    bucket_stats = sorted(
        ranges.assign(non_null_df)
        .groupBy(BUCKET_COL)
        .agg(F.count("*"), F.min(value))
        .collect()
    )
    n_non_null = sum(size for _, size, _ in bucket_stats)
    offset = 0
    replacements = [None] * ranges.n_buckets
    for bucket, size, min_value in bucket_stats:
        if n_bins * offset // n_non_null == n_bins * (offset + size - 1) // n_non_null:
            replacements[bucket] = min_value
        offset += size
    replacement = get(array_literal(replacements, ranges.key_type), col(BUCKET_COL))
    coarsened_value = when(value.isNotNull(), coalesce(replacement, value))
    return ranges.assign(df).withColumn(name, coarsened_value).drop(BUCKET_COL)


def _exceeds_literal_bucket_limit(n_rows: int) -> bool:
    return n_rows > MAX_BUCKETS * MAX_BUCKET_ROWS


def _assign_range_buckets(
    df: DataFrame, by: Sequence[str], key: str, n_rows: int
) -> DataFrame:
    """Add ``BUCKET_COL``, assigning bounded-size buckets in key order within each group."""
    if not _exceeds_literal_bucket_limit(n_rows):
        return Ranges.sample(df, col(key), by, n_rows).assign(df)
    # Spark resamples the range boundaries on every action, so the result must be materialized.
    partitioned_df = df.repartitionByRange(
        n_rows // MAX_BUCKET_ROWS, *map(column, by), key
    )
    return materialize(partitioned_df.withColumn(BUCKET_COL, spark_partition_id()))


def _build_bucket_offset_rows(
    df: DataFrame, group_cols: list[Column], key: str, weights: Sequence[str]
) -> DataFrame:
    """Build a leading row per bucket with aggregates of all preceding buckets and group totals."""
    window = Window.partitionBy(*group_cols).orderBy(BUCKET_COL)
    preceding = window.rowsBetween(*PRECEDING_ROWS_FRAME)
    unbounded = window.rowsBetween(*ALL_ROWS_FRAME)
    return (
        df.groupBy(*group_cols, BUCKET_COL)
        .agg(F.max(key).alias(key), *[F.sum(w).alias(w) for w in weights])
        .select(
            *group_cols,
            BUCKET_COL,
            lit(True).alias("_opening"),
            F.max(key).over(preceding).alias(key),
            *[coalesce(F.sum(w).over(preceding), lit(0)).alias(w) for w in weights],
            *[F.sum(w).over(unbounded).alias(f"{w}_total") for w in weights],
        )
    )


def _preceding_window_exprs(
    window: WindowSpec, key: str, weights: Sequence[str], ties: bool
) -> dict[str, Column]:
    def sum_preceding(weight: str) -> Column:
        if ties:
            peers = window.rangeBetween(Window.currentRow, Window.currentRow)
            return F.sum(weight).over(window) - F.sum(weight).over(peers)
        return coalesce(
            F.sum(weight).over(window.rowsBetween(*PRECEDING_ROWS_FRAME)), lit(0)
        )

    return {f"previous_{key}": lag(key).over(window)} | {
        f"{w}_before": sum_preceding(w) for w in weights
    }


def _find_key_at_rank(keys_df: DataFrame, rank: int, n_keys: int) -> Row:
    """Find the key at a 1-based rank by repeatedly narrowing to the bucket that contains it."""
    while n_keys > MAX_ROWS_SORTED_TOGETHER:
        ranges = Ranges.sample(keys_df, col("key"), n_rows=n_keys)
        bucketed_df = ranges.assign(keys_df)
        offsets = _bucket_offsets(bucketed_df, ranges)
        bucket = bisect_left(offsets, rank) - 1
        if offsets[bucket + 1] - offsets[bucket] == n_keys:
            return _find_skewed_key_at_rank(keys_df, rank)
        key_if_in_bucket = when(col(BUCKET_COL) == bucket, array("key"))
        keys_df = materialize(
            bucketed_df.select(explode(key_if_in_bucket).alias("key"))
        )
        rank = rank - offsets[bucket]
        n_keys = offsets[bucket + 1] - offsets[bucket]
    boundary_df = keys_df.orderBy("key").offset(rank - 1).limit(2)
    key, is_tied = boundary_df.agg(
        F.min("key"), F.count("*") > count_distinct("key")
    ).first()
    if is_tied:
        raise ValueError(TIED_BOUNDARY_MESSAGE)
    return key


def _find_skewed_key_at_rank(keys_df: DataFrame, rank: int) -> Row:
    """Find the key at a rank from per-key counts when a hot key stalls ``_find_key_at_rank``."""
    counts_df = running_totals(
        materialize(keys_df.groupBy("key").count()), [], "key", ["count"]
    )
    boundary_row = counts_df.filter(col("count_before") + col("count") == rank).first()
    if boundary_row is None:
        raise ValueError(TIED_BOUNDARY_MESSAGE)
    return boundary_row.key


def _sort_key(df: DataFrame, order_by: Sequence[str]) -> Column:
    fields = []
    for i, name in enumerate(order_by):
        value = to_ordinal(df, name)
        fields += [value.isNull().alias(f"null_{i}"), value.alias(f"value_{i}")]
    return struct(*fields)


def _bucket_offsets(df: DataFrame, ranges: Ranges) -> list[int]:
    """Return each bucket's starting row offset, followed by the total row count."""
    sizes = dict(df.groupBy(BUCKET_COL).count().collect())
    return list(
        accumulate((sizes.get(b, 0) for b in range(ranges.n_buckets)), initial=0)
    )

"""Deterministic splits: ordered (older and newer rows) or stratified with exact class proportions.

Each split is a row-level predicate. Computing the predicate reads only the key columns and applying
it needs no shuffle, so the full table is never shuffled.
"""

import math
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from tabgauge.functions.columns import column
from tabgauge.functions.hashing import random_bits
from tabgauge.operators.reshape import CURRENT, IS_TEST, REFERENCE
from tabgauge.scale.joins import is_broadcastable, join_lookup
from tabgauge.scale.ordering import is_in_first_n, with_row_number
from tabgauge.scale.reuse import materialize

TRAIN, TEST = "train", "test"
REFERENCE_SHARE = 0.7
TEST_SHARE = 0.2
SEED = 42
SLOT_BITS = 12
MAX_TICKETS_SORTED = 100_000


def ordered_split(
    df: DataFrame, order_by: Sequence[str], share: float = REFERENCE_SHARE
) -> DataFrame:
    """Add ``row_no`` and ``side``, assigning the first ``share`` of the rows to the reference.

    ``order_by`` must uniquely identify a row; nulls sort last. Use ``ordered_sides`` to avoid the
    sort if row numbers are not needed.
    """
    numbered, n_rows = with_row_number(df, order_by, "row_no")
    side = when(col("row_no") <= math.floor(n_rows * share), REFERENCE).otherwise(
        CURRENT
    )
    return numbered.withColumn("side", side)


def ordered_sides(
    df: DataFrame, order_by: Sequence[str], share: float = REFERENCE_SHARE
) -> tuple[DataFrame, DataFrame]:
    """Return the reference and current rows of ``ordered_split`` as two filtered DataFrames.

    Raises ``ValueError`` if the last reference row and the first current row tie on ``order_by``.
    """
    n_rows = df.count()
    is_reference = is_in_first_n(df, order_by, math.floor(n_rows * share), n_rows)
    return df.filter(is_reference), df.filter(~is_reference)


def stratified_split(
    df: DataFrame,
    label: str,
    key: str,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    name: str = "split",
) -> DataFrame:
    """Split the labelled rows into train and test sets with exact class proportions.

    The test set has ``test_share`` of the rows, rounded up. It is allocated across classes by the
    largest remainder method, with ties going to the smaller label. Each row's unique ``key`` is
    hashed and the lowest hashes per class are selected, so the split does not depend on
    partitioning or row order.

    Returns the labelled rows with their split in column ``name``, plus ``class_rows`` and
    ``class_test_rows``.
    """
    tagged = _sample_test_rows(
        df.filter(column(label).isNotNull()), label, key, test_share, seed
    )
    side = when(col(IS_TEST), TEST).otherwise(TRAIN).alias(name)
    return tagged.select(
        *map(column, df.columns), side, "class_rows", "class_test_rows"
    )


def tag_stratified(
    df: DataFrame,
    label: str,
    key: str,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add each row's ``stratified_split`` assignment as ``IS_TEST`` (null for unlabelled rows)."""
    tagged = _sample_test_rows(df, label, key, test_share, seed)
    return tagged.select(*map(column, df.columns), IS_TEST)


def split_by_tag(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into train and test rows on ``IS_TEST`` and drop that column."""
    return tagged.filter(~col(IS_TEST)).drop(IS_TEST), tagged.filter(IS_TEST).drop(
        IS_TEST
    )


def stratified_sides(
    df: DataFrame,
    label: str,
    key: str,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test rows of ``stratified_split`` with only the input columns."""
    return split_by_tag(tag_stratified(df, label, key, test_share, seed))


def _sample_test_rows(
    df: DataFrame, label: str, key: str, test_share: float, seed: int
) -> DataFrame:
    """Flag test rows by comparing each row's random sort key (``_ticket``) with its class's cutoff.

    Sort keys are bucketed by their leading hash bits and counted. The bucket containing the cutoff
    is subdivided on further bits until it is small enough to sort.
    """
    key_hash = random_bits([key], seed, "stratified split")
    keyed_df = df.withColumns(
        {
            "_class": column(label),
            "_ticket": struct(key_hash.alias("draw"), column(key).alias("key")),
        }
    )
    prefix_bits = SLOT_BITS
    sort_keys = _assign_hash_buckets(
        keyed_df.filter(col("_class").isNotNull()), prefix_bits
    )
    buckets = materialize(
        _count_per_bucket(sort_keys).withColumnRenamed("n_total", "class_rows")
    )
    classes = buckets.filter(col("n_before") == 0).select("_class", "class_rows")
    can_broadcast = is_broadcastable(classes)
    # Safe to collect: n rows have fewer than sqrt(2n) distinct class sizes.
    size_counts = dict(classes.groupBy("class_rows").count().collect())

    quota = _test_quota(classes, size_counts, test_share)
    quota_cols = {"class_test_rows": quota, "place": greatest(quota, lit(1))}
    cutoff_buckets = _find_cutoff_buckets(buckets.withColumns(quota_cols))
    while (
        max(size_counts, default=0) >> prefix_bits > MAX_TICKETS_SORTED
        and prefix_bits + SLOT_BITS < 64
    ):
        sort_keys = join_lookup(
            sort_keys, cutoff_buckets, ["_class", "slot"], "left_semi", can_broadcast
        )
        prefix_bits += SLOT_BITS
        sort_keys = materialize(_assign_hash_buckets(sort_keys, prefix_bits))
        sub_buckets = _count_per_bucket(sort_keys).join(
            cutoff_buckets.drop("slot"), "_class"
        )
        cutoff_buckets = materialize(_find_cutoff_buckets(sub_buckets))

    rank = row_number().over(Window.partitionBy("_class", "slot").orderBy("_ticket"))
    cutoffs = (
        join_lookup(sort_keys, cutoff_buckets, ["_class", "slot"], small=can_broadcast)
        .withColumn("rank", rank)
        .filter(col("rank") == col("place"))
        .select(
            "_class", "class_rows", "class_test_rows", col("_ticket").alias("_last")
        )
    )
    is_test = (col("class_test_rows") > 0) & (col("_ticket") <= col("_last"))
    joined_df = join_lookup(
        keyed_df, materialize(cutoffs), ["_class"], "left", can_broadcast
    )
    return joined_df.withColumn(IS_TEST, is_test)


def _assign_hash_buckets(sort_keys: DataFrame, prefix_bits: int) -> DataFrame:
    bucket = shiftright("_ticket.draw", 64 - prefix_bits)
    return sort_keys.select("_class", "_ticket", bucket.alias("slot"))


def _count_per_bucket(sort_keys: DataFrame) -> DataFrame:
    """Count rows per class and hash bucket. A class has at most ``2**SLOT_BITS`` buckets."""
    running_window = Window.partitionBy("_class").orderBy("slot")
    class_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = sort_keys.groupBy("_class", "slot").agg(F.count("*").alias("n"))
    return counts.withColumns(
        {
            "n_before": F.sum("n").over(running_window) - col("n"),
            "n_total": F.sum("n").over(class_window),
        }
    )


def _find_cutoff_buckets(buckets: DataFrame) -> DataFrame:
    """Find the bucket containing each class's cutoff rank (``place``), and the rank within it."""
    relative_ranks = buckets.withColumn("place", col("place") - col("n_before"))
    cutoff_buckets = relative_ranks.filter(col("place").between(1, col("n")))
    return cutoff_buckets.select(
        "_class", "slot", "place", "class_rows", "class_test_rows"
    )


def _test_quota(
    classes: DataFrame, size_counts: dict[int, int], test_share: float
) -> Column:
    """Allocate test rows per class by largest remainder, given the number of classes per size."""
    n_rows = sum(size * count for size, count in size_counts.items())
    n_test = math.ceil(n_rows * Fraction(str(test_share)))
    n_unallocated = n_test - sum(
        n_test * size // n_rows * count for size, count in size_counts.items()
    )
    remainder_counts = Counter()
    for size, count in size_counts.items():
        remainder_counts[n_test * size % n_rows] += count

    product_sql = f"CAST(class_rows AS DECIMAL(19)) * {n_test}"
    quota = expr(f"{product_sql} DIV {n_rows}")
    remainder = expr(f"{product_sql} % {n_rows}")
    for threshold, n_tied in sorted(remainder_counts.items(), reverse=True):
        if n_unallocated < n_tied:
            wins_tiebreak = is_in_first_n(
                classes.filter(remainder == threshold),
                ["_class"],
                n_unallocated,
                n_tied,
            )
            return quota + (
                (remainder > threshold) | ((remainder == threshold) & wins_tiebreak)
            ).cast("long")
        n_unallocated -= n_tied
    return quota

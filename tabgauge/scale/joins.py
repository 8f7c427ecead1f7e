"""Skew-aware many-to-one joins that avoid sending a hot key's rows to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StringType

from tabgauge.functions.columns import NESTED_TYPES, column, columns_of_type, total
from tabgauge.scale.reuse import get_shuffle_partitions

BROADCAST_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 32
# The minimum support that Spark's freqItems accepts.
MIN_HOT_KEY_SHARE = 1e-4


def join_per_column(
    df: DataFrame,
    stats_df: DataFrame,
    on: str | list[str] = "column_name",
    how: str = "inner",
) -> DataFrame:
    """Join statistics that have one row per column or column pair.

    Their size is bounded by the schema regardless of row count, so they are always broadcast.
    """
    return df.join(broadcast(stats_df), on, how)


def is_broadcastable(df: DataFrame) -> bool:
    """Scan the DataFrame and return whether its estimated size is within the broadcast limit."""
    varlen_cols = [
        column(name) for name in columns_of_type(df, (StringType, BinaryType))
    ]
    varlen_cols += [to_json(column(name)) for name in columns_of_type(df, NESTED_TYPES)]
    fixed_bytes = count("*") * (ROW_OVERHEAD_BYTES + 8 * len(df.columns))
    size_bytes = df.agg(
        fixed_bytes + sum(total(octet_length(c)) for c in varlen_cols)
    ).first()[0]
    return size_bytes <= BROADCAST_BYTES


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Join a DataFrame to a lookup table that has one row per join key.

    The lookup is broadcast if it is small enough. Otherwise both sides are shuffled, and hot keys
    (those that would fill half an average partition) are salted to spread them across tasks.

    Args:
        df: The large side, whose join keys may be skewed.
        lookup_df: The lookup table. It is read twice, so materialize it first if it is expensive.
        on: Join key columns, with the same names on both sides.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        small: The precomputed result of ``is_broadcastable``, if available.
    """
    if is_broadcastable(lookup_df) if small is None else small:
        return df.join(broadcast(lookup_df), list(on), how)

    key_hash = xxhash64(*map(column, on))
    n_salts = get_shuffle_partitions(df)
    support = max(0.5 / n_salts, MIN_HOT_KEY_SHARE)
    is_hot = key_hash.isin(
        df.select(key_hash.alias("key")).freqItems(["key"], support).first()[0]
    )
    # Salt by partition ID, since no column value can distinguish exact duplicate rows.
    salt = when(is_hot, spark_partition_id() % n_salts).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    salted_lookup_df = lookup_df.withColumn("_salt", all_salts).hint("merge")
    return (
        df.withColumn("_salt", salt)
        .join(salted_lookup_df, [*on, "_salt"], how)
        .drop("_salt")
    )

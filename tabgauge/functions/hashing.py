"""Hash-based row fingerprints and deterministic random numbers.

Spark's ``rand`` depends on partitioning and row order, so its values change when files are
rewritten or a failed task is retried. A hash of the row's key stays the same.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    cos,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    to_json,
    xxhash64,
)

from tabgauge.functions.columns import NESTED_TYPES, column, has_type


def fingerprint(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return two 64-bit hashes of the columns for use in equality comparisons.

    Grouping by them shuffles 16 bytes per row, regardless of row width. Null equals null and NaN
    equals NaN. The probability of any accidental collision among a trillion rows is about 1e-15.
    """
    hash_inputs = []
    for name in names:
        value = column(name)
        # xxhash64 skips nulls, so encode their positions with explicit null flags.
        hash_inputs += [
            value.isNull(),
            to_json(value) if has_type(df, name, NESTED_TYPES) else value,
        ]
    return [xxhash64(lit(seed), *hash_inputs).alias(f"hash_{seed}") for seed in (1, 2)]


def random_bits(key: Sequence[str], seed: int, salt: str) -> Column:
    """Generate 64 pseudorandom bits per key. Different salts give independent values."""
    return xxhash64(lit(f"{salt}:{seed}"), *map(column, key))


def random_uniform(key: Sequence[str], seed: int, salt: str) -> Column:
    """Generate a uniform value per key in the open interval (0, 1)."""
    return (shiftrightunsigned(random_bits(key, seed, salt), 12) + 0.5) / float(2**52)


def random_normal(key: Sequence[str], seed: int, salt: str) -> Column:
    """Generate a standard normal value per key using the Box-Muller transform."""
    radius = sqrt(-2 * log(random_uniform(key, seed, f"{salt}:radius")))
    return radius * cos(math.tau * random_uniform(key, seed, f"{salt}:angle"))

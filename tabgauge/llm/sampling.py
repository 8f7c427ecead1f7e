"""Size-bounded sampling for fitting small models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabgauge.functions.hashing import random_uniform

OVERSAMPLE_MARGIN = 100


def sample_at_most(
    df: DataFrame, key: Sequence[str], max_rows: int, seed: int
) -> DataFrame:
    """Return a uniform sample that is independent of partitioning. ``key`` must be unique.

    Selects the ``max_rows`` rows with the lowest hash. A prefilter keeps about twice that many, so
    the final task's input does not grow with the number of partitions. ``df`` is scanned twice.
    """
    random_value = random_uniform(key, seed, "sample")
    fraction = (2 * max_rows + OVERSAMPLE_MARGIN) / max(df.count(), 1)
    return df.filter(random_value < fraction).orderBy(random_value).limit(max_rows)

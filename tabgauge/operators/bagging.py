"""Poisson bootstrap sampling of a large table, expressed as weights on pre-aggregated rows.

Features are discretised into ``BINS`` bins, so a tree cannot distinguish rows with the same bins
and label. The bootstrap samples each row Poisson(1) times, so ``n`` identical rows are sampled
Poisson(``n``) times in total. One draw per combination of bins and label is therefore equivalent
in distribution to one draw per row, and the number of combinations does not grow with the table.
"""

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, posexplode, when
from pyspark.sql.types import LongType, StructField, StructType

from tabgauge.functions.columns import column
from tabgauge.operators.examples import repartition_and_sort, to_mllib_input_names
from tabgauge.scale.ordering import running_totals
from tabgauge.scale.reuse import materialize

# Matches the default maxBins of MLlib's trees.
BINS = 32
COUNT_COLUMN = "_count"
COMBINATIONS_PER_TASK = 100_000


def quantile_bins(
    df: DataFrame, features: Sequence[str], weight: Column | None = None
) -> Bucketizer:
    """Build a Bucketizer that splits each finite feature into up to ``BINS`` exact quantile bins.

    A feature with at most ``BINS`` distinct values gets one bin per value. Splits lie midway
    between adjacent values. Bins are numbered from 1, since MLlib only estimates whether zeros
    occur. For pre-aggregated input, pass the integer row count as ``weight``.
    """
    values = array(*(column(name).cast("double") for name in features))
    n = lit(1) if weight is None else weight
    unpivoted = df.select(n.alias("n"), posexplode(values).alias("place", "value"))
    counts = unpivoted.groupBy("place", "value").agg(
        F.sum("n").alias("n"), lit(1).alias("kinds")
    )
    cumulative = running_totals(materialize(counts), ["place"], "value", ["n", "kinds"])
    quantile = floor(BINS * (col("n_before") + col("n") / 2) / col("n_total"))
    bin_id = when(col("kinds_total") <= BINS, col("kinds_before")).otherwise(quantile)
    bin_ranges = (
        cumulative.groupBy("place", bin_id)
        .agg(F.min("value"), F.max("value"))
        .collect()
    )

    splits, prev_max = [[] for _ in features], {}
    for idx, _, low, high in sorted(bin_ranges):
        if idx in prev_max:
            splits[idx].append(
                max(prev_max[idx] / 2 + low / 2, math.nextafter(prev_max[idx], low))
            )
        prev_max[idx] = high
    return Bucketizer(
        splitsArray=[
            [-math.inf, -sys.float_info.max, *inner, math.inf] for inner in splits
        ],
        inputCols=to_mllib_input_names(features),
        outputCols=[f"_bin_{idx}" for idx in range(len(features))],
    )


def tree_seed(seed: int, tree: int) -> int:
    """Derive a per-tree seed that is independent of the number of trees in the forest."""
    return int(np.random.SeedSequence([seed % 2**64, tree]).generate_state(1)[0])


def weight_column_name(tree: int) -> str:
    return f"_weight_{tree}"


def with_bootstrap_weights(counts_df: DataFrame, n_trees: int, seed: int) -> DataFrame:
    """Add one bootstrap weight column per tree, drawn from Poisson(``COUNT_COLUMN``).

    The weights are deterministic given the seed and the values in ``counts_df``.
    """
    seeds = {weight_column_name(tree): tree_seed(seed, tree) for tree in range(n_trees)}

    def sample_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        rngs = [
            np.random.default_rng([rng_seed, partition_id])
            for rng_seed in seeds.values()
        ]
        for batch in batches:
            weights = [rng.poisson(batch[COUNT_COLUMN].to_numpy()) for rng in rngs]
            yield pa.record_batch(
                [*batch.columns, *weights], [*batch.schema.names, *seeds]
            )

    schema = StructType(
        [*counts_df.schema, *(StructField(n, LongType()) for n in seeds)]
    )
    n_partitions = math.ceil(counts_df.count() / COMBINATIONS_PER_TASK)
    return repartition_and_sort(counts_df, n_partitions).mapInArrow(
        sample_weights, schema
    )

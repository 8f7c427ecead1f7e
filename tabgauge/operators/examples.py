"""Input preparation for reproducible MLlib training."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, least, lit, sequence

from tabgauge.functions.columns import column, quote_identifier
from tabgauge.scale.reuse import materialize

FEATURES_COL = "_features"
MIN_TASKS = 8
# MLlib stores a bootstrap count per row and tree, so a row takes 0.5 kB with 100 trees.
MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 250_000
# Duplicate rows are shuffled in chunks, sized so that this many fill one task.
RUNS_PER_TASK = 16


def to_mllib_input_names(features: Sequence[str]) -> list[str]:
    """Quote column names that contain dots or backticks, as MLlib transformers require."""
    return [
        quote_identifier(name) if {".", "`"} & set(name) else name for name in features
    ]


def feature_assembler(features: Sequence[str]) -> VectorAssembler:
    """Create an assembler that combines numeric columns, in order, into a feature vector."""
    return VectorAssembler(
        inputCols=to_mllib_input_names(features), outputCol=FEATURES_COL
    )


def materialize_in_deterministic_order(
    df: DataFrame, n_rows: int, distinct: bool = False
) -> DataFrame:
    """Materialize rows with partitioning and ordering determined only by their values.

    MLlib samples by position within a partition, so this makes training reproducible regardless of
    input layout, core count or executor loss. Unless the rows are known to be ``distinct``,
    duplicates are counted and distributed in chunks to avoid partition skew.
    """
    n_partitions = max(
        min(MIN_TASKS, n_rows // MIN_ROWS_PER_TASK), n_rows // MAX_ROWS_PER_TASK, 1
    )
    if distinct or n_partitions == 1:
        return materialize(repartition_and_sort(df, n_partitions))

    cols = list(map(column, df.columns))
    chunk_size = n_rows // (n_partitions * RUNS_PER_TASK)
    counts = df.groupBy(cols).agg(count("*").alias("_copies"))
    remaining_copies = explode(sequence("_copies", lit(1), lit(-chunk_size)))
    chunks_df = repartition_and_sort(
        counts.withColumn("_copies", remaining_copies), n_partitions
    )
    copy_index = explode(sequence(lit(1), least("_copies", lit(chunk_size))))
    return materialize(chunks_df.withColumn("_copies", copy_index).drop("_copies"))


def repartition_and_sort(df: DataFrame, n_partitions: int) -> DataFrame:
    """Hash-partition and sort within partitions, using all columns as the key."""
    cols = [column(name) for name in df.columns]
    return df.repartition(n_partitions, *cols).sortWithinPartitions(cols)

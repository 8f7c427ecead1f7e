"""Test helpers for collecting scan and shuffle metrics from Spark jobs."""

from collections.abc import Callable, Iterator
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf


def count_table_scans(df: DataFrame, job: Callable[[DataFrame], object]) -> float:
    """Return how many times the job scans the DataFrame, as rows read divided by row count."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_batch(values: pa.Array) -> pa.Array:
        rows_read.add(len(values))
        return pa.repeat(True, len(values))

    job(df.filter(arrow_udf(count_batch, "boolean").asNondeterministic()(df[0])))
    return rows_read.value / df.count()


def count_rows_scanned(filtered_df: DataFrame) -> int:
    """Return the number of rows the Parquet scan outputs after predicate pushdown."""
    filtered_df.collect()
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def collect_shuffle_stats(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> list[tuple[set[str], int]]:
    """Run the job and return column names and row count per shuffle, including in checkpoints."""
    df_class = type(spark.range(1))
    checkpointed_dfs = []
    checkpoint = df_class.checkpoint
    with patch.object(
        df_class, "checkpoint", lambda df: checkpointed_dfs.append(df) or checkpoint(df)
    ):
        result = job()
    result.collect()
    plans = (
        df._jdf.queryExecution().executedPlan() for df in (*checkpointed_dfs, result)
    )
    return [shuffle for plan in plans for shuffle in _iter_plan_shuffles(plan)]


def _iter_plan_shuffles(node) -> Iterator[tuple[set[str], int]]:
    name = node.nodeName()
    if name == "Exchange":
        yield set(node.schema().fieldNames()), node.metrics().apply(
            "shuffleRecordsWritten"
        ).value()
    elif name == "AdaptiveSparkPlan":
        yield from _iter_plan_shuffles(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _iter_plan_shuffles(node.plan())
    for i in range(node.children().size()):
        yield from _iter_plan_shuffles(node.children().apply(i))

"""Batch sequences by length, using bucket boundaries that minimise padding."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tabgauge.llm.scratch import checkpoint_table
from tabgauge.scale.joins import join_lookup
from tabgauge.scale.reuse import get_shuffle_partitions

MAX_LENGTH = 8192
N_BUCKETS = 16
TOKEN_BUDGET = 65_536
SEQUENCES_PER_SORT = 1_000_000


def plan_batches(
    docs: DataFrame,
    length: Column,
    max_length: int = MAX_LENGTH,
    n_buckets: int = N_BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 42,
) -> DataFrame:
    """Assign every token of every document to a padded batch.

    Documents longer than ``max_length`` are split into multiple sequences. Each sequence is padded
    to its bucket boundary, and a batch holds as many padded sequences as fit in ``token_budget``.
    Sequence order is randomised by hash, and only the last batch in a bucket can be partial.

    A document of null or zero length yields one row with no tokens, bucket or batch. Null and
    duplicate ids are batched normally.

    Args:
        docs: DataFrame with a ``doc_id`` column.
        length: Number of tokens in each row.
        max_length: Maximum sequence length. Also bounds the size of the length histogram.
        n_buckets: Maximum number of distinct padded lengths.
        token_budget: Maximum number of tokens per batch, including padding.
        seed: Random seed for the sequence order.

    Returns:
        One row per sequence: ``doc_id``, ``token_start`` (offset in the document), ``n_tokens``,
        ``bucket``, ``padded_length``, ``batch_id`` (zero-based and contiguous) and ``slot``.
    """
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "Need at least one bucket, and 1 <= max_length <= token_budget"
        )
    lengths_df = checkpoint_table(
        docs.select("doc_id", length.cast("long").alias("length"))
    )
    doc_length = greatest("length", lit(0))
    start_offsets = sequence(lit(0), greatest(doc_length - 1, lit(0)), lit(max_length))
    sequences_df = lengths_df.withColumn("token_start", explode(start_offsets)).select(
        "doc_id",
        "token_start",
        least(doc_length - col("token_start"), lit(max_length)).alias("n_tokens"),
    )
    non_empty_df = sequences_df.filter("n_tokens > 0")

    histogram = sorted(non_empty_df.groupBy("n_tokens").count().collect())
    lengths, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    layout_df = docs.sparkSession.createDataFrame(
        _build_bucket_layout(lengths, counts, n_buckets, token_budget)
    )
    ranked_df = _rank_in_bucket(
        non_empty_df.join(broadcast(layout_df), "n_tokens"), counts.sum(), seed
    )
    batched_df = ranked_df.select(
        *sequences_df.columns,
        "bucket",
        "padded_length",
        expr("first_batch + rank div batch_size").alias("batch_id"),
        (col("rank") % col("batch_size")).alias("slot"),
    )
    return batched_df.unionByName(
        sequences_df.filter("n_tokens = 0"), allowMissingColumns=True
    )


def build_batches(
    docs: DataFrame,
    tokens: Column,
    pad_id: int,
    max_length: int = MAX_LENGTH,
    n_buckets: int = N_BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 42,
) -> DataFrame:
    """Build padded training batches of token ids using the assignments from ``plan_batches``.

    ``tokens`` is each row's array of token ids. Sequences are padded with ``pad_id`` to their
    bucket's length. Rows with a null or empty array are skipped. Null ids, duplicate ids and
    duplicate rows are batched normally. No group exceeds ``token_budget``, and padding is added
    after the last shuffle.

    Returns:
        One row per batch: ``batch_id``, ``bucket``, ``padded_length``, the ``input_ids`` matrix,
        and ``sequences`` (the ``doc_id``, ``token_start`` and ``n_tokens`` of each matrix row).
    """
    # Disambiguate rows with the same id by hashing their tokens.
    doc_key = struct("doc_id", xxhash64("tokens").alias("version"))
    encoded_df = checkpoint_table(docs.select("doc_id", tokens.alias("tokens")))
    encoded_df = encoded_df.filter(size("tokens") > 0).withColumn("doc_id", doc_key)
    plan_df = plan_batches(
        encoded_df, size("tokens"), max_length, n_buckets, token_budget, seed
    )

    def slice_chunk(start: Column) -> Column:
        token_ids = F.slice("tokens", start + 1, max_length)
        return struct(
            start.cast("long").alias("token_start"), token_ids.alias("tokens")
        )

    def pad_sequence(token_ids: Column) -> Column:
        n_pad_tokens = col("padded_length").cast("int") - size(token_ids)
        return concat(token_ids, array_repeat(lit(pad_id), n_pad_tokens))

    start_offsets = sequence(lit(0), size("tokens") - 1, lit(max_length))
    chunks_df = encoded_df.select(
        "doc_id", inline(transform(start_offsets, slice_chunk))
    ).distinct()
    joined_df = join_lookup(
        checkpoint_table(plan_df), chunks_df, ["doc_id", "token_start"], small=False
    )
    origin = struct("doc_id.doc_id", "token_start", "n_tokens").alias("origin")
    slots = sort_array(collect_list(struct("slot", origin, "tokens")))
    return joined_df.groupBy("batch_id", "bucket", "padded_length").agg(
        transform(slots["tokens"], pad_sequence).alias("input_ids"),
        slots["origin"].alias("sequences"),
    )


def optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> list[int]:
    """Return bucket boundaries that minimise padding for a histogram sorted by ascending length.

    Uses dynamic programming: each layer adds one bucket and computes the minimum cost of covering
    the first ``end`` lengths from the previous layer. The optimal start of that bucket is monotonic
    in its end, so each layer is solved by divide and conquer. Ties go to the earliest start.
    """
    cum_counts = np.r_[0, np.cumsum(counts)]
    cost = np.r_[0, lengths] * cum_counts
    backpointers = [np.zeros(len(cum_counts), np.intp)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        next_cost = cost.copy()
        best_start = np.zeros(len(cum_counts), np.intp)
        stack = [(1, len(lengths), 0, len(lengths))]
        while stack:
            min_end, max_end, min_start, max_start = stack.pop()
            if min_end > max_end:
                continue
            end = (min_end + max_end) // 2
            starts = slice(min_start, min(max_start + 1, end))
            total_costs = cost[starts] + lengths[end - 1] * (
                cum_counts[end] - cum_counts[starts]
            )
            start = min_start + int(total_costs.argmin())
            next_cost[end], best_start[end] = total_costs[start - min_start], start
            stack.append((min_end, end - 1, min_start, start))
            stack.append((end + 1, max_end, start, max_start))
        cost = next_cost
        backpointers.append(best_start)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(int(lengths[end - 1]))
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _build_bucket_layout(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int, token_budget: int
) -> pa.Table:
    """Build a lookup table mapping each sequence length to its bucket and batching parameters."""
    boundaries = np.array(optimal_boundaries(lengths, counts, n_buckets), np.int64)
    bucket = np.searchsorted(boundaries, lengths)
    batch_size = token_budget // boundaries
    n_batches = -(-np.bincount(bucket, counts).astype(np.int64) // batch_size)
    return pa.table(
        {
            "n_tokens": lengths,
            "bucket": bucket,
            "padded_length": boundaries[bucket],
            "batch_size": batch_size[bucket],
            "first_batch": (np.cumsum(n_batches) - n_batches)[bucket],
        }
    )


def _rank_in_bucket(sequences_df: DataFrame, n_sequences: int, seed: int) -> DataFrame:
    """Add a zero-based ``rank`` within each bucket, sorting each hash range independently.

    Duplicate rows are aggregated with a count before ranking, so a hot key does not cause skew.
    """
    n_slices = max(
        get_shuffle_partitions(sequences_df), int(n_sequences) // SEQUENCES_PER_SORT
    )
    key_cols = ["doc_id", "token_start", "n_tokens"]
    grouped_df = sequences_df.groupBy(sequences_df.columns).count()
    grouped_df = grouped_df.withColumn("draw", xxhash64(lit(seed), *key_cols))
    hash_prefix = shiftright("draw", 64 - n_slices.bit_length())
    grouped_df = checkpoint_table(grouped_df.withColumn("slice", hash_prefix))

    def count_preceding(window: WindowSpec) -> Column:
        return F.sum("count").over(window) - col("count")

    slice_counts_df = grouped_df.groupBy("bucket", "slice").agg(
        F.sum("count").alias("count")
    )
    offset = count_preceding(Window.partitionBy("bucket").orderBy("slice")).alias(
        "offset"
    )
    joined_df = join_lookup(
        grouped_df,
        checkpoint_table(slice_counts_df.select("bucket", "slice", offset)),
        ["bucket", "slice"],
    )
    rank_in_slice = count_preceding(
        Window.partitionBy("bucket", "slice").orderBy("draw", *key_cols)
    )
    ranked_df = joined_df.withColumn("first", col("offset") + rank_in_slice)
    last_rank = col("first") + col("count") - 1
    # Explode in two stages to keep the arrays small, even for heavily duplicated rows.
    runs_df = ranked_df.withColumn(
        "run", explode(sequence("first", last_rank, lit(SEQUENCES_PER_SORT)))
    )
    run_end = least(col("run") + SEQUENCES_PER_SORT - 1, last_rank)
    return runs_df.withColumn("rank", explode(sequence("run", run_end)))

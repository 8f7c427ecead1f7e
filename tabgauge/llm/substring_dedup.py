"""Exact substring deduplication using a depth-limited radix sort of the corpus's suffixes.

Only the first ``min_length`` bytes of a suffix matter, so the full suffix array is never built:
the suffixes still tied at that depth are exactly the repeated windows (Lee et al., 2022).

1. Suffixes are bucketed by anchor hash (see ``suffixes``), initially without their text. If an
   anchor occurs only once in the corpus, its suffixes are unique and are pruned before sorting.
2. Skewed buckets too large for one task, e.g. at the edges of a very common passage, are split
   using longer anchors. Identical pieces of text are deduplicated and counted before sorting.
3. Each task radix sorts its buckets on the raw bytes. Anchors are only used for partitioning, so
   a hash collision costs time but cannot cause a false match.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from tabgauge.functions.hashing import fingerprint
from tabgauge.llm.batches import flat_map_rows, apply_text_udf
from tabgauge.llm.documents import KEY, join_findings, text_bytes, with_key
from tabgauge.llm.scratch import checkpoint_table
from tabgauge.llm.suffixes import anchor_runs, repeated_ranges
from tabgauge.scale.joins import join_lookup

MIN_LENGTH = 400
PIECES_PER_BUCKET = 4096
SORT_BATCH_BYTES = 2**18
ANCHOR_REFINEMENT_FACTOR = 7

_PIECES_SCHEMA = "_document long, _version int, start long, bucket long, bytes binary"
_CONTENT_HASH_COLUMNS = ["hash_1", "hash_2"]


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    pieces_per_bucket: int = PIECES_PER_BUCKET,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that occurs more than once.

    Occurrences may be in the same document and may overlap, but never span document boundaries.
    All occurrences are removed, including the first, so a long text in a duplicated row is
    removed from both rows. Texts that are null, empty or shorter than ``min_length`` lose no bytes.

    Args:
        docs: Input documents.
        min_length: Minimum length of a repeated substring to remove, in UTF-8 bytes.
        pieces_per_bucket: Maximum number of distinct pieces before a bucket is split. Bounds
            task memory and does not affect the result.

    Returns:
        The documents with ``removed_spans`` (maximal byte ranges, zero-based, end exclusive),
        ``kept_bytes`` (the remaining bytes, concatenated) and ``kept_text`` (the remaining text,
        dropping any partial characters at span boundaries).
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    initial_length, *longer_lengths = _anchor_lengths(min_length)
    pieces = checkpoint_table(_find_candidate_pieces(docs, min_length, initial_length))
    pieces = _split_large_buckets(pieces, min_length, longer_lengths, pieces_per_bucket)
    docs_with_spans = join_findings(docs, _covered_ranges(pieces, min_length))

    ranges = col("removed_spans")
    cleaned = apply_text_udf(
        _remove_ranges,
        "struct<spans: array<struct<start: long, end: long>>, bytes: binary, text: string>",
        when(ranges.isNotNull(), text_bytes()),
        ranges,
    )
    return docs_with_spans.withColumns(
        {
            "removed_spans": cleaned["spans"],
            "kept_bytes": coalesce(cleaned["bytes"], text_bytes()),
            "kept_text": coalesce(cleaned["text"], col("text"), lit("")),
        }
    )


def _anchor_lengths(window: int) -> list[int]:
    """Return increasing anchor lengths up to ``window``, where a bucket has one distinct piece."""
    lengths, slack = [], window * 5 // 6
    while slack:
        lengths.append(window - slack)
        slack //= ANCHOR_REFINEMENT_FACTOR
    return [*lengths, window]


def _find_candidate_pieces(
    docs: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Return the text of each run of suffixes whose anchor occurs more than once in the corpus."""

    def generate_runs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *key, data in rows:
            for run in anchor_runs(data, window, anchor_length):
                yield *key, *run

    def extract_pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *key, data, runs in rows:
            for run in runs:
                yield *key, run["start"], run["anchor"], data[run["start"] : run["end"]]

    texts = with_key(docs).select(*KEY, text_bytes().alias("bytes"))
    texts = texts.filter(length("bytes") >= window)
    schema = "_document long, _version int, start long, end long, anchor long, occurrences int"
    runs = checkpoint_table(flat_map_rows(texts, generate_runs, schema))
    anchor_counts = runs.groupBy("anchor").agg(
        F.sum("occurrences").alias("occurrences")
    )
    repeated_anchors = checkpoint_table(
        anchor_counts.filter("occurrences > 1").select("anchor")
    )
    candidates = (
        join_lookup(runs, repeated_anchors, ["anchor"], "left_semi")
        .groupBy(*KEY)
        .agg(collect_set(struct("start", "end", "anchor")).alias("runs"))
    )
    return flat_map_rows(texts.join(candidates, KEY), extract_pieces, _PIECES_SCHEMA)


def _split_large_buckets(
    pieces: DataFrame, window: int, anchor_lengths: list[int], limit: int
) -> DataFrame:
    """Split buckets with more than ``limit`` distinct pieces by rebucketing on longer anchors."""
    finalized_dfs = []
    for anchor_length in anchor_lengths:
        sizes = pieces.groupBy("bucket").agg(
            count_distinct(xxhash64("bytes")).alias("n")
        )
        large_buckets = checkpoint_table(
            sizes.filter(col("n") > limit).select("bucket")
        )
        if large_buckets.isEmpty():
            break
        finalized_dfs.append(
            join_lookup(pieces, large_buckets, ["bucket"], "left_anti")
        )
        skewed = join_lookup(pieces, large_buckets, ["bucket"], "left_semi").select(
            *KEY, "start", "bytes"
        )
        rebucket = partial(_rebucket_pieces, window=window, anchor_length=anchor_length)
        pieces = checkpoint_table(flat_map_rows(skewed, rebucket, _PIECES_SCHEMA))
    return reduce(DataFrame.unionByName, finalized_dfs, pieces)


def _rebucket_pieces(
    rows: Iterator[tuple], window: int, anchor_length: int
) -> Iterator[tuple]:
    for *key, offset, data in rows:
        for start, end, anchor, _ in anchor_runs(data, window, anchor_length):
            yield *key, offset + start, anchor, data[start:end]


def _covered_ranges(pieces: DataFrame, window: int) -> DataFrame:
    """Sort the buckets and collect the byte ranges covered by repeated windows per document."""

    def sort_buckets(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in _batch_buckets(rows):
            buckets, data, piece_counts, *hashes = zip(*batch)
            for piece_idx, start, end in repeated_ranges(
                data, buckets, piece_counts, window
            ):
                yield hashes[0][piece_idx], hashes[1][piece_idx], start, end

    hash_cols = fingerprint(pieces, ["bytes"])
    distinct_pieces = pieces.groupBy("bucket", "bytes").count().select("*", *hash_cols)
    partitioned = distinct_pieces.repartition("bucket").sortWithinPartitions("bucket")
    ranges = flat_map_rows(
        partitioned, sort_buckets, "hash_1 long, hash_2 long, low int, high int"
    )
    matches = join_lookup(
        pieces.select(*KEY, "start", *hash_cols),
        checkpoint_table(ranges),
        _CONTENT_HASH_COLUMNS,
    )
    span = array(col("start") + col("low"), col("start") + col("high"))
    return matches.groupBy(*KEY).agg(collect_set(span).alias("removed_spans"))


def _batch_buckets(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Combine small buckets into batches large enough to benefit from a vectorised sort."""
    batch, batch_bytes = [], 0
    for _, bucket in groupby(rows, itemgetter(0)):
        for row in bucket:
            batch.append(row)
            batch_bytes += len(row[1])
        if batch_bytes >= SORT_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _remove_ranges(data: bytes | None, ranges: list[list[int]] | None) -> tuple:
    """Merge overlapping or adjacent ranges and return them with the remaining bytes and text."""
    if ranges is None:
        return [], None, None
    spans = []
    for start, end in sorted(ranges):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    bounds = [0, *(bound for span in spans for bound in span), len(data)]
    kept_parts = [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
    return (
        spans,
        b"".join(kept_parts),
        "".join(part.decode(errors="ignore") for part in kept_parts),
    )

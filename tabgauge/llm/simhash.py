"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct
from xxhash import xxh64_intdigest

from tabgauge.llm.batches import apply_text_udf
from tabgauge.llm.components import connected_components
from tabgauge.llm.documents import KEY, text_bytes, with_key
from tabgauge.llm.popcount_grid import find_hamming_edges
from tabgauge.llm.scratch import checkpoint_table
from tabgauge.scale.joins import join_lookup

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 2**15


def simhash(data: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text given as bytes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 hash of more than half of the shingles, including duplicates. A text shorter than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint zero.
    """
    return apply_text_udf(
        partial(_fingerprint, shingle_words=shingle_words), "long", data
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns:
        One row per input row, with only ``doc_id``, ``fingerprint`` and ``component_id``, the
        smallest id in the group (null if all are null). Null, empty and blank texts form one group.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    return members.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each near-duplicate group, keeping exactly one row with the smallest id."""
    members = _assign_groups(docs, shingle_words, max_distance)
    leader_keys = (
        members.filter(_dedup_sort_key() == col("leader")).select(*KEY).distinct()
    )
    deduplicated = (
        with_key(docs).dropDuplicates(KEY).join(leader_keys, KEY, "left_semi")
    )
    return deduplicated.drop(*KEY)


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's fingerprint and ``leader``, the minimum ``_dedup_sort_key`` in its group."""
    fingerprint = simhash(text_bytes(), shingle_words).alias("fingerprint")
    doc_fingerprints = checkpoint_table(
        with_key(docs).select("doc_id", *KEY, fingerprint)
    )
    # Deduplicate first, so a group of any size contributes only its distinct fingerprints to the join.
    nodes = checkpoint_table(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(_dedup_sort_key()).alias("leader")
        )
    )
    components = connected_components(
        find_hamming_edges(nodes.select("fingerprint"), max_distance)
    )
    labelled = join_lookup(
        nodes, components.toDF("fingerprint", "component"), ["fingerprint"], "left"
    ).withColumn("component", coalesce("component", "fingerprint"))
    leaders = checkpoint_table(
        labelled.groupBy("component").agg(F.min("leader").alias("leader"))
    )
    leader_lookup = join_lookup(labelled.drop("leader"), leaders, ["component"]).drop(
        "component"
    )
    return join_lookup(
        doc_fingerprints, checkpoint_table(leader_lookup), ["fingerprint"]
    )


def _dedup_sort_key() -> Column:
    """Return a sort key that orders rows by id, with nulls last and ties broken by ``KEY``."""
    return struct(col("doc_id").isNull().alias("unnamed"), "doc_id", *KEY)


def _fingerprint(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )

"""Sharding of a corpus's word bigrams for counting and lookup.

Shuffling one row per token would cost more than shuffling the text itself. Tokens are therefore
packed into binary payloads of compressed integer columns, one per text block and shard.
"""

import math
import string
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    split,
    translate,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tabgauge.llm.documents import KEY

BLOCK_BYTES = 4 * 2**20
SHARD_BYTES = 16 * 2**20
MERGE_STEPS = 4
MAX_FREQUENT_WORDS = 2**14
MAX_FREQUENT_WORD_LENGTH = 64
PLACEMENT_SAMPLE_BYTES = 8 * 2**20
# Boundary token that terminates each text and serves as the context of its first word.
BOUNDARY, BOUNDARY_ID = b"", 1

_ESCAPE = 0xFFFF
_HEADER_FORMAT = "<HI"


@dataclass(frozen=True)
class Sharding:
    """Maps words to ids and bigrams to shards.

    Frequent words get sequential ids from 1, and all others use a 64-bit hash. A bigram with a
    rare word is partitioned by that word, so each rare word appears in few shards. Bigrams of two
    frequent words are hash partitioned on both words to avoid skew from very common words.
    """

    frequent: dict[bytes, int]
    n_shards: int

    def tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct token ids, each token's index into them, and tokens per text."""
        # Append a space so that splitting yields one empty boundary token per text.
        space, empty = (pa.scalar(value, texts.type) for value in (" ", ""))
        padded = pc.ascii_ltrim_whitespace(
            pc.binary_join_element_wise(texts, empty, space)
        )
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(padded))
        encoded = tokens.flatten().dictionary_encode()
        words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        ids = np.array(
            [self.frequent.get(w) or xxh3_64_intdigest(w) for w in words], np.uint64
        )
        return (
            ids.view(np.int64),
            encoded.indices.to_numpy(),
            tokens.value_lengths().to_numpy(),
        )

    def parcels(
        self, context: np.ndarray, word: np.ndarray, *extra_cols: np.ndarray
    ) -> Iterator[tuple]:
        """Partition rows by bigram shard and yield (shard, columns), preserving row order."""
        is_rare_word, is_rare_context = (
            ids.view(np.uint64) > len(self.frequent) for ids in (word, context)
        )
        bigram_hash = (context * 0x5851F42D4C957F2D + word) * 0x2545F4914F6CDD1D >> 24
        shard = (
            np.where(
                is_rare_word, word, np.where(is_rare_context, context, bigram_hash)
            )
            % self.n_shards
        )
        order = np.argsort(
            shard.astype(np.min_scalar_type(self.n_shards)), kind="stable"
        )
        for rows in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
            yield int(shard[rows[0]]), [
                column[rows] for column in (context, word, *extra_cols)
            ]


def plan_sharding(texts: DataFrame, shard_bytes: int = SHARD_BYTES) -> Sharding:
    """Choose the number of shards from the corpus size and find the most frequent words.

    Frequent words are estimated from a sample of the training texts. They only affect which
    shard a bigram is assigned to, never the resulting counts.
    """
    size = octet_length("text")
    total_bytes, train_bytes = texts.agg(
        F.sum(size), F.sum(when(col("train"), size))
    ).first()
    sample_modulus = math.ceil((train_bytes or 1) / PLACEMENT_SAMPLE_BYTES)
    sample = texts.where(
        col("train") & (pmod(xxhash64(*KEY), lit(sample_modulus)) == 0)
    )
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = sample.select(explode(split(lowercased, r"\s+")).alias("word"))
    counts = (
        words.where(length("word").between(1, MAX_FREQUENT_WORD_LENGTH))
        .groupBy("word")
        .count()
    )
    top_words = counts.orderBy(desc("count"), "word").take(MAX_FREQUENT_WORDS)
    vocabulary = [BOUNDARY, *(row.word.encode() for row in top_words)]
    return Sharding(
        {word: word_id for word_id, word in enumerate(vocabulary, start=BOUNDARY_ID)},
        math.ceil((total_bytes or 1) / shard_bytes),
    )


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into even blocks of up to about ``BLOCK_BYTES`` of text."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64
        )
        block_ids = (
            (end_offsets - 1)
            * math.ceil(end_offsets[-1] / BLOCK_BYTES)
            // end_offsets[-1]
        )
        _, start_rows, sizes = np.unique(
            block_ids, return_index=True, return_counts=True
        )
        yield from map(batch.slice, start_rows, sizes)
        # Workers are reused, and memory held in Arrow's pool is unavailable to the next step.
        pa.default_memory_pool().release_unused()


def count_block(
    block: pa.RecordBatch, sharding: Sharding
) -> Iterator[tuple[int, bytes]]:
    """Count a block's bigrams, grouped by the ``train`` flag, and yield (shard, payload)."""
    ids, word, lengths = sharding.tokenize(block["text"])
    is_train = np.repeat(block["train"].to_numpy(zero_copy_only=False), lengths)
    keys = (np.roll(word, 1).astype(np.int64) * len(ids) + word) * 2 + is_train
    keys, counts = np.unique(keys, return_counts=True)
    context, word = np.divmod(keys >> 1, len(ids))
    for shard, columns in sharding.parcels(
        ids[context], ids[word], 2 * counts + (keys & 1)
    ):
        yield shard, pack(*columns)


def merge_counts(payloads: pa.Array) -> tuple[np.ndarray, ...]:
    """Merge a shard's partial counts from ``count_block``, unpacking the payloads in batches.

    Returns the shard's word ids and, for each distinct bigram, the indices of its context and
    word into those ids, its count in the training texts, and its count in all texts.
    """
    ids, keys, train_counts, total_counts = np.empty((4, 0), np.int64)
    for batch in batched(payloads, math.ceil(len(payloads) / MERGE_STEPS)):
        context, word, packed = np.hstack(
            [unpack(payload.as_py()) for payload in batch]
        )
        indices, ids = pd.factorize(
            np.concatenate([ids, context, word]), size_hint=len(ids) + 1
        )
        context, word = indices[-2 * len(word) :].reshape(2, -1)
        bigram_idx, keys = pd.factorize(np.concatenate([keys, context << 32 | word]))
        train_counts = np.bincount(
            bigram_idx, np.concatenate([train_counts, (packed >> 1) * (packed & 1)])
        )
        total_counts = np.bincount(
            bigram_idx, np.concatenate([total_counts, packed >> 1])
        )
    return ids, keys >> 32, keys & 0xFFFFFFFF, train_counts, total_counts


def pack(*columns: np.ndarray) -> bytes:
    """Compress equal-length integer columns, encoding small values in 2 bytes and others in 10."""
    values = np.array(columns, np.int64).view(np.uint64)
    codes = np.minimum(values, _ESCAPE).astype(np.uint16)
    parts = (
        codes.astype(np.uint8),
        (codes >> 8).astype(np.uint8),
        values[codes == _ESCAPE],
    )
    body = zstandard.compress(b"".join(part.tobytes() for part in parts), 1)
    return struct.pack(_HEADER_FORMAT, *values.shape) + body


def unpack(payload: bytes) -> np.ndarray:
    """Decode a payload from ``pack`` into a matrix with one row per original column."""
    shape = struct.unpack_from(_HEADER_FORMAT, payload)
    body = zstandard.decompress(payload[struct.calcsize(_HEADER_FORMAT) :])
    low, high = np.frombuffer(body, np.uint8, 2 * math.prod(shape)).reshape(2, *shape)
    values = high.astype(np.int64) << 8 | low
    values[values == _ESCAPE] = np.frombuffer(body, np.int64, offset=2 * values.size)
    return values

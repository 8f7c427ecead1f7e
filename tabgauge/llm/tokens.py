"""Tokenization and token counting with a published byte-level BPE vocabulary."""

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tabgauge.llm.batches import iter_arrow_rows

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Token id reserved for end-of-text in the 50k vocabularies.
END_OF_TEXT = 50_256
# Pre-tokenization regex that the 50k byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A word's leading space always starts a new token, so tokens can be counted word by word.
LEADING_SPACE = re.compile(r" (?=\S)")
WORD_CACHE_SIZE = 2**18


def token_count(text_col: Column, vocabulary: str | None = None) -> Column:
    """Return the exact token count of a non-null text, treating special tokens as ordinary text.

    Args:
        text_col: Text column to tokenize.
        vocabulary: Path to a merge ranks file in tiktoken format. Defaults to the 50k vocabulary
            in ``TOKENIZER_DIR``. The file is read on the driver and shipped in the UDF closure.
    """
    vocab_bytes = _read(vocabulary)

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _build_encoder(vocab_bytes)
        count_word_tokens = lru_cache(WORD_CACHE_SIZE)(
            lambda word: len(encode(" " + word))
        )

        def count(text: str) -> int:
            first, *rest = LEADING_SPACE.split(text)
            return len(encode(first)) + sum(map(count_word_tokens, rest))

        for texts in batches:
            yield pa.array(
                [count(text) for (text,) in iter_arrow_rows([texts])], pa.int64()
            )

    return arrow_udf(count_tokens, "long")(text_col)


def token_ids(text_col: Column, vocabulary: str | None = None) -> Column:
    """Encode text as an array of token ids, using the same tokenization as ``token_count``."""
    vocab_bytes = _read(vocabulary)

    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _build_encoder(vocab_bytes)
        for texts in batches:
            encoded = [
                np.array(encode(text), np.int32) for (text,) in iter_arrow_rows([texts])
            ]
            yield pa.array(encoded, pa.list_(pa.int32()))

    return arrow_udf(encode_texts, "array<int>")(text_col)


def _read(vocabulary: str | None) -> bytes:
    return Path(
        vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_bytes()


def _build_encoder(vocab_bytes: bytes) -> Callable[[str], list[int]]:
    entries = map(bytes.split, vocab_bytes.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary

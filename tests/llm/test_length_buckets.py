import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col
from tokenizers import Tokenizer

from tabgauge.llm import length_buckets, queries
from tabgauge.llm.documents import text
from tabgauge.llm.length_buckets import build_batches, optimal_boundaries, plan_batches
from tabgauge.llm.tokens import END_OF_TEXT, token_count, token_ids
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.made_up import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    with_conflicting_columns,
)

LENGTHS_SCHEMA = "doc_id long, n long"


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    bpe_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    bpe_tokenizer.encode_special_tokens = True
    return bpe_tokenizer


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 9), min_size=1, max_size=11),
    st.data(),
)
def test_optimal_boundaries_minimize_padding(histogram, data):
    def total_padded_length(boundaries) -> int:
        return sum(
            n * min(b for b in boundaries if b >= size) for size, n in histogram.items()
        )

    lengths, counts = np.array(sorted(histogram.items())).T
    n_buckets = data.draw(st.integers(1, 5))
    actual = optimal_boundaries(lengths, counts, n_buckets)
    candidates = (edges for n in range(n_buckets) for edges in combinations(lengths, n))
    assert len(actual) <= n_buckets
    assert total_padded_length(actual) == min(
        total_padded_length([*edges, lengths[-1]]) for edges in candidates
    )


def test_plans_batches_for_edge_case_lengths(table):
    docs = table(
        LENGTHS_SCHEMA, [(1, 19), (2, None), (3, 0), (None, 2), (4, 3), (4, 3)]
    )
    plan = plan_batches(
        with_conflicting_columns(docs, "length", "slot"),
        col("n"),
        8,
        2,
        token_budget=16,
    )
    assert_rows_equal(
        plan.drop("slot"),
        [
            (1, 0, 8, 1, 8, 1),
            (1, 8, 8, 1, 8, 1),
            (1, 16, 3, 0, 3, 0),
            (2, 0, 0, None, None, None),
            (3, 0, 0, None, None, None),
            (None, 0, 2, 0, 3, 0),
            *[(4, 0, 3, 0, 3, 0)] * 2,
        ],
    )


def test_batches_are_full_within_budget_and_independent_of_partitioning(
    table, monkeypatch
):
    rng = random.Random(0)
    rows = [(i, rng.randint(1, 300)) for i in range(1000)] + [(7, 40)] * 500
    plan = plan_batches(table(LENGTHS_SCHEMA, rows), col("n"), 128, 5, 512)
    batches = {}
    for row in plan.collect():
        batches.setdefault(row.batch_id, []).append(row)
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_counts = Counter()
    for batch in batches.values():
        (padded_length,) = {row.padded_length for row in batch}
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert max(row.n_tokens for row in batch) <= padded_length <= 512 / len(batch)
        partial_batch_counts[padded_length] += len(batch) < 512 // padded_length
    assert len(partial_batch_counts) == 5 and max(partial_batch_counts.values()) <= 1
    assert plan.agg(F.sum("n_tokens")).first()[0] == sum(n for _, n in rows)

    monkeypatch.setattr(length_buckets, "SEQUENCES_PER_SORT", 30)
    assert_rows_equal(
        plan_batches(table(LENGTHS_SCHEMA, rows).repartition(7), col("n"), 128, 5, 512),
        plan,
    )


def test_handles_empty_input_and_rejects_invalid_budget(table):
    assert plan_batches(table(LENGTHS_SCHEMA, []), col("n")).collect() == []
    with pytest.raises(ValueError, match="token_budget"):
        plan_batches(table(LENGTHS_SCHEMA, []), col("n"), max_length=9, token_budget=8)


def test_token_counts_match_reference_tokenizer(table, tokenizer):
    rng = random.Random(0)
    alphabet = [*"  \n\t\x1c a1.é🌸", "'s", "<|endoftext|>"]
    rows = [(i, "".join(rng.choices(alphabet, k=12))) for i in range(2000)]
    docs = table(DOCS_SCHEMA, [*rows, *EDGE_CASE_ROWS, (0, generate_text(0, 50_000))])
    for content, n in collect_rows(docs.select(text(), token_count(text()))):
        assert n == len(tokenizer.encode(content, add_special_tokens=False)), repr(
            content
        )


def test_padded_batches_preserve_all_tokens(table, tokenizer):
    rows = [
        *EDGE_CASE_ROWS,
        *((i, generate_text(i, 9 * i)) for i in range(20)),
        *[(7, generate_text(7, 70))] * 30,
    ]
    docs = with_conflicting_columns(table(DOCS_SCHEMA, rows), "tokens", "slot")
    tokens = array_append(token_ids(text()), END_OF_TEXT)
    actual, expected = Counter(), Counter()
    for batch in build_batches(docs, tokens, -1, 64, 4, token_budget=256).collect():
        assert len(batch.input_ids) * batch.padded_length <= 256
        for ids, (doc_id, start, n) in zip(
            batch.input_ids, batch.sequences, strict=True
        ):
            assert ids[n:] == [-1] * (batch.padded_length - n)
            actual[doc_id, start, *ids[:n]] += 1
    for doc_id, content in rows:
        ids = [
            *tokenizer.encode(content or "", add_special_tokens=False).ids,
            END_OF_TEXT,
        ]
        expected.update(
            (doc_id, offset, *ids[offset : offset + 64])
            for offset in range(0, len(ids), 64)
        )
    assert actual == expected


def test_rows_without_tokens_produce_no_batches(table):
    docs = table("doc_id long, ids array<int>", [(1, None), (2, [])])
    assert build_batches(docs, col("ids"), 0).collect() == []


def test_query_preserves_token_counts_per_document(spark, small, tokenizer):
    rows = collect_rows(
        queries.read_corpus_table(spark, small, "documents").select("doc_id", "text")
    )
    tokens_per_doc = (
        queries.padded_batches(spark, small).groupBy("doc_id").sum("n_tokens")
    )
    assert_rows_equal(
        tokens_per_doc, [(i, len(tokenizer.encode(content)) + 1) for i, content in rows]
    )

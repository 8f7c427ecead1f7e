import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabgauge.llm import queries, substring_dedup, suffixes
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.made_up import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    with_conflicting_columns,
)


def brute_force_dedup(texts: list[str | None], window: int) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and remaining bytes by counting every byte window."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + window]
        for data in encoded_texts
        for i in range(len(data) - window + 1)
    )
    results = []
    for data in encoded_texts:
        mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if window_counts[data[i : i + window]] > 1:
                mask[i : i + window] = b"x" * window
        spans = [{"start": m.start(), "end": m.end()} for m in re.finditer(b"x+", mask)]
        results.append(
            (
                spans,
                bytes(
                    byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
                ),
            )
        )
    return results


def assert_matches_brute_force(docs, rows: list[tuple], window: int, **options) -> None:
    actual = substring_dedup.remove_repeated_substrings(docs, window, **options)
    expected = brute_force_dedup([text for _, text in rows], window)
    assert_rows_equal(
        actual.select("doc_id", "removed_spans", "kept_bytes"),
        [(doc_id, *result) for (doc_id, _), result in zip(rows, expected)],
    )


@settings(max_examples=150, deadline=None, database=None)
@given(st.text("ab\0", min_size=20, max_size=200), st.integers(1, 20))
def test_tied_suffixes_match_sorted_duplicate_windows(text, depth):
    data = text.encode()
    starts = np.arange(len(text) - depth + 1)
    tied = suffixes.find_tied_suffixes(data, starts, np.zeros(len(starts)), depth)
    window_counts = Counter(data[i : i + depth] for i in starts)
    expected = sorted(
        window for window in window_counts.elements() if window_counts[window] > 1
    )
    assert [data[i : i + depth] for i in tied] == expected and len(set(tied)) == len(
        tied
    )


@settings(max_examples=150, deadline=None, database=None)
@given(st.text("ab", max_size=200), st.integers(1, 9), st.integers(0, 12))
def test_runs_cover_each_window_once_and_equal_windows_share_anchor(
    text, anchor_length, slack
):
    window = anchor_length + slack
    anchors = {}
    occurrences = Counter()
    for start, end, anchor, n in suffixes.anchor_runs(
        text.encode(), window, anchor_length
    ):
        assert start == len(anchors) and end - start < 3 * window
        anchors |= dict.fromkeys(range(start, end - window + 1), anchor)
        occurrences[anchor] += n
    assert len(anchors) == max(len(text) - window + 1, 0)
    for start, anchor in anchors.items():
        first_start = text.index(text[start : start + window])
        assert anchors[first_start] == anchor and (
            first_start == start or occurrences[anchor] > 1
        )


def test_handles_edge_case_long_and_self_repeating_texts(table):
    shared = "é" + "".join(random.Random(0).choices("abcdef", k=398))
    source_text = generate_text(1, 400)
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"<{shared}>"),
        (2, f"{generate_text(2, 30_000)}[{shared}]{generate_text(3, 9000)}"),
        (3, f"({shared[:-1]})"),
        (4, "z" * 400),
        (5, "y" * 401),
        (6, "tick tock " * 9000),
        (7, source_text[:300]),
        (8, source_text[300:600]),
        (9, source_text),
        *[(10, generate_text(4, 200))] * 2,
    ]
    docs = with_conflicting_columns(
        table(DOCS_SCHEMA, rows), "bytes", "removed_spans", "kept_bytes"
    )
    assert_matches_brute_force(docs, rows, 400)


@pytest.mark.parametrize("window", [9, 61])
def test_splitting_large_buckets_does_not_change_results(table, window):
    rng = random.Random(5)
    passage = generate_text(6, 40)

    def generate_noise() -> str:
        return "".join(rng.choices("abc", k=rng.randrange(30)))

    rows = [(i, generate_noise() + passage + generate_noise()) for i in range(90)]
    assert_matches_brute_force(
        table(DOCS_SCHEMA, rows).repartition(3), rows, window, pieces_per_bucket=2
    )


def test_split_buckets_respect_size_limit(table, nothing_fits_broadcast):
    passage = generate_text(7, 60)
    docs = table(
        DOCS_SCHEMA,
        [
            (i, f"{generate_text(i, 30)} {passage} {generate_text(-i, 31)}")
            for i in range(100, 300)
        ],
    )
    initial_length, *longer_lengths = substring_dedup._anchor_lengths(40)
    candidates_df = substring_dedup.checkpoint_table(
        substring_dedup._find_candidate_pieces(docs, 40, initial_length)
    )
    split_df = substring_dedup._split_large_buckets(
        candidates_df, 40, longer_lengths, limit=10
    )

    def max_bucket_size(df) -> int:
        return max(
            Counter(
                b for b, _ in set(collect_rows(df.select("bucket", "bytes")))
            ).values()
        )

    assert max_bucket_size(split_df) <= 10 < max_bucket_size(candidates_df)


def test_kept_text_drops_partial_utf8_characters(table):
    result = substring_dedup.remove_repeated_substrings(
        table(DOCS_SCHEMA, [(1, "1 same é!"), (2, "2 same ö?")]), 6
    )
    assert_rows_equal(
        result.select("kept_bytes", "kept_text"), [(b"1\xa9!", "1!"), (b"2\xb6?", "2?")]
    )


def test_handles_empty_input(table):
    assert (
        substring_dedup.remove_repeated_substrings(table(DOCS_SCHEMA, [])).collect()
        == []
    )


def test_removal_threshold_counts_bytes_not_words(spark, table, tmp_path):
    # Synthetic data: each passage appears in two documents, with a third as a no-overlap control.
    rows, expected = [], []
    for size in range(380, 420):
        passage = " ".join(f"{size}w{i}" for i in range(70))[:size]
        assert len(passage.split()) > 50
        for middle in (f"<{passage}>", f"[{passage}]", " "):
            doc_id = len(rows)
            text = generate_text(doc_id, 80) + middle + generate_text(1000 + doc_id, 80)
            n_removed = size if size >= 400 and passage in text else 0
            rows.append((doc_id, text))
            expected.append((doc_id, len(text.encode()), n_removed))
    table(DOCS_SCHEMA, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.repeated_substrings(spark, str(tmp_path))
    assert_rows_equal(result.select("doc_id", "n_bytes", "n_removed"), expected)


def test_query_matches_reference_on_corpus(spark, small):
    rows = collect_rows(
        queries.read_corpus_table(spark, small, "documents").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            rows, brute_force_dedup([t for _, t in rows], 400)
        )
        for size in [len(text.encode())]
    ]
    assert any(row[2] for row in expected)
    assert_rows_equal(queries.repeated_substrings(spark, small), expected)

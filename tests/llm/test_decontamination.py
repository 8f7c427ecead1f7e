import random
import re

import pytest

from tabgauge.llm import queries
from tabgauge.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import assert_rows_equal, run_sql
from tests.llm.made_up import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ["doc_id", "n_words", "hit_spans", "item_ids", "contaminated"]


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    results = []
    for doc_id, text in docs:
        words, item_ids = tokenize(text), set()
        hit_mask = bytearray(len(words))
        for n in set(map(len, ngram_index)):
            for start in range(len(words) - n + 1):
                if matched_ids := ngram_index.get(words[start : start + n]):
                    hit_mask[start : start + n], item_ids = (
                        b"x" * n,
                        item_ids | matched_ids,
                    )
        spans = [
            {"start": m.start(), "end": m.end()} for m in re.finditer(b"x+", hit_mask)
        ]
        results.append(
            (doc_id, len(words), spans, sorted(item_ids - {None}), bool(spans))
        )
    return results


def test_edge_case_documents_and_items_match_brute_force(table):
    item = " ".join(f"item{i}" for i in range(14))
    items = [
        (1, item),
        (1, item),
        (2, item[6:]),
        (3, None),
        (4, "?!"),
        (None, "SAID, twice"),
    ]
    items += [(5, "ho " * 12), (6, "i̇d")]
    rows = [
        *EDGE_CASE_ROWS,
        (
            1,
            f"{generate_text(0, 60_000)} {item.upper().replace(' ', '_-')} {generate_text(1, 20)}",
        ),
        (2, " ".join(item.split()[:9])),
        (3, " ".join(item.split()[:10])),
        (4, "ho " * 5000),
    ]
    docs = with_conflicting_columns(
        table(DOCS_SCHEMA, rows), "n_words", "item_ids", "contaminated", "hits"
    )
    result_df = find_contamination(
        docs, with_conflicting_columns(table(ITEMS_SCHEMA, items))
    )
    assert_rows_equal(
        result_df.select(RESULT_COLUMNS), brute_force_contamination(rows, items)
    )


@pytest.mark.parametrize(("gram_words", "shortest"), [(6, 10), (2, 10), (4, 7)])
def test_finds_all_overlaps_with_many_repeated_ngrams(table, gram_words, shortest):
    rng = random.Random(gram_words)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randrange(600)))) for i in range(150)]
    items = [(i, " ".join(rng.choices("ab", k=shortest + i))) for i in range(6)]
    result_df = find_contamination(
        table(DOCS_SCHEMA, rows), table(ITEMS_SCHEMA, items), gram_words=gram_words
    )
    assert_rows_equal(
        result_df.select(RESULT_COLUMNS), brute_force_contamination(rows, items)
    )


def test_only_contaminated_rows_are_dropped(table, nothing_fits_broadcast):
    clean_df = drop_contaminated(
        table(DOCS_SCHEMA, EDGE_CASE_ROWS), table(ITEMS_SCHEMA, [(1, "said twice")])
    )
    assert_rows_equal(clean_df, [row for row in EDGE_CASE_ROWS if row[0] != 9004])


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), (EDGE_CASE_ROWS, [])])
def test_empty_tables(table, rows, items):
    result_df = find_contamination(table(DOCS_SCHEMA, rows), table(ITEMS_SCHEMA, items))
    assert_rows_equal(
        result_df.select(RESULT_COLUMNS), brute_force_contamination(rows, items)
    )


def test_query_matches_reference_sql(spark, small):
    expected = run_sql(small, queries.BENCHMARK_OVERLAP_SQL)
    assert any(expected["contaminated"].to_pylist())
    assert_rows_equal(queries.benchmark_overlap(spark, small), expected)

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import lit, size

from tabgauge.llm import queries, secret_scan
from tabgauge.llm.secret_scan import SECRET_RULES, find_secrets, redact_secrets
from tests.comparing import assert_rows_equal, collect_by_key, collect_rows
from tests.llm.made_up import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    with_conflicting_columns,
)

# All credentials in this file are fake test values.
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HIGH_ENTROPY_TOKEN = "q7Lm2Xv9Rt4Kp8Wz3Nc6Hb1Jd5Fg0Ys/TeUiOaPl"
HEX_TOKEN = "c0ffee" * 4
CASES = {
    "assignment": ('API_KEY\' : "abc-123" token=short', [("assign", "abc-123")]),
    "two kinds at once": (
        f"🌸 secret={HEX_TOKEN}",
        [("assign", HEX_TOKEN), ("hex", HEX_TOKEN)],
    ),
    "too short": (f"{ACCESS_KEY[:-1]} {HEX_TOKEN[:-1]} paſſword=abcdefgh", []),
    "swallowed by a failed match": ("token=token:abcdefgh", []),
    "weak parts alone": (
        f"{HIGH_ENTROPY_TOKEN}\n\nuser: ann\n\npwd=hunter22\n\nhttps://example.com",
        [],
    ),
    "key pair": (
        f"{ACCESS_KEY}\n{HIGH_ENTROPY_TOKEN}",
        [("access", ACCESS_KEY), ("random", HIGH_ENTROPY_TOKEN)],
    ),
    "two weak parts": (
        "Uid=ann;Pwd=hunter22;",
        [("identifier", "ann"), ("key", "hunter22")],
    ),
    "connection string": (
        "db://ann:hunter22@db.example.com:5432/app",
        [
            ("identifier", "ann"),
            ("key", "hunter22"),
            ("endpoint", "db.example.com:5432"),
        ],
    ),
    "no complement": (
        f"https://example.com/ {HIGH_ENTROPY_TOKEN} {HEX_TOKEN}",
        [("hex", HEX_TOKEN)],
    ),
    "not its own complement": (f"client_id={HIGH_ENTROPY_TOKEN[:30]}", []),
    "another section": (
        f"{ACCESS_KEY}\n[other]\n{HIGH_ENTROPY_TOKEN}",
        [("access", ACCESS_KEY)],
    ),
    "just in reach": (
        f"{HIGH_ENTROPY_TOKEN}{' ' * 300}{ACCESS_KEY}",
        [("random", HIGH_ENTROPY_TOKEN), ("access", ACCESS_KEY)],
    ),
    "just out of reach": (
        f"{HIGH_ENTROPY_TOKEN}{' ' * 301}{ACCESS_KEY}",
        [("access", ACCESS_KEY)],
    ),
    "very long": (
        f"{generate_text(0, 99_000)} {'x' * 99_000} {ACCESS_KEY}",
        [("access", ACCESS_KEY)],
    ),
}


@pytest.fixture(scope="module")
def found(table) -> dict:
    docs = table(
        f"{DOCS_SCHEMA}, name string",
        [(None, text, name) for name, (text, _) in CASES.items()],
    )
    return collect_by_key(
        find_secrets(with_conflicting_columns(docs, "secret_spans", "kind", "scope")),
        "name",
    )


@pytest.mark.parametrize("name", CASES)
def test_reports_expected_secret_spans(found, name):
    text, expected = CASES[name]
    assert [
        (s.kind, text[s.start : s.end]) for s in found[name].secret_spans
    ] == expected


def test_binned_join_matches_pairwise_comparison(table):
    rng = random.Random(0)
    fragments = [
        ACCESS_KEY,
        HIGH_ENTROPY_TOKEN,
        HEX_TOKEN * 4,
        "user=ann",
        "pwd=hunter22",
        "host=a.example",
        "\n\n",
    ]
    texts = [
        "".join(
            fragment + " " * rng.randint(1, 40)
            for fragment in rng.choices(fragments, k=12)
        )
        for _ in range(200)
    ]
    for row in find_secrets(
        table(DOCS_SCHEMA, list(enumerate(texts))), reach=25
    ).collect():
        parts = secret_scan._extract_parts(row.text)
        expected = {
            (kind, start, end)
            for kind, start, end, scope in parts
            for other_kind, other_start, other_end, other_scope in parts
            if not SECRET_RULES[kind].completed_by
            or other_kind in SECRET_RULES[kind].completed_by
            and (
                scope == other_scope and max(other_start - end, start - other_end) <= 25
            )
        }
        assert sorted(map(tuple, row.secret_spans)) == sorted(expected)


def test_redacts_only_detected_secrets(table):
    rows = [*EDGE_CASE_ROWS, *[(1, f'é token="{HEX_TOKEN}.x" and {ACCESS_KEY}')] * 2]
    docs = table(DOCS_SCHEMA, rows).withColumn("n", lit(-1))
    redacted = redact_secrets(docs, length_column="n")
    expected_text = 'é token="[REDACTED]" and [REDACTED]'
    assert_rows_equal(
        redacted,
        [
            *((*row, -1) for row in EDGE_CASE_ROWS),
            *[(1, expected_text, len(expected_text))] * 2,
        ],
    )
    assert find_secrets(redacted).filter(size("secret_spans") > 0).isEmpty()


def test_handles_empty_input(table):
    assert find_secrets(table(DOCS_SCHEMA, [])).collect() == []


def test_digest_includes_variable_name_in_assignment_span(spark, table, tmp_path):
    texts = [f'🌸 Token = "{HEX_TOKEN}" {ACCESS_KEY}', "token=token:abcdefgh", None]
    table(DOCS_SCHEMA, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [(0, 1, "assign:2:35,hex:11:35,access:37:57"), (1, 0, ""), (2, 0, "")]
    assert_rows_equal(
        queries.secret_findings(spark, str(tmp_path)),
        [
            (i, n, n, n, hashlib.sha256(text.encode()).hexdigest(), text)
            for i, n, text in expected
        ],
    )


def test_query_matches_reference_on_corpus(spark, data_dir):
    corpus_dir = f"{data_dir}/sf0.01"
    key_names = "password|passwd|secret|token|api_?key"
    base_rules = [
        (
            "assign",
            rf"""(?ai)({key_names})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    expected = []
    for doc_id, text, *_ in collect_rows(
        queries.read_corpus_table(spark, corpus_dir, "documents")
    ):
        spans_by_kind = [
            [
                (kind, *m.span())
                for m in re.finditer(pattern, text)
                if len(m[group]) >= min_length
            ]
            for kind, pattern, group, min_length in base_rules
        ]
        spans = sorted(sum(spans_by_kind, []), key=lambda span: span[1])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append((doc_id, *map(len, spans_by_kind), digest, serialized))
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.secret_findings(spark, corpus_dir), expected)

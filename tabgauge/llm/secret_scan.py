"""Secret detection, including multi-part credentials whose parts look harmless in isolation.

Usernames, high-entropy strings and hostnames are common in ordinary text. These weak parts are
reported only when a complementary part occurs nearby in the same scope: a paragraph, or a
section of a configuration file.
"""

import math
import re
from bisect import bisect_right
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tabgauge.llm.batches import apply_text_udf, iter_arrow_rows
from tabgauge.llm.documents import (
    KEY,
    join_findings,
    null_as_empty_array,
    text,
    with_key,
)
from tabgauge.llm.scratch import checkpoint_table

PROXIMITY_CHARS = 300
PLACEHOLDER = "[REDACTED]"
MIN_RANDOM_ENTROPY = 3.8


class SecretRule(NamedTuple):
    """Detection rule for a credential part. The span is the last capture group, or the whole match."""

    patterns: tuple[str, ...]
    min_length: int
    completed_by: tuple[str, ...] = ()


_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
# Rules without ``completed_by`` are standalone, and their matches are always reported. The others
# are weak, and their matches are dropped if they overlap a match from an earlier rule.
SECRET_RULES = {
    "assign": SecretRule(
        (
            rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([\w+/.=-]+)",
        ),
        6,
    ),
    "access": SecretRule((r"AKIA[A-Z0-9]+",), 20),
    "hex": SecretRule((r"[0-9a-f]{24,}",), 24),
    "identifier": SecretRule(
        (
            rf"(?i:user(?:_?name)?|login|\buid|(?:client|app|key|user)[_ ]?id){_ASSIGNMENT_PATTERN}([\w.@+-]+)",
            rf"(?i:account_?(?:name|s?id)){_ASSIGNMENT_PATTERN}([\w.@+-]+)",
            r"://([\w.%+-]+):[^\s/@]+@",
            r"\bASIA[A-Z0-9]{16}\b",
        ),
        2,
        ("assign", "hex", "key", "random"),
    ),
    "key": SecretRule(
        (
            rf"""(?i:pwd|(?:\b|_)pass|passphrase|credential|[a-z_]key){_ASSIGNMENT_PATTERN}([^\s"';,\[]+)""",
            r"://[\w.%+-]+:([^\s/@]+)@",
        ),
        6,
        ("access", "identifier", "endpoint"),
    ),
    "endpoint": SecretRule(
        (
            r"://(?:[^\s/@]+@)?([\w.-]+(?::\d+)?)",
            rf"(?i:host(?:_?name)?|server|endpoint){_ASSIGNMENT_PATTERN}([\w-]+\.[\w.-]+(?::\d+)?)",
        ),
        3,
        ("assign", "key"),
    ),
    "random": SecretRule((r"[\w+/-]{20,}=*",), 20, ("access", "identifier")),
}
STANDALONE_KINDS = [
    kind for kind, rule in SECRET_RULES.items() if not rule.completed_by
]
# A blank line, or the line break before a section heading such as [profile].
SCOPE_BREAK = r"\n(?=[ \t\r]*\n|\[[\w .:-]+\][ \t\r]*\n)"


def find_secrets(
    docs: DataFrame, reach: int = PROXIMITY_CHARS, whole_matches: bool = False
) -> DataFrame:
    """Add a ``secret_spans`` column with the (kind, start, end) of each detected credential part.

    Offsets are zero-based code points, end exclusive. Spans are sorted by start and then in
    ``SECRET_RULES`` order; standalone spans may overlap. Null and empty texts get an empty array.

    Args:
        docs: Documents to scan.
        reach: Maximum number of characters between a weak part and its complement.
        whole_matches: If true, standalone spans cover the whole regex match, so an assignment
            includes its variable name. Otherwise they cover only the secret value.
    """
    joined = join_findings(
        docs, _find_secret_spans(docs, reach, "secret_spans", whole_matches)
    )
    return joined.withColumn("secret_spans", null_as_empty_array("secret_spans"))


def redact_secrets(
    docs: DataFrame, reach: int = PROXIMITY_CHARS, length_column: str | None = None
) -> DataFrame:
    """Replace each contiguous range of ``text`` detected by ``find_secrets`` with a placeholder.

    For redacted rows, ``length_column`` is set to the new text length. All other rows, including
    those with null text, are unchanged.
    """
    joined = join_findings(docs, _find_secret_spans(docs, reach, "_spans"))
    spans = col("_spans")
    redacted = apply_text_udf(_redact, "string", when(spans.isNotNull(), text()), spans)
    joined = joined.withColumn("text", coalesce(redacted, col("text")))
    if length_column:
        length = when(spans.isNotNull(), F.length("text")).otherwise(col(length_column))
        joined = joined.withColumn(length_column, length)
    return joined.drop("_spans")


def _find_secret_spans(
    docs: DataFrame, reach: int, output_column: str, whole_matches: bool = False
) -> DataFrame:
    """Collect secret spans by ``KEY`` into ``output_column``, omitting documents with no findings."""
    if reach < 1:
        raise ValueError("reach must be positive")
    parts = with_key(docs).select(*KEY, inline(_candidate_parts(text(), whole_matches)))
    parts = checkpoint_table(parts.distinct())
    findings = parts.filter(col("kind").isin(STANDALONE_KINDS)).union(
        _confirm_weak_parts(parts, reach)
    )

    rank = array_position(lit(list(SECRET_RULES)), col("kind"))
    sorted_spans = sort_array(
        collect_set(struct("start", rank.alias("rank"), "kind", "end"))
    )
    spans = transform(
        sorted_spans,
        lambda span: struct(*(span[f].alias(f) for f in ("kind", "start", "end"))),
    )
    return findings.groupBy(*KEY).agg(spans.alias(output_column))


def _confirm_weak_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Return the weak parts that have a complement within ``reach``, using a binned interval join.

    Complements are pre-aggregated to one interval per kind and bin to avoid enumerating pairs of
    parts. The result is still exact, because any gap within a bin is shorter than ``reach``.
    """

    def explode_bins(low: Column, high: Column) -> Column:
        return explode(sequence(floor(low / reach), floor(high / reach)))

    start, end = col("start"), col("end")
    complement_intervals = (
        parts.withColumn("bin", explode_bins(start, end))
        .groupBy(*KEY, "scope", "bin", col("kind").alias("complement"))
        .agg(F.min(start).alias("low"), F.max(end).alias("high"))
    )
    complement_kinds = coalesce(
        *(
            when(col("kind") == kind, lit(list(rule.completed_by)))
            for kind, rule in SECRET_RULES.items()
            if rule.completed_by
        )
    )
    weak_parts = parts.withColumn("complement", explode(complement_kinds))
    weak_parts = weak_parts.withColumn("bin", explode_bins(start - reach, end + reach))
    in_range = (col("low") <= end + reach) & (col("high") >= start - reach)
    confirmed = weak_parts.join(
        complement_intervals, [*KEY, "scope", "bin", "complement"]
    ).filter(in_range)
    return confirmed.select(parts.columns)


def _candidate_parts(text_column: Column, whole_matches: bool) -> Column:
    combined_pattern = "|".join(
        pattern for rule in SECRET_RULES.values() for pattern in rule.patterns
    )
    fields = [
        ("kind", pa.string()),
        *((name, pa.int64()) for name in ("start", "end", "scope")),
    ]

    def extract_candidate_parts(texts: pa.Array) -> pa.Array:
        # Prefilter in linear time so the backtracking regex engine skips texts with no matches.
        candidates = pc.if_else(
            pc.match_substring_regex(texts, combined_pattern), texts, None
        )
        parts = [
            _extract_parts(doc, whole_matches) if doc else []
            for (doc,) in iter_arrow_rows([candidates])
        ]
        return pa.array(parts, pa.list_(pa.struct(fields)))

    result_type = "array<struct<kind: string, start: long, end: long, scope: long>>"
    return arrow_udf(extract_candidate_parts, result_type)(text_column)


def _extract_parts(
    content: str, whole_matches: bool = False
) -> list[tuple[str, int, int, int]]:
    scope_breaks = [match.start() for match in re.finditer(SCOPE_BREAK, content)]
    covered = bytearray(len(content))
    parts = []
    for kind, rule in SECRET_RULES.items():
        for pattern in rule.patterns:
            for match in re.finditer(pattern, content, re.ASCII):
                start, end = match.span(match.lastindex or 0)
                if (
                    end - start < rule.min_length
                    or rule.completed_by
                    and any(covered[start:end])
                ):
                    continue
                if kind != "random" or _looks_random(match[0]):
                    covered[start:end] = b"\1" * (end - start)
                    if whole_matches and not rule.completed_by:
                        start = match.start()
                    parts.append((kind, start, end, bisect_right(scope_breaks, start)))
    return parts


def _looks_random(value: str) -> bool:
    """Return whether the value has mixed case, digits, and entropy too high for a word or a path."""
    if not all(
        any(map(predicate, value))
        for predicate in (str.isdigit, str.isupper, str.islower)
    ):
        return False
    probabilities = [count / len(value) for count in Counter(value).values()]
    return -sum(p * math.log2(p) for p in probabilities) >= MIN_RANDOM_ENTROPY


def _redact(content: str | None, spans: list[dict]) -> str | None:
    if content is None:
        return None
    segments, cursor = [], 0
    for span in spans:
        if span["start"] > cursor or not segments:
            segments += [content[cursor : span["start"]], PLACEHOLDER]
        cursor = max(cursor, span["end"])
    return "".join([*segments, content[cursor:]])

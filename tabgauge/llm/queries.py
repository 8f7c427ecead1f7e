"""Predefined ``(spark, folder)`` queries that run each operator over a folder of corpus tables.

They read ``documents``, ``labels``, ``benchmark`` and ``pages``, and summarise long outputs as
counts and digests that are easy to compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from tabgauge.llm.decontamination import find_contamination
from tabgauge.llm.documents import covered_length, text, text_bytes
from tabgauge.llm.html_extraction import extract_main_text
from tabgauge.llm.length_buckets import plan_batches
from tabgauge.llm.ordinal_quality import fit_ordinal_model
from tabgauge.llm.pitman_yor import score_documents
from tabgauge.llm.quality_rules import evaluate_quality
from tabgauge.llm.secret_scan import STANDALONE_KINDS, find_secrets
from tabgauge.llm.simhash import near_duplicate_groups
from tabgauge.llm.substring_dedup import remove_repeated_substrings
from tabgauge.llm.tokens import token_count

JUNK, TOXIC, CLEAN = 0, 1, 2

# DuckDB equivalent of ``benchmark_overlap``, written as a plain join of all n-gram windows.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
item_windows AS (
    SELECT DISTINCT id AS item_id, least(len(words), 10) AS n,
           unnest([array_to_string(words[i + 1:i + n], ' ') FOR i IN range(len(words) - n + 1)])
               AS passage
    FROM texts WHERE is_item AND len(words) > 0
),
document_windows AS (
    SELECT id, unnest(range(len(words) - n + 1)) AS start,
           unnest([array_to_string(words[i + 1:i + n], ' ') FOR i IN range(len(words) - n + 1)])
               AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM item_windows)) AS n FROM texts)
    WHERE NOT is_item
),
hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (
        SELECT id, item_id, unnest(range(start, start + n)) AS word
        FROM document_windows JOIN item_windows USING (passage)
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Map labels to ordinal grades (junk < well-formed but toxic < clean), or null if none applies."""
    is_well_formed = col("quality") == 1
    grade = (
        when(~is_well_formed, JUNK)
        .when(is_well_formed & (col("toxic") == 1), TOXIC)
        .when(is_well_formed & (col("toxic") == 0), CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def batch_documents(docs: DataFrame) -> DataFrame:
    """Plan padded batches of BPE tokens, with an end-of-text token after each document."""
    return plan_batches(docs, token_count(text()) + 1)


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document is in repeated 400-byte substrings, and a digest of the rest."""
    return remove_repeated_substrings(
        read_corpus_table(spark, folder, "documents")
    ).select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        covered_length("removed_spans").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and ``kept`` flag."""
    docs = read_corpus_table(spark, folder, "documents")
    model = fit_ordinal_model(
        docs, labels_to_ratings(read_corpus_table(spark, folder, "labels"))
    )
    return model.grade(docs, CLEAN).select(
        "doc_id", "expected_grade", "tail_probability", "kept"
    )


def padded_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the length bucket, batch and slot of every sequence in each document."""
    return batch_documents(read_corpus_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarise the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        covered_length("hit_spans").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's rule statistics, anomaly score and ``kept`` flag."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = evaluate_quality(docs, labels)
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability under a language model trained on 80% of the corpus."""
    is_holdout = crc32(col("doc_id").cast("string")) % 5 == 1
    is_train = ~is_holdout.eqNullSafe(True)
    return score_documents(read_corpus_table(spark, folder, "documents"), is_train)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus_table(spark, folder, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the standalone ones."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secret_spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return find_secrets(
        read_corpus_table(spark, folder, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STANDALONE_KINDS
        ),
        sha2(format_spans(filter_spans(*STANDALONE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secret_spans")).alias("spans"),
    )

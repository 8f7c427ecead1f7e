import re

import numpy as np
from pyspark.sql.functions import avg, col, expr, lit

from tabgauge.llm import quality_rules, queries
from tabgauge.llm.isolation_forest import fit_isolation_forest
from tests.comparing import assert_rows_equal, collect_by_key, collect_rows
from tests.llm.made_up import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_statistics(text: str | None) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = (text or "").split("\n")
    trigram_starts = {}
    for i in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[i : i + 3]), []).append(i)
    n_repeat_words = len(
        {
            i + j
            for starts in trigram_starts.values()
            if starts[1:]
            for i in starts
            for j in range(3)
        }
    )
    return (
        len(words),
        len("".join(words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(
            line in lines[:i]
            for i, line in enumerate(lines)
            if re.search(word_pattern, line)
        ),
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def test_statistics_match_manual_calculation(table):
    docs = table(DOCS_SCHEMA, [(1, "the É# 12\n \n \nthe É# 12\nthe É# 12\r\nOK |")])
    stats = quality_rules.rule_statistics(docs).select(*quality_rules.STATISTICS)
    assert_rows_equal(stats, [(11, 24, 4, 1, 9, 2, 4, 3, 4)])


def test_handles_edge_case_rows_and_fixed_rule_boundaries(table):
    words = [f"w{i}" for i in range(50)]
    texts = [words, words[:49], words[:25] + ["x"] * 25, words[:24] + ["x"] * 26]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(map(" ".join, texts)),
        (7, generate_text(0, 100_000)),
    ]
    docs = with_conflicting_columns(
        table(DOCS_SCHEMA, rows), "n_words", "kept", "quality", "good"
    )
    result = quality_rules.evaluate_quality(
        docs, table(LABELS_SCHEMA, [(None, 1), (0, None), (77, 0)])
    )
    assert_rows_equal(
        result.select("doc_id", *BASE_COLUMNS),
        [(i, *compute_base_statistics(text)) for i, text in rows],
    )
    assert result.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_isolation_forest_scores_outliers_higher_regardless_of_partitioning(spark):
    points = spark.range(2000).withColumn("v", expr("array(sin(id), cos(7 * id), 1)"))
    first, second = (
        fit_isolation_forest(df, col("v"), ["id"], n_trees=50).score_points(
            np.array([[0.1, 0.2, 1], [9, -9, 1]])
        )
        for df in (points, points.repartition(5))
    )
    assert first[0] < 0.56 and first[0] < first[1] and list(first) == list(second)


def test_labels_calibrate_anomaly_threshold(table):
    rows = [(i, generate_text(i, 200)) for i in range(200)]
    rows += [
        (i, generate_text(i, 200).upper().replace(" ", "!! ")) for i in range(200, 206)
    ]
    docs = table(DOCS_SCHEMA, rows).withColumn("kept", lit("mine"))
    for outlier_label, n_kept in ((0, 200), (1, 206)):
        labels = [(i, 1 if i < 200 else outlier_label) for i, _ in rows] + [
            (0, 0),
            (0, 1),
        ]
        filtered = quality_rules.drop_low_quality(docs, table(LABELS_SCHEMA, labels))
        assert_rows_equal(filtered, [(*row, "mine") for row in rows[:n_kept]])


def test_handles_empty_and_single_document_inputs(table):
    for rows in ([], [(1, generate_text(0, 60))]):
        assert_rows_equal(
            quality_rules.drop_low_quality(
                table(DOCS_SCHEMA, rows), table(LABELS_SCHEMA, [])
            ),
            rows,
        )


def test_accuracy_on_held_out_labels(spark, data_dir):
    docs, labels = (
        queries.read_corpus_table(spark, f"{data_dir}/sf0.01", name)
        for name in ("documents", "labels")
    )
    evaluated = quality_rules.evaluate_quality(docs, labels.filter("doc_id % 2 = 0"))
    held_out = evaluated.filter("NOT base_failed").join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = collect_by_key(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))), "quality"
    )
    assert keep_rates[1][1] > 0.95 and keep_rates[0][1] < 0.25


def test_query_matches_reference_on_corpus(spark, small):
    rows = collect_rows(
        queries.read_corpus_table(spark, small, "documents").select("doc_id", "text")
    )
    result = queries.rule_verdicts(spark, small).select("doc_id", *BASE_COLUMNS)
    assert_rows_equal(
        result, [(doc_id, *compute_base_statistics(text)) for doc_id, text in rows]
    )

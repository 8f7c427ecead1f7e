import math
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, lit

from tabgauge.llm import queries
from tabgauge.llm.hashed_text import hashed_features
from tabgauge.llm.ordinal_quality import OrdinalModel, fit_ordinal_model
from tests.comparing import assert_rows_equal, collect_by_key
from tests.llm.made_up import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    with_conflicting_columns,
)

RATINGS_SCHEMA = "doc_id long, grade int"
GRADE_MARKERS = {1: "dreadful", 2: "middling", 4: "decent", 5: "splendid"}
RESULT_COLUMNS = ["expected_grade", "tail_probability", "kept"]


@pytest.fixture(scope="module")
def reviews(table):
    grades = list(GRADE_MARKERS) * 100
    rows = [
        (i, f"{generate_text(i, 60)} {GRADE_MARKERS[grade]}", grade)
        for i, grade in enumerate(grades)
    ]
    return table(f"{DOCS_SCHEMA}, grade int", rows)


def extract_unhashed_features(text: str) -> set:
    runs = groupby(text.lower(), lambda char: (char.isalnum(), char.isspace()))
    tokens = ["".join(run) for (_, is_space), run in runs if not is_space]
    stems = {
        ("stem", token[:n]) for token in tokens for n in range(3, min(len(token), 8))
    }
    n_repeats = len(tokens[1:]) - len(set(pairwise(tokens)))
    return {*tokens, *stems, *range(10 * n_repeats // max(len(tokens), 1))}


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(*[st.text("aAbé1İ.!🌸 \n\xa0", max_size=60)] * 2)
def test_hashing_preserves_feature_counts_and_overlap(first, second):
    hashed = [set(hashed_features(text, 2**31).tolist()) for text in (first, second)]
    unhashed = [extract_unhashed_features(text) for text in (first, second)]
    assert list(map(len, hashed)) == list(map(len, unhashed))
    assert len(hashed[0] & hashed[1]) == len(unhashed[0] & unhashed[1])


def test_generalizes_to_unseen_forms_of_marker_words(table):
    grades = list(GRADE_MARKERS) * 100
    rows = [
        (i, f"{generate_text(i, 60)} {GRADE_MARKERS[grade]}{i}", grade)
        for i, grade in enumerate(grades)
    ]
    docs = table(f"{DOCS_SCHEMA}, grade int", rows)
    graded = fit_ordinal_model(docs, docs.filter("doc_id < 300")).grade(
        docs, min_grade=4
    )
    assert all(
        row.kept == (row.grade >= 4) for row in graded.filter("doc_id >= 300").collect()
    )


def test_expected_grade_and_tail_probability_match_manual_calculation(table):
    model = OrdinalModel(np.zeros(8), (-math.log(3), math.log(4)), (0.0, 1.0, 5.0))
    docs = table(DOCS_SCHEMA, [(1, "any")])
    for min_grade, tail_prob in ((0, 1.0), (1, 0.75), (2, 0.2), (6, 0.0)):
        assert_rows_equal(
            model.grade(docs, min_grade).select(RESULT_COLUMNS),
            [(1.55, tail_prob, tail_prob >= 0.5)],
        )


def test_grades_are_recovered_on_held_out_documents(reviews):
    model = fit_ordinal_model(reviews, reviews.filter("doc_id < 300"))
    assert model.grades == (1, 2, 4, 5) and list(model.thresholds) == sorted(
        model.thresholds
    )
    for row in model.grade(reviews.filter("doc_id >= 300"), min_grade=4).collect():
        assert row.expected_grade == pytest.approx(row.grade, abs=0.4)
        assert row.kept == (row.grade >= 4)


def test_constant_text_predicts_marginal_grade_distribution(table):
    ratings = table(RATINGS_SCHEMA, list(enumerate([0] * 20 + [1] * 30 + [2] * 50)))
    docs = ratings.withColumn("text", lit("all alike"))
    row = fit_ordinal_model(docs, ratings).grade(docs, 1).first()
    assert (row.expected_grade, row.tail_probability) == pytest.approx(
        (1.3, 0.8), abs=0.01
    )


def test_capped_training_sample_is_independent_of_partitioning(reviews):
    first, second = (
        fit_ordinal_model(df, df, max_rated=80)
        for df in (reviews, reviews.repartition(7))
    )
    assert (
        first.thresholds == second.thresholds
        and (first.weights == second.weights).all()
    )


def test_handles_edge_case_documents_and_ratings(table):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(0, 100_000))]
    docs = with_conflicting_columns(
        table(DOCS_SCHEMA, rows), "grade", "features", *RESULT_COLUMNS
    )
    ratings = [
        (9001, 0),
        (9004, 7),
        (9004, 1),
        (9005, 1),
        (1, 1),
        (None, 9),
        (9002, None),
        (5, 3),
    ]
    model = fit_ordinal_model(docs, table(RATINGS_SCHEMA, ratings))
    graded = model.grade(docs, 1).collect()
    assert model.grades == (0, 1) and len(graded) == len(rows)
    assert all(row.kept == bool((row.text or "").strip()) for row in graded)


def test_handles_single_grade_and_empty_inputs(table):
    docs = table(DOCS_SCHEMA, [(1, "text")])
    for ratings, expected in (([(1, 3)], (3.0, 1.0, True)), ([], (None, None, True))):
        model = fit_ordinal_model(docs, table(RATINGS_SCHEMA, ratings))
        assert_rows_equal(model.grade(docs, 2).select(RESULT_COLUMNS), [expected])
    empty_df = table(DOCS_SCHEMA, [])
    assert (
        fit_ordinal_model(empty_df, table(RATINGS_SCHEMA, [(1, 3)]))
        .grade(empty_df, 2)
        .collect()
        == []
    )


def test_accuracy_on_held_out_labels(spark, data_dir):
    docs, labels = (
        queries.read_corpus_table(spark, f"{data_dir}/sf0.1", name)
        for name in ("documents", "labels")
    )
    ratings = queries.labels_to_ratings(labels)
    is_held_out = col("doc_id") % 4 == 0
    model = fit_ordinal_model(docs, ratings.filter(~is_held_out))
    graded = model.grade(
        docs.join(ratings.filter(is_held_out), "doc_id"), queries.CLEAN
    )
    keep_rates = collect_by_key(
        graded.groupBy("grade").agg(avg(col("kept").cast("int"))), "grade"
    )
    assert keep_rates[queries.CLEAN][1] > 0.97 and keep_rates[queries.JUNK][1] < 0.05
    assert keep_rates[queries.TOXIC][1] < 0.2


def test_query_grades_every_document(spark, small):
    graded = collect_by_key(queries.quality_grades(spark, small), "doc_id")
    assert len(graded) == queries.read_corpus_table(spark, small, "documents").count()
    assert all(
        2 * row.tail_probability <= row.expected_grade <= 2 for row in graded.values()
    )

import re

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tabgauge.llm import queries, scratch
from tabgauge.llm.licenses import scan_licenses
from tests.comparing import assert_rows_equal, collect_by_key
from tests.llm.made_up import DOCS_SCHEMA, EDGE_CASE_ROWS, generate_text

QUESTION = " ".join(f"question{i}" for i in range(12))


@pytest.fixture(scope="module")
def folder(table, tmp_path_factory) -> str:
    """Write a corpus of 100 clean documents plus cases for each stage. The password is fake."""
    rows = [(i, generate_text(i, 400)) for i in range(100)]
    rows += [
        *EDGE_CASE_ROWS,
        (100, generate_text(100, 400).upper().replace(" ", "### ")),
        rows[0],
        (101, rows[1][1]),
        (102, generate_text(102, 20_000)),
        (103, f"{generate_text(102, 20_000)} again"),
        (104, f"{generate_text(104, 900)} {QUESTION}"),
        (105, f"{generate_text(105, 900)} password=hunter22"),
    ]
    tables = {
        "documents": table(DOCS_SCHEMA, rows).withColumns(
            {"n_chars": length("text").cast("long"), "kept": lit(None).cast("string")}
        ),
        "labels": table(
            "doc_id long, quality int", [(i, int(i != 100)) for i in range(106)]
        ),
        "benchmark": table("item_id long, text string", [(1, QUESTION)]),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_produces_expected_output(spark, folder, tmp_path):
    batches = corpus_pipeline.run_with_output(spark, folder, str(tmp_path))
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    extra_ids_by_stage = [
        [0, 101, 102, 103, 104, 105],
        [102, 104, 105],
        [102, 105],
        [102, 105],
    ]
    for docs, extra_ids in zip(stage_outputs, extra_ids_by_stage, strict=True):
        assert (
            docs.dtypes == queries.read_corpus_table(spark, folder, "documents").dtypes
        )
        assert_rows_equal(
            docs.select("doc_id"), [(i,) for i in [*range(100), *extra_ids]]
        )

    final_docs = collect_by_key(stage_outputs[-1], "doc_id")
    assert final_docs[105].text.endswith("password=[REDACTED]") and final_docs[
        7
    ].text == generate_text(7, 400)
    assert all(row.n_chars == len(row.text) for row in final_docs.values())
    assert {
        row.doc_id for row in batches.where("batch_id IS NOT NULL").collect()
    } == set(final_docs)


def test_resumes_from_failed_stage(spark, folder, tmp_path, monkeypatch):
    def make_filter_stages(*conditions: str) -> list[tuple]:
        return [
            (
                f"stage_{i}",
                lambda spark, docs, folder, condition=condition: docs.where(condition),
            )
            for i, condition in enumerate(conditions)
        ]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        make_filter_stages("doc_id < 4", "1 / (doc_id - 3) < 0"),
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        corpus_pipeline.run_with_output(spark, folder, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", make_filter_stages("false", "doc_id > 1")
    )
    resumed_df = corpus_pipeline.run_with_output(
        spark, folder, str(tmp_path), resume=True
    )
    assert_rows_equal(resumed_df.select("doc_id"), [(2,), (3,)])
    assert corpus_pipeline.run_with_output(spark, folder, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, folder, stage):
    empty_df = queries.read_corpus_table(spark, folder, "documents").where("doc_id < 0")
    assert stage(spark, empty_df, folder).collect() == []


def test_decontamination_and_license_scan_avoid_udfs_and_cross_joins(
    spark, small, table, capsys, monkeypatch
):
    materialize = scratch.materialize
    monkeypatch.setattr(
        scratch, "materialize", lambda df: df.explain() or materialize(df)
    )
    queries.benchmark_overlap(spark, small).explain()
    scan_licenses(
        table("repo string, path string, text string", [("r", "f", "t")])
    ).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_checkpointing_restores_session_config(spark):
    original_value = spark.conf.get(scratch.SHUFFLE_CLEANUP_CONF)
    assert scratch.checkpoint_table(spark.range(9).repartition(2)).count() == 9
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP_CONF) == original_value

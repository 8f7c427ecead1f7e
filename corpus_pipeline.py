"""Corpus preparation pipeline: filter, deduplicate, decontaminate, redact and batch documents.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input schema.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabgauge.llm.decontamination import drop_contaminated
from tabgauge.llm.quality_rules import drop_low_quality
from tabgauge.llm.queries import batch_documents, read_corpus_table
from tabgauge.llm.secret_scan import redact_secrets
from tabgauge.llm.simhash import drop_near_duplicates
from tabgauge.scale.reuse import new_folder
from tabgauge.sources.tables import write_once, write_report


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or statistical outliers."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars`` if the column exists."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def batch(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the documents' tokens to length-bucketed batches."""
    return batch_documents(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("packing", batch),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the batch plan.

    Each stage's output is saved under its name in a new directory in ``spark.checkpoint.dir``.
    """
    return run_with_output(spark, sf_dir, new_folder(spark, "corpus"))


def run_with_output(
    spark: SparkSession, sf_dir: str, output: str, resume: bool = False
) -> DataFrame:
    """Run the pipeline, saving each stage in ``output``. Training texts are in ``secret_scans``.

    With ``resume``, fully written stages are read back instead of recomputed. Only use it with a
    directory that has never held stage outputs for a different input.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        run_stage = partial(stage, spark, docs, sf_dir)
        path = f"{output}/{name}"
        docs = (
            write_once(spark, path, run_stage)
            if resume
            else write_report(run_stage(), path)
        )
    return docs

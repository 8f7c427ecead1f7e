"""Document join keys, so findings can be computed without carrying the text and joined back."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from tabgauge.llm.scratch import checkpoint_table
from tabgauge.scale.joins import join_lookup

KEY = ["_document", "_version"]


def text() -> Column:
    """Return the text, with null as empty and invalid UTF-8 as the replacement character."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary")


def with_key(docs: DataFrame) -> DataFrame:
    """Add the non-null ``KEY`` columns, which distinguish different texts with the same id.

    Rows with identical id and text get the same key, and therefore the same findings.
    """
    row_hash = xxhash64(col("doc_id"), col("text"))
    doc_key = coalesce(col("doc_id").cast("long"), row_hash)
    return docs.withColumns(dict(zip(KEY, (doc_key, F.hash(row_hash)))))


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join findings, which have at most one row per ``KEY``. Unmatched documents get nulls."""
    finding_cols = [name for name in findings.columns if name not in KEY]
    return with_key(docs).drop(*finding_cols).join(findings, KEY, "left").drop(*KEY)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose ``KEY`` appears in ``rejected``, using an anti join."""
    keys = checkpoint_table(rejected.select(*KEY).distinct())
    return join_lookup(with_key(docs), keys, KEY, "left_anti").drop(*KEY)


def null_as_empty_array(name: str) -> Column:
    """Replace nulls in an array column with empty arrays."""
    return coalesce(col(name), array())


def covered_length(spans: Column | str) -> Column:
    """Return the total length of the disjoint (start, end) spans in an array."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )

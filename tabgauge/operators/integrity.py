"""Single-table integrity checks: constant columns, malformed text, duplicates and label conflicts.

Each check returns a DataFrame with a ``status`` per row. Checks that accept ``counts`` can reuse
the precomputed counts from a ``census.Census`` to avoid scanning the table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnan,
    least,
    length,
    lit,
    percentile,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StringType

from tabgauge.functions.columns import (
    FLOATING_TYPES,
    column,
    columns_of_type,
    weighted_mode,
    has_type,
    total,
)
from tabgauge.functions.hashing import fingerprint
from tabgauge.functions.strings import (
    base_form,
    looks_numeric,
    only_symbols,
    spells_missing,
)
from tabgauge.functions.verdicts import FAIL, WARN, fail_if, warn_if
from tabgauge.limits import Limits
from tabgauge.operators.counts import as_text, distinct_counts, value_counts
from tabgauge.operators.distributions import is_out_of_bounds
from tabgauge.operators.reshape import column_names, melt, alias_columns, union_all
from tabgauge.scale.joins import join_lookup, join_per_column
from tabgauge.scale.reuse import materialize

LENGTH_BOUND_QUANTILES = (0.03, 0.97)
LENGTH_MARGIN = 4


def single_value(
    table: DataFrame, names: Sequence[str], counts: DataFrame | None = None
) -> DataFrame:
    """Fail columns with fewer than two distinct values, excluding null and NaN."""
    covered, uncovered = _split_by_count_coverage(table, names, counts)
    dfs = [distinct_counts(table, uncovered)] if uncovered else []
    if covered:
        aligned_df = _align_counts_to_columns(counts, covered)
        dfs.append(
            aligned_df.groupBy("column_name").agg(count("value").alias("n_distinct"))
        )
    return union_all(dfs).withColumn("status", fail_if(col("n_distinct") <= 1))


def special_characters(
    table: DataFrame,
    names: Sequence[str],
    max_share: float = Limits.special_share,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Compute each text column's share of rows with only punctuation, symbols or whitespace."""

    def special_or_null(value: Column) -> Column:
        return when(only_symbols(value), value)

    if counts is None:
        counts = value_counts(
            table, {name: special_or_null(column(name)) for name in names}
        )
    counts = counts.withColumn("value", special_or_null(col("value")))
    n_special = when(col("value").isNotNull(), col("n"))
    return (
        _align_counts_to_columns(counts, names)
        .groupBy("column_name")
        .agg(
            total(n_special).alias("n_special"),
            try_divide(total(n_special), F.sum("n")).alias("share"),
            weighted_mode("value", n_special).alias("top_value"),
        )
        .withColumn("status", warn_if(col("share") > max_share))
    )


def mixed_nulls(
    table: DataFrame, names: Sequence[str], counts: DataFrame | None = None
) -> DataFrame:
    """List each column's missing-value representations, and fail columns with more than one."""

    def classify_missing(df: DataFrame, name: str) -> Column:
        value = column(name)
        kind = when(value.isNull(), "null")
        spelling = lit("")
        if has_type(df, name, FLOATING_TYPES):
            kind = kind.when(isnan(value), "nan")
        if has_type(df, name, StringType):
            kind = kind.when(spells_missing(value), "text")
            spelling = coalesce(value, spelling)
        return struct(kind.alias("kind"), spelling.alias("spelling"))

    covered, uncovered = _split_by_count_coverage(table, names, counts)
    dfs = []
    if uncovered:
        melted_df = melt(
            table, {name: classify_missing(table, name) for name in uncovered}
        )
        dfs.append(melted_df.withColumn("n", lit(1)))
    if covered:
        classified_df = counts.select(
            "column_name", classify_missing(counts, "value").alias("value"), "n"
        )
        dfs.append(classified_df.filter(col("column_name").isin(covered)))
    spellings_df = materialize(
        union_all(dfs)
        .filter(col("value.kind").isNotNull())
        .groupBy("column_name", "value.kind", "value.spelling")
        .agg(F.sum("n").alias("n_rows"))
    )
    spelling_counts = spellings_df.groupBy("column_name").agg(
        count("*").alias("n_spellings")
    )
    return join_per_column(spellings_df, spelling_counts).withColumn(
        "status", fail_if(col("n_spellings") > 1)
    )


def mixed_types(
    table: DataFrame,
    names: Sequence[str],
    suspicious: tuple[float, float] = Limits.rare_type_share,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Warn about text columns that mix numeric and non-numeric values where one type is rare."""
    if counts is None:
        type_counts = value_counts(
            table, {name: looks_numeric(column(name)) for name in names}
        )
    else:
        type_counts = counts.withColumn("value", looks_numeric(col("value")))
    n_numeric, n_text = (
        total(when(col("value") == flag, col("n"))) for flag in (True, False)
    )
    rare_share = try_divide(least(n_numeric, n_text), n_numeric + n_text)
    metrics = {
        "n_numeric": n_numeric,
        "n_text": n_text,
        "rare_share": rare_share,
        "status": warn_if((rare_share > suspicious[0]) & (rare_share < suspicious[1])),
    }
    return (
        _align_counts_to_columns(type_counts, names)
        .groupBy("column_name")
        .agg(*alias_columns(metrics))
    )


def string_variants(
    table: DataFrame, names: Sequence[str], counts: DataFrame | None = None
) -> DataFrame:
    """List the distinct spellings in each text column that normalize to the same string."""
    spellings_df = materialize(
        (value_counts(table, as_text(names)) if counts is None else counts)
        .filter(col("value").isNotNull() & col("column_name").isin(list(names)))
        .select("column_name", col("value").alias("spelling"), col("n").alias("n_rows"))
        .withColumn("base_form", base_form(col("spelling")))
    )
    variant_counts = materialize(
        spellings_df.groupBy("column_name", "base_form")
        .agg(count("*").alias("n_variants"))
        .filter(col("n_variants") > 1)
    )
    return join_lookup(
        spellings_df, variant_counts, ["column_name", "base_form"]
    ).select(
        "column_name",
        "spelling",
        "base_form",
        "n_rows",
        "n_variants",
        lit(WARN).alias("status"),
    )


def duplicate_rows(
    table: DataFrame, index: str, max_share: float = Limits.duplicate_share
) -> DataFrame:
    """List groups of duplicate rows, comparing all columns except the index."""
    hash_cols = fingerprint(table, [name for name in table.columns if name != index])
    observation = Observation()
    duplicates_df = materialize(
        table.groupBy(*hash_cols)
        .agg(
            F.min(column(index)).alias("first_id"),
            F.max(column(index)).alias("last_id"),
            count("*").alias("n_rows"),
        )
        .observe(
            observation,
            try_divide(F.sum(col("n_rows") - 1), F.sum("n_rows")).alias("share"),
        )
        .filter(col("n_rows") > 1)
        .select("first_id", "last_id", "n_rows")
    )
    share = lit(None if duplicates_df.isEmpty() else observation.get["share"]).cast(
        "double"
    )
    return duplicates_df.withColumn("duplicate_share", share).withColumn(
        "status", warn_if(col("duplicate_share") > max_share)
    )


def compute_length_bounds(counts: DataFrame) -> DataFrame:
    """Compute each column's ``lower_bound`` and ``upper_bound`` from ``n`` rows per ``n_chars``."""
    # Strings totalling c characters have under sqrt(2c) distinct lengths, so this stays small.
    quantiles = percentile("n_chars", list(LENGTH_BOUND_QUANTILES), col("n"))
    low, high = quantiles[0], quantiles[1]
    return (
        counts.groupBy("column_name", "n_chars")
        .agg(F.sum("n").alias("n"))
        .groupBy("column_name")
        .agg(
            (low - LENGTH_MARGIN * (high - low)).alias("lower_bound"),
            (high + LENGTH_MARGIN * (high - low)).alias("upper_bound"),
        )
    )


def string_length_outliers(
    table: DataFrame, names: Sequence[str], index: str, counts: DataFrame | None = None
) -> DataFrame:
    """List the strings whose length is an outlier for their column."""
    length_exprs = {
        name: length(text).cast("long") for name, text in as_text(names).items()
    }
    lengths_df = melt(table, length_exprs, [column(index)]).withColumnRenamed(
        "value", "n_chars"
    )
    if _split_by_count_coverage(table, names, counts)[1]:
        bounds_df = compute_length_bounds(lengths_df.withColumn("n", lit(1)))
    else:
        bounds_df = compute_length_bounds(counts.withColumn("n_chars", length("value")))
    return (
        join_per_column(lengths_df, bounds_df)
        .filter(
            is_out_of_bounds(col("n_chars"), col("lower_bound"), col("upper_bound"))
        )
        .withColumn("status", lit(WARN))
    )


def conflicting_labels(
    table: DataFrame,
    features: Sequence[str],
    label: str,
    index: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """List the groups of labelled rows that have the same features but different labels."""
    if counts is None:
        n_labelled = table.agg(count(column(label)))
        counts = table.groupBy(
            *fingerprint(table, features), column(label).alias("label")
        ).agg(F.min(column(index)).alias("first_id"), count("*").alias("n"))
    else:
        n_labelled = counts.filter(col("label").isNotNull()).agg(F.sum("n"))
    conflicts_df = materialize(
        counts.filter(col("label").isNotNull())
        .groupBy("hash_1", "hash_2")
        .agg(
            F.min("first_id").alias("first_id"),
            F.sum("n").alias("n_rows"),
            count("*").alias("n_labels"),
        )
        .filter(col("n_labels") > 1)
        .select("first_id", "n_rows", "n_labels")
    )
    share = try_divide(conflicts_df.agg(F.sum("n_rows")).scalar(), n_labelled.scalar())
    return conflicts_df.select(
        "*", share.alias("conflict_share"), lit(FAIL).alias("status")
    )


def _split_by_count_coverage(
    table: DataFrame, names: Sequence[str], counts: DataFrame | None
) -> tuple[list[str], list[str]]:
    """Split ``names`` into those covered by ``counts`` (string columns only) and the rest."""
    string_cols = [] if counts is None else columns_of_type(table, StringType)
    return [c for c in names if c in string_cols], [
        c for c in names if c not in string_cols
    ]


def _align_counts_to_columns(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Filter ``counts`` to ``names``, adding placeholder rows so empty columns still appear."""
    filtered_df = counts.filter(col("column_name").isin(list(names)))
    return union_all([filtered_df, column_names(counts.sparkSession, names)], fill=True)

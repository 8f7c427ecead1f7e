"""Train/test split validation checks.

The checks detect values unseen in training, data leakage and distribution drift. Both tables are
counted in a single aggregation rather than joined, which avoids join fan-out on duplicate rows.
Checks that accept ``counts`` can use precomputed counts from a ``census.Census``, in which case
neither table is scanned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, some, try_divide, when

from tabgauge.functions.columns import column, weighted_mode, total
from tabgauge.functions.hashing import fingerprint
from tabgauge.functions.strings import base_form
from tabgauge.functions.verdicts import FAIL, PASS, SKIPPED, fail_if, null_as_false
from tabgauge.limits import Limits
from tabgauge.operators.counts import (
    as_text,
    paired_row_counts,
    counts_by_kind,
    paired_counts,
)
from tabgauge.operators.drift import cramers_v_drift, ks_test
from tabgauge.operators.reshape import melt, alias_columns, union_all
from tabgauge.scale.joins import join_lookup
from tabgauge.scale.reuse import materialize


def size_ratio(
    train: DataFrame,
    test: DataFrame,
    min_ratio: float = Limits.size_ratio,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Check that the test-to-train row count ratio exceeds ``min_ratio``."""
    counts = (
        paired_row_counts(train.select(), test.select()) if counts is None else counts
    )
    sizes = counts.agg(total("n_ref").alias("n_train"), total("n_cur").alias("n_test"))
    ratio = try_divide("n_test", "n_train")
    return sizes.withColumns(
        {"ratio": ratio, "status": fail_if(~null_as_false(ratio > min_ratio))}
    )


def new_labels(
    train: DataFrame, test: DataFrame, label: str, counts: DataFrame | None = None
) -> DataFrame:
    """List the labels that appear in the test set but not in the training set."""
    counts = (
        paired_counts(train, test, {label: column(label)}) if counts is None else counts
    )
    label_counts = counts.filter(col("value").isNotNull())
    return label_counts.filter(col("n_ref") == 0).select(
        col("value").alias(label),
        col("n_cur").alias("n_rows"),
        try_divide("n_cur", label_counts.agg(F.sum("n_cur")).scalar()).alias("share"),
        lit(FAIL).alias("status"),
    )


def new_categories(
    train: DataFrame,
    test: DataFrame,
    names: Sequence[str],
    counts: DataFrame | None = None,
) -> DataFrame:
    """For each column, count the test rows whose category is absent from the training set."""
    n_new = when(col("value").isNotNull() & (col("n_ref") == 0), col("n_cur"))
    aggs = {
        "n_new_values": count(n_new),
        "n_new_rows": total(n_new),
        "share": try_divide(total(n_new), F.sum("n_cur")),
        "top_new_value": weighted_mode("value", n_new),
        "status": fail_if(count(n_new) > 0),
    }
    counts = paired_counts(train, test, as_text(names)) if counts is None else counts
    return counts.groupBy("column_name").agg(*alias_columns(aggs))


def new_string_variants(
    train: DataFrame,
    test: DataFrame,
    names: Sequence[str],
    counts: DataFrame | None = None,
) -> DataFrame:
    """List test-only strings that match a training value after normalization."""
    if counts is None:
        counts = paired_row_counts(
            *[melt(df, as_text(names)).dropna() for df in (train, test)]
        )
    observed = counts.filter(
        col("value").isNotNull() & (col("n_ref") + col("n_cur") > 0)
    )
    variants = materialize(observed.withColumn("base_form", base_form(col("value"))))
    is_new = col("n_ref") == 0
    groups_with_new_variants = materialize(
        variants.groupBy("column_name", "base_form")
        .agg(
            weighted_mode("value", col("n_ref")).alias("train_spelling"),
            some(is_new).alias("has_new"),
        )
        .filter(col("has_new") & col("train_spelling").isNotNull())
    )
    return join_lookup(
        variants.filter(is_new), groups_with_new_variants, ["column_name", "base_form"]
    ).select(
        "column_name",
        col("value").alias("spelling"),
        "base_form",
        col("n_cur").alias("n_test_rows"),
        "train_spelling",
        lit(FAIL).alias("status"),
    )


def date_duplicates(
    train: DataFrame, test: DataFrame, time: str, counts: DataFrame | None = None
) -> DataFrame:
    """Count the test rows whose timestamp also appears in the training set."""
    return _check_key_leakage(train, test, time, counts).withColumnRenamed(
        "n_keys", "n_times"
    )


def index_leakage(
    train: DataFrame, test: DataFrame, index: str, counts: DataFrame | None = None
) -> DataFrame:
    """Count the test rows whose index value also appears in the training set."""
    return _check_key_leakage(train, test, index, counts).withColumnRenamed(
        "n_keys", "n_ids"
    )


def date_overlap(
    train: DataFrame, test: DataFrame, time: str, counts: DataFrame | None = None
) -> DataFrame:
    """Count the test rows dated before the latest training timestamp."""
    if counts is None:
        train, test = (df.select(column(time), lit(1)) for df in (train, test))
    else:
        train, test = (
            counts.filter(col(n) > 0).select("key", n) for n in ("n_ref", "n_cur")
        )
    max_train_time = train.toDF("time", "n").agg(F.max("time")).scalar()
    flagged_df = test.toDF("time", "n").withColumn(
        "early", col("time") < max_train_time
    )
    return flagged_df.agg(
        F.min("time").alias("first_test"),
        total("n").alias("n_test"),
        total(when(col("early"), col("n"))).alias("n_before"),
    ).select(
        max_train_time.alias("last_train"),
        "*",
        try_divide("n_before", "n_test").alias("share"),
        fail_if(col("n_before") > 0).alias("status"),
    )


def row_leakage(
    train: DataFrame,
    test: DataFrame,
    names: Sequence[str],
    max_share: float = Limits.leaked_row_share,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Count the test rows that match a training row on all the given columns."""
    if counts is None:
        # Hashes depend on the data type, so use a union to coerce both sides to the same schema.
        projected = [df.select(*map(column, names)) for df in (train, test)]
        coerced = [
            df.unionByName(other.limit(0)) for df, other in (projected, projected[::-1])
        ]
        counts = paired_row_counts(
            *[df.select(fingerprint(df, names)) for df in coerced]
        )
    n_train_matched = total(when(col("n_cur") > 0, col("n_ref")))
    leaks = _count_leaks(
        counts, col("n_ref") > 0, n_train_matched.alias("n_train_matched")
    )
    return leaks.withColumn("status", fail_if(col("share") > max_share))


def feature_drift(
    train: DataFrame,
    test: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    max_score: float = Limits.feature_drift,
    counts: Sequence[DataFrame | None] | None = None,
) -> DataFrame:
    """Score each feature's drift using Kolmogorov-Smirnov (numeric) or Cramer's V (categorical)."""
    numeric_counts, category_counts = counts or counts_by_kind(
        train, test, numeric, categorical
    )
    score_dfs = []
    if numeric:
        ks_results = ks_test(numeric_counts)
        score_dfs.append(
            ks_results.withColumns({"method": lit("ks"), "score": col("statistic")})
        )
    if categorical:
        score_dfs.append(
            cramers_v_drift(category_counts).withColumn("method", lit("cramers_v"))
        )
    scores = union_all(
        df.select("column_name", "method", "n_ref", "n_cur", "score")
        for df in score_dfs
    )
    return _with_drift_status(scores, max_score)


def label_drift(
    train: DataFrame,
    test: DataFrame,
    label: str,
    max_score: float = Limits.label_drift,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Score drift in the label distribution using Cramer's V."""
    counts = paired_counts(train, test, as_text([label])) if counts is None else counts
    scores = cramers_v_drift(counts)
    return _with_drift_status(scores.drop("column_name"), max_score)


def _with_drift_status(scores: DataFrame, max_score: float) -> DataFrame:
    score = col("score")
    status = when(score.isNull(), SKIPPED).when(score < max_score, PASS).otherwise(FAIL)
    renamed = scores.withColumnsRenamed({"n_ref": "n_train", "n_cur": "n_test"})
    return renamed.withColumn("status", status)


def _check_key_leakage(
    train: DataFrame, test: DataFrame, key: str, counts: DataFrame | None
) -> DataFrame:
    if counts is None:
        counts = paired_row_counts(
            *[df.select(column(key).alias("key")) for df in (train, test)]
        )
    is_leaked = col("key").isNotNull() & (col("n_ref") > 0) & (col("n_cur") > 0)
    leaks = _count_leaks(counts, is_leaked, count_if(is_leaked).alias("n_keys"))
    return leaks.withColumn("status", fail_if(col("n_leaked") > 0))


def _count_leaks(counts: DataFrame, is_leaked: Column, extra_agg: Column) -> DataFrame:
    return counts.agg(
        total("n_cur").alias("n_test"),
        total(when(is_leaked, col("n_cur"))).alias("n_leaked"),
        extra_agg,
    ).withColumn("share", try_divide("n_leaked", "n_test"))

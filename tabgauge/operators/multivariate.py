"""Multivariate drift detection, for joint distribution changes that per-column tests can miss."""

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit, when

from tabgauge.functions.columns import all_finite, finite, total
from tabgauge.functions.hashing import random_bits
from tabgauge.functions.verdicts import fail_if
from tabgauge.limits import Limits
from tabgauge.operators.bagging import BINS, quantile_bins
from tabgauge.operators.examples import (
    FEATURES_COL,
    feature_assembler,
    materialize_in_deterministic_order,
)
from tabgauge.operators.reshape import IS_TEST, create_small_df, tag_sides, union_all
from tabgauge.operators.splits import SEED
from tabgauge.roles import Roles
from tabgauge.scale.ordering import running_totals
from tabgauge.scale.reuse import materialize

HOLDOUT_PERCENT = 30
MIN_ROWS_PER_SIDE = 10
BOOSTING_STEPS = 10
TREE_DEPTH = 2
# Binning needs extra passes over the data, which pay off only if it merges many points.
MIN_POINTS_BINNED = 2_000_000


def multivariate_drift(
    train: DataFrame,
    test: DataFrame,
    roles: Roles,
    max_score: float = Limits.multivariate_drift,
    seed: int = SEED,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Fit a gradient-boosted domain classifier on the two tables' numeric features.

    If the tables are indistinguishable, the holdout ``auc`` is about 0.5 and the ``score`` about 0.
    Classes are balanced by weighting rather than sampling, so every row with finite features is
    used. Pass the tables' ``count_points`` result as ``counts`` to avoid recomputing it.
    """
    points_df = (
        count_points(tag_sides(train, test), roles) if counts is None else counts
    )
    is_test, n = col(IS_TEST), col("n")
    n_train, n_test, n_points = points_df.agg(
        total(when(~is_test, n)), total(when(is_test, n)), count("*")
    ).first()

    auc = 0.5
    if min(n_train, n_test) >= MIN_ROWS_PER_SIDE:
        split_df = with_holdout_counts(points_df, seed)
        feature_cols = _get_feature_names(points_df)
        max_bins = BINS
        if n_points >= MIN_POINTS_BINNED:
            split_df = _aggregate_by_bins(materialize(split_df), feature_cols)
            n_points, max_bins = split_df.count(), BINS + 1
        materialized_df = materialize_in_deterministic_order(
            split_df, n_points, distinct=True
        )
        examples = feature_assembler(feature_cols).transform(materialized_df)
        auc = _compute_holdout_auc(examples, [n_train, n_test], max_bins, seed)
    metrics = {
        "n_train": n_train,
        "n_test": n_test,
        "auc": auc,
        "score": max(2 * auc - 1, 0.0),
    }
    return create_small_df(
        train.sparkSession,
        [metrics],
        "n_train long, n_test long, auc double, score double",
    ).withColumn("status", fail_if(col("score") >= max_score))


def count_points(tagged: list[DataFrame], roles: Roles) -> DataFrame:
    """Count rows as ``n`` per side and distinct combination of finite numeric features."""
    values = [finite(name).alias(f"x{i}") for i, name in enumerate(roles.numeric)]
    is_valid = all_finite(roles.numeric) & col(IS_TEST).isNotNull()
    valid_df = union_all(df.filter(is_valid).select(IS_TEST, *values) for df in tagged)
    return materialize(valid_df.groupBy(valid_df.columns).agg(count("*").alias("n")))


def with_holdout_counts(points_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``n_held`` so that exactly 30% of each side's rows, rounded down, are held out.

    Points are ordered randomly, and three of every ten rows in that order go to the holdout set.
    Duplicate rows are therefore split in the same proportion.
    """

    def holdout_size(count_expr: str) -> Column:
        return expr(f"({count_expr}) * {HOLDOUT_PERCENT} DIV 100")

    randomized_df = points_df.withColumn(
        "draw", random_bits([IS_TEST, *_get_feature_names(points_df)], seed, "hold")
    )
    cumulative_df = running_totals(randomized_df, [IS_TEST], "draw", ["n"])
    n_holdout = holdout_size("n_before + n") - holdout_size("n_before")
    return cumulative_df.select(*points_df.columns, n_holdout.alias("n_held"))


def _get_feature_names(points_df: DataFrame) -> list[str]:
    return [name for name in points_df.columns if name not in (IS_TEST, "n")]


def _aggregate_by_bins(split_df: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Sum counts per side over points with identical bins, which no tree can separate.

    The bins are quantiles of the non-holdout rows. This caps the boosting input at the number of
    bin combinations, regardless of the number of points.
    """
    n_fit = col("n") - col("n_held")
    bucketizer = quantile_bins(split_df.filter(n_fit > 0), feature_cols, n_fit)
    # The cast drops the bins' categorical metadata, which would make trees ignore their order.
    bin_cols = [
        col(b).cast("int").alias(c)
        for b, c in zip(bucketizer.getOutputCols(), feature_cols)
    ]
    count_aggs = [F.sum(name).alias(name) for name in ("n", "n_held")]
    return materialize(
        bucketizer.transform(split_df).groupBy(IS_TEST, *bin_cols).agg(*count_aggs)
    )


def _compute_holdout_auc(
    examples: DataFrame, class_sizes: list[int], max_bins: int, seed: int
) -> float:
    fit_sizes = [size - size * HOLDOUT_PERCENT // 100 for size in class_sizes]
    examples = examples.withColumn("side", col(IS_TEST).cast("int"))
    class_weight = get(lit([sum(fit_sizes) / 2 / n for n in fit_sizes]), "side")
    weighted_df = examples.withColumn(
        "weight", (col("n") - col("n_held")) * class_weight
    )
    classifier = GBTClassifier(
        featuresCol=FEATURES_COL,
        labelCol="side",
        weightCol="weight",
        maxIter=BOOSTING_STEPS,
        maxDepth=TREE_DEPTH,
        maxBins=max_bins,
        seed=seed,
        checkpointInterval=-1,
    )
    model = classifier.fit(weighted_df.filter("weight > 0"))
    evaluator = BinaryClassificationEvaluator(
        labelCol="side", weightCol="n_held", numBins=0
    )
    return evaluator.evaluate(model.transform(examples.filter("n_held > 0")))

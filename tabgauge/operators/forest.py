"""Training, persistence and inference for an MLlib random forest classifier."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer, IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    get,
    lit,
    posexplode_outer,
    struct,
    when,
)
from pyspark.sql.types import StringType

from tabgauge.functions.columns import all_finite, array_literal, column, finite
from tabgauge.operators import bagging
from tabgauge.operators.examples import (
    FEATURES_COL,
    feature_assembler,
    materialize_in_deterministic_order,
)
from tabgauge.operators.splits import SEED
from tabgauge.roles import Roles
from tabgauge.scale.reuse import cached, materialize, get_shuffle_partitions
from tabgauge.scale.threads import run_concurrently
from tabgauge.sources import files

SIGNATURE_FILE = "signature.json"
MODEL_FILES = ("metadata", "stages", SIGNATURE_FILE, f"{SIGNATURE_FILE}.draft")
# Output columns that the saved pipeline adds to raw feature rows.
PREDICTED_CLASS = "predicted_class"
PROBABILITIES = "class_probabilities"
GROUPS_COL = "_groups"
# Training on counts needs one fit per tree, so it only pays off if it greatly reduces the row count.
MIN_ROWS_COUNTED = 2_000_000
MIN_ROWS_PER_COMBINATION = 10


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Trees use bootstrap samples and sqrt(features) per split."""

    n_estimators: int = 100
    max_depth: int = 5
    criterion: str = "gini"
    random_state: int = SEED


@dataclass(frozen=True)
class Classifier:
    """A pipeline that assembles features, applies a random forest and decodes the predicted label.

    If the forest was trained on aggregated counts, the first stage bins the features.
    It is saved in MLlib's native format, so ``PipelineModel.load`` works without this library.
    """

    pipeline: PipelineModel
    features: list[str]
    label_type: str

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return files.exists(spark, f"{path}/{SIGNATURE_FILE}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        signature = json.loads(files.read_text(spark, f"{path}/{SIGNATURE_FILE}"))
        return cls(PipelineModel.load(path), **signature)

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the model at ``path``. The signature is written last as a completion marker."""
        files.require_safe_to_overwrite(spark, path, MODEL_FILES)
        self.pipeline.write().overwrite().save(path)
        signature = {"features": self.features, "label_type": self.label_type}
        files.write_text(spark, f"{path}/{SIGNATURE_FILE}", json.dumps(signature))

    @property
    def forest(self) -> RandomForestClassificationModel:
        return self.pipeline.stages[-2]

    @property
    def classes(self) -> list[str]:
        """The class labels as strings, in ascending order of their original values."""
        return self.pipeline.stages[-1].getLabels()

    @property
    def params(self) -> dict[str, str]:
        """The fitted model's hyperparameters, in the format logged with a run."""
        return {
            "n_estimators": str(self.forest.getNumTrees),
            "max_depth": str(self.forest.getMaxDepth()),
            "random_state": str(self.forest.getSeed()),
            "criterion": self.forest.getImpurity(),
            "min_samples_split": str(2 * self.forest.getMinInstancesPerNode()),
        }

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``scored`` (whether all features are finite) and ``predicted`` (null if unscored)."""
        is_scorable = all_finite(self.features)
        predictions_df = self._with_answer(
            df, col(PREDICTED_CLASS).cast(self.label_type)
        )
        output_cols = {
            "scored": is_scorable,
            "predicted": when(is_scorable, col("_answer")),
        }
        return predictions_df.withColumns(output_cols).drop("_answer")

    def class_probabilities(self, df: DataFrame) -> DataFrame:
        """Explode each row with finite features into one row per ``class_label``.

        Adds the class ``probability`` and ``is_predicted``, which marks the most probable class.
        Ties resolve to the smallest label.
        """
        probabilities_df = self._with_answer(
            df.filter(all_finite(self.features)),
            F.slice(vector_to_array(col(PROBABILITIES)), 1, len(self.classes)),
        ).drop("probability")
        class_index = col("_place")
        argmax = array_position("_answer", array_max("_answer")) - 1
        label = get(array_literal(self.classes, StringType()), class_index).cast(
            self.label_type
        )
        return (
            probabilities_df.select(
                "*", posexplode_outer("_answer").alias("_place", "probability")
            )
            .withColumns({"class_label": label, "is_predicted": class_index == argmax})
            .drop("_answer", "_place")
        )

    def count_alike(self, df: DataFrame, by: Sequence[str], name: str) -> DataFrame:
        """Aggregate rows with the same feature bins, and so the same prediction, into one row.

        Features must be finite. The ``GROUPS_COL`` array has one struct per ``by`` group among
        those rows, with its row count in ``name``. Without a binning stage, rows are not aggregated.
        """
        bucketizer = self.pipeline.stages[0]
        group_cols = list(map(column, by))
        if not isinstance(bucketizer, Bucketizer):
            singleton_group = array(struct(*group_cols, lit(1).alias(name)))
            return df.select(
                *map(column, self.features), singleton_group.alias(GROUPS_COL)
            )
        bin_cols = bucketizer.getOutputCols()
        counts = (
            bucketizer.transform(df)
            .groupBy(*group_cols, *bin_cols)
            .agg(count("*").alias(name))
        )
        grouped_df = counts.groupBy(bin_cols).agg(
            collect_list(struct(*group_cols, name)).alias(GROUPS_COL)
        )
        lower_edges = [
            element_at(lit(edges[1:]), col(bin_col).cast("int")).alias(feature)
            for feature, bin_col, edges in zip(
                self.features, bin_cols, bucketizer.getSplitsArray()
            )
        ]
        # These rows are small but expensive to score, so prevent size-based partition coalescing.
        return materialize(
            grouped_df.select(*lower_edges, GROUPS_COL).repartition(
                get_shuffle_partitions(df)
            )
        )

    def _with_answer(self, df: DataFrame, output_expr: Column) -> DataFrame:
        """Run the pipeline and add ``output_expr`` to the original rows as ``_answer``."""
        imputed_features = [
            coalesce(finite(name), lit(0.0)).alias(name) for name in self.features
        ]
        input_df = df.select(
            struct(*map(column, df.columns)).alias("_row"), *imputed_features
        )
        return self.pipeline.transform(input_df).select(
            "_row.*", output_expr.alias("_answer")
        )


def filter_trainable_rows(df: DataFrame, roles: Roles) -> DataFrame:
    """Return the rows with a non-null label and finite numeric features."""
    return df.filter(column(roles.label).isNotNull() & all_finite(roles.numeric))


def fit_forest(
    df: DataFrame, roles: Roles, settings: ForestSettings = ForestSettings()
) -> Classifier:
    """Fit a random forest on all trainable rows to predict the label from the numeric features."""
    return fit_forests(df, roles, [settings])[0]


def fit_forests(
    df: DataFrame, roles: Roles, grid: Sequence[ForestSettings]
) -> list[Classifier]:
    """Fit one forest per entry in ``grid``, sharing one materialized copy of the trainable rows.

    A large table is aggregated into counts (see ``bagging``) if that makes it much smaller.
    """
    if not roles.numeric:
        raise ValueError("A forest needs at least one numeric feature")
    trainable_df = filter_trainable_rows(df, roles).select(
        *map(column, roles.numeric), column(roles.label).alias("_label")
    )
    label_str = col("_label").cast("string")
    class_counts = sorted(
        trainable_df.groupBy("_label").agg(label_str, count("*")).collect()
    )
    if not class_counts:
        raise ValueError("A forest needs usable rows")
    _, classes, counts = map(list, zip(*class_counts))

    indexer = StringIndexerModel.from_labels(
        classes, inputCol="_label", outputCol="_index"
    )
    label_decoder = IndexToString(
        inputCol="_class", outputCol=PREDICTED_CLASS, labels=classes
    )
    # MLlib requires at least two classes, even if one of them has no rows.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}}
    indexed_df = indexer.transform(trainable_df).drop("_label")
    n_rows = sum(counts)
    label_type = df.schema[roles.label].dataType.simpleString()

    def build_classifier(*stages: Transformer) -> Classifier:
        return Classifier(
            PipelineModel([*stages, label_decoder]), list(roles.numeric), label_type
        )

    if n_rows >= MIN_ROWS_COUNTED:
        bucketizer = bagging.quantile_bins(trainable_df, roles.numeric)
        grouped = bucketizer.transform(indexed_df).groupBy(
            *bucketizer.getOutputCols(), "_index"
        )
        bin_counts = materialize(grouped.agg(count("*").alias(bagging.COUNT_COLUMN)))
        if n_rows >= MIN_ROWS_PER_COMBINATION * bin_counts.count():
            assembler = feature_assembler(bucketizer.getOutputCols())
            forests = _fit_from_counts(bin_counts, assembler, label_metadata, grid)
            return [
                build_classifier(bucketizer, assembler, forest) for forest in forests
            ]

    assembler = feature_assembler(roles.numeric)
    materialized_df = materialize_in_deterministic_order(indexed_df, n_rows)
    train_df = assembler.transform(materialized_df).withMetadata(
        "_index", label_metadata
    )

    def fit(settings: ForestSettings) -> Classifier:
        # Copy to drop the training summary, which holds the session and cannot be sent to tasks.
        return build_classifier(
            assembler, _build_estimator(settings).fit(train_df).copy()
        )

    return run_concurrently(
        df.sparkSession, [partial(fit, settings) for settings in grid]
    )


def _build_estimator(settings: ForestSettings) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol=FEATURES_COL,
        labelCol="_index",
        predictionCol="_class",
        probabilityCol=PROBABILITIES,
        rawPredictionCol="_votes",
        numTrees=settings.n_estimators,
        maxDepth=settings.max_depth,
        impurity=settings.criterion,
        featureSubsetStrategy="sqrt",
        seed=settings.random_state,
    )


def _fit_from_counts(
    bin_counts: DataFrame,
    assembler: Transformer,
    label_metadata: dict,
    grid: Sequence[ForestSettings],
) -> list[RandomForestClassificationModel]:
    """Fit each tree with its own bootstrap weights. Forests differing only in size share trees."""

    def get_tree_specs(settings: ForestSettings) -> list[tuple[ForestSettings, int]]:
        return [
            (replace(settings, n_estimators=1), i) for i in range(settings.n_estimators)
        ]

    def fit_tree(
        train_df: DataFrame, settings: ForestSettings, tree_index: int
    ) -> Transformer:
        weight_col = bagging.weight_column_name(tree_index)
        estimator = _build_estimator(settings).setParams(
            bootstrap=False,
            weightCol=weight_col,
            maxBins=bagging.BINS + 1,
            seed=bagging.tree_seed(settings.random_state, tree_index),
        )
        sample_df = train_df.select(FEATURES_COL, "_index", weight_col).filter(
            col(weight_col) > 0
        )
        return estimator.fit(sample_df).trees[0]

    spark, fitted_trees = bin_counts.sparkSession, {}
    for seed in {settings.random_state for settings in grid}:
        specs = {
            spec for s in grid if s.random_state == seed for spec in get_tree_specs(s)
        }
        weighted_df = bagging.with_bootstrap_weights(
            bin_counts, max(i for _, i in specs) + 1, seed
        )
        # Clear the metadata that marks bins as categorical, or tree splits would ignore bin order.
        assembled_df = assembler.transform(weighted_df).withMetadata(FEATURES_COL, {})
        with cached(assembled_df.withMetadata("_index", label_metadata)) as train_df:
            train_df.count()
            fitted_trees |= zip(
                specs,
                run_concurrently(
                    spark, [partial(fit_tree, train_df, *spec) for spec in specs]
                ),
            )
    return [
        _build_forest_model(
            spark, [fitted_trees[spec] for spec in get_tree_specs(s)], s
        )
        for s in grid
    ]


def _build_forest_model(
    spark: SparkSession, trees: Sequence[Transformer], settings: ForestSettings
) -> RandomForestClassificationModel:
    """Combine trees into an MLlib forest model via Py4J, since its constructor is JVM-only."""
    gateway = spark.sparkContext._gateway
    estimator = _build_estimator(settings)
    java_package = gateway.jvm.org.apache.spark.ml.classification
    java_trees = gateway.new_array(
        java_package.DecisionTreeClassificationModel, len(trees)
    )
    for i, tree in enumerate(trees):
        java_trees[i] = tree._java_obj
    dimensions = trees[0].numFeatures, trees[0].numClasses
    java_model = java_package.RandomForestClassificationModel(
        estimator.uid, java_trees, *dimensions
    )
    return RandomForestClassificationModel(java_model).copy(estimator.extractParamMap())

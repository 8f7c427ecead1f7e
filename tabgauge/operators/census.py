"""Shared aggregates from which most dataset and train/test split checks can be derived.

Run individually, each check scans the data. A suite instead scans it once per aggregate: string
values, numeric values, categorical values, identifiers, and feature fingerprints.
"""

import threading
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StringType

from tabgauge.functions.columns import column, columns_of_type, finite, total
from tabgauge.functions.hashing import fingerprint
from tabgauge.operators.counts import as_numbers, as_text
from tabgauge.operators.predictive_power import (
    FOLD_COLS,
    FoldCounts,
    count_by_fold,
    count_identifiers,
)
from tabgauge.operators.reshape import (
    IS_TEST,
    column_names,
    melt_by_position,
    map_positions_to_names,
    tag_sides,
    union_all,
)
from tabgauge.roles import Roles
from tabgauge.scale.reuse import materialize


class Census:
    """Thread-safe cache of row counts by side (train or test), each computed on first access.

    Args:
        parts: DataFrames with an ``IS_TEST`` column, which is null for rows on neither side.
        roles: The column roles of those DataFrames.
    """

    def __init__(self, parts: Sequence[DataFrame], roles: Roles):
        self.parts, self.roles = list(parts), roles
        self.strings = [
            name
            for name in columns_of_type(parts[0], StringType)
            if all(name in part.columns for part in parts)
        ]
        self._stored: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}

    @classmethod
    def of_table(cls, df: DataFrame, roles: Roles) -> "Census":
        return cls([df.withColumn(IS_TEST, lit(False))], roles)

    @classmethod
    def of_sides(
        cls, train_df: DataFrame, test_df: DataFrame, roles: Roles
    ) -> "Census":
        return cls(tag_sides(train_df, test_df), roles)

    def of_training_side(self) -> "Census":
        """Return a census of the training set given to ``of_sides``, reusing counts if possible.

        Counts cannot be reused if the test set is missing a column or has a different type for it.
        """
        train_df, test_df = self.parts
        schemas_compatible = set(train_df.dtypes) <= set(test_df.dtypes)
        return (
            _TrainingCensus(self)
            if schemas_compatible
            else Census([train_df], self.roles)
        )

    def texts(self) -> DataFrame:
        """Return value counts of the string columns: the total ``n``, ``n_ref`` and ``n_cur``."""

        def compute_counts() -> DataFrame:
            value_exprs = as_text(self.strings)
            melted_df = union_all(
                melt_by_position(part, value_exprs, [IS_TEST]) for part in self.parts
            )
            return map_positions_to_names(
                melted_df.groupBy("place", "value").agg(
                    *_side_count_aggregates(lit(1))
                ),
                value_exprs,
            )

        return self._once("texts", compute_counts)

    def rows(self) -> DataFrame:
        """Return total and per-side counts and ``first_id`` per feature fingerprint and label."""
        roles = self.roles

        def compute_counts() -> DataFrame:
            required_cols = [
                *map(column, [roles.index, *roles.features, roles.label]),
                IS_TEST,
            ]
            combined_df = union_all(part.select(required_cols) for part in self.parts)
            group_cols = [
                *fingerprint(combined_df, roles.features),
                column(roles.label).alias("label"),
            ]
            first_id = F.min(column(roles.index)).alias("first_id")
            first_ref_id = F.min(when(~col(IS_TEST), column(roles.index))).alias(
                "first_ref_id"
            )
            return combined_df.groupBy(group_cols).agg(
                first_id, first_ref_id, *_side_count_aggregates(lit(1))
            )

        return self._once("rows", compute_counts)

    def paired_numbers(self) -> DataFrame:
        """Return the ``paired_counts`` of the numeric features."""
        return self._once(
            "paired numbers",
            lambda: _to_paired_counts(self._numbers(), self.roles.numeric),
        )

    def paired_categories(self, names: Sequence[str]) -> DataFrame:
        """Return the ``paired_counts`` of the given categorical features or label, as strings."""
        counts_df = self._once(
            "paired categories",
            lambda: _to_paired_counts(self._categories(), self._discrete),
        )
        return counts_df.filter(col("column_name").isin(list(names)))

    def paired_labels(self) -> DataFrame:
        """Return ``n_ref`` and ``n_cur`` per label ``value`` (original type, including null)."""
        label_counts_df = self._categories().filter(
            col("column_name") == self.roles.label
        )
        return label_counts_df.groupBy(col("label").alias("value")).agg(
            *_side_count_aggregates(col("n"))
        )

    def paired_keys(self, id_col: str) -> DataFrame:
        """Return ``n_ref`` and ``n_cur`` for each identifier value (``key``) in the test set."""

        def compute_counts() -> DataFrame:
            key_counts_df = (
                self._identifiers()
                .groupBy(column(id_col).alias("key"))
                .agg(*_side_count_aggregates(lit(1)))
            )
            return key_counts_df.filter(col("n_cur") > 0).drop("n")

        return self._once(f"keys {id_col}", compute_counts)

    def row_keys(self, id_col: str) -> DataFrame:
        """Return each row's identifier as ``key``, with 0/1 side flags ``n_ref`` and ``n_cur``."""
        side_conditions = {"n_ref": ~col(IS_TEST), "n_cur": col(IS_TEST)}
        indicator_cols = [
            condition.cast("long").alias(name)
            for name, condition in side_conditions.items()
        ]
        return self._identifiers().select(column(id_col).alias("key"), *indicator_cols)

    def feature_folds(self, is_test: bool | None = None) -> FoldCounts:
        """Return fold counts for scoring feature predictive power, on one side or all rows."""
        ordered_dfs, unordered_dfs = [], []
        if self.roles.numeric:
            ordered_dfs.append(
                _filter_by_side(
                    self._numbers().withColumn("value", finite("value")), is_test
                )
            )
        if self.roles.categorical:
            feature_counts_df = self._categories().filter(
                col("column_name") != self.roles.label
            )
            unordered_dfs.append(_filter_by_side(feature_counts_df, is_test))
        return FoldCounts(ordered_dfs, unordered_dfs)

    def identifier_folds(self) -> dict[str, DataFrame]:
        """Return counts for scoring each identifier's predictive power, on all rows."""
        return count_identifiers(self._identifiers(), self.roles)

    @property
    def _discrete(self) -> list[str]:
        return [*self.roles.categorical, self.roles.label]

    def _numbers(self) -> DataFrame:
        return self._by_fold("numbers", as_numbers(self.roles.numeric))

    def _categories(self) -> DataFrame:
        return self._by_fold("categories", as_text(self._discrete))

    def _identifiers(self) -> DataFrame:
        """Return each row's identifiers, label and side, unaggregated because IDs rarely repeat."""
        required_cols = [
            *map(column, dict.fromkeys([*self.roles.identifiers, self.roles.label])),
            IS_TEST,
        ]
        return self._once(
            "identifiers",
            lambda: union_all(part.select(required_cols) for part in self.parts),
        )

    def _by_fold(self, cache_key: str, value_exprs: Mapping[str, Column]) -> DataFrame:
        return self._once(
            cache_key,
            lambda: count_by_fold(self.parts, value_exprs, self.roles, [IS_TEST]),
        )

    def _once(self, cache_key: str, compute_fn: Callable[[], DataFrame]) -> DataFrame:
        with self._locks.setdefault(cache_key, threading.Lock()):
            if cache_key not in self._stored:
                self._stored[cache_key] = materialize(compute_fn())
            return self._stored[cache_key]


class _TrainingCensus(Census):
    """Training-only view of a train/test census that avoids rescanning the training set."""

    def __init__(self, both: Census):
        super().__init__(both.parts[:1], both.roles)
        self._both = both

    def texts(self) -> DataFrame:
        return _training_counts(self._both.texts())

    def rows(self) -> DataFrame:
        return _training_counts(self._both.rows()).withColumn(
            "first_id", col("first_ref_id")
        )

    def _identifiers(self) -> DataFrame:
        return self._both._identifiers().filter(~col(IS_TEST))

    def _by_fold(self, cache_key: str, value_exprs: Mapping[str, Column]) -> DataFrame:
        return self._both._by_fold(cache_key, value_exprs).filter(~col(IS_TEST))


def _training_counts(counts_df: DataFrame) -> DataFrame:
    count_exprs = {"n": col("n_ref"), "n_cur": lit(0).cast("long")}
    return counts_df.filter(col("n_ref") > 0).withColumns(count_exprs)


def _side_count_aggregates(weight: Column) -> list[Column]:
    side_conditions = {"n": lit(True), "n_ref": ~col(IS_TEST), "n_cur": col(IS_TEST)}
    return [
        total(when(condition, weight)).alias(name)
        for name, condition in side_conditions.items()
    ]


def _to_paired_counts(counts_df: DataFrame, names: Sequence[str]) -> DataFrame:
    train_test_df = counts_df.filter(col(IS_TEST).isNotNull())
    padded_df = train_test_df.unionByName(
        column_names(counts_df.sparkSession, names), allowMissingColumns=True
    )
    return (
        padded_df.groupBy("column_name", "value")
        .agg(*_side_count_aggregates(col("n")))
        .drop("n")
    )


def _filter_by_side(counts_df: DataFrame, is_test: bool | None) -> DataFrame:
    filtered_df = (
        counts_df if is_test is None else counts_df.filter(col(IS_TEST) == is_test)
    )
    return filtered_df.select("column_name", "value", "label", "n", *FOLD_COLS)

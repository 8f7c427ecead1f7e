"""Build a labelled dataset, infer its column roles, and perturb its features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, struct, when
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from tabgauge.functions.columns import column
from tabgauge.functions.hashing import random_normal
from tabgauge.operators.counts import distinct_counts
from tabgauge.operators.reshape import create_small_df
from tabgauge.operators.splits import SEED
from tabgauge.roles import Roles
from tabgauge.scale.joins import join_per_column

MAX_CATEGORIES = 100


def matrix_to_table(
    matrix_df: DataFrame, array_col: str, names: Sequence[str]
) -> DataFrame:
    """Replace an array column with one named column per element. Missing elements become null."""
    passthrough_cols = [column(name) for name in matrix_df.columns if name != array_col]
    element_cols = [
        get(column(array_col), position).alias(name)
        for position, name in enumerate(names)
    ]
    return matrix_df.select(*passthrough_cols, *element_cols)


def select_features(table: DataFrame, roles: Roles) -> DataFrame:
    """Select the model inputs (index and features) in schema order, excluding the label."""
    selected_cols = {roles.index, *roles.features}
    return table.select(
        *[column(name) for name in table.columns if name in selected_cols]
    )


def latest(table: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the latest row according to ``order_by``.

    Uses an aggregation rather than a window, so a skewed key is reduced to one row per task before
    the shuffle. Reapplying it to its own results is equivalent to applying it once.
    """
    value_cols = [name for name in table.columns if name not in (*key, *order_by)]
    latest_record = F.max(struct(*map(column, [*order_by, *value_cols])))
    return (
        table.groupBy(*map(column, key))
        .agg(latest_record.alias("_last"))
        .select(*map(column, key), "_last.*")
        .select(*map(column, table.columns))
    )


def current_labels(entries: DataFrame) -> DataFrame:
    """Return the latest label entry for each ``row_id``, breaking ties by most recent arrival.

    An entry with a null ``target`` is a tombstone: it is ranked normally and removes the label.
    """
    return latest(entries, ["row_id"], ["labelled_at", "label_id"])


def attach_labels(features_df: DataFrame, entries: DataFrame) -> DataFrame:
    """Left join the current ``target`` on the unique ``row_id``. No rows are added or dropped."""
    return features_df.join(
        current_labels(entries).select("row_id", "target"), "row_id", "left"
    )


def infer_column_roles(
    table: DataFrame,
    role_overrides: Mapping[str, str],
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Infer each column's role, unless ``role_overrides`` specifies one for that column.

    Numbers are ``numeric``. Booleans, and strings with at most ``max_categories`` distinct values,
    are ``categorical``. Everything else is ``text``.
    """
    column_metadata_df = create_small_df(
        table.sparkSession,
        [
            {
                "column_name": field.name,
                "column_no": position,
                "role": role_overrides.get(field.name)
                or _infer_role_from_type(field.dataType),
            }
            for position, field in enumerate(table.schema, start=1)
        ],
        "column_name string, column_no int, role string",
    )
    role_from_cardinality = when(
        col("n_distinct") <= max_categories, "categorical"
    ).otherwise("text")
    role = coalesce("role", role_from_cardinality)
    return join_per_column(
        distinct_counts(table, table.columns), column_metadata_df
    ).select(
        "column_name",
        "column_no",
        "n_distinct",
        role.alias("role"),
        role.isin("numeric", "categorical").alias("is_feature"),
    )


def infer_roles(
    table: DataFrame,
    index_col: str,
    label_col: str,
    datetime_col: str | None = None,
    categorical: Sequence[str] = (),
) -> Roles:
    """Build the ``Roles`` for checks, jobs and models using the ``infer_column_roles`` rules."""
    role_by_column = {
        field.name: (
            "categorical"
            if field.name in categorical
            else _infer_role_from_type(field.dataType)
        )
        for field in table.schema
        if field.name not in (index_col, label_col, datetime_col)
    }
    if unresolved_cols := [
        column(name) for name, role in role_by_column.items() if role is None
    ]:
        inferred_roles_df = infer_column_roles(table.select(unresolved_cols), {})
        role_by_column.update(inferred_roles_df.select("column_name", "role").collect())

    def get_columns(target_role: str) -> tuple[str, ...]:
        return tuple(
            name for name, role in role_by_column.items() if role == target_role
        )

    return Roles(
        index_col,
        label_col,
        get_columns("numeric"),
        get_columns("categorical"),
        get_columns("text"),
        datetime_col,
    )


def scale_columns(table: DataFrame, factors: Mapping[str, float]) -> DataFrame:
    """Multiply each of the named columns by its factor."""
    return table.withColumns(
        {name: column(name) * factor for name, factor in factors.items()}
    )


def gaussian_noise(name: str, key: str, std: float, seed: int = SEED) -> Column:
    """Return a column's zero-mean noise for ``add_noise``, deterministic for a key and seed."""
    return std * random_normal([key], seed, f"noise for {name}")


def add_noise(
    table: DataFrame, std_by_column: Mapping[str, float], key: str, seed: int = SEED
) -> DataFrame:
    """Add independent, reproducible Gaussian noise with the given standard deviation per column."""
    return table.withColumns(
        {
            name: column(name) + gaussian_noise(name, key, std, seed)
            for name, std in std_by_column.items()
        }
    )


def _infer_role_from_type(data_type: DataType) -> str | None:
    """Return the role for a data type, or None for strings, whose role depends on cardinality."""
    if isinstance(data_type, NumericType):
        return "numeric"
    if isinstance(data_type, BooleanType):
        return "categorical"
    return None if isinstance(data_type, StringType) else "text"

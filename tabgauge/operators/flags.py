"""Row-level flags for tracing check results back to the source records.

Both operators return ``check_name``, ``column_name`` (empty for whole-row flags), the row's
``id``, and the offending ``value`` as a string. Rows are flagged even if there are too few of
them for the check to fail.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    isnan,
    length,
    lit,
    struct,
    to_json,
    when,
)

from tabgauge.functions.columns import (
    FLOATING_TYPES,
    column,
    columns_of_type,
    weighted_mode,
)
from tabgauge.functions.hashing import fingerprint
from tabgauge.functions.strings import looks_numeric, only_symbols, spells_missing
from tabgauge.operators import integrity, train_test
from tabgauge.operators.census import Census
from tabgauge.operators.counts import as_numbers, as_text
from tabgauge.operators.distributions import is_out_of_bounds
from tabgauge.operators.reshape import melt, union_all
from tabgauge.roles import Roles
from tabgauge.scale.joins import is_broadcastable, join_lookup, join_per_column
from tabgauge.scale.reuse import materialize
from tabgauge.scale.threads import run_concurrently

_CELL_KEY_COLS = ["column_name", "value"]
_HASH_COLS = ["hash_1", "hash_2"]


def integrity_flags(
    table: DataFrame, roles: Roles, census: Census | None = None
) -> DataFrame:
    """Flag cells with data quality issues, all duplicate rows and all rows with label conflicts."""
    census = census or Census.of_table(table, roles)
    check_fns = [
        partial(_flag_duplicate_rows, table, roles.index),
        partial(_flag_conflicting_labels, table, roles, census),
    ]
    if census.strings:
        check_fns.append(partial(_flag_string_issues, table, roles, census))
    if float_cols := columns_of_type(table, FLOATING_TYPES):
        cells = melt(table, as_numbers(float_cols), [column(roles.index).alias("id")])
        check_fns.append(partial(_flag_cells, cells, {"mixed_nulls": isnan("value")}))
    return union_all(run_concurrently(table.sparkSession, check_fns))


def split_flags(
    train: DataFrame, test: DataFrame, roles: Roles, census: Census | None = None
) -> DataFrame:
    """Flag test rows with unseen values, leakage, or a date before the latest training date."""
    census = census or Census.of_sides(train, test, roles)
    flag_test_rows = partial(_flag_rows, test, roles.index)
    is_new = expr("n_ref = 0 AND n_cur > 0")
    is_shared = expr("n_ref > 0 AND n_cur > 0")

    def flag_matching_rows(check: str, col_name: str, keys: DataFrame) -> DataFrame:
        return _filter_by_keys(
            flag_test_rows(check, [col_name], column(col_name).alias("key")),
            keys.toDF("key"),
        )

    def flag_leaked_keys(check: str, col_name: str) -> DataFrame:
        return flag_matching_rows(
            check,
            col_name,
            census.paired_keys(col_name).filter(is_shared).select("key"),
        )

    def flag_new_labels() -> DataFrame:
        unseen_df = census.paired_labels().filter(is_new)
        return flag_matching_rows("new_labels", roles.label, unseen_df.select("value"))

    def flag_leaked_rows() -> DataFrame:
        compare_cols = [*roles.features, roles.label]
        # Equal values only hash equally if their types match, so coerce the types with a union.
        empty_train_df = train.select(*map(column, compare_cols)).limit(0)
        aligned_df = test.unionByName(empty_train_df, allowMissingColumns=True)
        key = [
            *fingerprint(aligned_df, roles.features),
            array(column(roles.label)).alias("label"),
        ]
        shared_keys = (
            census.rows()
            .filter(is_shared)
            .select(*_HASH_COLS, array("label").alias("label"))
        )
        return _filter_by_keys(
            _flag_rows(aligned_df, roles.index, "row_leakage", compare_cols, *key),
            shared_keys,
        )

    def flag_new_values(
        check: str, col_names: Sequence[str], values_df: DataFrame
    ) -> DataFrame:
        cells = melt(test, as_text(col_names), [column(roles.index).alias("id")])
        matched_df = join_lookup(
            cells,
            materialize(values_df.select(_CELL_KEY_COLS)),
            _CELL_KEY_COLS,
            "left_semi",
        )
        return _flag_cells(matched_df, {check: lit(True)})

    def flag_new_categories() -> DataFrame:
        unseen_df = census.paired_categories(roles.categorical).filter(is_new)
        return flag_new_values("new_categories", roles.categorical, unseen_df)

    def flag_new_string_variants() -> DataFrame:
        variants_df = train_test.new_string_variants(
            train, test, census.strings, counts=census.texts()
        )
        unseen_df = variants_df.withColumnRenamed("spelling", "value")
        return flag_new_values("new_string_variants", census.strings, unseen_df)

    def flag_date_overlap() -> DataFrame:
        datetime_col = column(roles.datetime)
        overlap_df = test.filter(datetime_col < train.agg(F.max(datetime_col)).scalar())
        return _flag_rows(overlap_df, roles.index, "date_overlap", [roles.datetime])

    check_fns = [
        flag_new_labels,
        flag_leaked_rows,
        partial(flag_leaked_keys, "index_leakage", roles.index),
    ]
    check_fns += [flag_new_categories] if roles.categorical else []
    check_fns += [flag_new_string_variants] if census.strings else []
    if roles.datetime:
        check_fns += [
            partial(flag_leaked_keys, "date_duplicates", roles.datetime),
            flag_date_overlap,
        ]
    return union_all(run_concurrently(test.sparkSession, check_fns))


def _flag_string_issues(table: DataFrame, roles: Roles, census: Census) -> DataFrame:
    """Check each distinct string once, then broadcast-join the flagged values to the cells.

    If there are too many to broadcast, check every cell directly, which is cheaper than a shuffle.
    """
    string_cols = census.strings
    counts = census.texts()
    value = col("value")
    variants_df = integrity.string_variants(table, string_cols, counts=counts)
    dominant_variants = variants_df.groupBy("column_name", "base_form").agg(
        weighted_mode("spelling", col("n_rows")).alias("spelling")
    )
    minority_variants = variants_df.join(
        dominant_variants, ["column_name", "spelling"], "left_anti"
    ).select(
        "column_name", col("spelling").alias("value"), lit(True).alias("is_variant")
    )
    free_text_counts = counts.filter(col("column_name").isin(list(roles.text)))
    bounds_df = integrity.compute_length_bounds(
        free_text_counts.withColumn("n_chars", length(value))
    )
    stats_df = integrity.mixed_types(table, string_cols, counts=counts).join(
        bounds_df, "column_name", "left"
    )
    stats_df, minority_variants = materialize(stats_df), materialize(minority_variants)
    conditions = {
        "special_characters": only_symbols(value),
        "mixed_nulls": spells_missing(value),
        "mixed_types": looks_numeric(value) == (col("n_numeric") <= col("n_text")),
        "string_variants": col("is_variant"),
        "string_length_outliers": is_out_of_bounds(
            length(value), col("lower_bound"), col("upper_bound")
        ),
    }

    def apply_checks(strings_df: DataFrame) -> DataFrame:
        enriched_df = join_per_column(strings_df.filter(value.isNotNull()), stats_df)
        return _flag_cells(
            join_lookup(enriched_df, minority_variants, _CELL_KEY_COLS, "left"),
            conditions,
        )

    cells = melt(table, as_text(string_cols), [column(roles.index).alias("id")])
    flagged_values = materialize(
        apply_checks(counts.select(*_CELL_KEY_COLS, lit(None).alias("id"))).drop("id")
    )
    if not is_broadcastable(flagged_values):
        return apply_checks(cells)
    return cells.join(broadcast(flagged_values), _CELL_KEY_COLS).select(
        "check_name", "column_name", "id", "value"
    )


def _flag_duplicate_rows(table: DataFrame, index: str) -> DataFrame:
    data_cols = [name for name in table.columns if name != index]
    key = fingerprint(table, data_cols)
    duplicate_keys = table.groupBy(key).count().filter("count > 1").select(_HASH_COLS)
    return _filter_by_keys(
        _flag_rows(table, index, "duplicate_rows", data_cols, *key), duplicate_keys
    )


def _flag_conflicting_labels(
    table: DataFrame, roles: Roles, census: Census
) -> DataFrame:
    labelled_df = table.filter(column(roles.label).isNotNull())
    conflicts_df = (
        census.rows()
        .filter("label IS NOT NULL")
        .groupBy(_HASH_COLS)
        .count()
        .filter("count > 1")
    )
    display_cols = [*roles.features, roles.label]
    key = fingerprint(table, roles.features)
    candidates = _flag_rows(
        labelled_df, roles.index, "conflicting_labels", display_cols, *key
    )
    return _filter_by_keys(candidates, conflicts_df.select(_HASH_COLS))


def _flag_cells(cells: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    check_names = array(
        *(when(condition, name) for name, condition in conditions.items())
    )
    return cells.select(
        explode(check_names).alias("check_name"),
        "column_name",
        "id",
        col("value").cast("string"),
    ).filter(col("check_name").isNotNull())


def _flag_rows(
    rows: DataFrame, index: str, check: str, shown: Sequence[str], *key: Column
) -> DataFrame:
    value_struct = struct(*map(column, shown))
    return rows.select(
        lit(check).alias("check_name"),
        lit("").alias("column_name"),
        column(index).alias("id"),
        (value_struct if key else to_json(value_struct)).alias("value"),
        *key,
    )


def _filter_by_keys(candidates: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join keyed ``_flag_rows`` output to ``keys``, serializing only the matches to JSON."""
    matched_df = join_lookup(candidates, materialize(keys), keys.columns, "left_semi")
    return matched_df.drop(*keys.columns).withColumn("value", to_json("value"))

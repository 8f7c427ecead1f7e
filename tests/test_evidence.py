"""Test that evidence reports avoid redundant computation without changing their results."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, col, lit, nullif, timestamp_seconds, when

from tabgauge.operators import flags, profile
from tabgauge.operators.census import Census
from tabgauge.operators.counts import as_times, value_counts
from tabgauge.roles import Roles
from tabgauge.scale import joins
from tests.comparing import assert_rows_equal
from tests.measuring import count_table_scans

ROLES = Roles("id", "y", ("x",), ("kind",))
SCHEMA = "id long, y int, x float, kind string"
TRAIN = [(5, 0, 1.0, "a"), (6, 1, 1.0, "a"), (6, 1, 1.0, "a"), (None, None, None, None)]
TEST = [(1, 0, 1.0, "a"), (6, 2, 3.0, "new")]


def get_aggregates(census: Census) -> list:
    ordered, unordered = census.feature_folds()
    identifiers = census.identifier_folds().values()
    return [census.texts(), census.rows(), *ordered, *unordered, *identifiers]


@pytest.mark.parametrize("test_schema", [SCHEMA, SCHEMA.replace("float", "double")])
def test_derived_train_census_matches_direct_aggregation(table, test_schema):
    train = table(SCHEMA, TRAIN)
    train_census = Census.of_sides(
        train, table(test_schema, TEST), ROLES
    ).of_training_side()
    for result, expected in zip(
        get_aggregates(train_census), get_aggregates(Census.of_table(train, ROLES))
    ):
        assert_rows_equal(result, expected)


def test_derived_train_census_does_not_rescan_table(table):
    def compute_aggregates(train) -> None:
        combined_census = Census.of_sides(train, table(SCHEMA, TEST), ROLES)
        get_aggregates(combined_census)
        get_aggregates(combined_census.of_training_side())

    assert count_table_scans(table(SCHEMA, TRAIN), compute_aggregates) == 5


@pytest.mark.parametrize("few_untidy", [True, False])
def test_duplicate_strings_are_evaluated_once_and_flagged_in_every_row(
    spark, monkeypatch, few_untidy
):
    n_evaluated = spark.sparkContext.accumulator(0)
    only_symbols = flags.only_symbols

    @arrow_udf("string")
    def count_evaluations(values: pa.Array) -> pa.Array:
        n_evaluated.add(len(values))
        return values

    monkeypatch.setattr(
        flags, "only_symbols", lambda text: only_symbols(count_evaluations(text))
    )
    if not few_untidy:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    kind = when(col("id") % 1000 == 0, "??").when(col("id") > 1, "plain")
    df = spark.range(3000).withColumns({"y": lit(0), "x": col("id"), "kind": kind})
    expected = [
        ("special_characters", "kind", row_id, "??") for row_id in (0, 1000, 2000)
    ]
    assert_rows_equal(flags.integrity_flags(df, ROLES), expected)
    assert (n_evaluated.value < 10) == few_untidy


def test_missing_value_check_does_not_cast_timestamps_to_string(spark, capsys):
    df = spark.range(4).select(timestamp_seconds(nullif("id", lit(0))).alias("at"))
    result = profile.missing_counted_values(value_counts(df, as_times(["at"])), [])
    result.explain("formatted")
    assert "as string" not in capsys.readouterr().out
    assert_rows_equal(result, [("at", 1, 0, 0, 0, 1, 0.25)])

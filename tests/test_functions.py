import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from tabgauge.functions import probability, strings, times
from tabgauge.functions.columns import column, finite, is_missing, require_columns
from tabgauge.functions.hashing import fingerprint
from tabgauge.functions.verdicts import grade
from tests.comparing import assert_rows_equal


def values(df, expression) -> list:
    return [row[0] for row in df.select(expression).collect()]


def poisson_probability_below(count: int, mean: float) -> float:
    return sum(
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(count)
    )


def test_chi_square_tail_matches_closed_forms(table):
    even_dof_cases = [
        (x, dof)
        for dof in (2, 4, 30, 2000)
        for x in (0.01, dof - 1.0, dof + 2.0, dof + 45.0)
    ]
    one_dof_values = [1e-9, 0.5, 2.99, 3.01, 36.0]
    df = table(
        "x double, dof long",
        [*even_dof_cases, *[(x, 1) for x in one_dof_values], (0.0, 3), (5.0, 0)],
    )
    expected = [poisson_probability_below(dof // 2, x / 2) for x, dof in even_dof_cases]
    expected += [math.erfc(math.sqrt(x / 2)) for x in one_dof_values] + [1, 1]
    result = values(df, probability.chi_square_tail(col("x"), col("dof")))
    assert result == pytest.approx(expected, rel=1e-9, abs=0)


def test_kolmogorov_tail_matches_tabulated_values(table):
    df = table("t double", [0.0, 0.19, 1.35810, 1.62762, None])
    result = values(df, probability.kolmogorov_tail(col("t")))
    assert result == pytest.approx([1, 1, 0.05, 0.01, None], abs=1e-6)


def test_erf(table):
    inputs = [-3.0, -0.2, 0.0, 0.4, 1.0, 2.5, 40.0]
    result = values(table("x double", inputs), probability.erf(col("x")))
    assert result == pytest.approx([math.erf(x) for x in inputs], abs=2e-7)


@pytest.mark.parametrize(
    ("test", "matching", "other"),
    [
        (
            strings.only_symbols,
            ["?!", " ", "🌸", "--\n"],
            ["", "b-1", "-é", "１", "z!", "9."],
        ),
        (
            strings.looks_numeric,
            ["007", "-3", ".5", "4.", "1e3", " 1E-3 "],
            ["", "nan", "7d", "0x1f", "3,5", "１２", ".", "1e", "12\n", "\t1"],
        ),
        (
            strings.spells_missing,
            ["", "n/a", "NULL", " N a N ", "(none)", "NA\n"],
            [" ", "--", "nano", "n", "na1", "ñana"],
        ),
    ],
)
def test_string_predicates(table, test, matching, other):
    result = values(table("text string", matching + other), test(col("text")))
    assert result == [True] * len(matching) + [False] * len(other)


def test_normalize_text(table):
    texts = ["Wet Meadow", "wet-meadow", "cre\u0300me", "CRÈME", "İZ", "?!", "", None]
    result = values(table("text string", texts), strings.base_form(col("text")))
    assert result == ["wetmeadow", "wetmeadow", "creme", "crème", "iz", "?!", "", None]


def test_number_formats(table):
    df = table("x double", [37.80123, None])
    assert values(df, strings.format_decimal(col("x"))) == ["37.8012", None]
    assert values(df, strings.format_percent(col("x"))) == ["37.80%", None]


def test_days_and_weeks_are_in_utc(table):
    timestamp_parts = [
        (2024, 10, 6, 23, 59, 59, 999999),
        (2024, 10, 7),
        (1969, 12, 31, 23, 59, 59, 999999),
    ]
    df = table(
        "at timestamp", [datetime(*parts, tzinfo=UTC) for parts in timestamp_parts]
    )
    assert df.select(times.utc_day("at"), times.utc_week("at")).collect() == [
        (date(2024, 10, 6), date(2024, 9, 30)),
        (date(2024, 10, 7), date(2024, 10, 7)),
        (date(1969, 12, 31), date(1969, 12, 29)),
    ]


def test_fingerprint_equality_matches_row_equality(table):
    duplicate_rows = [
        ("a", None, 0.0),
        ("a", None, -0.0),
        ("", "", math.nan),
        ("", "", -math.nan),
    ]
    distinct_rows = [
        (None, "a", 0.0),
        ("", "", None),
        ("ab", "c", 1.0),
        ("a", "bc", 1.0),
    ]
    df = table("a string, b string, x double", duplicate_rows + distinct_rows)
    counts = df.groupBy(fingerprint(df, df.columns)).count()
    assert sorted(values(counts, "count")) == [1, 1, 1, 1, 2, 2]


def test_missing_values_with_special_characters_in_column_name(table):
    name = "a.b (`cm`)"
    df = table("x double", [1.5, None, math.nan, -math.inf]).toDF(name)
    result = df.select(finite(name), is_missing(df, name), column(name).isNull())
    assert_rows_equal(
        result, [(1.5, False, False), (None, True, True), *[(None, True, False)] * 2]
    )


def test_require_columns_reports_missing_columns(table):
    with pytest.raises(ValueError, match="test table lacks these columns: y"):
        require_columns(["x", "y"], test=table("x int", []))


def test_grades(table):
    result = values(table("n int", [0, 1, 2, 3]), grade(col("n")))
    assert result == ["excellent", "good", "good", "needs_improvement"]

"""Helpers for comparing Spark results with expected rows, ignoring order and rounding error."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB, with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return connection.sql(statement).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(c.to_pylist() for c in arrow_table.columns))
    ]


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    if isinstance(expected, pa.Table):
        assert actual.schema.names == expected.schema.names
    expected_rows = expected if isinstance(expected, list) else collect_rows(expected)
    actual_rows, expected_rows = (
        sorted(rows, key=_sort_key) for rows in (collect_rows(actual), expected_rows)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} instead of {want}"


def collect_by_key(df: DataFrame, *key: str) -> dict:
    """Collect a small DataFrame into a dict of rows by unique key. Composite keys are tuples."""
    rows = df.collect()
    by_key = {
        tuple(row[k] for k in key) if key[1:] else row[key[0]]: row for row in rows
    }
    assert len(by_key) == len(rows), "the key is not unique"
    return by_key


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row: tuple) -> tuple:
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [
        f"{round(value, 6) + 0:.6f}" for value in row if isinstance(value, float)
    ]


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-8, abs_tol=1e-10)
    return type(got) is type(want) and got == want

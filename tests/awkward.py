"""Edge-case variants of the flower tables for testing queries. All anomalies are synthetic."""

from pathlib import Path

import duckdb

from tabgauge.queries.flowers import SCHEMAS

OBSERVATION_ID_COLUMNS = {
    "specimens": "specimen_id",
    "holdout": "specimen_id",
    "readings": "reading_id",
}

# SQL SET clauses, each applied to about 1 in 40 observations.
EDGE_CASE_VALUES = (
    "sepal_length_cm = 'nan', petal_width_cm = '-inf'",
    "sepal_width_cm = NULL, target = NULL, site_id = NULL",
    "petal_length_cm = 2500, measured_at = NULL",
    "measured_at = '1969-12-31 23:59:59.999999+00'",
    "measured_at = '2024-10-06 23:59:59.999999+00', target = 10",
    "habitat = ' N / A ', colour = '', instrument = NULL",
    "habitat = '𝒜', colour = 'ｚ', plot_code = '12' || chr(10)",
    "note = ' \"quoted\", back\\slash\\' || chr(13) || chr(10) || '#', plot_code = ' 1E-3 '",
    "note = '\"', plot_code = '7d', in_bloom = NULL",
)
HOT_ROW = """
    site_id = 7, measured_at = '2024-11-01 00:00:00+00', sepal_length_cm = 5.1,
    sepal_width_cm = 3.5, petal_length_cm = 1.4, petal_width_cm = 0.2, instrument = 'ruler',
    habitat = 'wet meadow', colour = 'white', colour_review = 'white', in_bloom = true,
    plot_code = '17', unit = 'cm', note = 'ok', target = 0
"""
EDGE_CASE_LINES = (
    '"5.1", " 3.5",1.4,0.2,0',
    '",3.5,1.4,0.2,0',
    '"",NA,NaN,+4.6E0,-12.0',
    "1e999,.9,4.,5,1234567890123456789",
    "5.1,3.5,1.4,0.2,0\n",
    " ",
    ",,,,",
)


def write_skewed_dataset(source: str, target: Path) -> str:
    """Write a dataset with edge-case values and a third of the rows duplicated or on a hot key."""
    statements = []
    for name, key in OBSERVATION_ID_COLUMNS.items():
        statements += [
            f"UPDATE {name} SET {set_clause} WHERE hash({key}) % 40 = {index}"
            for index, set_clause in enumerate(EDGE_CASE_VALUES)
        ]
        statements.append(f"UPDATE {name} SET {HOT_ROW} WHERE hash({key}, 1) % 3 = 0")
    statements += [
        f"UPDATE csv_lines SET line = '{line}' WHERE line_no % 40 = {index + 2}"
        for index, line in enumerate(EDGE_CASE_LINES)
    ]
    statements += [
        "INSERT INTO readings SELECT r.* FROM (FROM readings LIMIT 1) r, range(300)",
        "UPDATE predictions SET row_id = 1 WHERE hash(prediction_id) % 3 = 0",
        "UPDATE row_labels SET row_id = 1 WHERE hash(label_id) % 3 = 0",
        "UPDATE check_log SET dataset = 'busy' WHERE hash(report_id) % 3 > 0",
        "UPDATE experiments SET name = ['', '007', 'a/b=c', repeat('é', 300)][1 + rowid % 4]",
        "UPDATE embeddings SET embedding = [NULL, 'nan', '1']::FLOAT[] WHERE vec_id % 9 = 0",
        "UPDATE embeddings SET embedding = embedding || [1]::FLOAT[] WHERE vec_id = 1",
    ]
    return _write(source, target, statements)


def write_degenerate_dataset(source: str, target: Path) -> str:
    """Write a small dataset with columns that are constant, binary, or all-missing in one table."""
    statements = [f"DELETE FROM {name} WHERE rowid >= 90" for name in SCHEMAS]
    constants = "sepal_width_cm = 0.1, colour = 'white'"
    statements += [f"UPDATE {name} SET {constants}" for name in OBSERVATION_ID_COLUMNS]
    statements += [
        "UPDATE specimens SET petal_width_cm = NULL, instrument = NULL",
        "UPDATE readings SET petal_length_cm = 'nan', habitat = NULL",
        "UPDATE holdout SET petal_length_cm = 'inf', target = 1, measured_at = NULL",
    ]
    return _write(source, target, statements)


def write_empty_dataset(source: str, target: Path) -> str:
    return _write(source, target, [f"DELETE FROM {name}" for name in SCHEMAS])


def _write(source: str, target: Path, statements: list[str]) -> str:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE TABLE {name} AS FROM '{source}/{name}.parquet'")
        for statement in statements:
            connection.execute(statement)
        for name in SCHEMAS:
            connection.execute(f"COPY {name} TO '{target}/{name}.parquet'")
    return str(target)

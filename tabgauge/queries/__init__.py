"""Predefined queries over a folder of flower measurement tables.

Each takes ``(spark, folder)`` and returns a DataFrame. They apply the library's operators and jobs
to the tables defined in ``flowers`` and also serve as usage examples. A query that writes files
puts them in a new folder under ``spark.checkpoint.dir``.

Queries that can be expressed in plain SQL have a DuckDB reference implementation in
``sql/<query>.sql``, and the tests verify that the results match.
"""

from importlib.resources import files


def get_reference_sql(query_name: str) -> str:
    """Return the DuckDB SQL statement equivalent to the named query."""
    shared_sql, query_sql = (
        (files(__name__) / "sql" / f"{stem}.sql").read_text(encoding="utf-8")
        for stem in ("shared_views", query_name)
    )
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"

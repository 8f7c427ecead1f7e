import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from tabgauge.operators import runs
from tabgauge.plans import upkeep
from tabgauge.queries import datasets, flowers
from tabgauge.sources import csv, deliveries, run_results
from tabgauge.sources.tables import split_into_batches, write_report
from tests.comparing import assert_rows_equal, collect_by_key, collect_rows

NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)


def read_part_files(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("part-*")}


def test_csv_round_trip_preserves_arbitrary_strings(spark, table, tmp_path):
    # Random strings built from characters that CSV readers often mishandle.
    rng, alphabet = random.Random(0), '""\\,,\n\r\t #\'a🌸\ufeff\u2028\0'
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(4000)]
    texts += ["NULL", "nan", "null", '""', "x" * 100_000, None]
    df = table(
        "first string, id int, last string", [(t, i, t) for i, t in enumerate(texts)]
    )
    for _ in range(2):
        csv.write_csv(df, str(tmp_path))
    assert_rows_equal(csv.read_csv(spark, str(tmp_path), df.schema), df)


def test_csv_round_trip_preserves_doubles_and_timestamps(spark, table, tmp_path):
    numbers = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        -0.0,
        math.nan,
        -math.inf,
        math.inf,
        None,
    ]
    years = [1, 1582, 1850, 1969, 2024, 2024, 9999, None]
    timestamps = [
        year and datetime(year, 10, 10, 1, 2, 3, 456789, UTC) for year in years
    ]
    df = table("x double, at timestamp", list(zip(numbers, timestamps)))
    csv.write_csv(df, str(tmp_path))
    actual_rows = collect_rows(csv.read_csv(spark, str(tmp_path), df.schema))
    assert sorted(map(repr, actual_rows)) == sorted(map(repr, collect_rows(df)))


def test_load_or_build_builds_only_when_no_complete_dataset_exists(
    spark, table, tmp_path
):
    df = table("x double, y long", [(1.5, 0), (None, None)])
    (tmp_path / "part-left-by-a-crash.csv").write_text("x,y\n9.0,9\n")
    loaded_df, was_built = csv.load_or_build(
        spark, str(tmp_path), df.schema, lambda: df
    )
    assert was_built
    assert_rows_equal(loaded_df, df)

    files_before = read_part_files(tmp_path)
    loaded_df, was_built = csv.load_or_build(
        spark, str(tmp_path), df.schema, pytest.fail
    )
    assert not was_built and read_part_files(tmp_path) == files_before
    assert_rows_equal(loaded_df, df)


def test_import_csv_assigns_row_ids_in_file_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("size (cm),kind\n9.5,x\n8,y\n")
    (tmp_path / "b.csv").write_text("size (cm),kind\r\n3,x\r\n2,\r\n1,z\r\n")
    actual_df = csv.import_csv(spark, str(tmp_path), "row_id")
    assert_rows_equal(
        actual_df,
        [(1, 9.5, "x"), (2, 8.0, "y"), (3, 3.0, "x"), (4, 2.0, None), (5, 1.0, "z")],
    )


def test_schema_inference_is_lossless(spark, tmp_path):
    # Synthetic columns, several of which only look like numbers or dates.
    columns = {
        "bigint": ["-9223372036854775808", "7"],
        "decimal(38,0)": ["9223372036854775808", "7"],
        "double": ["-Infinity", "NaN"],
        "boolean": ["true", ""],
        "date": ["2024-02-29", ""],
        "timestamp": ["2024-02-29T01:02:03.000004Z", "2024-03-01"],
        "string": ["7d", "1"],
        "string 2": [" 1", "2"],
        "string 3": ["2023-02-29", "NULL"],
        "string 4": ["", ""],
    }
    header = [f"c{i}" for i in range(len(columns))]
    (tmp_path / "a.csv").write_text(
        "\n".join(map(",".join, [header, *zip(*columns.values())]))
    )
    actual_df = csv.read_csv_with_inferred_schema(spark, str(tmp_path))
    assert [dtype for _, dtype in actual_df.dtypes] == [
        name.split()[0] for name in columns
    ]
    assert_rows_equal(
        actual_df.select("c7", "c8"), [(" 1", "2023-02-29"), ("2", "NULL")]
    )


def test_import_csv_reads_files_once(spark, tmp_path):
    file_size = (tmp_path / "a.csv").write_text(
        "id,x\n" + "".join(f"{i},{i}.5\n" for i in range(10**5))
    )
    fs_stats = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    bytes_before = fs_stats.getLong("bytesRead")
    actual_df = csv.import_csv(spark, str(tmp_path), "id")
    assert file_size <= fs_stats.getLong("bytesRead") - bytes_before < 1.5 * file_size
    assert actual_df.dtypes == [("id", "bigint"), ("x", "double")]


@pytest.mark.parametrize("index", ["id", "row_id"])
def test_schema_inference_accounts_for_rows_beyond_sample(spark, tmp_path, index):
    # Synthetic columns: (value in all earlier rows, value in the last row, expected type).
    columns = {
        "id": ("1", "1", "bigint"),
        "a.b": ("1", "2.5", "double"),
        "narrower": ("2.5", "1", "double"),
        "huge": ("1", "9223372036854775808", "decimal(38,0)"),
        "code": ("007", "7d", "string"),
        "mixed": ("1", "true", "string"),
        "text": ("NULL", "1", "string"),
        "day": ("2024-02-29", "2024-02-29T01:02:03Z", "timestamp"),
        "no day": ("2024-02-29", "2023-02-29", "string"),
        "sparse": ("", "true", "boolean"),
        "empty": ("", "", "string"),
    }
    repeated_row, last_row, expected_types = zip(*columns.values())
    lines = [columns, *[repeated_row] * (csv.INFERENCE_SAMPLE_ROWS + 5), last_row]
    (tmp_path / "a.csv").write_text("\n".join(map(",".join, lines)))
    actual_df = csv.import_csv(spark, str(tmp_path), index).drop("row_id")
    assert actual_df.dtypes == list(zip(columns, expected_types))
    assert_rows_equal(
        actual_df, csv.read_csv_with_inferred_schema(spark, str(tmp_path))
    )


@pytest.mark.parametrize("index", ["id", "row_id"])
def test_header_only_csv_imports_as_string_columns(spark, tmp_path, index):
    (tmp_path / "a.csv").write_text("id,x\n")
    actual_df = csv.import_csv(spark, str(tmp_path), index, multi_line=True).drop(
        "row_id"
    )
    assert (
        actual_df.dtypes == [("id", "string"), ("x", "string")] and actual_df.isEmpty()
    )


def test_exported_csv_imports_without_explicit_schema(spark, small):
    original = flowers.load_specimens(spark, small).toArrow()
    profiles = collect_by_key(datasets.import_csv(spark, small), "column_name")
    kind_by_type = {
        "int64": "number",
        "double": "number",
        "string": "text",
        "bool": "boolean",
    }
    for position, name in enumerate(original.column_names, start=1):
        values = [
            value for value in original[name].to_pylist() if value not in (None, "")
        ]
        kind = (
            kind_by_type.get(str(original[name].type), "timestamp")
            if values
            else "empty"
        )
        finite = (
            [value for value in values if math.isfinite(value)]
            if kind == "number"
            else []
        )
        row = profiles.pop(name)
        assert (row.column_no, row.kind, row.n_rows) == (position, kind, len(original))
        assert (row.n_null, row.n_distinct) == (
            row.n_rows - len(values),
            len({*map(str, values)}),
        )
        assert row.mean == (
            pytest.approx(sum(finite) / len(finite)) if finite else None
        )
        assert row.n_chars == (sum(map(len, values)) if kind == "text" else None)
    assert not profiles


def test_ingest_deliveries_is_idempotent(table, tmp_path):
    # Synthetic CSV files with some deliberately malformed lines.
    files = {
        "good": [' "x (cm)" ,y', "1.5,2.0", "NA,", "", "1,2,3", "1,2.5"],
        "bad": ["y,x", "1,2"],
    }
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    lines_df = table(
        flowers.SCHEMAS["csv_lines"], [(i, *row) for i, row in enumerate(rows)]
    )
    for batch_df in (lines_df.filter("line_id < 2"), lines_df, lines_df):
        tables = deliveries.ingest_deliveries(
            batch_df, {"x": "x (cm)"}, "y", str(tmp_path)
        )
    assert_rows_equal(tables[0], [(1, 1.5, 2), (2, None, None)])
    assert_rows_equal(
        tables[1],
        [
            (4, "good", 5, "1,2,3", "bad_field_count"),
            (5, "good", 6, "1,2.5", "bad_value"),
            (7, "bad", 2, "1,2", "bad_header"),
        ],
    )


def test_write_report_overwrites_previous_report(spark, tmp_path):
    write_report(spark.range(5), str(tmp_path), "json")
    assert_rows_equal(write_report(spark.range(1), str(tmp_path), "json"), [(0,)])


@pytest.mark.parametrize("write", [write_report, csv.write_csv])
def test_writers_do_not_overwrite_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_label_merge_ignores_late_arriving_stale_labels(table, tmp_path):
    next_day = NOON + timedelta(1)
    rows = [
        (1, 10, 1, next_day),
        (2, 20, 1, NOON),
        (3, 10, 2, NOON),
        (4, 20, None, NOON),
    ]
    batches = split_into_batches(
        table(flowers.SCHEMAS["row_labels"], rows), "label_id", 4
    )
    actual_df = upkeep.merge_label_updates(dict(enumerate(batches)), str(tmp_path))
    assert_rows_equal(actual_df, [(10, 1, 1, next_day), (20, 4, None, NOON)])


def test_daily_profile_resumes_without_rereading_merged_batches(table, tmp_path):
    first, second = ([(NOON, 1e9 + x) for x in xs] for xs in ([1, 2], [3, math.nan]))
    batches = [table("at timestamp, x double", rows) for rows in (first, second)]
    upkeep.merge_daily_profile({0: batches[0]}, ["x"], "at", str(tmp_path))
    unreadable_df = batches[0].withColumn("x", raise_error("read again").cast("double"))
    actual_df = upkeep.merge_daily_profile(
        {0: unreadable_df, 1: batches[1]}, ["x"], "at", str(tmp_path)
    )
    assert_rows_equal(
        actual_df, [(NOON.date(), "x", 4, 3, 1e9 + 2, 1.0, 1e9 + 1, 1e9 + 3)]
    )


def test_append_run_results_is_idempotent_and_preserves_existing_files(
    spark, small, tmp_path
):
    tracking_dfs = [
        flowers.load(spark, small, name)
        for name in ("runs", "run_metrics", "experiments")
    ]
    results_df = runs.flatten_runs(*tracking_dfs).select(*run_results.COLUMNS)
    run_results.append_run_results(
        results_df.filter("metric = 'recall'"), str(tmp_path)
    )
    files_before = read_part_files(tmp_path)
    for _ in range(2):
        stored_df = run_results.append_run_results(results_df, str(tmp_path))
    assert_rows_equal(stored_df, results_df)
    assert files_before.items() <= read_part_files(tmp_path).items()

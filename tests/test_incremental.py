"""Test that incremental tables stay correct and keep per-batch write costs low as they grow."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    format_string,
    lit,
    raise_error,
)

from tabgauge.sources import files
from tabgauge.sources.incremental import (
    AppendTable,
    UpsertTable,
    append_new,
    build_key_range_filter,
)
from tabgauge.streaming.job import first_deliveries
from tests.comparing import assert_rows_equal
from tests.measuring import count_rows_scanned


@pytest.fixture
def one(table):
    return table("k string, n long", [("a", 1)])


@pytest.fixture
def tally(spark, one, tmp_path) -> UpsertTable:
    def sum_by_key(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))

    return UpsertTable(spark, str(tmp_path), one.schema, ["k"], sum_by_key, fan_in=2)


def test_upsert_handles_replays_failures_and_compaction(tally, one, tmp_path):
    assert tally.read().count() == 0
    for batch_id in range(5):
        with pytest.raises(Exception, match="stopped"):
            tally.upsert(
                batch_id, one.withColumn("n", raise_error("stopped").cast("long"))
            )
        assert_rows_equal(tally.read(), [("a", batch_id)] if batch_id else [])
        for replay_id in (batch_id, batch_id, 0):
            tally.upsert(replay_id, one)
    assert_rows_equal(tally.read(), [("a", 5)])
    assert_rows_equal(tally.entries(), [("a", 4), ("a", 1)])
    assert_rows_equal(tally.entries(before=3), [("a", 2), ("a", 1)])
    assert tally.superseded() == [f"{tmp_path}/_merged/0-1", f"{tmp_path}/_merged/2-3"]


def test_upsert_applies_late_arriving_batch(tally, one):
    for batch_id in (0, 2, 3, 20240101, 0, 1, 2):
        tally.upsert(batch_id, one.withColumn("n", lit(batch_id + 1).cast("long")))
    assert_rows_equal(tally.read(), [("a", 1 + 2 + 3 + 4 + 20240102)])


@pytest.mark.parametrize("as_key", [lambda n: n, lambda n: format_string("%06d-é", n)])
def test_single_late_key_does_not_widen_key_range_filter(spark, as_key):
    stored_df = spark.range(100_000).withColumn("key", as_key(col("id")))
    batch_df = stored_df.filter("id = 7 OR id >= 99900")
    assert_rows_equal(
        stored_df.filter(build_key_range_filter(batch_df, "key")), batch_df
    )
    assert stored_df.filter(build_key_range_filter(batch_df.limit(0), "key")).isEmpty()


def test_appended_files_can_be_skipped_by_key(spark, tmp_path):
    for start in range(0, 5000, 1000):
        stored_df = append_new(
            spark.range(start, start + 1001, 1, 1), f"{tmp_path}/table", ["id"]
        )
    assert stored_df.count() == 5001
    assert (
        count_rows_scanned(
            stored_df.filter(build_key_range_filter(spark.range(4999, 6000), "id"))
        )
        == 1000
    )


def test_scan_cost_stays_bounded_across_batches_with_late_data(
    spark, tmp_path, monkeypatch
):
    table = AppendTable(spark, str(tmp_path), spark.range(0).schema, ["id"])
    rows_read, files_opened = {}, {}
    with monkeypatch.context() as patch:
        patch.setattr(files, "children", lambda *_: pytest.fail("a folder was listed"))
        for batch_id in range(30):
            batch_df = spark.range(1000 * batch_id, 1000 * (batch_id + 1), 1, 1)
            if batch_id == 29:
                batch_df = batch_df.union(spark.range(3, 4, 1, 1))
            stored_df = table.entries(before=batch_id)
            with first_deliveries(batch_df, stored_df, "id") as deduplicated_df:
                table.append(batch_id, deduplicated_df)
            if batch_id in (7, 28, 29):
                rows_read[batch_id] = count_rows_scanned(
                    stored_df.filter(build_key_range_filter(batch_df, "id"))
                )
                files_opened[batch_id] = len(stored_df.inputFiles())

    assert_rows_equal(
        table.read().agg(count("*"), count_distinct("id")), [(30_000, 30_000)]
    )
    # The late row requires scanning one compacted segment of eight batches, not every later batch.
    assert rows_read == {7: 0, 28: 0, 29: 8000}
    assert files_opened == {7: 7, 28: 7, 29: 8}

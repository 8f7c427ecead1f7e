"""Test that streaming results are independent of arrival order, batching, restarts and replays."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tabgauge.operators.forest import ForestSettings, fit_forest
from tabgauge.queries import flowers, get_reference_sql
from tabgauge.queries.flowers import MEASURED, MEASUREMENTS, READING, RECEIVED
from tabgauge.streaming import ingest, models, monitors
from tabgauge.streaming.job import StreamJob
from tests.comparing import assert_rows_equal, run_sql

FEEDS = ("readings", "predictions", "row_labels", "run_metrics")
N_DELIVERIES = 3
MONITORED_COLUMNS = (*flowers.STRING_CATEGORICAL_COLUMNS, flowers.LABEL)
JOBS = (
    "ingest_readings",
    "drift_alerts",
    "missing_values",
    "site_mean_shift",
    "new_categories",
    "live_accuracy",
    "latest_metrics",
)


def deliver_batch(source_dir: str, input_dir: Path, batch_index: int) -> None:
    """Write one batch, a disjoint random third of each feed, to the input directory."""
    for name in FEEDS:
        feed_table = pq.read_table(f"{source_dir}/{name}.parquet")
        indices = np.random.default_rng(0).permutation(len(feed_table))
        feed_dir = input_dir / f"{name}.parquet"
        feed_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            feed_table.take(indices[batch_index::N_DELIVERIES]),
            feed_dir / f"{batch_index}.parquet",
        )
    shutil.copyfile(f"{source_dir}/specimens.parquet", input_dir / "specimens.parquet")


def crash_before_commit(job: StreamJob) -> None:
    """Write a micro-batch's output, then fail before the commit so Spark replays it on restart."""

    def process_then_fail(batch_df, batch_id: int) -> None:
        job.process(batch_df, batch_id)
        raise RuntimeError("lost before the commit")

    StreamJob(job.stream, job.output, process_then_fail, job.read).start(
        availableNow=True
    ).awaitTermination()


def make_job(spark, name: str, input_dir: Path, output_dir: Path) -> StreamJob:
    readings, predictions, labels, metrics = (
        flowers.feed(spark, str(input_dir), n) for n in FEEDS
    )
    monitor_inputs = readings, flowers.load_specimens(spark, str(input_dir))
    job_factory, *args = {
        "ingest_readings": (
            ingest.ingest_readings,
            readings,
            READING,
            MEASURED,
            MEASUREMENTS,
        ),
        "drift_alerts": (
            monitors.monitor_drift,
            *monitor_inputs,
            MEASUREMENTS,
            MEASURED,
        ),
        "missing_values": (
            monitors.monitor_missing_values,
            *monitor_inputs,
            MEASUREMENTS,
            MEASURED,
        ),
        "site_mean_shift": (
            monitors.monitor_mean_shift,
            *monitor_inputs,
            MEASUREMENTS,
            flowers.SITE,
        ),
        "new_categories": (
            monitors.monitor_new_categories,
            *monitor_inputs,
            MONITORED_COLUMNS,
            READING,
            RECEIVED,
        ),
        "live_accuracy": (models.track_live_accuracy, predictions, labels),
        "latest_metrics": (models.track_latest_metrics, metrics),
    }[name]
    return job_factory(*args, str(output_dir))


@pytest.fixture(scope="module")
def after_a_rough_ride(spark, small, tmp_path_factory):
    """Yield a future for each job's result after three out-of-order batches, crashing on the second."""

    def run_with_crash(name: str, job_dir: Path):
        input_dir = job_dir / "inbox"
        output_dir = job_dir / "output"
        deliver_batch(small, input_dir, 0)
        make_job(spark, name, input_dir, output_dir).catch_up()
        deliver_batch(small, input_dir, 1)
        with pytest.raises(Exception, match="lost before the commit"):
            crash_before_commit(make_job(spark, name, input_dir, output_dir))
        deliver_batch(small, input_dir, 2)
        return make_job(spark, name, input_dir, output_dir).catch_up()

    with ThreadPoolExecutor(len(JOBS)) as pool:
        yield {
            name: pool.submit(run_with_crash, name, tmp_path_factory.mktemp(name))
            for name in JOBS
        }


@pytest.mark.parametrize("name", JOBS)
def test_streaming_result_matches_batch_after_crash_recovery(
    after_a_rough_ride, small, name
):
    expected = run_sql(small, get_reference_sql(f"stream_{name}"))
    assert_rows_equal(
        after_a_rough_ride[name].result().select(expected.column_names), expected
    )


def test_stream_scoring_matches_batch_and_pins_model_across_restarts(
    spark, small, tmp_path
):
    input_dir = tmp_path / "inbox"
    model_path = str(tmp_path / "model")

    def train_and_save(n_trees: int):
        model = fit_forest(
            flowers.load_specimens(spark, small), flowers.ROLES, ForestSettings(n_trees)
        )
        model.save(spark, model_path)
        return model

    def make_scoring_job() -> StreamJob:
        stream = flowers.feed(spark, str(input_dir), "readings")
        return ingest.score_readings(
            stream, model_path, "reading_id", [], str(tmp_path / "output")
        )

    model = train_and_save(10)
    deliver_batch(small, input_dir, 0)
    with pytest.raises(Exception, match="lost before the commit"):
        crash_before_commit(make_scoring_job())
    train_and_save(1)
    for batch_index in (1, 2):
        deliver_batch(small, input_dir, batch_index)
    actual_df = make_scoring_job().catch_up()
    expected_df = model.predict(flowers.load_readings(spark, small))
    assert_rows_equal(actual_df, expected_df.select(actual_df.columns).distinct())

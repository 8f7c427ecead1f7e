"""End-to-end pipeline: data preparation, validation, drift analysis and model training."""

import math
from collections.abc import Collection

from pyspark.sql import DataFrame

from tabgauge.limits import Limits
from tabgauge.operators.forest import ForestSettings
from tabgauge.operators.reshape import create_small_df
from tabgauge.operators.splits import REFERENCE_SHARE
from tabgauge.plans.drift import analyze_drift
from tabgauge.plans.training import Experiment, dataset_path, train_and_log
from tabgauge.plans.validation import validate_dataset, validation_folder
from tabgauge.roles import Roles
from tabgauge.sources import files
from tabgauge.sources.csv import write_csv
from tabgauge.sources.tables import write_once, write_report

COPIED_MARKER = f"{files.SUCCESS_MARKER}.from-snapshot"
STAGE_COLUMNS = ("stage", "n_base", "n_compared", "result")
STAGE_SCHEMA = (
    "stage_no int, stage string, status string, n_rows long, n_base long, n_compared long, "
    "result double"
)


class DataRejected(Exception):
    """Raised when the data fails a quality gate listed in ``fail_on``."""


def validate_and_train(
    table: DataFrame,
    roles: Roles,
    experiment: Experiment,
    settings: ForestSettings = ForestSettings(),
    limits: Limits = Limits(),
    fail_on: Collection[str] = (),
) -> DataFrame:
    """Run the stages in order, writing the data, reports, model and run record to one directory.

    An error aborts the remaining stages and preserves earlier outputs. Every stage reads the
    dataset snapshot. A rerun reuses that snapshot, even if ``table`` has changed, and overwrites
    the reports. Findings fail the job only if ``fail_on`` contains ``checks`` or ``drift``, in
    which case ``DataRejected`` is raised after that stage's reports are written. With
    ``checks``, a check that could not run also fails the job.

    Returns one row per stage with the row counts of its two splits and its ``result``: the number
    of failed checks, the share of drifted columns or the test accuracy.
    """
    spark = table.sparkSession
    output = experiment.output
    table = _prepare_dataset(table, output)

    validation = validate_dataset(table, roles, output, limits).first()
    n_rows = validation.n_rows
    n_failed = validation.integrity_failed + validation.split_failed
    if (n_failed or validation.n_errors) and "checks" in fail_on:
        message = f"{n_failed} checks failed and {validation.n_errors} could not run"
        raise DataRejected(f"{message}; see {validation_folder(output)}")

    model_roles = Roles(roles.index, roles.label, roles.numeric)
    drift = analyze_drift(table, model_roles, output, limits=limits)[
        "dataset_drift"
    ].first()
    if drift.dataset_drift and "drift" in fail_on:
        raise DataRejected(
            f"{drift.n_drifted} columns drifted; see {output}/reports/drift"
        )

    training = train_and_log(
        table, roles, experiment, settings, save_dataset=False
    ).first()

    n_reference = math.floor(n_rows * REFERENCE_SHARE)
    stages = [
        ("prepare", None, None, None),
        ("validate", validation.n_train, validation.n_test, n_failed),
        ("drift", n_reference, n_rows - n_reference, drift.drift_share),
        ("train", training.n_train, training.n_test, training.test_accuracy),
    ]
    rows = [
        {
            "stage_no": stage_no,
            "status": "done",
            "n_rows": n_rows,
            **dict(zip(STAGE_COLUMNS, stage)),
        }
        for stage_no, stage in enumerate(stages, start=1)
    ]
    return write_report(
        create_small_df(spark, rows, STAGE_SCHEMA), f"{output}/reports/stages"
    )


def _prepare_dataset(table: DataFrame, output: str) -> DataFrame:
    """Write a dataset snapshot unless a complete one exists, and return the snapshot.

    CSV cannot distinguish empty strings from nulls, so the stages read a Parquet snapshot. The
    CSV copy is exported from the snapshot, and re-exported if another writer has overwritten it.
    """
    spark = table.sparkSession
    snapshot_path = f"{output}/data/snapshot"
    csv_path = dataset_path(output)
    snapshot_existed = files.is_complete(spark, snapshot_path)
    snapshot_df = write_once(spark, snapshot_path, lambda: table)
    if not (snapshot_existed and files.exists(spark, f"{csv_path}/{COPIED_MARKER}")):
        write_csv(snapshot_df, csv_path)
        files.write_text(spark, f"{csv_path}/{COPIED_MARKER}", "")
    return snapshot_df

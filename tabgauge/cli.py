"""Command line entry points. Each reads a dataset and leaves its results in an output folder."""

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import DateType, NumericType

from tabgauge.functions.columns import columns_of_type, has_type, require_columns
from tabgauge.functions.verdicts import ERROR
from tabgauge.operators.dataset import infer_roles
from tabgauge.operators.forest import Classifier, ForestSettings
from tabgauge.operators.mean_shift import format_mean_shift
from tabgauge.plans import drift, end_to_end, evidence, quality, training, validation
from tabgauge.roles import Roles
from tabgauge.session import build_session
from tabgauge.sources.csv import import_csv
from tabgauge.sources.tables import stream_files, write_report
from tabgauge.streaming.monitors import monitor_drift, monitor_missing_values

MAX_DISPLAY_ROWS = 200


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and print its summary. Returns the exit status."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.run is _monitor and not options.datetime:
        parser.error("monitor needs --datetime")
    spark = SparkSession.getActiveSession() or build_session(
        f"tabgauge {options.command}"
    )
    try:
        summaries = options.run(_read(spark, options.input, options), options)
    except end_to_end.DataRejected as rejection:
        print(rejection, file=sys.stderr)
        return 1
    for summary in summaries:
        summary.show(options.show, truncate=False)
        if (n_rows := summary.count()) > options.show:
            print(
                f"{options.show} of {n_rows} rows are shown; all are saved in {options.output}"
            )
    if n_errors := _count_checks_not_run(spark, options):
        print(
            f"{n_errors} checks could not run; see {options.output}/reports",
            file=sys.stderr,
        )
        return 1
    return 0


def _count_checks_not_run(spark: SparkSession, options: argparse.Namespace) -> int:
    if options.run in (_validate, _all):
        folder = validation.validation_folder(options.output)
        return spark.read.parquet(f"{folder}/summary").first().n_errors
    if options.run is _evidence:
        catalog = spark.read.parquet(f"{options.output}/reports/catalog")
        return catalog.filter(catalog.status == ERROR).count()
    return 0


def _validate(table: DataFrame, options: argparse.Namespace) -> list[DataFrame]:
    """Check the dataset and a train/test split of it, and grade its quality."""
    return [
        validation.validate_dataset(
            table, _resolve_roles(table, options), options.output
        )
    ]


def _drift(table: DataFrame, options: argparse.Namespace) -> list[DataFrame]:
    """Compare current data, or else the dataset's newer 30%, with the baseline."""
    roles = _resolve_roles(table, options)
    if options.current:
        current = _read(table.sparkSession, options.current, options)
        reports = drift.drift_report(table, current, roles, options.output)
    else:
        reports = drift.analyze_drift(table, roles, options.output)
    shifts = [format_mean_shift(reports["mean_shift"])] if roles.numeric else []
    return [*shifts, reports["column_drift"]]


def _profile(table: DataFrame, options: argparse.Namespace) -> list[DataFrame]:
    """Profile every column of the dataset and of current data, and how the columns relate."""
    current = _read(table.sparkSession, options.current, options)
    reports = quality.quality_report(
        table, current, _resolve_roles(table, options), options.output
    )
    return [quality.column_overview(reports).orderBy("column_name", "side")]


def _train(table: DataFrame, options: argparse.Namespace) -> list[DataFrame]:
    """Train and score a random forest, save it and record the run."""
    roles = _resolve_roles(table, options)
    return [
        training.train_and_log(
            table, roles, _create_experiment(options), _build_forest_settings(options)
        )
    ]


def _all(table: DataFrame, options: argparse.Namespace) -> list[DataFrame]:
    """Save, validate, analyse and train on the dataset in one run."""
    roles = _resolve_roles(table, options)
    experiment = _create_experiment(options)
    settings = _build_forest_settings(options)
    return [
        end_to_end.validate_and_train(
            table, roles, experiment, settings, fail_on=options.fail_on
        )
    ]


def _score(table: DataFrame, options: argparse.Namespace) -> list[DataFrame]:
    """Classify the dataset with a saved model."""
    model = Classifier.load(table.sparkSession, options.model)
    require_columns(model.features, input=table)
    predictions = write_report(model.predict(table), f"{options.output}/predictions")
    return [predictions.groupBy("predicted").count().orderBy("predicted")]


def _evidence(table: DataFrame, options: argparse.Namespace) -> list[DataFrame]:
    """Save the full findings of both suites and the drift analysis, with example rows."""
    test, current = (
        _read(table.sparkSession, p, options) for p in (options.test, options.current)
    )
    roles = _resolve_roles(table, options)
    catalog = evidence.write_evidence_reports(
        table, test, current, roles, options.output
    )
    return [catalog.drop("explanation")]


def _monitor(table: DataFrame, options: argparse.Namespace) -> list[DataFrame]:
    """Read what is new in a feed since the last call, and list all alerts, newest first."""
    features = _resolve_roles(table, options).numeric
    feed = stream_files(table.sparkSession, options.feed, table.schema)
    watchers = {"drift": monitor_drift, "missing_values": monitor_missing_values}
    jobs = [
        watch(
            feed, table, features, options.datetime, f"{options.output}/monitors/{name}"
        )
        for name, watch in watchers.items()
    ]
    alerts = [job.catch_up().filter("alert") for job in jobs]
    return [
        rows.orderBy(*map(desc, columns_of_type(rows, DateType)), "column_name")
        for rows in alerts
    ]


def _build_parser() -> argparse.ArgumentParser:
    paths = argparse.ArgumentParser(add_help=False)
    paths.add_argument("--input", required=True, help="Parquet or CSV file or folder")
    paths.add_argument("--output", required=True, help="folder for the results")
    paths.add_argument(
        "--format", choices=["parquet", "csv"], help="default: csv for *.csv"
    )
    paths.add_argument(
        "--multi-line", action="store_true", help="CSV fields may hold line breaks"
    )
    paths.add_argument(
        "--index", default="row_id", help="unique column; added to CSV if absent"
    )
    paths.add_argument(
        "--show",
        type=int,
        default=MAX_DISPLAY_ROWS,
        help="rows to print of each result",
    )

    roles = argparse.ArgumentParser(add_help=False, parents=[paths])
    roles.add_argument("--label", default="target", help="the class to predict")
    roles.add_argument("--datetime", help="column with the time of observation")
    roles.add_argument(
        "--features", nargs="+", help="default: all numeric and categorical columns"
    )
    roles.add_argument(
        "--categorical", nargs="+", default=[], help="columns to treat as such"
    )

    forest = argparse.ArgumentParser(add_help=False, parents=[roles])
    forest.add_argument("--trees", type=int, default=ForestSettings.n_estimators)
    forest.add_argument("--depth", type=int, default=ForestSettings.max_depth)
    forest.add_argument("--seed", type=int, default=ForestSettings.random_state)
    forest.add_argument(
        "--experiment", help="default: a new one, named after the current time"
    )

    parser = argparse.ArgumentParser(prog="tabgauge", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable, parent: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = run.__doc__.replace("%", "%%")
        added = commands.add_parser(
            run.__name__.lstrip("_"), parents=[parent], help=summary
        )
        added.set_defaults(run=run)
        return added

    command(_validate, roles)
    comparing = command(_drift, roles)
    comparing.add_argument("--current", help="data to compare with the input")
    command(_profile, roles).add_argument(
        "--current", required=True, help="the other side"
    )
    command(_train, forest)
    command(_all, forest).add_argument(
        "--fail-on",
        nargs="+",
        choices=["checks", "drift"],
        default=[],
        help="stop before training",
    )
    command(_score, paths).add_argument(
        "--model", required=True, help="folder of a saved model"
    )
    documenting = command(_evidence, roles)
    documenting.add_argument(
        "--test", required=True, help="test set to check against the input"
    )
    documenting.add_argument(
        "--current", required=True, help="data to compare with the input"
    )
    command(_monitor, roles).add_argument(
        "--feed", required=True, help="folder of Parquet files"
    )
    return parser


def _read(spark: SparkSession, path: str, options: argparse.Namespace) -> DataFrame:
    if options.format == "csv" or (
        options.format is None and path.rstrip("/").endswith(".csv")
    ):
        return import_csv(spark, path, options.index, options.multi_line)
    return spark.read.parquet(path)


def _resolve_roles(table: DataFrame, options: argparse.Namespace) -> Roles:
    named = [
        options.index,
        options.label,
        *options.categorical,
        *(options.features or []),
    ]
    require_columns(
        named + ([options.datetime] if options.datetime else []), input=table
    )
    roles = infer_roles(
        table, options.index, options.label, options.datetime, options.categorical
    )
    if not options.features:
        return roles
    numeric = tuple(
        name
        for name in options.features
        if has_type(table, name, NumericType) and name not in options.categorical
    )
    categorical = tuple(name for name in options.features if name not in numeric)
    return replace(roles, numeric=numeric, categorical=categorical)


def _create_experiment(options: argparse.Namespace) -> training.Experiment:
    if options.experiment:
        return training.Experiment(options.output, options.experiment, options.input)
    return training.Experiment(options.output, dataset=options.input).stamped()


def _build_forest_settings(options: argparse.Namespace) -> ForestSettings:
    return ForestSettings(options.trees, options.depth, random_state=options.seed)

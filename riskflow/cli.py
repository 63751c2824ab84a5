"""Prepare data, train, promote, serve and monitor a loan risk model.

Every command ends with exit code 0, or 2 on any failure; drift-check ends with 1 on drift.
"""

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskflow.functions.dates import month_starts
from riskflow.jobs import lifecycle, monitoring, preparation, retraining
from riskflow.jobs.file_scoring import score_export
from riskflow.jobs.serving import Deployment
from riskflow.operators.boosting import BoostingParams
from riskflow.operators.label_rates import compute_yearly_label_rates
from riskflow.operators.model_selection import parameter_grid
from riskflow.operators.stability import FAILED, DriftPolicy
from riskflow.plans.catalog import discover_queries
from riskflow.plans.models import production_model_info
from riskflow.schemas import PREDICTION_LOGS
from riskflow.session import build_session
from riskflow.sources.application_files import CsvLayout
from riskflow.sources.database import Database
from riskflow.sources.prediction_log import LogArchive, ServingStore
from riskflow.sources.registry import Registry
from riskflow.sources.sinks import replace_table
from riskflow.sources.tables import (
    read_table,
    read_training_table,
    register_views,
    stream_table,
    get_table_path,
)
from riskflow.streaming.closed_loop import ClosedLoop
from riskflow.streaming.monitors import (
    DailyBinCounts,
    DriftStatus,
    RequestOutcomeCounts,
)
from riskflow.streaming.scorer import start_scorer

logger = logging.getLogger(__name__)

_FAILURE_EXIT_CODE = monitoring.EXIT_CODES[FAILED]


def prepare(spark: SparkSession, args: Namespace) -> None:
    """Clean the three raw CSV files and overwrite the training table."""
    layout = _build_csv_layout(args)
    if args.mock_period:
        preparation.build_training_table(
            spark, args.source, args.data, layout=layout
        ).show()
    else:
        path = get_table_path(args.data, "training_rows")
        preparation.prepare_raw_files(spark, args.source, path, layout)


def load_table(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the training table from Parquet files and verify the load by year."""
    path = get_table_path(args.data, "training_rows")
    preparation.write_and_verify(spark.read.parquet(args.delivery), path)


def archive_log(spark: SparkSession, args: Namespace) -> None:
    """Append Parquet prediction logs to a date-partitioned archive, deduplicating on log_id."""
    logs_df = spark.read.schema(PREDICTION_LOGS).parquet(args.delivery)
    LogArchive(spark, args.archive).append(logs_df)


def load_database(spark: SparkSession, args: Namespace) -> None:
    """Copy the training table to the database configured by spark.riskflow.jdbc.url."""
    database = Database.of_session(spark)
    database.replace_table(read_training_table(spark, args.data), args.table)
    compute_yearly_label_rates(database.fetch(spark, args.table, "loan_date")).orderBy(
        "loan_year"
    ).show()


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Train a challenger on data before a cutoff date and promote it if it beats production."""
    training_df = _read_training_data(spark, args)
    registry = Registry(spark, args.registry)
    run = retraining.retrain(
        training_df, registry, args.date, _build_training_config(args), args.run_id
    )
    _print_json(run.asDict())


def walk_forward(spark: SparkSession, args: Namespace) -> None:
    """Retrain at each month start in a date range, resuming if restarted."""
    registry = Registry(spark, args.registry)
    cutoffs = month_starts(args.first, args.last)
    runs_df = retraining.walk_forward(
        _read_training_data(spark, args),
        registry,
        cutoffs,
        _build_training_config(args),
    )
    summary_df = runs_df.select(
        "training_cutoff", "status", "comparison", "new_version", "failure"
    )
    summary_df.orderBy("training_cutoff").show(len(cutoffs), truncate=False)


def promote(spark: SparkSession, args: Namespace) -> None:
    """Promote a registered model version to production."""
    registry = Registry(spark, args.registry)
    registry.promote(args.version)
    _print_json(registry.aliases())


def roll_back(spark: SparkSession, args: Namespace) -> None:
    """Roll a version back to the deprecated one and rescore the predictions it last served."""
    registry = Registry(spark, args.registry)
    _write_or_show(
        lifecycle.roll_back(_read_prediction_log(spark, args), registry, args.version),
        args,
    )


def score_files(spark: SparkSession, args: Namespace) -> None:
    """Score a CSV export of unlabeled applications and write DATA/application_scores.parquet."""
    path = get_table_path(args.data, "application_scores")
    score_export(
        args.delivery, Registry(spark, args.registry), path, _build_csv_layout(args)
    )


def model_info(spark: SparkSession, args: Namespace) -> None:
    """Show the production version with its run, cutoff and inputs."""
    production_model_info(spark, args.registry).show(truncate=False, vertical=True)


def copy_registry(spark: SparkSession, args: Namespace) -> None:
    """Initialize a new registry from the registry tables in the data directory."""
    Registry(spark, args.data).copy_to(args.registry)


def serve(spark: SparkSession, args: Namespace) -> None:
    """Validate, score and log unprocessed requests."""
    requests_df = stream_table(spark, args.data, "api_requests")
    deployment_factory = (
        Deployment.as_received if args.as_received else Deployment.current
    )
    registry = Registry(spark, args.registry)
    store = ServingStore(spark, args.store)
    start_scorer(
        requests_df, registry, store, deployment_factory, args.every
    ).awaitTermination()


def drift_check(spark: SparkSession, args: Namespace) -> int:
    """Check for drift in the features logged since the production model's cutoff."""
    report = monitoring.check_drift(
        *_load_monitoring_inputs(spark, args), _build_drift_policy(args)
    )
    _print_json(asdict(report))
    return report.exit_code


def backfill_checks(spark: SparkSession, args: Namespace) -> None:
    """Backfill nightly drift checks for a date range, overwriting results for those dates."""
    period = (args.first, args.last)
    path = f"{args.folder}/nightly-checks"
    checks_df = monitoring.backfill_checks(
        *_load_monitoring_inputs(spark, args), *period, path, _build_drift_policy(args)
    )
    checks_df.groupBy("status").count().show()


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Run streaming monitors for daily histograms, drift status and request counts."""
    registry = Registry(spark, args.registry)
    load_reference = partial(_reference, spark, args)
    if args.log_store:
        logs_df = ServingStore(spark, args.log_store).predictions.stream()
    else:
        logs_df = stream_table(spark, args.data, "prediction_logs")
    requests_df = stream_table(spark, args.data, "api_requests")
    output_dir = args.folder
    trigger_interval = args.every
    policy = _build_drift_policy(args)
    streams = [
        DailyBinCounts(registry, f"{output_dir}/bin-counts", policy).start(
            logs_df, load_reference, trigger_interval
        ),
        DriftStatus(registry, f"{output_dir}/drift", policy).start(
            logs_df, load_reference, trigger_interval
        ),
        RequestOutcomeCounts(spark, f"{output_dir}/requests").start(
            requests_df, trigger_interval
        ),
    ]
    while streams:
        streams = [
            stream for stream in streams if not stream.awaitTermination(timeout=1)
        ]


def nightly(spark: SparkSession, args: Namespace) -> None:
    """Run a drift check, then retrain and promote only if drift is detected."""
    result = lifecycle.nightly_run(
        *_load_monitoring_inputs(spark, args),
        args.date,
        _build_drift_policy(args),
        _build_training_config(args),
    )
    _print_json(
        {"check": asdict(result.report), "run": result.run and result.run.asDict()}
    )


def monthly(spark: SparkSession, args: Namespace) -> int:
    """Retrain, then score requests from the run date onward with the production version."""
    run = lifecycle.monthly_run(
        _read_training_data(spark, args),
        read_table(spark, args.data, "api_requests"),
        Registry(spark, args.registry),
        ServingStore(spark, args.store),
        args.date,
        _build_training_config(args),
    )
    if run is None:
        return _FAILURE_EXIT_CODE
    _print_json(run.asDict())
    return 0


def loop(spark: SparkSession, args: Namespace) -> None:
    """Automate serving, nightly checks, drift-triggered and monthly retraining, and reloads."""
    closed_loop = ClosedLoop(
        lambda: _read_training_data(spark, args),
        Registry(spark, args.registry),
        ServingStore(spark, args.store),
        _build_drift_policy(args),
        _build_training_config(args),
    )
    closed_loop.start(
        stream_table(spark, args.data, "api_requests"), args.every
    ).awaitTermination()
    closed_loop.report().filter("retrain_reason IS NOT NULL").orderBy(
        "check_date"
    ).show()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against the data directory."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL against the tables in the data directory."""
    register_views(spark, args.data)
    _write_or_show(spark.sql(args.statement), args)


_ARGUMENTS: dict[str, dict[str, Any]] = {
    "--data": {"required": True, "help": "folder of the standard Parquet tables"},
    "--registry": {"required": True, "help": "folder of the model registry"},
    "--store": {
        "required": True,
        "help": "folder of the scorer's predictions and rejections",
    },
    "--source": {"required": True, "help": "folder of the raw CSV files"},
    "--folder": {"required": True, "help": "folder for the monitoring tables"},
    "--delivery": {"required": True, "help": "file or folder that was delivered"},
    "--archive": {"required": True, "help": "folder of the log archive"},
    "--training-table": {"help": "read the training rows from this database table"},
    "--log-table": {"help": "read the prediction log from this database table"},
    "--run-id": {
        "help": "name of the run; by default it follows from date and settings"
    },
    "--log-store": {
        "help": "check this scorer's store instead of the table prediction_logs"
    },
    "--output": {
        "help": "replace this Parquet table by the result instead of showing its top"
    },
    "--table": {"default": "training_rows", "help": "name of the database table"},
    "--unnumbered": {
        "action": "store_true",
        "help": "the files have no line_no column",
    },
    "--single-line": {
        "action": "store_true",
        "help": "no cell has a line break: split the files",
    },
    "--mock-period": {
        "action": "store_true",
        "help": "add the resampled, drifting period",
    },
    "--as-received": {
        "action": "store_true",
        "help": "use the version in production on receipt",
    },
    "--every": {"help": "keep running at an interval such as '1 minute'"},
    "--date": {"help": "ISO date of the run; absent or invalid means today"},
    "--first": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first day of the period",
    },
    "--last": {
        "required": True,
        "type": date.fromisoformat,
        "help": "last day of the period",
    },
    "--threshold": {
        "type": float,
        "default": DriftPolicy.threshold,
        "help": "highest stable PSI",
    },
    "--min-rows": {
        "type": int,
        "default": DriftPolicy.min_rows,
        "help": "rows for a verdict",
    },
    "--bins": {
        "type": int,
        "default": DriftPolicy.bin_count,
        "help": "bins of the PSI",
    },
    "--trees": {"type": int, "nargs": "+", "default": [BoostingParams.tree_count]},
    "--depth": {"type": int, "nargs": "+", "default": [BoostingParams.max_depth]},
    "--rate": {"type": float, "nargs": "+", "default": [BoostingParams.learning_rate]},
    "--single-fit": {
        "action": "store_true",
        "help": "do not cross-validate a lone setting",
    },
    "version": {"help": "number of a stored version"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "see the list below",
    },
    "statement": {"help": "a query in Spark SQL"},
}

_LAYOUT_FLAGS = "--unnumbered --single-line"
_TRAINING_FLAGS = "--data --registry --training-table"
_LOG_FLAGS = "--log-store --log-table"
_DRIFT_POLICY_FLAGS = "--threshold --min-rows --bins"
_HYPERPARAMETER_FLAGS = "--trees --depth --rate --single-fit"
_COMMANDS = {
    prepare: f"--source --data {_LAYOUT_FLAGS} --mock-period",
    load_table: "--delivery --data",
    archive_log: "--delivery --archive",
    load_database: "--data --table",
    retrain: f"{_TRAINING_FLAGS} --date --run-id {_HYPERPARAMETER_FLAGS}",
    walk_forward: f"{_TRAINING_FLAGS} --first --last {_HYPERPARAMETER_FLAGS}",
    promote: "--registry version",
    roll_back: f"--data --registry {_LOG_FLAGS} --output version",
    model_info: "--registry",
    copy_registry: "--data --registry",
    serve: "--data --registry --store --as-received --every",
    score_files: f"--delivery --data --registry {_LAYOUT_FLAGS}",
    drift_check: f"{_TRAINING_FLAGS} {_LOG_FLAGS} {_DRIFT_POLICY_FLAGS}",
    backfill_checks: f"{_TRAINING_FLAGS} {_LOG_FLAGS} --folder --first --last {_DRIFT_POLICY_FLAGS}",
    monitor: f"{_TRAINING_FLAGS} --log-store --folder --every {_DRIFT_POLICY_FLAGS}",
    nightly: f"{_TRAINING_FLAGS} {_LOG_FLAGS} --date {_DRIFT_POLICY_FLAGS} {_HYPERPARAMETER_FLAGS}",
    monthly: f"{_TRAINING_FLAGS} --store --date {_HYPERPARAMETER_FLAGS}",
    loop: f"{_TRAINING_FLAGS} --store --every {_DRIFT_POLICY_FLAGS} {_HYPERPARAMETER_FLAGS}",
    query: "name --data --output",
    sql: "statement --data --output",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskflow").setLevel(logging.INFO)
    try:
        return args.run(spark or build_session(f"riskflow {args.command}"), args) or 0
    except Exception:
        logger.exception("%s failed", args.command)
        return _FAILURE_EXIT_CODE


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        description = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        if handler is query:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = _format_query_descriptions()
    return parser


def _format_query_descriptions() -> str:
    return "\n".join(
        f"{name}\n    {inspect.getdoc(query_fn).splitlines()[0]}"
        for name, query_fn in discover_queries().items()
    )


def _read_training_data(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.training_table:
        return Database.of_session(spark).fetch(spark, args.training_table, "loan_date")
    return read_training_table(spark, args.data)


def _read_prediction_log(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.log_store:
        return ServingStore(spark, args.log_store).predictions.read()
    if args.log_table:
        return Database.of_session(spark).fetch(
            spark, args.log_table, "logged_at", key="log_id"
        )
    return read_table(spark, args.data, "prediction_logs")


def _reference(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the training data with the features expected in the monitored log."""
    training_df = _read_training_data(spark, args)
    registry = Registry(spark, args.registry)
    if args.log_store:
        return monitoring.as_served(
            training_df, registry.load(registry.production_version())
        )
    return training_df


def _load_monitoring_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame, Registry]:
    return (
        _reference(spark, args),
        _read_prediction_log(spark, args),
        Registry(spark, args.registry),
    )


def _build_csv_layout(args: Namespace) -> CsvLayout:
    return CsvLayout(numbered=not args.unnumbered, line_breaks=not args.single_line)


def _build_drift_policy(args: Namespace) -> DriftPolicy:
    return DriftPolicy(args.threshold, args.min_rows, args.bins)


def _build_training_config(args: Namespace) -> retraining.Recipe:
    grid = parameter_grid(
        tree_count=args.trees, max_depth=args.depth, learning_rate=args.rate
    )
    return retraining.Recipe(grid, always_cross_validate=not args.single_fit)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        replace_table(df, args.output)
    else:
        df.show(truncate=False)


def _print_json(record: dict[str, Any]) -> None:
    print(json.dumps(record, default=str))

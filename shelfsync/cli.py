"""The command line: ``sync`` for the nightly run, ``run`` for any job, ``list`` to see them."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from types import UnionType
from typing import get_args, get_origin

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from shelfsync.jobs import Job, discover_jobs
from shelfsync.nightly import SyncOptions, run_sync
from shelfsync.policy import Policy
from shelfsync.receiver import ADD, DELETE, FileFormat
from shelfsync.schedule import DEFAULT_SINCE, get_reference_date
from shelfsync.session import start_session
from shelfsync.sinks.delivery import Destination
from shelfsync.sources.catalog import Source
from shelfsync.sources.database import CIRCULATION_LAYOUT, DEFAULT_LAYOUT, Database
from shelfsync.sources.schemas import SchemaError
from shelfsync.sources.settings import SettingsError
from shelfsync.storage.scratch import release_scratch
from shelfsync.storage.tables import publish_table

logger = logging.getLogger("shelfsync")

SUCCEEDED = 0
PARTLY_FAILED = 1
COULD_NOT_START = 2

_SOURCE_LAYOUTS = {"declared": DEFAULT_LAYOUT, "circulation": CIRCULATION_LAYOUT}
_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda text: pd.Timedelta(text).to_pytimedelta(),
    Policy: lambda path: Policy(**json.loads(Path(path).read_text())),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in its own Spark session and return the exit code."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:28} {_get_doc_summary(job)}")
        return SUCCEEDED
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.DEBUG if args.verbose else logging.INFO)
    spark = start_session()
    try:
        return execute(spark, args)
    finally:
        release_scratch(spark)
        spark.stop()


def execute(spark: SparkSession, args: argparse.Namespace) -> int:
    """Execute a parsed ``sync`` or ``run`` command and return the exit code."""
    try:
        return (
            _run_sync_command(spark, args)
            if args.command == "sync"
            else _run(spark, args)
        )
    except (AnalysisException, FileNotFoundError, SchemaError, SettingsError) as error:
        logger.error("%s", error)
        return COULD_NOT_START


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, exposing each job's keyword-only parameters as options."""
    common_parser = argparse.ArgumentParser(add_help=False)
    add_arg = common_parser.add_argument
    add_arg("--source", required=True, help="folder of Parquet tables, or a JDBC URL")
    add_arg(
        "--jdbc-options",
        type=Path,
        help="JSON file with JDBC options, such as the password",
    )
    add_arg("--jdbc-schema", help="qualifier of the table names in the database")
    add_arg(
        "--jdbc-layout",
        choices=_SOURCE_LAYOUTS,
        default="declared",
        help="names in the database",
    )
    add_arg(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    add_arg(
        "--verbose", action="store_true", help="also log the SQL of replacement queries"
    )

    parser = argparse.ArgumentParser(prog="shelfsync", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    add_arg = subparsers.add_parser(
        "sync", parents=[common_parser], help="the nightly run"
    ).add_argument
    add_arg(
        "--output",
        required=True,
        help="folder for the feed files and the run's records",
    )
    add_arg(
        "--settings", help="JSON settings file; default: the source's settings table"
    )
    add_arg(
        "--since",
        type=datetime.fromisoformat,
        help="default: two days before the run date",
    )
    add_arg("--tenant", help="sync only the settings entries with this key")
    add_arg(
        "--policy",
        type=_CONVERTERS[Policy],
        default=Policy(),
        help="JSON file of status rules",
    )
    add_arg("--add-query", help="SQL file that replaces the add rule")
    add_arg("--delete-query", help="SQL file that replaces the delete rule")
    add_arg("--receiver", help="folder below which ready files are delivered")
    add_arg("--no-delivery", action="store_true", help="write the files but ship none")
    add_arg(
        "--plain-text", action="store_true", help="LF line ends and no byte-order mark"
    )

    job_subparsers = subparsers.add_parser("run", help="run one job").add_subparsers(
        dest="job", required=True
    )
    for name, job in discover_jobs().items():
        job_parser = job_subparsers.add_parser(
            name, parents=[common_parser], description=inspect.getdoc(job)
        )
        job_parser.add_argument(
            "--save", help="folder to store the result in, instead of showing it"
        )
        for parameter in _get_keyword_params(job):
            if parameter.name != "run_date":
                _add_option(job_parser, parameter)
    return parser


def _run_sync_command(spark: SparkSession, args: argparse.Namespace) -> int:
    query_files = {ADD: args.add_query, DELETE: args.delete_query}
    options = SyncOptions(
        run_date=args.run_date,
        since=args.since,
        tenant_key=args.tenant,
        settings=args.settings,
        query_files={
            operation: path for operation, path in query_files.items() if path
        },
        policy=args.policy,
        file_format=FileFormat(False, "\n") if args.plain_text else FileFormat(),
        delivery_enabled=not args.no_delivery,
        destination=Destination(args.receiver) if args.receiver else None,
    )
    result = run_sync(spark, _source(args), args.output, options)
    result.report.groupBy("outcome").count().orderBy("outcome").show()
    failures = result.failures()
    for failure in failures:
        logger.error("%s", failure)
    return PARTLY_FAILED if failures else SUCCEEDED


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    job = discover_jobs()[args.job]
    provided_args, job_kwargs = vars(args), {}
    for parameter in _get_keyword_params(job):
        if parameter.name in provided_args:
            job_kwargs[parameter.name] = provided_args[parameter.name]
        elif parameter.default is DEFAULT_SINCE:
            job_kwargs[parameter.name] = get_reference_date(args.run_date)
    result = job(spark, _source(args), **job_kwargs)
    if args.save:
        publish_table(result, args.save, args.job)
    else:
        result.show(truncate=60)
    return SUCCEEDED


def _source(args: argparse.Namespace) -> Source:
    if not args.source.startswith("jdbc:"):
        return args.source
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    layout = _SOURCE_LAYOUTS[args.jdbc_layout]
    return Database(args.source, options, args.jdbc_schema, layout)


def _get_keyword_params(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a keyword parameter if its type can be parsed from a string."""
    annotation = parameter.annotation
    flag = f"--{parameter.name.replace('_', '-')}"
    for param_type in (
        get_args(annotation) if isinstance(annotation, UnionType) else [annotation]
    ):
        if param_type is bool:
            option_kwargs = {"action": argparse.BooleanOptionalAction}
        elif get_origin(param_type) is Sequence:
            option_kwargs = {"type": _CONVERTERS[get_args(param_type)[0]], "nargs": "+"}
        elif param_type in _CONVERTERS:
            option_kwargs = {"type": _CONVERTERS[param_type]}
        else:
            continue
        parser.add_argument(flag, default=argparse.SUPPRESS, **option_kwargs)
        return


def _get_doc_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]

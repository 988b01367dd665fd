"""Run a job from the command line: canopygrid JOB SOURCE OUTPUT [options]."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from canopygrid.jobs import JOBS
from canopygrid.schemas import TABLE_SCHEMAS
from canopygrid.scratch import release_scratch
from canopygrid.session import build_session
from canopygrid.sources.tables import resolve_table
from canopygrid.store import Store

PREVIEW_ROWS = 10


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job in its own Spark session and show the first rows of the result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("canopygrid").setLevel(logging.INFO)
    with build_session(args.master, dict(args.conf)) as spark:
        try:
            run_job(spark, args).show(PREVIEW_ROWS)
        finally:
            release_scratch(spark)


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job. If it writes no output itself, save its rows as table ``result``."""
    job, source = JOBS[args.job], args.source
    if args.also:
        source = [source, *args.also]
    if args.table:
        source = {
            name: resolve_table(spark, source, name) for name in TABLE_SCHEMAS
        } | dict(args.table)
    options = {option.name: getattr(args, option.name) for option in _job_options(job)}
    if "output" in inspect.signature(job).parameters:
        return job(spark, source, args.output, **options)
    store = Store(spark, args.output)
    store.publish(result=job(spark, source, **options))
    return store.read("result")


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing keyword-only parameters as options."""
    parser = argparse.ArgumentParser(prog="canopygrid", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(also=[], table=[], conf=[])
        subparser.add_argument("source", help="the folder to read")
        subparser.add_argument("output", help="the folder to write")
        for option in _job_options(job):
            _add_option(subparser, option)
        if "source" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--also", nargs="+", help="folders with the tables that it lacks"
            )
            _add_key_value_option(
                subparser, "--table", "NAME=PATH", "read one table from elsewhere"
            )
        _add_key_value_option(subparser, "--conf", "KEY=VALUE", "a Spark setting")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
    return parser


def _job_options(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    match option.default:
        case bool():
            kwargs = {"action": argparse.BooleanOptionalAction}
        case (first, *_):
            kwargs = {"nargs": "+", "type": type(first)}
        case ():
            kwargs = {"nargs": "+"}
        case inspect.Parameter.empty:
            kwargs = {"required": True, "help": "a folder"}
        case datetime():
            kwargs = {"type": _parse_utc_time}
        case None:
            kwargs = {}
        case value:
            kwargs = {"type": type(value)}
    flag = f"--{option.name.replace('_', '-')}"
    parser.add_argument(
        flag, default=option.default, **{"help": "default: %(default)s", **kwargs}
    )


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag, action="append", type=pair, metavar=metavar, help=help_text
    )


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)

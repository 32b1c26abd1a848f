"""Run any job from the command line or under spark-submit."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from reelmill.jobs import JOBS
from reelmill.session import build_session
from reelmill.sinks.relational import Database
from reelmill.sinks.warehouse import Warehouse
from reelmill.sinks.wide_column import CassandraStore
from reelmill.sources.topics import KafkaLog
from reelmill.streaming.consumer import LIVE_INTERVAL

# Job parameters of these types are exposed as command-line options.
_PARSERS = {
    int: int,
    int | None: int,
    float: float,
    str: str,
    dt.date: dt.date.fromisoformat,
    dt.datetime: dt.datetime.fromisoformat,
    dt.datetime | None: dt.datetime.fromisoformat,
    Sequence[str]: lambda text: text.split(","),
}


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    type_hints = typing.get_type_hints(job)
    _, source_param, *option_params = parameters
    parser.set_defaults(job=job, kafka=None, cassandra_catalog=None, every=None)
    if source_param != "database":
        parser.add_argument(source_param, help="the folder to read")
    needs_out, needs_database = (
        name in parameters and parameters[name].default is not None
        for name in ("out_dir", "database")
    )
    parser.add_argument(
        "--out", required=needs_out, help="the folder for tables and progress"
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    parser.add_argument("--show", type=int, default=20, help="result rows to print")
    parser.add_argument(
        "--jdbc-url", required=needs_database, help="the relational database"
    )
    parser.add_argument("--jdbc-schema", help="the schema of its tables")
    parser.add_argument(
        "--jdbc-properties", type=Path, help="a file of name=value lines"
    )
    parser.add_argument(
        "--jdbc-result", metavar="TABLE", help="replace this table by the result"
    )
    for name in option_params:
        if name != "out_dir" and type_hints.get(name) in _PARSERS:
            option = f"--{name.replace('_', '-')}"
            default = parameters[name].default
            parser.add_argument(
                option,
                type=_PARSERS[type_hints[name]],
                default=default,
                help="default: %(default)s",
            )
    if "log" in parameters or "options" in parameters:
        parser.add_argument(
            "--kafka", metavar="SERVERS", help="use Kafka as the message log"
        )
    if "options" in parameters:
        parser.add_argument(
            "--every",
            nargs="?",
            const=LIVE_INTERVAL,
            help="run without end, at this interval",
        )
    if "store" in parameters:
        parser.add_argument(
            "--cassandra-catalog", help="the Spark catalog of the connector"
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmill", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in JOBS.items():
        _add_job_options(
            subparsers.add_parser(
                name, help=_get_job_summary(job), description=job.__doc__
            ),
            job,
        )
    return parser


def _create_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    lines = (
        args.jdbc_properties.read_text().splitlines() if args.jdbc_properties else []
    )
    properties = dict(line.split("=", 1) for line in lines if line.strip())
    return Database(spark, args.jdbc_url, properties, args.jdbc_schema)


def _build_job_arguments(spark: SparkSession, args: argparse.Namespace) -> dict:
    parameters = inspect.signature(args.job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in parameters
    }
    if "out_dir" in parameters:
        job_kwargs["out_dir"] = args.out
    if args.every:
        job_kwargs["every"] = args.every
    if args.kafka:
        job_kwargs["log"] = KafkaLog(spark, args.kafka)
    if args.cassandra_catalog:
        job_kwargs["store"] = CassandraStore(spark, args.cassandra_catalog)
    if args.jdbc_url and "database" in parameters:
        job_kwargs["database"] = _create_database(spark, args)
    return job_kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. If it writes no tables itself and ``--out`` is set, save its result there."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.jdbc_result and not args.jdbc_url:
        parser.error("--jdbc-result needs --jdbc-url")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session(args.master)
    job_kwargs = _build_job_arguments(spark, args)
    result = args.job(spark, **job_kwargs)
    if args.out and "out_dir" not in job_kwargs:
        result = (
            Warehouse(spark, args.out).snapshot_table(args.job.__name__).replace(result)
        )
    if args.jdbc_result:
        _create_database(spark, args).replace_table(args.jdbc_result, result)
    if args.show:
        result.show(args.show, truncate=False)

"""Command-line interface. Each job is a subcommand, and its parameters are exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from crewledger.jobs import JOBS
from crewledger.session import build_session

DESCRIPTION = "Workforce analytics on Spark."


def build_arg_parser(
    jobs: Mapping[str, Callable] = JOBS, description: str = DESCRIPTION
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crewledger", description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.add_argument("source_dir", help="folder that holds the source tables")
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=50,
            help="rows to print (default: 50)",
        )
        subparser.add_argument(
            "--conf",
            metavar="KEY=VALUE",
            action="append",
            default=[],
            help="a Spark setting",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    description: str = DESCRIPTION,
) -> None:
    options = vars(build_arg_parser(jobs, description).parse_args(argv))
    job_name, save_path, num_rows, spark_conf = (
        options.pop(name) for name in ("job", "save", "show", "conf")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = build_session(dict(setting.split("=", 1) for setting in spark_conf))
    result = jobs[job_name](spark, **options)
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    result.show(num_rows, truncate=False)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, date):
        kwargs = {"type": date.fromisoformat}
    else:
        kwargs = {"type": str if default is None else type(default)}
    parser.add_argument(flag, default=default, help="(default: %(default)s)", **kwargs)

"""Command-line interface. Each job function becomes a subcommand, with its parameters as arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import NoneType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tallyworks.enrolment import queries as enrolment_queries
from tallyworks.football import jobs as football_jobs
from tallyworks.football import queries as football_queries
from tallyworks.retail import jobs as retail_jobs
from tallyworks.retail import queries as retail_queries
from tallyworks.session import start_session
from tallyworks.sources import jobs as source_jobs
from tallyworks.sources.csv_files import write_csv
from tallyworks.sources.outputs import create_overwrite_writer
from tallyworks.staff import jobs as staff_jobs
from tallyworks.staff import queries as staff_queries
from tallyworks.streaming import jobs as streaming_jobs
from tallyworks.streaming import queries as streaming_queries
from tallyworks.text import jobs as text_jobs
from tallyworks.text import queries as text_queries
from tallyworks.vehicles import jobs as vehicle_jobs
from tallyworks.vehicles import queries as vehicle_queries

Commands = Mapping[str, Callable[..., DataFrame]]


def get_public_functions(*modules) -> Commands:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = get_public_functions(
    football_jobs,
    vehicle_jobs,
    retail_jobs,
    text_jobs,
    staff_jobs,
    streaming_jobs,
    source_jobs,
)

QUERIES = get_public_functions(
    football_queries,
    vehicle_queries,
    retail_queries,
    text_queries,
    staff_queries,
    enrolment_queries,
    streaming_queries,
)


def query(spark: SparkSession, name: Literal[*QUERIES], data_dir: str) -> DataFrame:
    """Run a named query with default settings on a directory of Parquet tables."""
    return QUERIES[name](spark, data_dir)


COMMANDS = {**JOBS, "query": query}


def build_parser(commands: Commands) -> argparse.ArgumentParser:
    """Build an argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(prog="tallyworks")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in commands.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        output_group.add_argument(
            "--to-parquet", metavar="FOLDER", help="write the whole result as Parquet"
        )
        output_group.add_argument(
            "--to-csv", metavar="FOLDER", help="write the whole result as CSV"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    commands: Commands = COMMANDS,
) -> None:
    """Run the requested command, starting a Spark session if none is provided."""
    arguments = vars(build_parser(commands).parse_args(argv))
    command = arguments.pop("command")
    job = arguments.pop("job")
    num_rows, parquet_path, csv_path = (
        arguments.pop(name) for name in ("show", "to_parquet", "to_csv")
    )
    if arguments.get("csv_options"):
        arguments["csv_options"] = dict(arguments["csv_options"])

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    result = job(spark or start_session(f"tallyworks {command}"), **arguments)
    if parquet_path:
        create_overwrite_writer(result, parquet_path).parquet(parquet_path)
    elif csv_path:
        write_csv(result, csv_path)
    else:
        result.show(num_rows, truncate=False)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if NoneType in get_args(param_type):
        param_type = get_args(param_type)[0]

    if param_type is bool:
        options = {"action": "store_true"}
    elif get_origin(param_type) is Literal:
        options = {
            "choices": get_args(param_type),
            "metavar": parameter.name,
            "help": "one of %(choices)s",
        }
    elif get_origin(param_type) is Mapping:
        options = {"nargs": "+", "type": _setting, "metavar": "NAME=VALUE"}
    elif get_origin(param_type) is Sequence:
        options = {"nargs": "+", "type": get_args(param_type)[0]}
    else:
        options = {"type": param_type}

    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
        return
    if parameter.default:
        options["help"] = "default: %(default)s"
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}", default=parameter.default, **options
    )


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value

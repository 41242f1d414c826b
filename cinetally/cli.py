"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cinetally.jobs import (
    graph,
    loading,
    ratings,
    recommender,
    similarity,
    streams,
    summaries,
    text,
)
from cinetally.plans.directory import QUERIES, collect_public_functions
from cinetally.sources.delimited import Field
from cinetally.sources.sinks import write_table

JOBS = collect_public_functions(
    text, summaries, loading, ratings, similarity, graph, recommender, streams
)


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query against a directory of the standard tables."""
    return QUERIES[name](spark, data_dir)


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job, plus ``query`` and ``list-queries``."""
    parser = argparse.ArgumentParser(prog="cinetally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser(
        "list-queries", help="List the ready-made queries."
    ).set_defaults(job=None)

    query_parser = _add_subcommand(subparsers, query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see list-queries"
    )
    query_parser.add_argument("--data-dir", required=True)

    for job in JOBS.values():
        subparser = _add_subcommand(subparsers, job)
        for name, param_type, default in _get_job_parameters(job):
            if dataclasses.is_dataclass(param_type):
                for field_name, field_type in typing.get_type_hints(param_type).items():
                    _add_option(
                        subparser, field_name, field_type, getattr(default, field_name)
                    )
            else:
                _add_option(subparser, name, param_type, default)
    return parser


def _add_subcommand(
    subparsers: Any, job: Callable[..., DataFrame]
) -> argparse.ArgumentParser:
    description = inspect.getdoc(job).replace("``", "")
    subparser = subparsers.add_parser(
        job.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    result_group = subparser.add_argument_group("result").add_mutually_exclusive_group()
    result_group.add_argument(
        "--show", type=int, default=100, help="rows to print (default: 100)"
    )
    result_group.add_argument(
        "--save", help="write the whole result as a Parquet table instead"
    )
    subparser.set_defaults(job=job)
    return subparser


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[tuple[str, Any, Any]]:
    """Return the name, type and default of each parameter after the SparkSession."""
    type_hints = typing.get_type_hints(job)
    _, *parameters = inspect.signature(job).parameters.values()
    return [(param.name, type_hints[param.name], param.default) for param in parameters]


def _add_option(
    parser: argparse.ArgumentParser, name: str, param_type: Any, default: Any
) -> None:
    kwargs: dict[str, Any] = {
        "required": default is inspect.Parameter.empty,
        "default": default,
    }
    value_type = next(iter(typing.get_args(param_type)), param_type)
    if typing.get_origin(param_type) is Sequence:
        kwargs["nargs"] = "+"
    if value_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    elif value_type is Field:
        kwargs.update(type=Field.from_text, metavar="NAME:POSITION:TYPE")
    else:
        kwargs["type"] = value_type
    if isinstance(default, (str, int, float)):
        kwargs["help"] = "default: %(default)s"
    parser.add_argument("--" + name.replace("_", "-"), **kwargs)


def _get_job_arguments(args: argparse.Namespace) -> dict[str, Any]:
    def get_value(name: str, param_type: Any) -> Any:
        if dataclasses.is_dataclass(param_type):
            return param_type(
                **{
                    field: getattr(args, field)
                    for field in typing.get_type_hints(param_type)
                }
            )
        return getattr(args, name)

    return {
        name: get_value(name, param_type)
        for name, param_type, _ in _get_job_parameters(args.job)
    }


def _print_result(df: DataFrame, max_rows: int) -> None:
    """Print a report's lines, or any other result as tab-separated values with a header."""
    rows = df.take(max_rows + 1)
    if "report_line" in df.columns:
        lines = [row.report_line for row in rows[:max_rows]]
    else:
        lines = [
            "\t".join(map(str, values)) for values in [df.columns, *rows[:max_rows]]
        ]
    print(*lines, sep="\n")
    if len(rows) > max_rows:
        print(
            f"(first {max_rows} rows; use --show or --save for more)", file=sys.stderr
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status.

    The SparkSession inherits its master, memory and all other configuration from the launcher.
    """
    args = build_parser().parse_args(argv)
    if args.job is None:
        for name, query_fn in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cinetally").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"cinetally {args.job.__name__}").getOrCreate()
    try:
        result_df = args.job(spark, **_get_job_arguments(args))
        if args.save:
            write_table(result_df, args.save)
        else:
            _print_result(result_df, args.show)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"cinetally: {error}", file=sys.stderr)
        return 1
    return 0

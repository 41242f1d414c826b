"""Run a corpus operator on the documents in a data directory and save the result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cinetally.llm import queries
from cinetally.plans.directory import collect_public_functions
from cinetally.storage import files


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The SparkSession inherits all its configuration from the launcher."""
    parser = argparse.ArgumentParser(prog="cinetally.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, query in collect_public_functions(queries).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=inspect.getdoc(query)
        )
        subparser.add_argument(
            "--data-dir", required=True, help="holds documents.parquet"
        )
        subparser.add_argument(
            "--save", required=True, help="a path that does not exist yet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(
        f"cinetally {args.query.__name__}"
    ).getOrCreate()
    files.require_absent(spark, args.save)
    args.query(spark, args.data_dir).write.parquet(args.save)


if __name__ == "__main__":
    main()

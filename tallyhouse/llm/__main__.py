"""Run a corpus query and write its result: ``python -m tallyhouse.llm QUERY --data FOLDER --output PATH``."""

import argparse
import inspect
from collections.abc import Sequence

from tallyhouse.llm import queries
from tallyhouse.scratch import scratch_scope
from tallyhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(title="queries", metavar="QUERY", required=True)
    for name, query in inspect.getmembers(
        queries, lambda member: inspect.getmodule(member) is queries
    ):
        subparser = subparsers.add_parser(name, help=query.__doc__)
        subparser.add_argument(
            "--data", metavar="FOLDER", required=True, help="the corpus folder"
        )
        subparser.add_argument(
            "--output",
            metavar="PATH",
            required=True,
            help="a new folder for the result, as Parquet",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"tallyhouse {args.query.__name__}")
    with scratch_scope(spark):
        args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

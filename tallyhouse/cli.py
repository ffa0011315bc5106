"""Command-line interface: ``python -m tallyhouse <job> --help``.

Specify a table in one of these formats:

  PATH                 Parquet files, or a table written by one of these jobs
  catalog:NAME         a table in the session catalog (inputs only)
  jdbc:NAME[#COLUMN]   a table in --database, with parallel reads partitioned by COLUMN
"""

import argparse
import inspect
import logging
from collections.abc import Sequence

from tallyhouse.commands import batch, streams, tables
from tallyhouse.commands.invocation import Invocation, UsageError, add_common_options
from tallyhouse.scratch import scratch_scope
from tallyhouse.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        title="jobs", metavar="JOB", dest="job", required=True
    )
    for command in [*batch.commands, *streams.commands, *tables.commands]:
        description = inspect.getdoc(command.run)
        subparser = subparsers.add_parser(
            command.name, help=description.splitlines()[0], description=description
        )
        command.add_options(subparser)
        add_common_options(subparser)
        subparser.set_defaults(run=command.run)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Exceptions propagate so that the process exits with a non-zero status."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session(f"tallyhouse {options.job}")
    try:
        with scratch_scope(spark):
            options.run(Invocation(spark, options))
    except UsageError as error:
        parser.error(str(error))

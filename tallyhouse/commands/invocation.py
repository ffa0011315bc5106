"""Helpers for declaring commands and resolving their options to DataFrames and tables."""

import argparse
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources import schemas
from tallyhouse.sources.database import Database, DatabaseTable
from tallyhouse.sources.inputs import get_input_path
from tallyhouse.sources.parquet_table import ParquetTable
from tallyhouse.sources.table import (
    Load,
    Retry,
    SchemaMismatch,
    Table,
    align_schema_by_name,
)

CATALOG_PREFIX = "catalog:"
DATABASE_PREFIX = "jdbc:"

Option = Callable[[argparse.ArgumentParser], object]


class UsageError(Exception):
    """Raised when required options are missing or request an unsupported operation."""


def option(*flags: str, **kwargs) -> Option:
    """Declare an option using the same arguments as ``ArgumentParser.add_argument``."""
    return lambda parser: parser.add_argument(*flags, **kwargs)


def input_table_options(*table_names: str) -> list[Option]:
    """Declare a location option for each input table."""
    return [
        option(
            _to_cli_flag(name),
            metavar="TABLE",
            help=f"default: {name}.parquet in --data",
        )
        for name in table_names
    ]


def writes(name: str, help_text: str, required: bool = True) -> Option:
    """Declare an option for an output table."""
    return option(
        _to_cli_flag(name), metavar="TABLE", required=required, help=help_text
    )


LOAD_NAME_OPTION = option(
    "--load-name",
    help="a name for this load, so that submitting it again changes nothing",
)


def add_common_options(parser: argparse.ArgumentParser) -> None:
    """Add the options shared by all commands."""
    common = parser.add_argument_group("common options")
    common.add_argument(
        "--data",
        metavar="FOLDER",
        help="a warehouse folder with the inputs that are not named",
    )
    common.add_argument(
        "--database",
        metavar="FILE",
        type=Path,
        help="a TOML file with the JDBC url and options",
    )
    common.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="the time to work as of; default: now",
    )
    common.add_argument(
        "--attempts", type=int, default=Retry.attempts, help="attempts per append"
    )
    common.add_argument(
        "--wait-seconds",
        type=float,
        default=Retry.wait_seconds,
        help="the wait between them",
    )


@dataclass(frozen=True)
class Invocation:
    """The Spark session and parsed options for a single command run."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def run_time(self) -> datetime:
        """The configured run time, defaulting to the current time."""
        return self.options.run_time or datetime.now()

    @property
    def load(self) -> Load | None:
        """The load ID from ``LOAD_NAME_OPTION``, or None if unset."""
        return Load(self.options.load_name) if self.options.load_name else None

    @property
    def database(self) -> Database:
        """The database configuration for ``jdbc:`` tables."""
        if self.options.database is None:
            raise UsageError("a database table needs --database")
        return Database(
            **tomllib.loads(self.options.database.read_text(encoding="utf-8"))
        )

    def location(self, table_name: str) -> str:
        """Resolve an input table's location from its option, falling back to ``--data``."""
        if explicit_location := getattr(self.options, table_name):
            return explicit_location
        if self.options.data is None:
            raise UsageError(f"give {_to_cli_flag(table_name)} or --data")
        return get_input_path(self.options.data, table_name)

    def input(self, table_name: str) -> DataFrame:
        """Read an input table and validate it against its declared schema."""
        df = self.read(self.location(table_name))
        expected_schema = StructType.fromDDL(schemas.SCHEMAS_BY_TABLE[table_name])
        if missing_columns := set(expected_schema.names) - {
            name.lower() for name in df.columns
        }:
            raise SchemaMismatch(
                f"{self.location(table_name)} lacks the columns {', '.join(sorted(missing_columns))}"
            )
        return align_schema_by_name(df.select(*expected_schema.names), expected_schema)

    def inputs(self, *table_names: str) -> list[DataFrame]:
        """Read multiple input tables in the given order."""
        return [self.input(table_name) for table_name in table_names]

    def read(self, location: str) -> DataFrame:
        """Read a DataFrame from a path, catalog table or JDBC table."""
        if location.startswith(CATALOG_PREFIX):
            return self.spark.table(location.removeprefix(CATALOG_PREFIX))
        table = self.open(location)
        if isinstance(table, ParquetTable) and not table.exists():
            return self.spark.read.parquet(location)
        return table.read()

    def table(self, option_name: str, layout: str | None = None) -> Table | None:
        """Resolve an option to a table, or None if unset. ``layout`` applies to new Parquet tables."""
        location = getattr(self.options, option_name)
        return self.open(location, layout) if location else None

    def parquet_table(
        self, option_name: str, layout: str | None = None
    ) -> ParquetTable:
        """Like ``table``, but require Parquet, since jobs that merge by partition cannot write to a database."""
        table = self.table(option_name, layout)
        if not isinstance(table, ParquetTable):
            raise UsageError(f"{_to_cli_flag(option_name)} has to be a path")
        return table

    def open(self, location: str, layout: str | None = None) -> Table:
        """Return the Parquet or database table at ``location``."""
        retry_policy = Retry(self.options.attempts, self.options.wait_seconds)
        if location.startswith(CATALOG_PREFIX):
            raise UsageError(f"{location} can only be read")
        if location.startswith(DATABASE_PREFIX):
            table_name, _, partition_column = location.removeprefix(
                DATABASE_PREFIX
            ).partition("#")
            return DatabaseTable(
                self.spark,
                self.database,
                table_name,
                partition_column or None,
                retry_policy,
            )
        return ParquetTable(self.spark, location, layout, retry_policy)


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and help text are derived from its handler function."""

    run: Callable[[Invocation], None]
    options: Sequence[Option]

    @property
    def name(self) -> str:
        """The subcommand name used on the command line."""
        return self.run.__name__.replace("_", "-")

    def add_options(self, parser: argparse.ArgumentParser) -> None:
        """Add the command-specific options."""
        for add_option in self.options:
            add_option(parser)


class CommandRegistry(list[Command]):
    """Registry of the commands defined in a module."""

    def add(self, *options: Option) -> Callable:
        """Return a decorator that registers a function as a command with the given options."""

        def register(
            handler: Callable[[Invocation], None],
        ) -> Callable[[Invocation], None]:
            self.append(Command(handler, options))
            return handler

        return register


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")

"""Commands for reporting and table maintenance."""

import inspect
import sys

from tallyhouse.catalog import discover_queries
from tallyhouse.commands.invocation import (
    LOAD_NAME_OPTION,
    CommandRegistry,
    Invocation,
    UsageError,
    option,
    writes,
)
from tallyhouse.plans.loading.jobs import update_table
from tallyhouse.sources.database import read_query
from tallyhouse.sources.files import FileListing
from tallyhouse.sources.json_folder import JsonFolder
from tallyhouse.sources.parquet_table import by_day

commands = CommandRegistry()


@commands.add(
    option("name", nargs="?", help="the query to run; leave it out to list them"),
    writes(
        "output",
        "a table to replace with the result; default: show the first rows",
        required=False,
    ),
)
def query(job: Invocation) -> None:
    """Run a named query against the warehouse directory given by --data."""
    queries = discover_queries()
    if job.options.name is None:
        for name, query_fn in sorted(queries.items()):
            print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")
        return
    if job.options.name not in queries or job.options.data is None:
        raise UsageError(
            "give --data and one of the names that 'tallyhouse query' lists"
        )
    query_fn = queries[job.options.name]
    available_kwargs = {
        "run_time": job.run_time,
        "database": job.options.database and job.database,
    }
    query_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(query_fn).parameters
    }
    result_df = query_fn(job.spark, job.options.data, **query_kwargs)
    if output := job.table("output"):
        output.replace(result_df)
    else:
        result_df.show()


@commands.add(
    option(
        "source",
        help="the table to read or, with --sql, a query for the --database to run",
    ),
    option("--sql", action="store_true"),
    option(
        "--split-on",
        metavar="COLUMN",
        help="a column of the query's result to read in parallel ranges",
    ),
    writes("target", "the table to write"),
    option(
        "--replace",
        action="store_true",
        help="replace the target's contents instead of appending",
    ),
    option(
        "--by-day",
        metavar="COLUMN",
        help="partition a new Parquet table by the day of this column",
    ),
    LOAD_NAME_OPTION,
)
def copy(job: Invocation) -> None:
    """Copy a table or database query result to a target table in append or overwrite mode."""
    options = job.options
    source_df = (
        read_query(job.spark, job.database, options.source, options.split_on)
        if options.sql
        else job.read(options.source)
    )
    target = job.table("target", options.by_day and by_day(options.by_day))
    write = target.replace if options.replace else target.append
    write(source_df, job.load)


@commands.add(
    option("source", help="the table with the new values"),
    option(
        "--where",
        metavar="CONDITION",
        default="true",
        help="the rows of the source to use, as Spark SQL",
    ),
    writes("target", "the table to update"),
    option(
        "--key",
        metavar="COLUMN[=THEIRS]",
        action="append",
        required=True,
        help="a column that has to match",
    ),
    option(
        "--set",
        metavar="COLUMN[=THEIRS]",
        action="append",
        required=True,
        help="a column to set",
    ),
    option(
        "--latest-by",
        metavar="THEIRS",
        action="append",
        default=[],
        help="settles repeated keys",
    ),
)
def update(job: Invocation) -> None:
    """Update target columns from matching source rows, without inserting or deleting rows."""

    def parse_column_mapping(specs: list[str]) -> dict[str, str]:
        return {
            target_col: source_col or target_col
            for target_col, _, source_col in (spec.partition("=") for spec in specs)
        }

    options = job.options
    source_df = job.read(options.source).where(options.where)
    update_table(
        job.table("target"),
        source_df,
        parse_column_mapping(options.key),
        parse_column_mapping(options.set),
        options.latest_by,
    )


@commands.add(
    option("folder", help="the folder to scan; subfolders are not read"),
    option("--pattern", default="*", help="the names to take"),
    writes("target", "the table of files, which is replaced"),
    writes(
        "parts",
        "a table to replace with the files' bytes, a few megabytes to a row",
        required=False,
    ),
)
def scan_folder(job: Invocation) -> None:
    """List each file in a directory with its size and digest, or its read error."""
    files = FileListing.of(job.spark, job.options.folder, job.options.pattern)
    job.table("target").replace(files.describe())
    if parts_table := job.table("parts"):
        parts_table.replace(files.parts())


@commands.add(writes("target", "the table to empty"))
def truncate(job: Invocation) -> None:
    """Delete all rows from a table, preserving its schema."""
    job.table("target").truncate()


@commands.add(writes("target", "the Parquet table to maintain"))
def compact(job: Invocation) -> None:
    """Compact a table's small files and list the directories it no longer references."""
    job.parquet_table("target").maintain()
    print(
        "No storage was freed. These folders are no longer used, and can be cleared:",
        file=sys.stderr,
    )
    unused_folders(job)


@commands.add(writes("target", "a Parquet table"))
def unused_folders(job: Invocation) -> None:
    """List the directories whose data has been superseded."""
    for folder in job.parquet_table("target").unused_folders():
        print(folder)


@commands.add(option("--diagrams", metavar="FOLDER", required=True))
def retired_flows(job: Invocation) -> None:
    """List stale diagram files from earlier runs for jobs that no longer have a diagram."""
    for (path,) in (
        JsonFolder(job.spark, job.options.diagrams).retired_files().toLocalIterator()
    ):
        print(path)


@commands.add(option("job_name"), option("--diagrams", metavar="FOLDER", required=True))
def locate_flow(job: Invocation) -> None:
    """Print the path of a job's current flow diagram."""
    path = JsonFolder(job.spark, job.options.diagrams).locate(job.options.job_name)
    if path is None:
        raise LookupError(f"there is no diagram of {job.options.job_name}")
    print(path)

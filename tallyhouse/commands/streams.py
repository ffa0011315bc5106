"""Commands for the streaming jobs. Each command's first input is its streaming source directory."""

from datetime import timedelta

from tallyhouse.commands import settings
from tallyhouse.commands.invocation import (
    CommandRegistry,
    Invocation,
    Option,
    option,
    input_table_options,
    writes,
)
from tallyhouse.plans.volumes.jobs import SNAPSHOT_LAYOUT
from tallyhouse.sources import schemas
from tallyhouse.sources.json_folder import JsonFolder
from tallyhouse.sources.parquet_table import by_day, by_hash
from tallyhouse.streaming import approvals, documents, job_log, monitor
from tallyhouse.streaming.feeds import (
    DEFAULT_FILES_PER_BATCH,
    Feed,
    read_parquet_stream,
    create_folder_feed,
)

commands = CommandRegistry()


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _streaming_options(
    default_interval: timedelta = timedelta(minutes=5),
) -> list[Option]:
    return [
        option(
            "--checkpoint",
            metavar="FOLDER",
            required=True,
            help="where the job keeps its place in the feed",
        ),
        option(
            "--every",
            metavar="MINUTES",
            type=_parse_minutes,
            default=default_interval,
            help="default: %(default)s",
        ),
        option(
            "--catch-up", action="store_true", help="process what has arrived and stop"
        ),
        option(
            "--files-per-batch",
            type=int,
            default=DEFAULT_FILES_PER_BATCH,
            help="Parquet files per batch",
        ),
    ]


@commands.add(
    *input_table_options("row_snapshots", "row_rules"),
    writes(
        "snapshots", "the table in which arriving snapshots are stored and labelled"
    ),
    *settings.WARNING_OPTIONS,
    *_streaming_options(monitor.DEFAULT_REFRESH_INTERVAL),
)
def stream_warnings(job: Invocation) -> None:
    """Refresh warnings as snapshot files arrive, and expire them when the stream is idle."""
    monitor.monitor_row_counts(
        _build_table_source(job, "row_snapshots"),
        job.input("row_rules"),
        job.table("snapshots", SNAPSHOT_LAYOUT),
        job.table("warnings"),
        lambda: settings.build_monitor_config(job),
        settings.conflicts(job),
    ).awaitTermination()


@commands.add(
    *input_table_options("exec_log"),
    writes("latest_runs", "the table of each step's newest successful run"),
    settings.BUCKETS_OPTION,
    *settings.DIAGRAM_OPTIONS,
    *_streaming_options(),
)
def stream_flows(job: Invocation) -> None:
    """Update each job's flow diagram as log rows arrive."""
    job_log.refresh_flows(
        _build_table_source(job, "exec_log"),
        job.parquet_table("latest_runs", by_hash("function_name", job.options.buckets)),
        JsonFolder(job.spark, job.options.diagrams),
        job.options.success_status,
    ).awaitTermination()


@commands.add(
    *input_table_options("exec_log"),
    writes("dependencies", "the table of edges between tables"),
    writes("job_edges", "the table of the same edges per job"),
    writes("quarantine", "the table that unreadable statements are appended to"),
    settings.BUCKETS_OPTION,
    *_streaming_options(),
)
def stream_dependencies(job: Invocation) -> None:
    """Update the table dependency graph as log rows arrive."""
    job_log.track_dependencies(
        _build_table_source(job, "exec_log"),
        job.parquet_table("job_edges", by_hash("target_table", job.options.buckets)),
        job.parquet_table("dependencies"),
        job.table("quarantine"),
    ).awaitTermination()


@commands.add(
    *input_table_options("exec_log"),
    writes("windows", "the table of runs and failures per job and window"),
    option(
        "--window",
        metavar="MINUTES",
        type=_parse_minutes,
        default=job_log.DEFAULT_WINDOW,
        help="default: %(default)s",
    ),
    *_streaming_options(),
)
def stream_failures(job: Invocation) -> None:
    """Count failures per job and time window as log rows arrive."""
    windows = job.parquet_table("windows", by_day("window_start"))
    job_log.count_failures(
        _build_table_source(job, "exec_log"), windows, job.options.window
    ).awaitTermination()


@commands.add(
    *input_table_options("exec_log"),
    writes("job_runs", "the table of whole job runs"),
    option(
        "--gap",
        metavar="MINUTES",
        type=_parse_minutes,
        default=job_log.DEFAULT_RUN_GAP,
        help="default: %(default)s",
    ),
    *_streaming_options(),
)
def stream_job_runs(job: Invocation) -> None:
    """Sessionize step records into job runs using an inactivity gap."""
    job_runs = job.parquet_table("job_runs", job_log.JOB_RUN_LAYOUT)
    job_log.stitch_job_runs(
        _build_table_source(job, "exec_log"), job_runs, job.options.gap
    ).awaitTermination()


@commands.add(
    *input_table_options("approval_history", "approval_items"),
    writes("counts", "the table of decisions per department and day"),
    writes("counted", "the table of serial numbers that have been counted"),
    *_streaming_options(),
)
def stream_decisions(job: Invocation) -> None:
    """Count each department's daily approval decisions as actions arrive."""
    approvals.count_decisions(
        _build_table_source(job, "approval_history"),
        job.input("approval_items"),
        job.parquet_table("counts", approvals.DECISION_LAYOUT),
        job.parquet_table("counted", approvals.DECISION_LAYOUT),
    ).awaitTermination()


@commands.add(*settings.FILE_OPTIONS, *settings.DOCUMENT_OPTIONS, *_streaming_options())
def stream_documents(job: Invocation) -> None:
    """Watch a directory and ingest each new document once."""
    options = job.options
    if options.folder:
        feed = create_folder_feed(
            job.spark,
            options.folder,
            options.checkpoint,
            _get_trigger_interval(job),
            options.pattern,
        )
    else:
        feed = _build_table_source(job, "permit_files")
    output_tables = job.table("documents"), job.table("skipped")
    documents.ingest_files(
        feed, *output_tables, settings.build_cleaning_config(job), options.decoder
    ).awaitTermination()


def _build_table_source(job: Invocation, table_name: str) -> Feed:
    stream_df = read_parquet_stream(
        job.spark,
        job.location(table_name),
        schemas.SCHEMAS_BY_TABLE[table_name],
        job.options.files_per_batch,
    )
    return Feed(stream_df, job.options.checkpoint, _get_trigger_interval(job))


def _get_trigger_interval(job: Invocation) -> timedelta | None:
    return None if job.options.catch_up else job.options.every

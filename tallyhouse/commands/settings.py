"""Option groups shared by batch jobs and their streaming counterparts."""

import pkgutil

from tallyhouse.commands.invocation import (
    Invocation,
    option,
    input_table_options,
    writes,
)
from tallyhouse.plans.documents.pdf import PDF_DECODER
from tallyhouse.plans.documents.structure import CleaningConfig
from tallyhouse.plans.runs.log import SUCCESS
from tallyhouse.plans.volumes.snapshots import MonitorConfig
from tallyhouse.sources.parquet_table import DEFAULT_BUCKETS
from tallyhouse.sources.table import Table

WARNING_OPTIONS = [
    writes("warnings", "the warnings table, which is replaced"),
    writes(
        "conflicts",
        "the list of tables with conflicting rules; default: WARNINGS_conflicts",
        required=False,
    ),
    option(
        "--lookback-days",
        type=int,
        default=MonitorConfig.lookback_days,
        help="a snapshot's greatest age in whole days",
    ),
    option(
        "--excluded-prefix",
        default=MonitorConfig.excluded_prefix,
        help="tables named like this are not watched",
    ),
    option(
        "--stable-share",
        type=float,
        default=MonitorConfig.stable_share,
        help="mute tables this often at their maximum",
    ),
    option(
        "--tolerated-repeats",
        type=int,
        default=MonitorConfig.tolerated_repeats,
        help="repeats that earn no label",
    ),
]

DIAGRAM_OPTIONS = [
    option(
        "--diagrams",
        metavar="FOLDER",
        required=True,
        help="the folder of JSON diagrams",
    ),
    option("--success-status", default=SUCCESS, help="the status of a successful run"),
]

FILE_OPTIONS = [
    *input_table_options("permit_files"),
    option(
        "--folder",
        help="a folder of files to read in place of the table; subfolders are not read",
    ),
    option("--pattern", default="*", help="the names to take from --folder"),
]

DECODER_OPTIONS = [
    option(
        "--decoder",
        metavar="MODULE:FUNCTION",
        type=pkgutil.resolve_name,
        help="turns a file's bytes into page texts; default: UTF-8 with form feeds between pages",
    ),
    option(
        "--pdf",
        dest="decoder",
        action="store_const",
        const=PDF_DECODER,
        help="read the files as PDF",
    ),
]

DOCUMENT_OPTIONS = [
    *DECODER_OPTIONS,
    writes("documents", "the table that clean documents are appended to"),
    writes("skipped", "the table that lists unreadable and too short files"),
    option(
        "--phrase",
        action="append",
        help="boilerplate to remove, in order, in place of the default phrases",
    ),
    option(
        "--longer-than",
        type=int,
        default=CleaningConfig.longer_than,
        help="shorter documents are skipped",
    ),
]

BUCKETS_OPTION = option(
    "--buckets",
    type=int,
    default=DEFAULT_BUCKETS,
    help="the partitions of a newly created table",
)


def build_monitor_config(job: Invocation) -> MonitorConfig:
    """Build the monitor configuration from ``WARNING_OPTIONS``."""
    options = job.options
    return MonitorConfig(
        job.run_time,
        options.lookback_days,
        options.excluded_prefix,
        options.stable_share,
        options.tolerated_repeats,
    )


def conflicts(job: Invocation) -> Table:
    """Return the output table for conflicting rules, as configured by ``WARNING_OPTIONS``."""
    return job.open(
        job.options.conflicts
        or f"{job.options.warnings.partition('#')[0].rstrip('/')}_conflicts"
    )


def build_cleaning_config(job: Invocation) -> CleaningConfig:
    """Build the document cleaning configuration from ``DOCUMENT_OPTIONS``."""
    return CleaningConfig(
        phrases=job.options.phrase or CleaningConfig.phrases,
        longer_than=job.options.longer_than,
    )

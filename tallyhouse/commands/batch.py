"""Commands for the batch jobs."""

from tallyhouse.commands import settings
from tallyhouse.commands.invocation import (
    LOAD_NAME_OPTION,
    CommandRegistry,
    Invocation,
    option,
    input_table_options,
    writes,
)
from tallyhouse.plans.approvals import jobs as approvals
from tallyhouse.plans.approvals.reports import WORKLOAD_GRAINS, workload
from tallyhouse.plans.certificates import jobs as certificates
from tallyhouse.plans.certificates.fields import DEFAULT_COLUMNS
from tallyhouse.plans.certificates.scale import building_scale
from tallyhouse.plans.documents import jobs as documents
from tallyhouse.plans.documents import pages
from tallyhouse.plans.flows import jobs as flows
from tallyhouse.plans.lineage import jobs as lineage
from tallyhouse.plans.permits import jobs as permits
from tallyhouse.plans.staff import jobs as staff
from tallyhouse.plans.staff.activation import DEFAULT_ACTOR
from tallyhouse.plans.volumes import jobs as volumes
from tallyhouse.plans.volumes.collection import collect_row_counts
from tallyhouse.sources.files import FileListing
from tallyhouse.sources.inputs import get_input_path
from tallyhouse.sources.json_folder import JsonFolder

commands = CommandRegistry()

_APPROVAL_INPUTS = ["approval_items", "approval_history", "flow_defs"]
_PERMIT_INPUTS = ["permits", "permit_sources", "project_registry"]
_PERMIT_TARGET_OPTION = writes("target", "the table of permits to write")
_BACKFILL_OPTIONS = [
    writes("rejects", "the table of licences with several different answers"),
    option(
        "--strict", action="store_true", help="fail if a permit needs such a licence"
    ),
]
_PAGE_OUTPUT_OPTIONS = [
    writes("pages", "the table that pages are appended to"),
    writes("broken", "the table of failures"),
]


@commands.add(
    option(
        "tables",
        nargs="+",
        metavar="NAME[=TABLE]",
        help="a table to count; default: NAME.parquet in --data",
    ),
    writes("snapshots", "the history that the counts are appended to"),
)
def collect_counts(job: Invocation) -> None:
    """Append a row count snapshot for each table to the monitoring history."""
    table_specs = (spec.partition("=") for spec in job.options.tables)
    locations = {
        name: location or get_input_path(job.options.data or ".", name)
        for name, _, location in table_specs
    }
    history = job.table("snapshots", volumes.SNAPSHOT_LAYOUT)
    if unreadable_tables := collect_row_counts(
        list(locations), lambda name: job.read(locations[name]), history, job.run_time
    ):
        raise SystemExit(
            f"all tables were counted except {', '.join(unreadable_tables)}"
        )


@commands.add(
    *input_table_options("row_snapshots", "row_rules"), *settings.WARNING_OPTIONS
)
def refresh_warnings(job: Invocation) -> None:
    """Validate each table's latest row count against its rule."""
    snapshots_df, rules_df = job.inputs("row_snapshots", "row_rules")
    volumes.refresh_warnings(
        snapshots_df,
        rules_df,
        job.table("warnings"),
        settings.build_monitor_config(job),
        settings.conflicts(job),
    )


@commands.add(
    writes("snapshots", "the stored snapshots to label"),
    *input_table_options("row_rules"),
    *settings.WARNING_OPTIONS,
)
def monitor_pass(job: Invocation) -> None:
    """Refresh the warnings, then use them to label today's snapshots."""
    snapshots = job.table("snapshots")
    warnings = job.table("warnings")
    volumes.monitor_pass(
        snapshots,
        job.input("row_rules"),
        warnings,
        settings.build_monitor_config(job),
        settings.conflicts(job),
    )


@commands.add(*input_table_options("exec_log"), *settings.DIAGRAM_OPTIONS)
def export_flows(job: Invocation) -> None:
    """Write one flow diagram per job as JSON."""
    folder = JsonFolder(job.spark, job.options.diagrams)
    flows.export_flows(job.input("exec_log"), folder, job.options.success_status)


@commands.add(
    *input_table_options("exec_log"),
    writes("lineage", "the lineage table, which is replaced"),
)
def load_lineage(job: Invocation) -> None:
    """Extract source and target tables from the logged scripts."""
    lineage.load_lineage(job.input("exec_log"), job.table("lineage"))


@commands.add(
    *input_table_options("exec_log"),
    writes("quarantine", "the table of unreadable statements, which is replaced"),
)
def quarantine_statements(job: Invocation) -> None:
    """Quarantine truncated and dynamic SQL, which lineage extraction does not support."""
    lineage.quarantine_statements(job.input("exec_log"), job.table("quarantine"))


@commands.add(
    *input_table_options(*_APPROVAL_INPUTS),
    writes("status", "the status table, which is refilled by column position"),
)
def load_approval_status(job: Invocation) -> None:
    """Build the status table with each approval item's stage, step and latest action."""
    approvals.load_status(*job.inputs(*_APPROVAL_INPUTS), job.table("status"))


@commands.add(
    *input_table_options(*_APPROVAL_INPUTS),
    writes("quarantine", "the table of offending rows, which is replaced"),
)
def quarantine_approvals(job: Invocation) -> None:
    """Quarantine approval items and actions that do not match their flow definitions."""
    approvals.quarantine_rejects(
        *job.inputs(*_APPROVAL_INPUTS), job.table("quarantine")
    )


@commands.add(
    *input_table_options("approval_history"),
    writes("newest", "the table of newest actions"),
    LOAD_NAME_OPTION,
)
def merge_actions(job: Invocation) -> None:
    """Upsert a batch of approval actions, keeping the latest action per item."""
    approvals.merge_actions(
        job.input("approval_history"), job.parquet_table("newest"), job.load
    )


@commands.add(
    *input_table_options("approval_history"),
    writes("target", "the table of workloads, which is replaced"),
    option(
        "--grain",
        metavar="NAME[=COLUMN,...]",
        action="append",
        help="the grains, in place of the default ones",
    ),
)
def load_workload(job: Invocation) -> None:
    """Count approval actions, items and handlers at several grains in one table."""
    grain_specs = (spec.partition("=") for spec in job.options.grain or [])
    grains = {
        name: columns.split(",") if columns else [] for name, _, columns in grain_specs
    } or WORKLOAD_GRAINS
    job.table("target").replace(workload(job.input("approval_history"), grains))


@commands.add(
    *input_table_options(*_PERMIT_INPUTS),
    _PERMIT_TARGET_OPTION,
    *_BACKFILL_OPTIONS,
    LOAD_NAME_OPTION,
)
def refresh_permits(job: Invocation) -> None:
    """Backfill permit codes, append manual permits and match all permits to the registry."""
    output_tables = job.table("target"), job.table("rejects")
    permits.refresh_permits(
        *job.inputs(*_PERMIT_INPUTS), *output_tables, job.options.strict, job.load
    )


@commands.add(
    *input_table_options("permits", "permit_sources"),
    _PERMIT_TARGET_OPTION,
    *_BACKFILL_OPTIONS,
)
def backfill_permits(job: Invocation) -> None:
    """Backfill permit codes from the source lists in priority order."""
    output_tables = job.table("target"), job.table("rejects")
    permits.backfill_permits(
        *job.inputs("permits", "permit_sources"), *output_tables, job.options.strict
    )


@commands.add(
    *input_table_options("permit_sources"), _PERMIT_TARGET_OPTION, LOAD_NAME_OPTION
)
def append_manual_permits(job: Invocation) -> None:
    """Append manually maintained permits to a permits table."""
    permits.append_manual_permits(
        job.input("permit_sources"), job.table("target"), job.load
    )


@commands.add(
    *input_table_options("permits", "project_registry"), _PERMIT_TARGET_OPTION
)
def match_permits(job: Invocation) -> None:
    """Populate permit codes from registry entries matched by name."""
    permits.match_permits(
        *job.inputs("permits", "project_registry"), job.table("target")
    )


@commands.add(
    *input_table_options("staff_records"),
    writes("activation", "the table that the run's rows are appended to"),
    option(
        "--actor",
        default=DEFAULT_ACTOR,
        help="the user to record as creator and modifier",
    ),
)
def load_activation(job: Invocation) -> None:
    """Load the seven-day table of enrolled and active staff."""
    staff.load_activation(
        job.input("staff_records"),
        job.table("activation"),
        job.run_time,
        job.options.actor,
    )


@commands.add(*settings.FILE_OPTIONS, *settings.DOCUMENT_OPTIONS, LOAD_NAME_OPTION)
def ingest_documents(job: Invocation) -> None:
    """Strip footers and notes from documents and store the cleaned text."""
    output_tables = job.table("documents"), job.table("skipped")
    documents.ingest_documents(
        _files(job),
        *output_tables,
        settings.build_cleaning_config(job),
        job.options.decoder,
        job.load,
    )


@commands.add(
    *settings.FILE_OPTIONS,
    *settings.DECODER_OPTIONS,
    *_PAGE_OUTPUT_OPTIONS,
    LOAD_NAME_OPTION,
)
def extract_pages(job: Invocation) -> None:
    """Extract page text from files such as PDFs and quarantine unreadable files."""
    extracted_pages = pages.read_all_pages(_files(job), job.options.decoder)
    documents.store_pages(
        extracted_pages, job.table("pages"), job.table("broken"), job.load
    )


@commands.add(
    *input_table_options("certificates"),
    writes("target", "the table that certificates are appended to"),
    option(
        "--column",
        metavar="NAME[=FIELD]",
        action="append",
        help="the columns, in place of the default list",
    ),
    option("--default", default="", help="the value of an absent field"),
    LOAD_NAME_OPTION,
)
def load_certificates(job: Invocation) -> None:
    """Load collected certificates into a table with a fixed schema."""
    column_specs = (spec.partition("=") for spec in job.options.column or [])
    column_mapping = {
        name: field or None for name, _, field in column_specs
    } or DEFAULT_COLUMNS
    certificates_df = job.input("certificates")
    certificates.load_certificates(
        certificates_df,
        job.table("target"),
        column_mapping,
        job.options.default,
        job.load,
    )


@commands.add(
    *input_table_options("certificates"),
    writes("target", "the table of building sizes, which is replaced"),
    option(
        "--alias",
        metavar="COLUMN=KEY",
        action="append",
        help="a further key under which a column is given",
    ),
)
def load_building_scale(job: Invocation) -> None:
    """Parse free-text building sizes from certificates into typed columns."""
    aliases: dict[str, list[str]] = {}
    for column, _, key in (spec.partition("=") for spec in job.options.alias or []):
        aliases.setdefault(column, []).append(key)
    job.table("target").replace(building_scale(job.input("certificates"), aliases))


def _files(job: Invocation) -> pages.Files:
    if job.options.folder:
        return FileListing.of(job.spark, job.options.folder, job.options.pattern)
    return job.input("permit_files")

"""Approval jobs that write tables."""

from pyspark.sql import DataFrame

from tallyhouse.plans.approvals.status import (
    ACTION_COLUMNS,
    ACTION_ORDER,
    get_latest_status,
    find_rejected_rows,
)
from tallyhouse.sources.parquet_table import ParquetTable, Rollup
from tallyhouse.sources.table import Load, Table, align_schema_by_position

STATUS_SCHEMA = """
    milestone_type string, standard_stage_no string, stage_name string,
    is_milestone string, standard_step_code string, step_name string,
    serial_no bigint, status string, status_name string, office string, handler string,
    handled_at timestamp_ntz, opinion string,
    department string, item_id string, works_code string,
    flow_code string, flow_version string, step_code string, step_version string
"""

_LATEST_ACTION_ROLLUP = Rollup.latest(["item_id"], ACTION_COLUMNS, ACTION_ORDER)


def load_status(
    items: DataFrame, history: DataFrame, flow_defs: DataFrame, target: Table
) -> None:
    """Overwrite the status table, matching columns by position so that the target may use different names.

    Raises ``SchemaMismatch`` before writing anything if the column count or types do not match.
    """
    aligned_df = align_schema_by_position(
        get_latest_status(items, history, flow_defs),
        target.create(STATUS_SCHEMA).schema,
    )
    target.replace(aligned_df)


def quarantine_rejects(
    items: DataFrame, history: DataFrame, flow_defs: DataFrame, quarantine: Table
) -> None:
    """Overwrite the quarantine table with the input rows that need manual review."""
    quarantine.replace(find_rejected_rows(items, history, flow_defs))


def merge_actions(
    new_actions: DataFrame, target: ParquetTable, load_id: Load | None = None
) -> None:
    """Merge a batch of actions into the table of latest actions per item, without reading the table.

    The merge is idempotent and order-independent. Passing a ``load_id`` only avoids reprocessing a replayed batch.
    """
    target.accumulate(
        new_actions.where("item_id IS NOT NULL").select("item_id", *ACTION_COLUMNS),
        _LATEST_ACTION_ROLLUP,
        load_id,
    )

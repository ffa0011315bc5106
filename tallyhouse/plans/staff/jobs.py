"""Staff jobs that write tables."""

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.plans.staff.activation import DEFAULT_ACTOR, build_activation_rows
from tallyhouse.sources.table import Load, Table

ACTIVATION_SCHEMA = """
    grain string, temporal_classification string, corp_code string, prj_code string,
    input_users bigint, user_activation bigint, stat_time timestamp_ntz,
    id string, creator_id string, create_date timestamp_ntz, modifier_id string,
    modify_time timestamp_ntz, is_deleted int
"""


def load_activation(
    records: DataFrame, target: Table, run_time: datetime, actor: str = DEFAULT_ACTOR
) -> None:
    """Append one run's activation counts, matching columns by name. Skip if ``run_time`` is already loaded."""
    rows = build_activation_rows(records, run_time, actor)
    target.create(ACTIVATION_SCHEMA).append(
        rows, Load(f"activation at {run_time.isoformat()}")
    )

"""Batch jobs that refresh the row-count monitor's stored tables."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame

from tallyhouse.functions.times import to_calendar_date
from tallyhouse.plans.volumes.alerts import (
    find_conflicting_rules,
    label_snapshots,
    row_count_alerts,
)
from tallyhouse.plans.volumes.snapshots import MonitorConfig
from tallyhouse.sources.parquet_table import by_day
from tallyhouse.sources.table import Table

# Partition by day so a run reads only its lookback window and rewrites only the current day's partition.
SNAPSHOT_LAYOUT = by_day("create_time")


def refresh_warnings(
    snapshots: DataFrame,
    rules: DataFrame,
    warnings: Table,
    config: MonitorConfig,
    conflicts: Table,
) -> None:
    """Overwrite the warnings and the list of all tables that are not monitored because their rules conflict."""
    conflicts.replace(find_conflicting_rules(rules))
    warnings.replace(row_count_alerts(snapshots, rules, config))


def read_todays_snapshots(snapshots: Table, config: MonitorConfig) -> DataFrame:
    """Read the snapshots from the run date, which are the only ones a monitor run may modify."""
    today = config.run_time.date()
    end_of_yesterday = datetime.combine(today, time.min) - timedelta.resolution
    return snapshots.read_after("create_time", end_of_yesterday).where(
        to_calendar_date("create_time") == today
    )


def monitor_pass(
    snapshots: Table,
    rules: DataFrame,
    warnings: Table,
    config: MonitorConfig,
    conflicts: Table,
) -> None:
    """Refresh the warnings, then label today's snapshots.

    Warnings do not depend on labels, so the job is idempotent and can be rerun to recover
    from a failure between the two steps.
    """
    refresh_warnings(
        snapshots.read_after("create_time", config.start),
        rules,
        warnings,
        config,
        conflicts,
    )
    write_snapshot_labels(
        snapshots, read_todays_snapshots(snapshots, config), warnings, config
    )


def write_snapshot_labels(
    snapshots: Table,
    todays_snapshots: DataFrame,
    warnings: Table,
    config: MonitorConfig,
) -> None:
    """Rewrite all of today's snapshots with warning labels applied."""
    snapshots.revise_day(
        label_snapshots(todays_snapshots, warnings.read(), config),
        ["id"],
        "create_time",
        config.run_time.date(),
    )

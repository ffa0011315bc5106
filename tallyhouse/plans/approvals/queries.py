"""Approval jobs and reports, run on a warehouse directory."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import to_calendar_date
from tallyhouse.plans import DEFAULT_RUN_TIME
from tallyhouse.plans.approvals import jobs, reports, status
from tallyhouse.sources.inputs import read_input, read_inputs
from tallyhouse.sources.parquet_table import create_scratch_table
from tallyhouse.sources.table import Load

_INPUT_TABLES = ["approval_items", "approval_history", "flow_defs"]


def latest_approval_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's current workflow stage, step and latest action."""
    table = create_scratch_table(spark, "approval-status")
    jobs.load_status(*read_inputs(spark, data_dir, *_INPUT_TABLES), table)
    return table.read()


def latest_action_merge(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each item's latest action, merged from three loads: the archive, last month and everything since."""
    history = read_input(spark, data_dir, "approval_history")
    this_month = run_time.date().replace(day=1)
    last_month = (this_month - timedelta(days=1)).replace(day=1)
    handled_on = to_calendar_date("handled_at")
    load_name = (
        F.when(handled_on < last_month, "archive")
        .when(handled_on < this_month, "last")
        .otherwise("since")
    )
    table = create_scratch_table(spark, "newest-actions")
    for name in ["archive", "last", "since"]:
        jobs.merge_actions(history.where(load_name == name), table, Load(name))
    return table.read()


def approval_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined input rows per problem and item."""
    quarantine = create_scratch_table(spark, "approval-quarantine")
    jobs.quarantine_rejects(*read_inputs(spark, data_dir, *_INPUT_TABLES), quarantine)
    return (
        quarantine.read()
        .groupBy("problem", "item_id")
        .agg(F.expr("count(*) AS row_total"))
    )


def works_stage_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed and pending items per works code and stage, to show each site's outstanding approvals."""
    return reports.works_stage_progress(
        status.get_latest_status(*read_inputs(spark, data_dir, *_INPUT_TABLES))
    )


def approval_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and median hours per office and status transition, to identify bottlenecks."""
    return reports.approval_transitions(read_input(spark, data_dir, "approval_history"))


def approval_daily_backlog(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count each department's open items at the end of each of the last 30 days."""
    items, history = read_inputs(spark, data_dir, "approval_items", "approval_history")
    return reports.daily_backlog(items, history, run_time.date())


def approval_workload_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions, items and handlers per handler, office and month, and overall."""
    return reports.workload(read_input(spark, data_dir, "approval_history"))

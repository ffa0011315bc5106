"""Row-count jobs and reports that run against a warehouse directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_ntz_literal
from tallyhouse.plans import DEFAULT_RUN_TIME
from tallyhouse.plans.volumes import alerts, audits, jobs, trends
from tallyhouse.plans.volumes.collection import collect_row_counts
from tallyhouse.plans.volumes.snapshots import MonitorConfig
from tallyhouse.sources import schemas
from tallyhouse.sources.inputs import read_input, read_inputs
from tallyhouse.sources.parquet_table import create_scratch_table

BACKTEST_DAYS = 29
MUTING_THRESHOLD = 0.9

# The catalogue holds only metadata, and the PDF archive is external to the warehouse.
COUNTED_TABLES = [
    table
    for table in schemas.SCHEMAS_BY_TABLE
    if table not in ("table_columns", "permit_pdfs")
]


def row_count_alerts(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return alert metrics for the monitored tables, which give the first sign of a broken load."""
    snapshots, rules = read_inputs(spark, data_dir, "row_snapshots", "row_rules")
    warnings = create_scratch_table(spark, "warnings")
    jobs.refresh_warnings(
        snapshots,
        rules,
        warnings,
        MonitorConfig(run_time),
        create_scratch_table(spark, "rule-conflicts"),
    )
    return warnings.read()


def row_count_monitor_pass(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the monitor on a scratch copy of the snapshots and return the copy with today's labels applied."""
    snapshots, rules = read_inputs(spark, data_dir, "row_snapshots", "row_rules")
    snapshot_table = create_scratch_table(spark, "snapshots", jobs.SNAPSHOT_LAYOUT)
    snapshot_table.replace(snapshots)
    warnings = create_scratch_table(spark, "warnings")
    conflicts = create_scratch_table(spark, "rule-conflicts")
    jobs.monitor_pass(
        snapshot_table, rules, warnings, MonitorConfig(run_time), conflicts
    )
    return snapshot_table.read()


def row_count_collection(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Append the warehouse tables' row counts to a scratch copy of the history and return the new snapshots."""
    history = create_scratch_table(spark, "snapshots")
    snapshots = read_input(spark, data_dir, "row_snapshots")
    history.append(snapshots)
    collect_row_counts(
        COUNTED_TABLES,
        lambda table: read_input(spark, data_dir, table),
        history,
        run_time,
    )
    new_snapshots = (
        history.read()
        .where(F.col("create_time") == timestamp_ntz_literal(run_time))
        .join(snapshots, "id", "left_anti")
    )
    history_rows = F.lit(history.read().count()).cast("long").alias("history_rows")
    return new_snapshots.select(
        "table_name", "id", "row_count", "create_time", history_rows
    )


def stable_tables(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return candidates for muting: tables at their weekly maximum row count in at least 90% of snapshots."""
    snapshots = read_input(spark, data_dir, "row_snapshots")
    return alerts.stable_tables(
        snapshots, MonitorConfig(run_time, stable_share=MUTING_THRESHOLD)
    )


def alert_backtest(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the warnings the current rules would have raised on each day of the past four weeks."""
    snapshots, rules = read_inputs(spark, data_dir, "row_snapshots", "row_rules")
    return alerts.backtest_alerts(
        snapshots, rules, MonitorConfig(run_time), BACKTEST_DAYS
    )


def snapshot_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's size rank, running minimum and change from the previous snapshot."""
    return trends.compute_snapshot_trends(read_input(spark, data_dir, "row_snapshots"))


def unchanged_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods in which a table's row count was unchanged for at least three snapshots."""
    return trends.find_unchanged_periods(read_input(spark, data_dir, "row_snapshots"))


def row_count_forecast(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Estimate each table's daily growth and forecast its row count one week ahead."""
    return trends.forecast_row_counts(
        read_input(spark, data_dir, "row_snapshots"), run_time
    )


def learned_alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row-count increase and decrease thresholds learned from each table's history."""
    return trends.learn_alert_rules(read_input(spark, data_dir, "row_snapshots"))


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each table is covered by a valid alert rule, and the reason if it is not."""
    snapshots, rules = read_inputs(spark, data_dir, "row_snapshots", "row_rules")
    return audits.audit_rule_coverage(snapshots, rules, MonitorConfig(DEFAULT_RUN_TIME))


def missing_snapshot_days(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the days in the past week on which a table had no snapshot and could not be monitored."""
    snapshots, rules = read_inputs(spark, data_dir, "row_snapshots", "row_rules")
    return audits.find_missing_snapshot_days(snapshots, rules, run_time.date())


def alert_last_writer(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each warning with the last run on its table and that run's status, for triage."""
    snapshots, rules, exec_log = read_inputs(
        spark, data_dir, "row_snapshots", "row_rules", "exec_log"
    )
    config = MonitorConfig(run_time)
    return audits.attribute_alerts_to_last_writer(
        alerts.row_count_alerts(snapshots, rules, config), exec_log, config
    )


def logged_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile snapshots with the row counts logged by jobs. A mismatch means another writer changed the table."""
    return audits.reconcile_logged_counts(
        *read_inputs(spark, data_dir, "row_snapshots", "exec_log")
    )

"""Entry points for running lineage jobs and reports against a warehouse directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.spread import widen
from tallyhouse.plans import DEFAULT_RUN_TIME
from tallyhouse.plans.lineage import dependencies, jobs, statements, traversals
from tallyhouse.plans.volumes.alerts import row_count_alerts
from tallyhouse.plans.volumes.snapshots import MonitorConfig
from tallyhouse.sources.inputs import read_input, read_inputs
from tallyhouse.sources.parquet_table import create_scratch_table


def log_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the logged SQL into one row per statement, with comment-free text for searching."""
    return statements.log_statements(widen(read_input(spark, data_dir, "exec_log")))


def statement_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SQL verb and primary table of each logged statement."""
    return statements.statement_catalog(read_input(spark, data_dir, "exec_log"))


def statement_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source tables and target table of each logged statement."""
    return statements.statement_lineage(read_input(spark, data_dir, "exec_log"))


def lineage_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the quarantine table of unparseable statements."""
    quarantine = create_scratch_table(spark, "lineage-quarantine")
    jobs.quarantine_statements(read_input(spark, data_dir, "exec_log"), quarantine)
    return quarantine.read()


def lineage_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the lineage table: source-target pairs with their provenance, plus error rows."""
    lineage = create_scratch_table(spark, "lineage")
    jobs.load_lineage(read_input(spark, data_dir, "exec_log"), lineage)
    return lineage.read()


def script_lineage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source, target and intermediate tables of each logged script."""
    return statements.script_lineage_summary(read_input(spark, data_dir, "exec_log"))


def table_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage edges from successful runs, which are the input to the graph reports."""
    return dependencies.table_dependencies(read_input(spark, data_dir, "exec_log"))


def job_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduling dependencies between jobs, inferred from their SQL."""
    return dependencies.job_dependencies(read_input(spark, data_dir, "exec_log"))


def lineage_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges added or removed between runs of a step, showing which script changes affect data flow."""
    return dependencies.lineage_drift(read_input(spark, data_dir, "exec_log"))


def table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each monitored table as source, sink, intermediate or unused."""
    snapshots = read_input(spark, data_dir, "row_snapshots")
    return dependencies.table_usage(snapshots, table_dependencies(spark, data_dir))


def stale_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tables last loaded from a source more than a day before that source's latest write."""
    return dependencies.stale_tables(read_input(spark, data_dir, "exec_log"))


def upstream_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and transitive upstream dependencies of each table."""
    return traversals.upstream_tables(table_dependencies(spark, data_dir))


def alert_downstream_impact(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the tables downstream of any table with a row count drop alert."""
    alerts = row_count_alerts(
        *read_inputs(spark, data_dir, "row_snapshots", "row_rules"),
        MonitorConfig(run_time)
    )
    return traversals.alert_downstream_impact(
        alerts, table_dependencies(spark, data_dir)
    )


def lineage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dependency cycles, whose tables have no valid rebuild order."""
    return traversals.lineage_cycles(table_dependencies(spark, data_dir))


def rebuild_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all tables to rebuild waves in topological order."""
    return traversals.rebuild_order(table_dependencies(spark, data_dir))

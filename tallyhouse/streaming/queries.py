"""Queries that run the streaming jobs on a warehouse folder until all available files are processed."""

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_ntz_literal
from tallyhouse.plans import DEFAULT_RUN_TIME
from tallyhouse.plans.flows.diagrams import describe_documents, filter_diagram_runs
from tallyhouse.plans.volumes.alerts import alert_label
from tallyhouse.plans.volumes.jobs import SNAPSHOT_LAYOUT
from tallyhouse.plans.volumes.snapshots import MonitorConfig
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.sources import schemas
from tallyhouse.sources.inputs import get_input_path, read_input
from tallyhouse.sources.json_folder import JsonFolder
from tallyhouse.sources.parquet_table import by_day, by_hash, create_scratch_table
from tallyhouse.streaming import approvals, documents, job_log, monitor
from tallyhouse.streaming.feeds import Feed, read_parquet_stream

# Offsets in days from the last snapshot at which an idle monitor is refreshed to check for expired warnings.
EXPIRY_CHECK_DAYS = (1, 4, 6)


def stream_row_count_alerts(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Stream the snapshots and return the warnings with their labels."""
    [warnings] = _iter_warnings_at(spark, data_dir, [run_time])
    return warnings.withColumn("label", alert_label(MonitorConfig(run_time)))


def stream_warning_expiry(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each warning active as of the last snapshot, with the refresh time at which it expired, if any."""
    run_times = [
        run_time,
        *(run_time + timedelta(days=days) for days in EXPIRY_CHECK_DAYS),
    ]
    # Materialize each result immediately, because the monitor deletes superseded table versions.
    initial_warnings, *later_warnings = map(
        materialize, _iter_warnings_at(spark, data_dir, run_times)
    )
    expiry = initial_warnings.select(
        "table_name", "id", "create_time", F.lit(None).alias("expired_at")
    )
    for refresh_time, warnings in zip(run_times[1:], later_warnings):
        joined = expiry.join(
            warnings.selectExpr("table_name", "true AS stays"), "table_name", "left"
        )
        expired_at = F.when(F.isnull("stays"), timestamp_ntz_literal(refresh_time))
        expiry = joined.withColumn(
            "expired_at", F.coalesce("expired_at", expired_at)
        ).drop("stays")
    return expiry


def stream_flow_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the execution log and return each job's diagram file with the IDs of the runs it shows."""
    latest_runs = create_scratch_table(spark, "latest-runs", by_hash("function_name"))
    diagrams = JsonFolder(spark, new_scratch_path(spark, "flows"))
    job_log.refresh_flows(
        _create_feed(spark, data_dir, "exec_log"), latest_runs, diagrams
    ).awaitTermination()
    run_ids = F.expr("sort_array(collect_list(id)) AS run_ids")
    diagram_runs = (
        filter_diagram_runs(latest_runs.read()).groupBy("function_name").agg(run_ids)
    )
    return (
        describe_documents(diagrams.read())
        .drop("document")
        .join(diagram_runs, "function_name")
    )


def stream_table_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the execution log and return the table dependency graph."""
    dependencies = create_scratch_table(spark, "dependencies")
    job_log.track_dependencies(
        _create_feed(spark, data_dir, "exec_log"),
        create_scratch_table(spark, "job-edges", by_hash("target_table")),
        dependencies,
        create_scratch_table(spark, "lineage-quarantine"),
    ).awaitTermination()
    return dependencies.read()


def stream_job_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the execution log and return each job's three-hour windows that contain a failure."""
    windows = create_scratch_table(spark, "failure-windows", by_day("window_start"))
    job_log.count_failures(
        _create_feed(spark, data_dir, "exec_log"), windows
    ).awaitTermination()
    return job_log.get_failing_windows(windows.read())


def stream_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the execution log and return job runs sessionized from its step records."""
    job_runs = create_scratch_table(spark, "job-runs", job_log.JOB_RUN_LAYOUT)
    job_log.stitch_job_runs(
        _create_feed(spark, data_dir, "exec_log"), job_runs
    ).awaitTermination()
    return job_runs.read()


def stream_approval_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the approval actions and return daily decision counts per department."""
    counts = create_scratch_table(spark, "decision-counts", approvals.DECISION_LAYOUT)
    approvals.count_decisions(
        _create_feed(spark, data_dir, "approval_history"),
        read_input(spark, data_dir, "approval_items"),
        counts,
        create_scratch_table(spark, "counted-actions", approvals.DECISION_LAYOUT),
    ).awaitTermination()
    return counts.read()


def stream_document_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the document files and return the ingestion outcome of each, whether loaded or skipped."""
    loaded = create_scratch_table(spark, "documents")
    skipped = create_scratch_table(spark, "skipped-files")
    documents.ingest_files(
        _create_feed(spark, data_dir, "permit_files"), loaded, skipped
    ).awaitTermination()
    return documents.build_ingest_ledger(loaded, skipped)


def _iter_warnings_at(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime]
) -> Iterator[DataFrame]:
    """Run the same monitor to completion at each run time and yield the stored warnings."""
    feed = monitor.create_snapshot_feed(
        spark,
        get_input_path(data_dir, "row_snapshots"),
        new_scratch_path(spark, "feed"),
        None,
    )
    rules = read_input(spark, data_dir, "row_rules")
    snapshots = create_scratch_table(spark, "snapshots", SNAPSHOT_LAYOUT)
    warnings = create_scratch_table(spark, "warnings")
    conflicts = create_scratch_table(spark, "rule-conflicts")
    for run_time in run_times:
        monitor.monitor_row_counts(
            feed,
            rules,
            snapshots,
            warnings,
            partial(MonitorConfig, run_time),
            conflicts,
        ).awaitTermination()
        yield warnings.read()


def _create_feed(spark: SparkSession, data_dir: str, table: str) -> Feed:
    stream_df = read_parquet_stream(
        spark, get_input_path(data_dir, table), schemas.SCHEMAS_BY_TABLE[table]
    )
    return Feed(stream_df, new_scratch_path(spark, "feed"))

"""Entry points for running table loads against a warehouse directory."""

from contextlib import nullcontext
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import to_calendar_date
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans import DEFAULT_RUN_TIME
from tallyhouse.plans.runs.log import FAILURE
from tallyhouse.plans.volumes.snapshots import MonitorConfig
from tallyhouse.scratch import materialize
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.parquet_table import create_scratch_table
from tallyhouse.sources.table import Load

RUN_OUTCOMES_TABLE = "run_outcomes"


def history_append_retry(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Copy the approval history in two idempotent appends: closed months, then the remaining rows."""
    history = read_input(spark, data_dir, "approval_history")
    is_closed = (
        to_calendar_date("handled_at") < run_time.date().replace(day=1)
    ).eqNullSafe(True)
    table = create_scratch_table(spark, "approval-history")
    table.append(history.where(is_closed), Load("closed-months"))
    table.append(history.where(~is_closed), Load("current-month"))
    return table.read()


def truncate_and_reload(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Summarize a copy of the snapshots after loading, overwriting with the lookback window, and truncating."""
    table = create_scratch_table(spark, "snapshots")
    table.append(read_input(spark, data_dir, "row_snapshots"))
    summaries = [_summarize_snapshots(table.read(), "loaded")]
    table.replace(table.read_after("create_time", MonitorConfig(run_time).start))
    summaries.append(_summarize_snapshots(table.read(), "replaced"))
    table.truncate()
    summaries.append(_summarize_snapshots(table.read(), "truncated"))
    return reduce(DataFrame.unionByName, summaries)


def history_compaction(
    spark: SparkSession, data_dir: str, num_batches: int = 5
) -> DataFrame:
    """Reload a copy of the snapshots repeatedly, then report daily rows and file counts before and after compaction."""
    snapshots = read_input(spark, data_dir, "row_snapshots")
    table = create_scratch_table(spark, "snapshots")
    table.append(snapshots)
    table.replace(snapshots)
    table.truncate()
    for batch_id in range(num_batches):
        table.append(
            snapshots.where(F.pmod(F.xxhash64("id"), F.lit(num_batches)) == batch_id),
            Load("reload", batch_id),
        )

    day = to_calendar_date("create_time").alias("day")
    files_before = materialize(
        table.stored_rows()
        .groupBy(day)
        .agg(F.expr("count(DISTINCT file) AS files_before"))
    )
    table.maintain()
    physical_aggs = [
        F.expr("count(*) AS stored_rows"),
        F.expr("count(DISTINCT file) AS files_after"),
    ]
    logical_aggs = [
        F.expr("count(*) AS row_total"),
        F.expr("min(id) AS first_id"),
        F.expr("max(id) AS last_id"),
    ]
    daily_stats = table.read().groupBy(day).agg(*logical_aggs)
    for storage_stats in (
        table.stored_rows().groupBy(day).agg(*physical_aggs),
        files_before,
    ):
        daily_stats = skew_join(daily_stats, storage_stats, ["day"], nulls_match=True)
    return daily_stats.select(
        "day",
        "row_total",
        "first_id",
        "last_id",
        "stored_rows",
        "files_before",
        "files_after",
    )


def _summarize_snapshots(snapshots: DataFrame, phase: str) -> DataFrame:
    return snapshots.select(
        F.lit(phase).alias("phase"),
        F.expr("count(*) AS row_total"),
        F.expr("count(DISTINCT table_name) AS table_total"),
        F.expr("min(create_time) AS first_time"),
        F.lit(snapshots.columns).alias("column_names"),
    )

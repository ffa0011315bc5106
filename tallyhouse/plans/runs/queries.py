"""Entry points that run execution log reports against a warehouse directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import get_window_start_date
from tallyhouse.plans import DEFAULT_RUN_TIME
from tallyhouse.plans.runs import failure_model, steps
from tallyhouse.sources.inputs import read_input

SCORING_WINDOW_DAYS = 7


def latest_successful_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest successful run of each step, numbered within its job."""
    return steps.get_latest_successful_steps(read_input(spark, data_dir, "exec_log"))


def slowest_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 slowest steps by the duration of their latest successful run."""
    return steps.slowest_steps(read_input(spark, data_dir, "exec_log"))


def top_failure_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's three most frequent failure messages, with numbers masked."""
    return steps.get_top_failure_messages(read_input(spark, data_dir, "exec_log"))


def step_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each step's failure rate and current failure streak."""
    return steps.step_health(read_input(spark, data_dir, "exec_log"))


def runtime_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that took at least twice their step's recent median duration."""
    return steps.runtime_regressions(read_input(spark, data_dir, "exec_log"))


def approx_runtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 step durations for each job."""
    return steps.estimate_runtime_quantiles(read_input(spark, data_dir, "exec_log"))


def overlapping_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concurrent runs on the same table, which may indicate a race condition."""
    return steps.overlapping_writes(read_input(spark, data_dir, "exec_log"))


def script_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each step's SQL with its validity period."""
    return steps.build_script_version_history(read_input(spark, data_dir, "exec_log"))


def step_failure_model(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Predict the failure probability of each run in the past week using a model trained on earlier runs."""
    log = read_input(spark, data_dir, "exec_log")
    return failure_model.score_runs(
        log, get_window_start_date(run_time.date(), SCORING_WINDOW_DAYS)
    )

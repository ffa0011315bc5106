"""Execution log statuses, keys and filters, including the latest successful run per step."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import latest_per_key

# The statuses that jobs log for success and failure. They are compared exactly, without trimming.
SUCCESS = "成功"
FAILURE = "失败"

JOB = ["function_name"]
STEP_KEY = ["function_name", "work_id"]
RUN_ORDER = ["begin_time", "id"]


def is_successful(success_status: str = SUCCESS) -> Column:
    """Return a predicate that matches successful runs."""
    return F.col("sql_status") == success_status


def failed() -> Column:
    """Return a predicate that matches failed runs."""
    return F.col("sql_status") == FAILURE


def filter_finished_runs(log: DataFrame) -> DataFrame:
    """Keep successful or failed runs that have a start time, and add a boolean ``failed`` column."""
    is_finished = (
        F.col("sql_status").isin(SUCCESS, FAILURE) & F.col("begin_time").isNotNull()
    )
    return log.where(is_finished).withColumn("failed", failed())


def filter_identifiable_runs(log: DataFrame) -> DataFrame:
    """Keep runs with a non-null job, step and start time, which are required to build a step's history."""
    return log.where(
        "function_name IS NOT NULL AND work_id IS NOT NULL AND begin_time IS NOT NULL"
    )


def get_latest_successful_runs(
    log: DataFrame, success_status: str = SUCCESS
) -> DataFrame:
    """Return each step's latest successful run. Failures are filtered out first, so they cannot supersede it."""
    return latest_per_key(log.where(is_successful(success_status)), STEP_KEY, RUN_ORDER)

"""Entry points that run staff jobs and reports against a warehouse directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import DEFAULT_RUN_TIME
from tallyhouse.plans.staff import activity, jobs
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.parquet_table import create_scratch_table


def user_activation_rollup(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Load and return one run's rows of the activation table, which tracks exam and training participation."""
    table = create_scratch_table(spark, "activation")
    jobs.load_activation(read_input(spark, data_dir, "staff_records"), table, run_time)
    return table.read()


def daily_staff_activity(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report the past week's exams and training by company and event date, which the activation table ignores."""
    return activity.compute_daily_activity(
        read_input(spark, data_dir, "staff_records"), run_time.date()
    )


def untrained_staff(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """List staff on active projects who are overdue for training and need follow-up."""
    return activity.find_untrained_staff(
        read_input(spark, data_dir, "staff_records"), run_time
    )


def approx_active_staff(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Estimate weekly and monthly active staff counts using fixed-size HyperLogLog sketches."""
    return activity.estimate_active_staff(
        read_input(spark, data_dir, "staff_records"), run_time.date()
    )

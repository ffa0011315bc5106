"""Entry points for building flow diagrams from a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.flows import diagrams, jobs
from tallyhouse.plans.runs.log import get_latest_successful_runs
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.json_folder import JsonFolder


def flow_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per node of each job's diagram, for viewers that do not read the JSON files."""
    return diagrams.flow_nodes(_read_latest_runs(spark, data_dir))


def flow_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per link of each job's diagram, for use with ``flow_nodes``."""
    return diagrams.flow_links(_read_latest_runs(spark, data_dir))


def job_flow_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one JSON diagram per job and read the files back."""
    output_folder = JsonFolder(spark, new_scratch_path(spark, "flows"))
    jobs.export_flows(read_input(spark, data_dir, "exec_log"), output_folder)
    return diagrams.describe_documents(output_folder.read())


def _read_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_successful_runs(
        read_input(spark, data_dir, "exec_log").select(*diagrams.RUN_COLUMNS)
    )

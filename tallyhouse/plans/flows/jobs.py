"""Export flow diagrams."""

from pyspark.sql import DataFrame

from tallyhouse.plans.flows.diagrams import RUN_COLUMNS, flow_documents
from tallyhouse.plans.runs.log import SUCCESS, get_latest_successful_runs
from tallyhouse.sources.json_folder import JsonFolder


def export_flows(
    exec_log: DataFrame, output_folder: JsonFolder, success_status: str = SUCCESS
) -> None:
    """Rebuild every job's diagram from its steps' latest successful runs, overwriting ``output_folder``."""
    output_folder.replace(
        flow_documents(
            get_latest_successful_runs(exec_log.select(*RUN_COLUMNS), success_status)
        )
    )

"""Entry points that run project reports against a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.spread import widen
from tallyhouse.plans.permits.jobs import repair_permits
from tallyhouse.plans.projects import overview
from tallyhouse.sources.inputs import read_inputs


def project_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of dashboard metrics per project, covering all subject areas."""
    permits, sources, registry = read_inputs(
        spark, data_dir, "permits", "permit_sources", "project_registry"
    )
    items, staff, certificates = read_inputs(
        spark, data_dir, "approval_items", "staff_records", "certificates"
    )
    repaired_permits = repair_permits(widen(permits), sources, widen(registry))
    return overview.project_overview(
        registry, repaired_permits, items, staff, widen(certificates)
    )

"""Lineage jobs that write tables."""

from pyspark.sql import DataFrame

from tallyhouse.plans.lineage.statements import lineage_errors, lineage_rows
from tallyhouse.sources.table import Table


def load_lineage(log: DataFrame, lineage: Table) -> None:
    """Rebuild the lineage table from the log. Unparseable statements become error rows and do not fail the job."""
    lineage.replace(lineage_rows(log))


def quarantine_statements(log: DataFrame, quarantine: Table) -> None:
    """Rebuild the quarantine table of statements whose lineage needs manual review."""
    quarantine.replace(lineage_errors(log))

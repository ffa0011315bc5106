"""Certificate jobs that write tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.plans.certificates.fields import DEFAULT_COLUMNS, conform_to_schema
from tallyhouse.sources.table import Load, Table


def load_certificates(
    certificates: DataFrame,
    target: Table,
    column_mapping: Mapping[str, str | None] = DEFAULT_COLUMNS,
    default: str | None = "",
    load_id: Load | None = None,
) -> None:
    """Conform collected certificates to a fixed schema and append them to the target table."""
    target.append(conform_to_schema(certificates, column_mapping, default), load_id)

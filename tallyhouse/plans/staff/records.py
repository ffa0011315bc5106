"""Filters for staff records, which arrive as a union of several narrow source tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTIVITY_KINDS = ["exam", "training"]


def filter_by_kind(records: DataFrame, *kinds: str) -> DataFrame:
    """Return records of the given kinds, including soft-deleted ones."""
    return records.where(F.col("record_kind").isin(*kinds))


def filter_valid_records(records: DataFrame, *kinds: str) -> DataFrame:
    """Return non-deleted records of the given kinds with a non-null ``person_id``."""
    return filter_by_kind(records, *kinds).where(
        "is_deleted = 0 AND person_id IS NOT NULL"
    )

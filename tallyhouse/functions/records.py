"""Helpers for records whose fields vary by row, stored as arrays of structs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def find_last(elements: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return the last array element that satisfies ``predicate``, or null if none does."""
    return F.try_element_at(F.filter(elements, predicate), F.lit(-1))


def field_value(entries: Column | str, name: str, default: str | None) -> Column:
    """Return the last value for ``name`` in an array of (``field_name``, ``field_value``) structs.

    A missing field returns ``default``; a field that is present with a null value returns null.
    """
    default_entry = F.struct(
        F.lit(name).alias("field_name"),
        F.lit(default).cast("string").alias("field_value"),
    )
    return F.coalesce(
        find_last(entries, lambda entry: entry["field_name"] == name), default_entry
    )["field_value"]
